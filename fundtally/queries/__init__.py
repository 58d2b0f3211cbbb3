"""Query entry points: each takes a SparkSession and a data directory and returns a DataFrame."""
