"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.llm.clustering import cluster_vectors
from fundtally.llm.corpus import doc_id, read_table
from fundtally.llm.exact_dedup import find_exact_duplicates
from fundtally.llm.language import identify_languages
from fundtally.llm.licenses import scan_licenses
from fundtally.llm.mixing import plan_mixture
from fundtally.llm.near_dedup import near_duplicates
from fundtally.llm.packing import tokenize_and_split, pack_pieces
from fundtally.llm.repeated_spans import remove_repeated_spans
from fundtally.llm.subword_classifier import fit_classifier
from fundtally.llm.token_files import read_token_files, write_token_files
from fundtally.llm.tokenizing import get_tokenizer_path
from fundtally.llm.toxicity import fit_toxicity, score_toxicity
from fundtally.session import new_scratch_dir

TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 0
TOXICITY_THRESHOLD = 0.3


def _is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, which is excluded from training for evaluation."""
    return (
        (F.crc32(doc_id().cast("string").cast("binary")) % 4)
        .eqNullSafe(2)
        .alias("held_out")
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group texts that differ only in whitespace and keep the longest per group, breaking ties by smallest id."""
    return find_exact_duplicates(
        read_table(spark, sf_dir, "documents"), prefer_longest=True
    ).drop("digest")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 75% of the labels, then score every text for toxicity and locate its toxic spans."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model, TOXICITY_THRESHOLD).select(
        "doc_id", _is_held_out(), "score", predicted, "spans"
    )


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 100-byte substring that has occurred before, and report the bytes removed per document."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as binary token id files, then read them back and summarize each document."""
    documents = read_table(spark, sf_dir, "documents")
    output = output or new_scratch_dir(spark, "tokens")
    write_token_files(documents, output, get_tokenizer_path(TOKENIZER), FILE_END_ID)
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster texts whose five-word shingles have a weighted Jaccard similarity >= 0.8, and keep one per class."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).drop("digest")


def domain_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a sampling rate that upsamples low-resource languages and preserves the corpus size."""
    documents = read_table(spark, sf_dir, "documents")
    return plan_mixture(documents, fit_classifier(documents, "lang")).drop("digest")


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents, split where needed, into as few 2,048-token sequences as the best-fit heuristic can find."""
    documents = read_table(spark, sf_dir, "documents")
    pieces = tokenize_and_split(
        documents, get_tokenizer_path(TOKENIZER), SEQUENCE_END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        expected_pieces=documents.count(),
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each text with the licenses it names explicitly or whose wording it matches, even if line-wrapped."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the `lang` labels of 75% of the documents, then predict the language of every text."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_classifier(documents.filter(~_is_held_out()), "lang")
    return identify_languages(documents, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score", "rejected"
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of 8 clusters, with each cluster's inertia and centroid digest."""
    clustering = cluster_vectors(
        read_table(spark, sf_dir, "embeddings"), clusters=8, dimensions=64, seed=3
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids.tolist()
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": F.get(
                F.lit(clustering.inertia).cast("array<long>"), "cluster"
            ),
            "inertia": F.lit(sum(clustering.inertia)).cast("long"),
            "centroid_sha256": F.get(F.lit(digests).cast("array<string>"), "cluster"),
        }
    )
