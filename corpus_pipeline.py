"""Pipeline that turns a table of raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the tables.
Every stage except the last returns a subset of its input rows and preserves all columns, regardless of name.

The first stage drops null and empty texts. If passed directly to a later stage, they are treated as duplicates
of each other, have zero weight in the mixture, and are packed as just the end token id. The second stage drops
duplicate rows, and null ids rank last in tie-breaks. Long texts are not truncated, and empty input yields
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fundtally.llm.corpus import apply_text_settings, read_table
from fundtally.llm.exact_dedup import drop_exact_duplicates
from fundtally.llm.language import drop_unidentified
from fundtally.llm.mixing import MixtureConfig, sample_mixture
from fundtally.llm.near_dedup import drop_near_duplicates
from fundtally.llm.packing import pack_documents
from fundtally.llm.queries import SEQUENCE_END_ID, TOKENIZER
from fundtally.llm.subword_classifier import SubwordClassifier, fit_classifier
from fundtally.llm.tasks import freeing_shuffle_files
from fundtally.llm.tokenizing import get_tokenizer_path
from fundtally.session import new_scratch_dir

# Mixing runs right after deduplication, so it never upsamples. Instead, it downsamples the large domains
# just enough for the small ones to reach their target weights.
MIXTURE_CONFIG = MixtureConfig(budget=None, max_rate=1.0)


def _fit_language_model(spark: SparkSession, sf_dir: str) -> SubwordClassifier:
    return fit_classifier(read_table(spark, sf_dir, "documents"), "lang")


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: SubwordClassifier | None = None,
) -> DataFrame:
    """Drop texts that have no letters or cannot be confidently classified as a `lang` in the `documents` table."""
    return drop_unidentified(docs, model or _fit_language_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    apply_text_settings(spark)
    return drop_exact_duplicates(docs, prefer_longest=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    apply_text_settings(spark)
    return drop_near_duplicates(docs)


def mix_domains(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: SubwordClassifier | None = None,
    recipe: MixtureConfig = MIXTURE_CONFIG,
) -> DataFrame:
    """Sample documents to upweight underrepresented languages. Documents without a `lang` are also classified."""
    return sample_mixture(docs, model or _fit_language_model(spark, sf_dir), recipe)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, along with its position in a 2,048-token sequence."""
    apply_text_settings(spark)
    return pack_documents(docs, get_tokenizer_path(TOKENIZER), SEQUENCE_END_ID)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    recipe: MixtureConfig = MIXTURE_CONFIG,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's result is written as Parquet to `<output>/<name>` and read back by the next stage. `output`
    must be a new directory and defaults to one under spark.checkpoint.dir. `recipe` configures the mixing stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_scratch_dir(spark, "corpus")
    model = _fit_language_model(spark, sf_dir)
    stage_kwargs = {
        identify_language: {"model": model},
        mix_domains: {"model": model, "recipe": recipe},
    }
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
        with freeing_shuffle_files(spark):
            result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
