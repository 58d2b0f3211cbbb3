"""Fuzzy-match manually entered investment names to funds.

Earlier instructions show how typed names differ from a fund's official name. Aligning the two word
by word reveals three patterns: what abbreviations stand for ("ptrs", "3"), which words are only
annotations, and which official words are often omitted ("lp"). New names are normalized accordingly,
and trigram similarity then handles the remaining typos.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.functions.text import strip
from fundtally.operators.keyed import attach, first_per_key
from fundtally.operators.similarity import find_best_matches
from fundtally.session import materialize, materialize_all

MIN_SIMILARITY = 0.6
# An official word is optional if at least this fraction of the spellings that should contain it omit it.
_MIN_OMISSION_RATE = 0.2
_EMPTY_TOKEN = ""


def _words(col_name: str) -> Column:
    return F.regexp_extract_all(
        F.translate(F.lower(col_name), ".'", ""), F.lit(r"[\p{L}\p{N}]+|&"), 0
    )


def learn_word_substitutions(examples: DataFrame, funds: DataFrame) -> DataFrame:
    """Count the position-aligned (`typed`, `official`) word pairs across distinct spellings of fund names."""
    official_names = first_per_key(
        funds, ["entity_id"], [F.desc("holdings"), "name"]
    ).select("entity_id", "name")
    spellings = attach(
        examples.select("entity_id", "investment").distinct(),
        official_names,
        ["entity_id"],
    ).dropna()
    tokenized = spellings.select(
        _words("investment").alias("typed"), _words("name").alias("official")
    )
    word_pairs = tokenized.select(F.inline(F.arrays_zip("typed", "official"))).fillna(
        _EMPTY_TOKEN
    )
    return word_pairs.groupBy("typed", "official").count()


def _build_corrections(substitutions: DataFrame, funds: DataFrame) -> DataFrame:
    """Map each typed word to its majority replacement, which is the empty token for an annotation.

    Words that appear in any fund name are excluded, since they may refer to a new fund.
    """
    top_substitutions = substitutions.groupBy(F.col("typed").alias("word")).agg(
        F.max(F.struct("count", "official")).alias("usual"),
        F.sum("count").alias("seen"),
    )
    has_majority = F.col("usual.count") * 2 > F.col("seen")
    corrections = top_substitutions.filter(has_majority).select(
        "word", F.col("usual.official").alias("instead")
    )
    return corrections.join(
        funds.select(F.explode(_words("name")).alias("word")).distinct(),
        "word",
        "left_anti",
    )


def _find_optional_words(substitutions: DataFrame) -> DataFrame:
    """Return the official words that are often omitted, each mapped to the empty token."""
    omission_rate = F.sum(
        F.when(F.col("typed") == _EMPTY_TOKEN, F.col("count"))
    ) / F.sum("count")
    words = substitutions.groupBy(F.col("official").alias("word")).agg(
        omission_rate.alias("left_out")
    )
    return words.filter(F.col("left_out") >= _MIN_OMISSION_RATE).select(
        "word", F.lit(_EMPTY_TOKEN).alias("instead")
    )


def _to_padded_text(words: Column) -> Column:
    """Join words with spaces and pad both ends, so that the last word, often a numeral, gets its own trigrams."""
    return F.concat(
        F.lit(" "), F.array_join(F.array_remove(words, _EMPTY_TOKEN), " "), F.lit(" ")
    )


def _apply_replacements(names: DataFrame, replacements: DataFrame) -> DataFrame:
    """Return each distinct `name` with its normalized `text`, after applying the word replacements."""
    names = names.select("name").distinct().withColumn("digest", F.md5("name"))
    words = attach(
        names.select("digest", F.posexplode(_words("name")).alias("place", "word")),
        replacements,
        ["word"],
    )
    ordered_words = F.sort_array(
        F.collect_list(F.struct("place", F.coalesce("instead", "word").alias("word")))
    )
    return names.join(
        words.groupBy("digest").agg(
            _to_padded_text(ordered_words["word"]).alias("text")
        ),
        "digest",
    ).drop("digest")


def match_names(
    names: DataFrame, examples: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Match each distinct typed `name` to a fund, learning from examples of `investment` and `entity_id`.

    `confidence` is the similarity of the corrected name, divided by the number of funds sharing the matched alias.
    """
    holdings = (
        snapshots.select("entity_id", F.col("security_name").alias("name"))
        .dropna()
        .filter(F.col("name") != "")
    )
    funds = materialize(
        holdings.groupBy("entity_id", "name").agg(F.count("*").alias("holdings"))
    )
    substitutions = materialize(learn_word_substitutions(examples, funds))

    full_names = funds.withColumns(
        {"text": _to_padded_text(_words("name")), "in_full": F.lit(True)}
    )
    short_names = attach(
        funds, _apply_replacements(funds, _find_optional_words(substitutions)), ["name"]
    ).withColumn("in_full", F.lit(False))
    aliases = (
        full_names.unionByName(short_names)
        .groupBy("text")
        .agg(
            F.max(F.struct("in_full", "holdings", "entity_id"))["entity_id"].alias(
                "predicted_entity_id"
            ),
            F.count_distinct("entity_id").alias("namesakes"),
        )
    )
    aliases, corrected = materialize_all(
        aliases, _apply_replacements(names, _build_corrections(substitutions, funds))
    )

    best_matches = find_best_matches(corrected, aliases, MIN_SIMILARITY)
    matches = attach(
        best_matches, aliases.withColumnRenamed("text", "match"), ["match"]
    )
    confidence = F.col("similarity") / F.col("namesakes")
    return attach(corrected, matches, ["text"]).select(
        "name", "predicted_entity_id", confidence.alias("confidence")
    )


def assign_funds(register: DataFrame, snapshots: DataFrame, since: date) -> DataFrame:
    """Predict the fund of each instruction dated on or after `since`, from its typed name and earlier instructions."""
    named_instructions = register.filter(strip("investment") != "")
    examples = named_instructions.filter(
        (F.col("instruction_date") < since) & F.col("entity_id").isNotNull()
    )
    recent = named_instructions.filter(F.col("instruction_date") >= since)
    to_match = recent.select(
        "src_order", "entity_id", F.col("investment").alias("name")
    )
    return (
        attach(to_match, match_names(to_match, examples, snapshots), ["name"])
        .drop("name")
        .fillna({"confidence": 0.0})
    )
