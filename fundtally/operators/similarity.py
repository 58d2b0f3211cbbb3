"""Top-1 similarity join: find the best candidate for each text by trigram Jaccard similarity.

The search is exact but compares few pairs. Two texts can only reach a similarity threshold if they have similar
sizes and share two of their rarest trigrams (prefix filtering, Xiao et al., WWW 2008; with pairs, Wang et al.,
SIGMOD 2016). Common words such as "fund" or "partners" therefore generate no candidate pairs, and neither does a
single trigram shared by chance. The threshold (`bar`) starts at exact equality and is lowered in passes; a text
is excluded from later passes once it has a match, and most match early.

Names that differ in one word can all exceed a low threshold, and the number of such pairs grows quadratically.
Each text is therefore first scored against a few likely candidates, and pairs that cannot reach the best of
those scores are pruned.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.operators.keyed import attach, inner_join
from fundtally.session import materialize, materialize_all

_CLOSE_MATCH = 0.85
# Tolerance so that floating-point error does not prune a pair that is exactly at the threshold.
_MARGIN = 1e-9
# Approximate maximum number of candidates per salted join key.
LANE_SIZE = 2_000
# Ratio between the lower bounds of consecutive size bands.
_BAND_GROWTH = 1.5
# Approximate required overlap per hash class. Trigrams are only paired within a class, so long texts have few pairs.
_SHARED_PER_CLASS = 8
# The 64-bit columns that make up a text's bitmap sketch.
_SKETCH = [f"sketch_{i}" for i in range(4)]
# Maximum candidates scored per text to tighten its threshold in one pass. Sketches can overestimate similarity,
# so the top candidate alone is not enough.
_LEADS = 16


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of a text of any length."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def trigram_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two trigram arrays, or null if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.try_divide(overlap, F.size(left) + F.size(right) - overlap)


def _distinct_texts(rows: DataFrame) -> DataFrame:
    """Deduplicate texts and add a `digest` key, so that a long text is not copied to each of its trigram rows."""
    return (
        rows.filter(F.length("text") >= 3)
        .select("text")
        .distinct()
        .withColumn("digest", F.unhex(F.md5("text")))
    )


def _explode_trigram_hashes(texts: DataFrame) -> DataFrame:
    return texts.select("*", F.explode(trigrams("text")).alias("trigram")).withColumn(
        "trigram", F.xxhash64("trigram")
    )


def _build_trigram_signatures(
    texts: DataFrame, candidates: DataFrame, min_similarity: float = 0.0
) -> DataFrame:
    """Compute the `size`, `trigrams` and bitmap sketch of each text and candidate.

    `trigrams` holds those that occur in any candidate, rarest first. Each flips one bit of the sketch, and the
    rest are counted as `unknown`. `least`, the per-text similarity threshold, starts at `min_similarity`.
    """
    frequencies = (
        _explode_trigram_hashes(candidates)
        .groupBy("trigram")
        .agg(F.count("*").alias("frequency"))
    )
    all_texts = texts.withColumn("is_candidate", F.lit(False)).union(
        candidates.withColumn("is_candidate", F.lit(True))
    )
    known_trigrams = F.collect_list(
        F.when(F.col("frequency").isNotNull(), F.struct("frequency", "trigram"))
    )
    bit_mask = F.expr("shiftleft(1L, int(trigram & 63))")
    word_index = F.when(
        F.col("frequency").isNotNull(), F.pmod(F.shiftright("trigram", 6), len(_SKETCH))
    )
    return (
        attach(
            _explode_trigram_hashes(all_texts).drop("text"), frequencies, ["trigram"]
        )
        .groupBy("is_candidate", "digest")
        .agg(
            F.count("*").alias("size"),
            F.sort_array(known_trigrams)["trigram"].alias("trigrams"),
            *[
                F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(word)
                for i, word in enumerate(_SKETCH)
            ],
        )
        .withColumns(
            {
                "unknown": F.col("size") - F.size("trigrams"),
                "least": F.lit(min_similarity),
            }
        )
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log(_BAND_GROWTH, size))


def _effective_threshold(bar: float) -> Column:
    return F.greatest("least", F.lit(bar)) - _MARGIN


def _keys(rows: DataFrame, bands: Column, bar: float) -> DataFrame:
    """Generate a blocking `key` for each size band and each same-class pair of a text's prefix trigrams.

    With c hash classes, two of the c + 1 rarest trigrams that two texts share must be in the same class. If the
    texts match, those trigrams lie in the prefix of each that omits the last (required overlap - c - 1) trigrams.
    """
    num_classes = F.floor(F.pow(_BAND_GROWTH, "band") * bar / _SHARED_PER_CLASS) + 1
    min_overlap = F.ceil(F.col("size") * _effective_threshold(bar))
    prefix = F.slice(
        "trigrams",
        1,
        F.greatest(F.size("trigrams") - min_overlap + num_classes + 1, F.lit(0)).cast(
            "int"
        ),
    )
    banded = rows.withColumn("band", F.explode(bands)).withColumns(
        {"classes": num_classes, "prefix": prefix}
    )
    exploded = banded.drop("trigrams").select(
        "*", F.posexplode("prefix").alias("place", "first")
    )

    # If a text is short enough to match on one shared trigram, also pair each trigram with itself.
    remaining = F.slice(
        "prefix",
        F.col("place") + F.when(min_overlap > 1, 2).otherwise(1),
        F.size("prefix"),
    )
    same_class = F.filter(
        remaining,
        lambda trigram: F.pmod(trigram, "classes") == F.pmod("first", "classes"),
    )
    key = F.xxhash64("band", "first", "second").alias("key")
    return exploded.withColumn("second", F.explode(same_class)).select(
        "digest", "size", "unknown", "least", *_SKETCH, key
    )


def _join_probes_to_index(probes: DataFrame, index: DataFrame, bar: float) -> DataFrame:
    """Join each probe to every index entry that shares a blocking key, salting skewed keys.

    The work per key grows with the product of its two sides, which Spark cannot detect from byte sizes.
    Entries are therefore salted into buckets (`lane`) of bounded size, and probes are replicated to each bucket.
    """
    size = F.col("size")
    compatible_bands = F.sequence(
        _size_band(F.ceil(size * _effective_threshold(bar))),
        _size_band(F.floor(size / _effective_threshold(bar))),
    )
    entries = _keys(index, F.array(_size_band(size)), bar)
    salt_counts = entries.groupBy("key").agg(
        F.ceil(F.count("*") / LANE_SIZE).alias("lanes")
    )
    salt = F.coalesce(F.pmod(F.hash("digest"), "lanes"), F.lit(0))
    # There is at most one skewed key per LANE_SIZE entries, so broadcast those keys to avoid shuffling the entries.
    entries = attach(
        entries, F.broadcast(salt_counts.filter(F.col("lanes") > 1)), ["key"]
    ).withColumn("lane", salt)
    probe_keys = inner_join(_keys(probes, compatible_bands, bar), salt_counts, ["key"])
    probe_keys = probe_keys.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    return probe_keys.alias("probe").join(entries.alias("entry"), ["key", "lane"])


def _find_candidate_pairs(probes: DataFrame, index: DataFrame, bar: float) -> DataFrame:
    """Return pairs whose similarity upper bound (`at_most`), from sizes and sketches, meets the probe's `least`."""
    total_size = F.col("probe.size") + F.col("entry.size")
    hamming_distance = sum(
        F.bit_count(F.col(f"probe.{word}").bitwiseXOR(F.col(f"entry.{word}")))
        for word in _SKETCH
    )
    min_unshared = F.greatest(
        hamming_distance + F.col("probe.unknown"),
        F.abs(F.col("probe.size") - F.col("entry.size")),
    )
    upper_bound = (total_size - min_unshared) / (total_size + min_unshared)
    pairs = _join_probes_to_index(probes, index, bar).filter(
        upper_bound >= F.col("probe.least") - _MARGIN
    )
    return pairs.select(
        "probe.digest",
        F.col("entry.digest").alias("match_digest"),
        upper_bound.alias("at_most"),
    )


def _with_similarity(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each pair's `text` by `digest` and compute its exact `similarity` to the candidate in `match`."""
    similarity = trigram_similarity(trigrams("text"), trigrams("match")).alias(
        "similarity"
    )
    return attach(pairs, texts, ["digest"]).select(
        "text", "digest", "match", similarity
    )


def _tighten_thresholds(
    probes: DataFrame,
    candidate_pairs: DataFrame,
    texts: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Raise each probe's `least` threshold to the best exact similarity among its most promising candidates.

    Candidates are identified by numeric hashes, so Spark can pick them with a hash aggregate without
    sorting or retaining the others.
    """
    buckets = candidate_pairs.groupBy("digest", F.pmod(F.hash("match_digest"), _LEADS))
    top_candidates = buckets.agg(
        F.max_by(F.xxhash64("match_digest"), "at_most").alias("lead")
    )
    candidate_lookup = candidates.select(
        F.xxhash64("digest").alias("lead"), F.col("text").alias("match")
    )
    scored = _with_similarity(attach(top_candidates, candidate_lookup, ["lead"]), texts)
    best_scores = scored.groupBy("digest").agg(F.max("similarity").alias("reached"))
    return (
        attach(probes, best_scores, ["digest"])
        .withColumn("least", F.greatest("least", "reached"))
        .drop("reached")
    )


def _best_of(
    pairs: DataFrame, texts: DataFrame, candidates: DataFrame, bar: float
) -> DataFrame:
    scored = _with_similarity(
        attach(pairs, candidates.toDF("match", "match_digest"), ["match_digest"]), texts
    )
    best = scored.groupBy("text", "digest").agg(
        F.max(F.struct("similarity", "match")).alias("best")
    )
    return best.select("text", "digest", "best.match", "best.similarity").filter(
        F.col("similarity") >= bar
    )


def find_best_matches(
    texts: DataFrame, candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each distinct `text` with its most similar candidate as `match`, and their `similarity`.

    Texts with no trigrams, or whose best candidate scores below `min_similarity`, are omitted.
    """
    texts, candidates = materialize_all(
        _distinct_texts(texts), _distinct_texts(candidates)
    )
    exact_matches = texts.join(candidates, "text", "left_semi").withColumns(
        {"match": F.col("text"), "similarity": F.lit(1.0)}
    )

    signatures = materialize(
        _build_trigram_signatures(
            texts.join(candidates, "text", "left_anti"), candidates, min_similarity
        )
    )
    index = signatures.filter("is_candidate")
    probes = signatures.filter(~F.col("is_candidate"))
    pairs_per_pass = []
    for threshold in sorted(
        {min_similarity, max(min_similarity, _CLOSE_MATCH)}, reverse=True
    ):
        probes = materialize(
            _tighten_thresholds(
                probes,
                _find_candidate_pairs(probes, index, threshold),
                texts,
                candidates,
            )
        )
        pairs_per_pass.append(
            _find_candidate_pairs(
                probes.filter(F.col("least") >= threshold), index, threshold
            )
        )
        probes = probes.filter(F.col("least") < threshold)
    pairs = reduce(DataFrame.union, pairs_per_pass).drop("at_most").distinct()
    return exact_matches.unionByName(
        materialize(_best_of(pairs, texts, candidates, min_similarity))
    ).drop("digest")
