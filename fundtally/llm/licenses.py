"""Licence notice detection using an exact set-similarity join, implemented with Spark built-in functions only.

A text is split into blocks, by default its lines. Each block starts a window, which extends into the following
blocks as far as the longest template would if it began at the block's last word. A notice is therefore fully
contained in the window of its first block, regardless of line wrapping.

A window matches a template if it contains at least a given fraction of the template's distinct words, ignoring
order and any other words. Words are ranked by their window frequency across the corpus, and three filters
(Xiao et al., 2008) prune nearly all comparisons without losing a match:

- length: the window must contain at least as many template words as the required overlap;
- prefix: the window and the template must share a word in their prefixes (their rarest words);
- position: enough words must follow the shared word on both sides.

A match contributes its label only if it is a notice for that exact licence. The wording of a base licence is
contained in that of its variants, so windows with a word that indicates a variant are excluded. The words of a very
short template can co-occur by chance, so they must appear consecutively in the text.

Fixed phrases are also detected, by exact match. The texts are read once and never shuffled.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtally.llm.corpus import doc_id, clean_text
from fundtally.llm.tasks import Workspace
from fundtally.session import materialize

# Phrases that explicitly name a licence, with their labels.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Names and standard sentences of common licences, with their labels.
TEMPLATES = (
    ("agpl-3", "GNU Affero General Public License version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Creative Commons Attribution International License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Creative Commons Attribution Non-Commercial"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivs"),
    ("cc-by-nd", "Creative Commons Attribution No Derivatives"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Creative Commons Attribution Share Alike"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl-2", "GNU General Public License version 2"),
    ("gpl-3", "GNU General Public License version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Maps each base licence label to the words that indicate one of its variants instead.
VARIANT_WORDS = {
    "cc-by": "NonCommercial Commercial NC NoDerivatives NoDerivs Derivatives ND ShareAlike Alike SA",
    "gpl-2": "Affero Lesser",
    "gpl-3": "Affero Lesser",
}

# Templates with at most this many words must appear verbatim in the text.
VERBATIM_WORDS = 3

# Word separators, applied after lowercasing A-Z: all non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# A sequence of (label, text) pairs.
type Labelled = Sequence[tuple[str, str]]


def split_words(text: str) -> list[str]:
    """Tokenize a phrase or template into words, lowercasing ASCII letters."""
    words = [word for word in re.split(SEPARATORS, text.translate(_LOWER_CASE)) if word]
    if not words:
        raise ValueError(f"There are no words in {text!r}.")
    return words


def _find_phrase_positions(
    words: Column, joined_text: Column, phrase: list[str]
) -> Column:
    """Return the word offsets at which the phrase starts. Only texts containing it as a substring are scanned."""

    def matches_at(position: Column) -> Column:
        return (F.get(words, position) == phrase[0]) & (
            F.slice(words, position + 1, len(phrase)) == F.lit(phrase)
        )

    positions = F.filter(F.sequence(F.lit(0), F.size(words) - len(phrase)), matches_at)
    return F.when(joined_text.contains(" ".join(phrase)), positions).otherwise(
        F.array()
    )


def _build_block_windows(
    blocks: Column, vocabulary: list[str], lookahead: int
) -> Column:
    """Collect the template words in each block (`own`) and the next `lookahead` words (`ahead`). Blocks must be non-empty."""

    def filter_to_vocabulary(words: Column) -> Column:
        return F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    def extend_lookahead(acc: Column, block: Column) -> Column:
        remaining = lookahead - F.size(acc)
        return F.when(
            remaining > 0, F.concat(acc, F.slice(block["words"], 1, remaining))
        ).otherwise(acc)

    def build_window(block: Column, index: Column) -> Column:
        next_words = F.aggregate(
            F.slice(blocks, index + 2, lookahead),
            F.array().cast("array<string>"),
            extend_lookahead,
        )
        block_words = filter_to_vocabulary(block["words"])
        return F.struct(
            block["number"].alias("block"),
            block_words.alias("own"),
            filter_to_vocabulary(next_words).alias("ahead"),
        )

    return F.filter(
        F.transform(blocks, build_window), lambda window: F.size(window["own"]) > 0
    )


def _extract_text_features(
    documents: DataFrame,
    phrases: Labelled,
    vocabulary: list[str],
    block_break: str,
    templates: Labelled = TEMPLATES,
):
    """Assign row ids and extract each text's phrase positions, verbatim short templates and template words per window."""
    lowercased = F.translate(
        clean_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = F.transform(
        F.split(lowercased, block_break),
        lambda block: F.array_remove(F.split(block, SEPARATORS), ""),
    )
    tokenized = documents.select(doc_id(), blocks.alias("blocks")).withColumn(
        "words", F.flatten("blocks")
    )
    indexed_blocks = F.transform(
        "blocks",
        lambda words, index: F.struct(index.alias("number"), words.alias("words")),
    )
    non_empty_blocks = F.filter(
        indexed_blocks, lambda block: F.size(block["words"]) > 0
    )
    tokenized = tokenized.withColumns(
        {"spaced": F.array_join("words", " "), "filled": non_empty_blocks}
    )

    positions = [
        _find_phrase_positions(F.col("words"), F.col("spaced"), split_words(phrase))
        for _, phrase in phrases
    ]
    lookahead = max(len(split_words(text)) for _, text in templates) - 1
    short_templates = [
        " ".join(words)
        for _, text in templates
        if len(words := split_words(text)) <= VERBATIM_WORDS
    ]
    padded = F.concat(F.lit(" "), "spaced", F.lit(" "))
    verbatim = F.array(
        F.lit(""),
        *[
            F.when(padded.contains(f" {words} "), words).otherwise("")
            for words in short_templates
        ],
    )
    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array(*positions).cast("array<array<long>>").alias("places"),
        verbatim.alias("verbatim"),
        _build_block_windows(F.col("filled"), vocabulary, lookahead).alias("windows"),
    )


def _template_prefixes(
    features: DataFrame,
    templates: Labelled,
    variant_words: Mapping[str, str],
    word_order: list[str],
    threshold: float,
):
    """Return one row per prefix word of each template. Any match must contain at least one of these rarest words."""
    ranks = {word: rank for rank, word in enumerate(word_order, 1)}
    entries = []
    for label, text in templates:
        template_ranks = sorted({ranks[word] for word in split_words(text)})
        min_overlap = max(1, math.ceil(threshold * len(template_ranks) - 1e-9))
        variant_ranks = (
            [ranks[word] for word in split_words(variant_words[label])]
            if label in variant_words
            else []
        )
        verbatim_text = (
            " ".join(words) if len(words := split_words(text)) <= VERBATIM_WORDS else ""
        )
        rank_arrays = [
            F.expr(f"array({', '.join(map(str, values))})").cast("array<long>")
            for values in (template_ranks, variant_ranks)
        ]
        entries.append(
            F.struct(
                F.lit(label), *rank_arrays, F.lit(min_overlap), F.lit(verbatim_text)
            )
        )
    templates_df = features.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*entries))
    )
    prefix = F.slice("template", 1, F.size("template") - F.col("needed") + 1)
    templates_df = templates_df.toDF(
        "label", "template", "of_variants", "needed", "wording"
    )
    return templates_df.select(
        "*", F.posexplode(prefix).alias("template_place", "rank")
    )


def _join_templates(
    features: DataFrame,
    templates: Labelled,
    variant_words: Mapping[str, str],
    vocabulary: list[str],
    threshold: float,
):
    """Return the template `matches` for each row that has any, and the subset that qualify as `notices`."""
    windows = features.select("row", "verbatim", F.inline("windows")).withColumn(
        "words", F.array_union("own", "ahead")
    )
    frequencies = dict(
        windows.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    word_order = sorted(vocabulary, key=lambda word: (frequencies.get(word, 0), word))
    prefixes = _template_prefixes(
        features, templates, variant_words, word_order, threshold
    )
    min_overlap, max_rank = prefixes.agg(F.min("needed"), F.max("rank")).first()

    def to_ranks(words_col: str) -> Column:
        return F.transform(
            words_col, lambda word: F.array_position(F.lit(word_order), word)
        )

    can_match = (F.size("words") >= min_overlap) & F.exists(
        "words", lambda word: word.isin(word_order[:max_rank])
    )
    windows = windows.filter(can_match).withColumn(
        "ranks", F.array_sort(to_ranks("words"))
    )
    prefix = F.slice("ranks", 1, F.size("ranks") - min_overlap + 1)
    probes = windows.select("*", F.posexplode(prefix).alias("place", "rank"))

    window_remaining = F.size("ranks") - F.col("place")
    template_remaining = F.size("template") - F.col("template_place")
    pairs = (
        probes.join(F.broadcast(prefixes), "rank")
        .filter(
            (F.size("ranks") >= F.col("needed"))
            & (F.least(window_remaining, template_remaining) >= F.col("needed"))
        )
        .withColumn("common", F.array_intersect("ranks", "template"))
        # Deduplicate pairs that share several prefix words by keeping only the row for the rarest word.
        .filter(
            (F.size("common") >= F.col("needed"))
            & (F.array_min("common") == F.col("rank"))
        )
    )
    # Windows overlap, so a match that needs no words from this block is attributed to the later block containing it.
    block_overlap, lookahead_overlap = (
        F.size(F.array_intersect(to_ranks(name), "template"))
        for name in ("own", "ahead")
    )
    pairs = pairs.filter(
        (block_overlap >= F.col("needed")) | (lookahead_overlap < F.size("common"))
    )
    match = F.struct(
        "block", "label", (F.size("common") / F.size("template")).alias("containment")
    )
    is_notice = ~F.arrays_overlap("ranks", "of_variants") & F.array_contains(
        "verbatim", F.col("wording")
    )
    return pairs.groupBy("row").agg(
        F.array_sort(F.collect_list(match)).alias("matches"),
        F.array_sort(F.collect_list(F.when(is_notice, match))).alias("notices"),
    )


def scan_licenses(
    documents: DataFrame,
    templates: Labelled = TEMPLATES,
    phrases: Labelled = PHRASES,
    threshold: float = 0.9,
    block_break: str = "\n",
    variant_words: Mapping[str, str] = VARIANT_WORDS,
) -> DataFrame:
    """Scan the full text of each document for licence phrases and templates, both given as (label, text) pairs.

    Returns one row per input row with `doc_id`, `n_words` and:

    - `phrases`: phrase occurrences, each with a 0-based `word` offset and a `label`;
    - `matches`: template matches, each with a 0-based start `block`, a `label` and a `containment` >= `threshold`;
    - `notices`: the matches that pass the variant and verbatim checks;
    - `labels`: the sorted distinct labels of the phrases and notices;
    - `score`: 1 if a phrase was found, otherwise the highest containment of any notice, or 0 if there is none.

    `block_break` is a regular expression that must match only between words. Findings may span blocks and overlap.
    Null texts and texts without words have no findings. Duplicate rows and null ids get no special handling, and
    long texts are not truncated. Other columns are ignored, and empty input produces an empty result.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "At least one template and a threshold above 0 and up to 1 are needed."
        )
    vocabulary = sorted(
        {
            word
            for _, text in [*templates, *variant_words.items()]
            for word in split_words(text)
        }
    )
    phrase_labels = F.lit([label for label, _ in phrases]).cast("array<string>")

    def attach_label(positions: Column, index: Column) -> Column:
        return F.transform(
            positions,
            lambda pos: F.struct(
                pos.alias("word"), phrase_labels[index].alias("label")
            ),
        )

    with Workspace(documents.sparkSession, "licenses") as workspace:
        features = workspace.table(
            _extract_text_features(
                documents, phrases, vocabulary, block_break, templates
            )
        )
        template_matches = _join_templates(
            features, templates, variant_words, vocabulary, threshold
        )
        findings = features.join(template_matches, "row", "left").select(
            "doc_id",
            "n_words",
            F.array_sort(F.flatten(F.transform("places", attach_label))).alias(
                "phrases"
            ),
            *[
                F.coalesce(name, F.array()).alias(name)
                for name in ("matches", "notices")
            ],
        )
        findings = materialize(findings)
    labels = F.array_sort(F.array_union("phrases.label", "notices.label"))
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    )
    return findings.withColumns({"labels": labels, "score": score})
