"""Small test corpora. All words, languages and toxic terms in them are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})

SYLLABLES = {
    "north": ["sk", "or", "fj", "ø", "hel", "und", "tv", "ei"],
    "south": ["la", "ci", "ón", "ma", "ri", "que", "be", "ño"],
    "east": ["zhi", "wa", "xu", "yo", "ku", "pe", "ng", "da"],
}

# Column names that the operators use internally, plus two that require quoting.
CLASHING_COLUMNS = [
    *(
        "digest",
        "content",
        "row",
        "key",
        "label",
        "score",
        "kept",
        "copies",
        "length",
        "ids",
        "start",
        "words",
    ),
    *(
        "prediction",
        "rejected",
        "rate",
        "_place",
        "origin",
        "size",
        "col",
        "count",
        "a.b",
        "c d",
    ),
]


def generate_text(seed, words, language="north"):
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def perturb_text(text, fraction, seed):
    """Replace roughly the given fraction of the words with unique random words."""
    rng = random.Random(seed)
    return " ".join(
        f"new{rng.getrandbits(40)}" if rng.random() < fraction else word
        for word in text.split(" ")
    )


def make_multilingual_rows(language_counts, words=40):
    languages = [
        language for language, count in language_counts.items() for _ in range(count)
    ]
    return [
        (doc_id, generate_text(doc_id, words + doc_id % 30, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


_DUPLICATE_TEXT = generate_text("repeated", 60)

# Covers nulls in every column, empty and very long texts, duplicate rows and IDs, and int64 boundary IDs.
EDGE_CASE_ROWS = [
    (10_001, None, "north"),
    (10_002, "", None),
    (10_003, " \t\n", "south"),
    (10_004, "12 + 34 = 46 !!!", None),
    (10_005, "𝒳 😀 İstanbul ß  \x00 né", "east"),
    (10_006, generate_text("long", 40_000), "north"),
    (10_007, "a" * 3_000, None),
    (10_008, _DUPLICATE_TEXT, "north"),
    (10_008, _DUPLICATE_TEXT, "north"),
    (10_008, generate_text("same id", 60), "north"),
    (None, _DUPLICATE_TEXT, "north"),
    (None, generate_text("no id", 50), None),
    (None, None, None),
    (None, None, None),
    (-(2**63), generate_text("least", 30, "south"), "south"),
    (2**63 - 1, generate_text("greatest", 30, "east"), "east"),
]


def to_arrow_table(rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CLASHING_COLUMNS:
        table = table.append_column(
            name,
            pa.array([None if i % 5 else name for i in range(len(rows))], pa.string()),
        )
    return table


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, with CLASHING_COLUMNS appended."""
    return spark.createDataFrame(to_arrow_table(rows)).repartition(num_partitions)


def write_corpus(folder, rows, toxic_by_id=None):
    toxic_by_id = toxic_by_id or {}
    pq.write_table(to_arrow_table(rows), f"{folder}/documents.parquet")
    labels = {
        "doc_id": pa.array(list(toxic_by_id), pa.int64()),
        "toxic": pa.array(list(toxic_by_id.values()), pa.int32()),
    }
    pq.write_table(pa.table(labels), f"{folder}/labels.parquet")
    return str(folder)


def read_corpus(folder):
    table = pq.read_table(f"{folder}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]


def id_order(doc_id):
    return doc_id is None, doc_id or 0
