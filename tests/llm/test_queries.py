"""Test the corpus queries and pipeline on sample tables, edge-case rows and empty tables."""

import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundtally.llm import queries, queries_sql
from tests.llm import embeddings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_multilingual_rows,
    read_corpus,
    perturb_text,
    write_corpus,
)
from tests.llm.test_near_dedup import reference_duplicate_classes
from tests.llm.test_repeated_spans import reference_span_removal
from tests.tables import assert_same_rows, collect_dicts

QUERIES = [
    queries.near_duplicate_classes,
    queries.repeated_span_removal,
    queries.exact_duplicate_groups,
    queries.toxicity_scores,
    queries.token_file_export,
    queries.domain_mixture,
    queries.sequence_packing,
    queries.license_findings,
    queries.language_predictions,
    queries.embedding_clusters,
]


def run_all(spark, jobs, folder):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: collect_dicts(job(spark, folder)), jobs))
        )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all(spark, [corpus_pipeline.run, *QUERIES], sample_dir)


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return sorted(read_corpus(sample_dir))


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "query",
    [query for query in QUERIES if hasattr(queries_sql, query.__name__.upper())],
)
def test_results_match_reference_sql(results, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sample_dir}/{table}.parquet')"
            )
        expected = (
            connection.sql(getattr(queries_sql, query.__name__.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(results[query], expected)


def test_language_predictions_are_accurate_on_held_out_documents(results, corpus):
    languages = {doc_id: language for doc_id, _, language in corpus}
    held_out = [row for row in results[queries.language_predictions] if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        n for n in languages if crc32(str(n).encode()) % 4 == 2
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]] and not row["rejected"]
                for row in held_out
            ]
        )
        > 0.98
    )


def test_detects_held_out_toxic_documents(results, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored = [
        row
        for row in results[queries.toxicity_scores]
        if row["held_out"] and row["doc_id"] in labels
    ]
    positive_rates = {
        label: np.mean(
            [row["predicted"] for row in scored if labels[row["doc_id"]] == label]
        )
        for label in (0, 1)
    }
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.1


def test_repeated_spans_match_sliding_window_reference(results, corpus):
    expected = {
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_span_removal(corpus, 100)
    }
    assert {
        tuple(row.values()) for row in results[queries.repeated_span_removal]
    } == expected


def test_near_duplicates_match_pairwise_reference(results, corpus):
    actual = Counter(
        (row["doc_id"], row["class_id"])
        for row in results[queries.near_duplicate_classes]
    )
    assert actual == reference_duplicate_classes(corpus)


def test_exported_and_packed_ids_match_tokenizer(results, corpus, plain_ids):
    ids_by_doc = {doc_id: plain_ids(text) for doc_id, text, _ in corpus}
    starts = accumulate((len(ids) + 1 for ids in ids_by_doc.values()), initial=0)
    expected_export = {
        (doc_id, start, len(ids) + 1, checksum([*ids, 2]))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    }
    assert {
        tuple(row.values()) for row in results[queries.token_file_export]
    } == expected_export

    packed = results[queries.sequence_packing]
    assert {(row["doc_id"], row["start"], row["ids_crc32"]) for row in packed} == {
        (doc_id, start, checksum([*ids, 0][start : start + 2_048]))
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids) + 1, 2_048)
    }
    assert (
        len({row["sequence_id"] for row in packed})
        <= 1.005 * sum(row["length"] for row in packed) / 2_048 + 1
    )


def test_mixture_upsamples_low_resource_languages_and_preserves_token_count(results):
    plan = results[queries.domain_mixture]
    tokens = np.array([row["n_tokens"] * np.array(row["posteriors"]) for row in plan])
    weights = tokens.sum(axis=0) ** 0.7
    assert [row["rate"] for row in plan] @ tokens == pytest.approx(
        tokens.sum() * weights / weights.sum(), rel=2e-3
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    pq.write_table(embeddings.to_arrow_table([]), tmp_path / "embeddings.parquet")
    assert not any(
        run_all(
            spark, [corpus_pipeline.run, *QUERIES], write_corpus(tmp_path, [])
        ).values()
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path, plain_ids):
    rows = [
        *make_multilingual_rows({"north": 30}),
        *[(doc_id, text, None) for doc_id, text, _ in EDGE_CASE_ROWS],
    ]
    folder = write_corpus(tmp_path, rows)
    documents_df = documents(spark, rows)
    with ThreadPoolExecutor(4) as pool:
        stage_outputs = pool.map(
            lambda stage: stage[1](spark, documents_df, folder).collect(),
            corpus_pipeline.STAGES[1:],
        )
    exact_deduped, near_deduped, mixed, packed = stage_outputs
    assert [row.doc_id for row in exact_deduped if not (row.text or "").strip()] == [
        10_003
    ]
    assert [row.doc_id for row in near_deduped if not row.text] == [10_001]
    # Rebalancing is a no-op when there is only one language.
    assert Counter(row[:3] for row in mixed) == Counter(rows)
    assert sum(piece.length for piece in packed) == sum(
        len(plain_ids(text)) + 1 for _, text, _ in rows
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path, plain_ids):
    clean_rows = make_multilingual_rows(
        {"north": 200, "south": 60, "east": 40}, words=150
    )
    duplicates = [
        (1_000 + doc_id, text.replace(" ", "  "), language)
        for doc_id, text, language in clean_rows[:20]
    ]
    near_duplicates = [
        (2_000 + doc_id, perturb_text(text, 0.005, doc_id) + " ei", None)
        for doc_id, text, _ in clean_rows[20:40]
    ]
    folder = write_corpus(
        tmp_path, [*clean_rows, *duplicates, *near_duplicates, *EDGE_CASE_ROWS]
    )
    packed = corpus_pipeline.run(spark, folder, f"{folder}/out").collect()

    tables = [
        pq.read_table(f"{folder}/out/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == pq.read_schema(f"{folder}/documents.parquet").names
        for table in tables
    )
    identified, exact_deduped, near_deduped, mixed = (
        [(row["doc_id"], row["text"]) for row in table.to_pylist()] for table in tables
    )

    assert {row[:2] for row in [*clean_rows, *duplicates, *near_duplicates]} <= set(
        identified
    )
    assert all(re.search("[a-z]", text) for _, text in identified)
    assert len(exact_deduped) == len({text.replace(" ", "") for _, text in identified})
    # Two different texts share doc_id 10,008.
    assert Counter(row[0] for row in near_deduped) == Counter(
        [
            *{class_id for _, class_id in reference_duplicate_classes(exact_deduped)},
            10_008,
        ]
    )
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(
        identified
    ) and len(set(mixed)) == len(mixed)
    assert sum(piece.length for piece in packed) == sum(
        len(plain_ids(text)) + 1 for _, text in mixed
    )
