"""Test handling of data skew and large inputs, using low thresholds to trigger it on small datasets."""

import random
import re
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fundtally.operators import keyed, similarity
from fundtally.operators.components import connected_components
from fundtally.operators.funding import with_unfunded_capital
from fundtally.operators.ledger import dedupe_latest
from fundtally.operators.ordered import OrderedGroups
from fundtally.queries import ledger
from fundtally.session import materialize
from fundtally.sources.book import InputTables
from tests import brute_force
from tests.tables import assert_same_rows, collect_dicts, make_df, values

AS_OF_DATE = date(2025, 6, 30)
FUNDING_TABLES = ["register_rows", "holding_snapshots", "transfer_adjustments"]


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Simulate large inputs by disabling auto-broadcast and partition coalescing and lowering skew thresholds."""
    monkeypatch.setattr(keyed, "SMALL_GROUP", 1)
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def make_skewed_df(spark, table_name):
    """Build a multi-partition DataFrame where a third of the rows share null IDs and names; the rest are unique."""
    rng, rows = random.Random(0), []
    for index in range(6_000):
        key = index if index % 3 else None
        names = dict.fromkeys(
            ("top_owner", "account", "instrument", "investment"), f"name {key}"
        )
        amounts = dict.fromkeys(
            ("original_commitment", "market_value", "prior_calls"),
            rng.randrange(10**12),
        )
        flags = {
            "transaction_type": "New Pos",
            "received": "False",
            "fully_funded": "No",
        }
        rows.append({"owner_id": key, "entity_id": key} | names | amounts | flags)
    return make_df(spark, table_name, rows).repartition(8)


def test_running_sum_splits_hot_key_across_tasks_and_preserves_order(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (None if index % 3 == 0 else index % 500, index, rng.randint(-9, 9))
        for index in range(3_000)
    ]
    input_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, place int, amount int"
    )
    sums_df = OrderedGroups(["key"], ["place"]).with_running(
        input_df, "before", F.sum, F.col("amount")
    )
    hot_rows = [
        row
        for row in collect_dicts(sums_df.withColumn("task", F.spark_partition_id()))
        if row["key"] is None
    ]
    hot_rows.sort(key=lambda row: row["place"])
    assert [row["before"] for row in hot_rows] == [
        None,
        *accumulate(amount for *_, amount in rows[:-3:3]),
    ]
    assert len({row["task"] for row in hot_rows}) >= 5


@pytest.mark.parametrize("hot_table", FUNDING_TABLES)
def test_funding_join_splits_hot_key_in_any_input_table(spark, as_if_large, hot_table):
    tables = {
        name: make_df(spark, name, [{}, {"owner_id": -1}]) for name in FUNDING_TABLES
    }
    tables[hot_table] = make_skewed_df(spark, hot_table)
    result_df = with_unfunded_capital(*tables.values())
    rows_per_task = Counter(
        row["task"]
        for row in collect_dicts(result_df.withColumn("task", F.spark_partition_id()))
    )
    assert rows_per_task.total() == (6_000 if hot_table == "register_rows" else 2_001)
    assert max(rows_per_task.values()) < 1_000


def test_versions_are_deduplicated_per_partition_before_shuffle(
    spark, odd_dir, final_plan
):
    plan = final_plan(ledger.position_activity(spark, odd_dir))
    assert re.search(
        r"Exchange hashpartitioning\(txn_id.*\n.*WindowGroupLimit .* Partial", plan
    )
    assert "export_date" not in re.search("ReadSchema: .*", plan)[0]


def test_ledger_bucketed_by_txn_id_is_deduplicated_without_shuffle(
    spark, odd_dir, final_plan
):
    inputs = InputTables(spark, odd_dir)
    inputs.deliveries.write.bucketBy(3, "txn_id").saveAsTable("bucketed_ledger")
    deduped_df = dedupe_latest(spark.table("bucketed_ledger"))
    assert "Exchange" not in final_plan(deduped_df)
    assert_same_rows(collect_dicts(deduped_df), collect_dicts(inputs.entries))


def test_connected_components_handles_long_chains_and_star_graph(spark, as_if_large):
    nodes = random.Random(0).sample(range(600), 600)
    chains = [nodes[:200], nodes[200:400]]
    star = nodes[400:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (star[0], node) for node in star[1:]
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = [
        (node, min(component))
        for component in (*chains, star)
        for node in component
        if node != min(component)
    ]
    assert values(connected_components(edges_df), "node", "component") == sorted(
        expected
    )


@pytest.mark.parametrize("lane_size", [3, similarity.LANE_SIZE])
def test_best_match_scores_equal_brute_force(spark, monkeypatch, lane_size):
    monkeypatch.setattr(similarity, "LANE_SIZE", lane_size)
    rng = random.Random(0)

    def generate_names(count):
        syllables = ["al", "der", "ce", "dar", "fund", "part", "ners", "ii", "x", "é"]
        return {
            "".join(rng.choices(syllables, k=rng.choice([1, 4, 6, 9, 300])))
            for _ in range(count)
        }

    candidates = generate_names(120)
    texts = generate_names(120) | {name[1:] + "x" for name in candidates}
    dfs = [
        spark.createDataFrame([(name,) for name in names], "text string")
        for names in (texts, candidates)
    ]
    best_scores = {
        text: max(brute_force.similarity(text, name) for name in candidates)
        for text in texts
    }
    actual = dict(values(similarity.find_best_matches(*dfs, 0.5), "text", "similarity"))
    assert actual == {
        text: score for text, score in best_scores.items() if score >= 0.5
    }


def test_candidate_pair_count_grows_subquadratically(spark):
    def count_candidate_pairs(count):
        rng = random.Random(count)
        names = {
            "".join(rng.choices("abcdefghijklmnop", k=rng.randint(10, 16))) + "partners"
            for _ in range(count)
        }
        datasets = [
            [(name[:5] + name[6:],) for name in names],
            [(name,) for name in names],
        ]
        dfs = [
            similarity._distinct_texts(spark.createDataFrame(rows, ["text"]))
            for rows in datasets
        ]
        signatures_df = materialize(similarity._build_trigram_signatures(*dfs))
        return similarity._join_probes_to_index(
            signatures_df.filter("NOT is_candidate"),
            signatures_df.filter("is_candidate"),
            0.7,
        ).count()

    assert count_candidate_pairs(10_000) < 20 * count_candidate_pairs(1_000)


def test_names_differing_in_one_word_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    candidates = {
        "".join(rng.choices("bdfgjkmqvwxyz", k=9)) + "specialopportunitiespartnersviii"
        for _ in range(300)
    }
    texts = {f"{name[:2]}0{name[3:6]}0{name[7:]}" for name in candidates}
    pair_counts = []
    original_best_of = similarity._best_of

    def best_of_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_best_of(pairs_df, *args)

    monkeypatch.setattr(similarity, "_best_of", best_of_spy)
    dfs = [
        spark.createDataFrame([(name,) for name in names], "text string")
        for names in (texts, candidates)
    ]
    actual = values(
        similarity.find_best_matches(*dfs, 0.6), "text", "similarity", "match"
    )
    expected = {
        (text, *max((brute_force.similarity(text, name), name) for name in candidates))
        for text in texts
    }
    assert set(actual) == expected
    assert sum(pair_counts) < 10 * len(texts)
