"""Test the models for out-of-sample accuracy and data leakage."""

import math
import random
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import functions as F

from fundtally.models.anomalies import ALERT_THRESHOLD, score_entries
from fundtally.models.call_forecast import forecast_calls
from fundtally.models.fund_matcher import assign_funds
from fundtally.models.funded_flag import score_open_positions
from fundtally.models.linkage import link_registers
from fundtally.queries import models
from fundtally.schemas import POSITION_KEYS
from fundtally.sources.book import InputTables
from tests import brute_force
from tests import plain_readers as plain
from tests.tables import (
    assert_same_rows,
    collect_dicts,
    make_df,
    group_rows,
    select_fields,
    read_table,
    values,
)

FORECAST_DATE = date(2025, 3, 31)
REGISTER_ROW_KEY = ["file_id", "sheet", "row_no"]


def keys(rows, *key_columns):
    return sorted(tuple(row[column] for column in key_columns) for row in rows)


def get_positions_held_on(folder, snapshot_date):
    holdings = [
        row
        for row in read_table(folder, "holding_snapshots")
        if row["snapshot_date"] == snapshot_date
    ]
    return {
        position
        for position in group_rows(holdings, *POSITION_KEYS)
        if None not in position
    }


def test_capital_call_forecast_covers_every_held_position(result_of, data_dir):
    rows = result_of(models.capital_call_forecast)
    assert keys(rows, *POSITION_KEYS) == sorted(
        get_positions_held_on(data_dir, FORECAST_DATE)
    )
    entries = group_rows(
        brute_force.read_complete_entries(data_dir, "trade_date", "value"),
        *POSITION_KEYS,
        "type"
    )
    for row in rows:
        calls = entries[row["owner_id"], row["entity_id"], "Contribution"]
        quarter_calls = [
            call
            for call in calls
            if FORECAST_DATE < call["trade_date"] <= brute_force.CLOSING_DAY
        ]
        assert row["actual"] == sum(abs(call["value"]) for call in quarter_calls)
        assert 0 <= row["predicted"] < math.inf


def test_forecast_beats_zero_baseline(run_query, sample_dir):
    rows = run_query(models.capital_call_forecast, sample_dir)
    absolute_error = sum(abs(row["predicted"] - float(row["actual"])) for row in rows)
    assert absolute_error <= 0.75 * float(sum(row["actual"] for row in rows))


def test_forecast_beats_zero_baseline_in_previous_quarter(spark, sample_dir):
    rows = collect_dicts(models.capital_call_forecast(spark, sample_dir, FORECAST_DATE))
    absolute_error = sum(abs(row["predicted"] - float(row["actual"])) for row in rows)
    assert absolute_error <= 0.85 * float(sum(row["actual"] for row in rows))


def test_forecast_does_not_leak_future_data(spark, run_query, sample_dir):
    tables = InputTables(spark, sample_dir)
    deliveries = tables.deliveries.where(
        F.col("export_date") <= FORECAST_DATE
    ).repartition(3)
    snapshots = tables.snapshots.where(
        F.col("snapshot_date") <= FORECAST_DATE
    ).repartition(3)
    backtest = run_query(models.capital_call_forecast, sample_dir)
    expected = [select_fields(row, [*POSITION_KEYS, "predicted"]) for row in backtest]
    assert_same_rows(
        collect_dicts(
            forecast_calls(deliveries, snapshots, tables.adjustments, FORECAST_DATE)
        ),
        expected,
    )


def test_funded_flag_model_scores_every_registered_holding(result_of, data_dir):
    rows = result_of(models.funded_flag_model)
    register = group_rows(read_table(data_dir, "register_rows"), *POSITION_KEYS)
    assert keys(rows, *POSITION_KEYS) == sorted(
        get_positions_held_on(data_dir, brute_force.CLOSING_DAY) & register.keys()
    )
    for row in rows:
        flags = {
            brute_force.normalize_text(record["fully_funded"])
            for record in register[row["owner_id"], row["entity_id"]]
        }
        assert row["is_open"] == bool(flags & {"false", "0", "0.0", "no", "n"})
        assert 0 <= row["open_probability"] <= 1


def test_funded_flag_model_meets_auc_threshold(run_query, sample_dir):
    scored = pd.DataFrame(run_query(models.funded_flag_model, sample_dir))
    ranks = scored["open_probability"].rank()
    is_open = scored["is_open"]
    roc_auc = (ranks[is_open].mean() - (is_open.sum() + 1) / 2) / (~is_open).sum()
    assert roc_auc >= 0.88


def test_owner_labels_do_not_leak_into_own_scores(spark, run_query, sample_dir):
    rows_by_owner = group_rows(
        run_query(models.funded_flag_model, sample_dir), "owner_id"
    )
    (owner_id,), before = max(
        rows_by_owner.items(),
        key=lambda item: sum(not row["is_open"] for row in item[1]),
    )
    tables = InputTables(spark, sample_dir)
    is_owner = F.col("owner_id") == owner_id
    relabeled = tables.register.withColumn(
        "fully_funded", F.when(is_owner, "No").otherwise(F.col("fully_funded"))
    )
    after = score_open_positions(
        relabeled,
        tables.holdings(brute_force.CLOSING_DAY),
        tables.adjustments,
        tables.entries,
    )
    assert_same_rows(
        collect_dicts(after.where(is_owner)),
        [row | {"is_open": True} for row in before],
    )


def test_investment_entity_matcher_predicts_from_name_only(result_of, data_dir):
    investment_names = {
        row["src_order"]: row["investment"]
        for row in read_table(data_dir, "register_rows")
        if brute_force.normalize_text(row["investment"])
        and (row["instruction_date"] or date.min).year >= 2025
    }
    fund_ids = {row["entity_id"] for row in read_table(data_dir, "holding_snapshots")}
    rows = result_of(models.investment_entity_matcher)
    predictions_by_name = {}
    assert sorted(row["src_order"] for row in rows) == sorted(investment_names)
    for row in rows:
        prediction = row["predicted_entity_id"], row["confidence"]
        assert (
            predictions_by_name.setdefault(
                investment_names[row["src_order"]], prediction
            )
            == prediction
        )
        assert prediction[0] in fund_ids | {None} and 0 <= prediction[1] <= 1


def test_matcher_meets_accuracy_threshold_on_new_instructions(run_query, sample_dir):
    fund_ids = {
        row["entity_id"] for row in read_table(sample_dir, "holding_snapshots")
    } - {None}
    labeled = [
        row
        for row in run_query(models.investment_entity_matcher, sample_dir)
        if row["entity_id"] in fund_ids
    ]
    assert (
        sum(row["predicted_entity_id"] == row["entity_id"] for row in labeled)
        >= 0.97 * len(labeled)
        > 200
    )


def test_matcher_generalizes_abbreviations_across_funds(spark):
    fund_names = {
        1: "Alder Partners III",
        2: "Cedar Partners II",
        3: "Cedar Partners III",
    }
    holdings = [
        {"entity_id": fund_id, "security_name": name}
        for fund_id, name in fund_names.items()
    ]
    snapshots = make_df(spark, "holding_snapshots", holdings)
    register = [
        {
            "investment": "Alder Ptrs 3",
            "entity_id": 1,
            "instruction_date": "2024-05-05",
        },
        {
            "investment": "cedar ptrs 3",
            "entity_id": 2,
            "instruction_date": "2025-01-01",
        },
        {
            "investment": "Something else",
            "entity_id": 2,
            "instruction_date": "2025-01-01",
        },
    ]
    predictions = assign_funds(
        make_df(spark, "register_rows", register), snapshots, date(2025, 1, 1)
    )
    assert values(predictions, "src_order", "predicted_entity_id", "confidence") == [
        (2, 3, 1.0),
        (3, None, 0.0),
    ]


def test_ledger_entry_anomalies_scores_every_current_entry(result_of, data_dir):
    rows = result_of(models.ledger_entry_anomalies)
    assert keys(rows, "src_order") == keys(
        brute_force.read_complete_entries(data_dir), "src_order"
    )
    for row in rows:
        assert 0 <= row["score"] < math.inf
        assert (row["reason"] is not None) == (row["score"] >= ALERT_THRESHOLD)


def test_detects_injected_data_entry_errors_with_few_false_positives(spark, sample_dir):
    entries = brute_force.read_complete_entries(
        sample_dir, *POSITION_KEYS, "value", "trade_date", "posted_date"
    )
    corrupted = random.Random(0).sample(
        [entry for entry in entries if entry["type"] == "Contribution"], 100
    )
    # Inject synthetic errors: a dropped decimal point in half of the sample and a wrong year in the rest.
    for entry in corrupted[:50]:
        entry["value"] *= 100
    for entry in corrupted[50:]:
        entry["trade_date"] += timedelta(730)
    scored = score_entries(
        make_df(spark, "ledger_entries", entries),
        InputTables(spark, sample_dir).snapshots,
    )
    reasons = dict(values(scored, "src_order", "reason"))
    assert [reasons.pop(entry["src_order"]) for entry in corrupted[:50]].count(
        "amount_too_large"
    ) >= 42
    assert {reasons.pop(entry["src_order"]) for entry in corrupted[50:]} == {
        "booked_before_trade"
    }
    assert sum(reason is not None for reason in reasons.values()) < 0.01 * len(reasons)


def test_register_row_linkage_is_one_to_one(result_of, data_dir):
    rows = result_of(models.register_row_linkage)
    assert keys(rows, *REGISTER_ROW_KEY) == keys(
        plain.register_rows(data_dir), *REGISTER_ROW_KEY
    )
    linked = [row["src_order"] for row in rows if row["src_order"] is not None]
    assert len(linked) == len(set(linked)) > 0


def test_linkage_matches_near_duplicates_and_leaves_new_rows_unmatched(
    spark, sample_dir
):
    rng = random.Random(0)
    groups = group_rows(
        read_table(sample_dir, "register_rows"),
        "original_commitment",
        "instruction_date",
        "owner_id",
    )
    originals = [
        rows[0] for key, rows in groups.items() if None not in key and len(rows) == 1
    ]
    rng.shuffle(originals)

    def perturb(row):
        """Return a near-duplicate with the date up to 20 days later, names uppercased and two fields set to null."""
        overrides = {
            "instruction_date": row["instruction_date"] + timedelta(rng.randint(0, 20))
        }
        overrides |= {
            name: row[name] and row[name].upper()
            for name in ("legal_entity", "investment")
        }
        return (
            row
            | overrides
            | dict.fromkeys(
                rng.sample(
                    [*POSITION_KEYS, "account", "instrument", "last_trade_date"], 2
                )
            )
        )

    desk_df = make_df(
        spark, "register_rows", map(perturb, originals[:600])
    ).withColumnRenamed("src_order", "file_id")
    desk_df = desk_df.withColumns({"sheet": F.lit("Alternatives"), "row_no": F.lit(2)})
    links = dict(
        values(
            link_registers(desk_df, make_df(spark, "register_rows", originals[100:])),
            "file_id",
            "src_order",
        )
    )
    assert sum(links[row["src_order"]] is None for row in originals[:100]) >= 97
    assert (
        sum(links[row["src_order"]] == row["src_order"] for row in originals[100:600])
        >= 485
    )


def test_linkage_iterates_until_no_new_matches(spark):
    position = {"owner_id": 1, "entity_id": 10}
    names = {"top_owner": "Ash", "instrument": "Fund"}
    overlapping_rows = [
        position | {"original_commitment": 7},
        position | names,
        names | {"legal_entity": "Ash Trust"},
    ]

    def make_register_df(*days):
        rows = [
            row | {"instruction_date": date(2025, 1, day)}
            for row, day in zip(overlapping_rows, days)
        ]
        return make_df(spark, "register_rows", rows)

    # The two registers are in opposite date order, so each row can only match after the previous one is linked.
    desk_df = make_register_df(1, 2, 3).withColumnRenamed("src_order", "file_id")
    desk_df = desk_df.withColumns({"sheet": F.lit("Alternatives"), "row_no": F.lit(2)})
    assert values(
        link_registers(desk_df, make_register_df(9, 8, 7)), "file_id", "src_order"
    ) == [(1, 1), (2, 2), (3, 3)]
