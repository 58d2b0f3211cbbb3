"""Helpers for running the reference SQL implementations of the queries in DuckDB."""

import duckdb

from fundtally.queries import (
    controls_sql,
    ledger_sql,
    measures_sql,
    register_sql,
    report_sql,
    streams_sql,
)

STORED_TABLES = (
    "ledger_entries",
    "register_rows",
    "holding_snapshots",
    "transfer_adjustments",
)


def get_reference_sql(query):
    """Return the SQL constant matching the query's uppercased name, or None if there is none."""
    for module in (
        controls_sql,
        ledger_sql,
        measures_sql,
        register_sql,
        report_sql,
        streams_sql,
    ):
        if sql := getattr(module, query.__name__.upper(), None):
            return sql
    return None


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for table in STORED_TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()
