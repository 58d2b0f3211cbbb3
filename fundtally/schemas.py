"""Input table schemas and helpers for validating and enforcing them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fundtally.errors import MissingColumnsError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
MONEY = DecimalType(20, 4)
TOTAL = DecimalType(38, 4)

# A position is one legal owner's stake in one fund.
POSITION_KEYS = ["owner_id", "entity_id"]


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


ENTRY_TYPES = {
    "txn_id": TEXT,
    "posted_date": DATE,
    "trade_date": DATE,
    "owner_id": LONG,
    "entity_id": LONG,
    "type": TEXT,
    "value": MONEY,
    "return_of_capital": MONEY,
}
ENTRY_COLUMNS = list(ENTRY_TYPES)
# Columns that can change when a transaction is restated.
VERSION_COLUMNS = ENTRY_COLUMNS[1:]

LEDGER_SCHEMA = schema_of(src_order=LONG, export_date=DATE, **ENTRY_TYPES)

REGISTER_SCHEMA = schema_of(
    src_order=LONG,
    owner_id=LONG,
    entity_id=LONG,
    top_owner=TEXT,
    top_owner_id=TEXT,
    legal_entity=TEXT,
    advisor=TEXT,
    account=TEXT,
    instrument=TEXT,
    investment=TEXT,
    transaction_type=TEXT,
    original_commitment=MONEY,
    instruction_date=DATE,
    approval_date=DATE,
    last_trade_date=DATE,
    initial_trade_executed=TEXT,
    received=TEXT,
    fully_funded=TEXT,
    completed=TEXT,
)

HOLDINGS_SCHEMA = schema_of(
    snapshot_date=DATE,
    owner_id=LONG,
    entity_id=LONG,
    security_name=TEXT,
    position_owner=TEXT,
    ownership_type=TEXT,
    cost_value=MONEY,
    market_value=MONEY,
    inception_unfunded=MONEY,
    total_commitments=MONEY,
    total_contributions=MONEY,
    capital_returned=MONEY,
)

ADJUSTMENTS_SCHEMA = schema_of(
    owner_id=LONG, entity_id=LONG, prior_calls=MONEY, prior_returned=MONEY
)

LEDGER_EXPORTS_SCHEMA = schema_of(
    file_id=LONG, export_date=DATE, file_name=TEXT, content=BinaryType()
)

REGISTER_WORKBOOKS_SCHEMA = schema_of(
    file_id=LONG, file_name=TEXT, content=BinaryType()
)

RESPONSES_SCHEMA = schema_of(
    response_id=LONG,
    job_id=LONG,
    portfolio_id=LONG,
    snapshot_date=DATE,
    attempt=INT,
    polled_at=TimestampType(),
    http_status=INT,
    body=TEXT,
)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing every missing required column."""
    existing_columns = df.columns
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{source} lacks the required columns: {', '.join(missing_columns)}"
        )
    return df


def conform_schema(
    df: DataFrame,
    schema: StructType,
    source: str,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select and cast the columns of `df` to match `schema` exactly.

    Defaults fill in missing columns only, never null values. Columns without a default are required.
    """
    if df.schema == schema:
        return df
    defaults = defaults or {}
    existing_columns = require_columns(
        df, [name for name in schema.names if name not in defaults], source
    ).columns
    column_exprs = {
        name: F.col(name) if name in existing_columns else defaults[name]
        for name in schema.names
    }
    return df.select(
        [
            column_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
