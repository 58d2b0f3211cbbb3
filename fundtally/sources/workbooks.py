"""Excel workbooks as a Spark source.

Tasks parse each file into *blocks*: up to a few thousand rows of one sheet as strings, together
with the header rows of every sheet in the file. Each block therefore has everything needed to validate
its file and resolve its columns, and Spark does both once per block, without a join.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fundtally.schemas import INT, TEXT, schema_of
from fundtally.session import repartition_across_cores
from fundtally.sources import xlsx

ROWS_PER_BLOCK = 2_000
_EPOCH_1904_OFFSET_DAYS = 1_462

# An unreadable file produces a single block with null `headers` and no rows.
_BLOCK_SCHEMA = schema_of(
    headers=MapType(TEXT, ArrayType(TEXT)),
    dates_1904=BooleanType(),
    opens_file=BooleanType(),
    tab_no=INT,
    sheet=TEXT,
    rows=ArrayType(schema_of(row_no=INT, cells=ArrayType(TEXT))),
)

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Parse each file's `content` into blocks, passing its other columns through."""
    passthrough_schema = files.drop("content").schema
    schema = StructType([*passthrough_schema, *_BLOCK_SCHEMA])
    arrow_schema = to_arrow_schema(schema)
    headers_type, rows_type = (
        arrow_schema.field(name).type for name in ("headers", "rows")
    )
    rows_per_block = ROWS_PER_BLOCK

    def parse_workbook(content: bytes) -> tuple[dict, list]:
        headers, blocks = {}, []
        for tab_no, (sheet, rows) in enumerate(xlsx.read_sheets(content), 1):
            headers[sheet] = []
            while chunk := dict(islice(rows, rows_per_block)):
                headers[sheet] = chunk.pop(1, headers[sheet])
                blocks.append(
                    (tab_no, sheet, pa.array([list(chunk.items())], rows_type))
                )
        return headers, blocks

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                # Parse the whole file first so that a corrupt one never emits partial output.
                try:
                    headers, blocks = parse_workbook(content.as_py() or b"")
                    dates_1904 = xlsx.uses_1904_date_system(content.as_py())
                except (*xlsx.DAMAGE, OverflowError):
                    headers, blocks, dates_1904 = {}, [], None
                file_columns = [*batch.slice(index, 1).drop_columns("content").columns]
                file_columns += [
                    pa.array([list(headers.items()) or None], headers_type),
                    [dates_1904],
                ]
                for block_no, (tab_no, sheet, rows) in enumerate(
                    blocks or [(None, None, [[]])]
                ):
                    yield pa.record_batch(
                        [*file_columns, [block_no == 0], [tab_no], [sheet], rows],
                        schema=arrow_schema,
                    )

    return repartition_across_cores(files, "file_id").mapInArrow(parse_batches, schema)


def rename_headers(blocks: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Replace firm-specific header aliases with their canonical names."""
    if not aliases:
        return blocks
    alias_map = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(aliases.values())))

    def apply_aliases(_sheet: Column, header_row: Column) -> Column:
        return F.transform(
            header_row,
            lambda header: F.coalesce(F.try_element_at(alias_map, header), header),
        )

    return blocks.withColumn("headers", F.transform_values("headers", apply_aliases))


def convert_1904_dates(blocks: DataFrame) -> DataFrame:
    """Convert serial dates from the 1904 to the 1900 date system in columns whose header ends in 'Date'."""

    def convert_cell(cell: Column, index: Column) -> Column:
        is_date = F.get(sheet_headers(F.col("sheet")), index).endswith("Date")
        return F.coalesce(
            F.when(
                is_date,
                F.floor(cell.try_cast("decimal(30,20)")) + _EPOCH_1904_OFFSET_DAYS,
            ).cast(TEXT),
            cell,
        )

    rows = F.transform(
        "rows",
        lambda row: row.withField("cells", F.transform(row["cells"], convert_cell)),
    )
    return blocks.withColumn(
        "rows", F.when(F.col("dates_1904"), rows).otherwise(F.col("rows"))
    )


def is_unreadable() -> Column:
    """Return whether the block's file could not be parsed as a complete workbook."""
    return F.col("headers").isNull()


def sheet_headers(sheet: Column | str) -> Column:
    """Return the header row of a sheet in the block's file, or null if the sheet does not exist."""
    return F.try_element_at("headers", F.lit(sheet))


def is_missing_headers(headers: Column, required: Iterable[str]) -> Column:
    """Return whether any required header is missing. Headers must match exactly."""
    return F.size(F.array_except(F.lit(list(required)), headers)) > 0


def count_rows(sheet_filter: Column) -> Column:
    """Return an aggregate over blocks that counts the non-empty data rows in matching sheets."""
    return F.sum(F.when(sheet_filter, F.size("rows")).otherwise(0))


def sheet_rows(blocks: DataFrame, header_by_column: Mapping[str, str]) -> DataFrame:
    """Explode blocks into one row per sheet row, with a string column for each entry of `header_by_column`.

    A duplicate header resolves to its leftmost occurrence, and a missing header yields null.
    """
    passthrough_columns = [
        name for name in blocks.columns if name not in ("headers", "rows")
    ]
    header_row = sheet_headers(F.col("sheet"))
    indices = F.transform(
        F.lit(list(header_by_column.values())),
        lambda header: F.array_position(header_row, header) - 1,
    )
    rows = blocks.withColumn("places", indices.cast("array<int>")).select(
        *passthrough_columns, "places", F.inline("rows")
    )
    value_columns = [
        F.get("cells", F.col("places")[index]).alias(name)
        for index, name in enumerate(header_by_column)
    ]
    return rows.select(*passthrough_columns, "row_no", *value_columns)


def workbook_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-null data cell, with its coordinates and column header."""
    with_headers = blocks.withColumn("titles", sheet_headers(F.col("sheet")))
    rows = with_headers.select("file_id", "sheet", "titles", F.inline("rows"))
    cells = rows.select("*", F.posexplode("cells").alias("index", "value")).where(
        F.col("value").isNotNull()
    )
    return cells.select(
        "file_id",
        "sheet",
        "row_no",
        (F.col("index") + 1).alias("column_no"),
        F.get("titles", "index").alias("header"),
        "value",
    )
