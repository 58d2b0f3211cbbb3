"""CSV export of the Open and Closed sheets, sorted in report order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators.ordered import with_row_numbers, sort_into_partitions
from fundtally.operators.report import project_report, report_order, split_open_closed
from fundtally.session import run_concurrently
from fundtally.sinks.editions import VersionedOutput

# Standard CSV quoting, with whitespace preserved. A quoted empty field is ''; an unquoted one is null.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sheets(report_df: DataFrame, root: str) -> DataFrame:
    """Replace the export under `root` and return the report with each row's `line_no` within its sheet.

    Each sheet is a directory of CSV part files, each with a header row. Reading them by file name preserves row order.
    """
    sorted_df = sort_into_partitions(report_df, ["status", *report_order()])
    with VersionedOutput(report_df.sparkSession, root, "export").replacing() as folder:
        write_steps = [
            partial(
                project_report(sheet_df, status).write.options(**_CSV_OPTIONS).csv,
                f"{folder}/{status}",
            )
            for status, sheet_df in split_open_closed(sorted_df).items()
        ]
        run_concurrently(report_df.sparkSession, *write_steps)
    return with_row_numbers(sorted_df, "status", "line_no")


def read_sheet(spark: SparkSession, root: str, status: str) -> DataFrame:
    """Read one sheet of the current export as string columns named after its headers."""
    folder = VersionedOutput(spark, root, "export").current_folder()
    # Unquoted empty fields are always null. Overriding nullValue stops quoted empty strings from becoming null too.
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0").csv(
        f"{folder}/{status}"
    )
