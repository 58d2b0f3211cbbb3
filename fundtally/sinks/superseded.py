"""Find stale output directories. A run only deletes what it wrote itself, so the rest needs manual cleanup."""

from pyspark.sql import SparkSession

from fundtally.files import Files
from fundtally.sinks.editions import VersionedOutput
from fundtally.sinks.tables import EDITION_COLUMN

# Partition keys of the outputs in which each version supersedes the previous one.
_VERSION_PARTITION_KEYS = (EDITION_COLUMN, "export", "delivery")
_STREAM_CHECKPOINT_DIR = "checkpoint"


def find_superseded_folders(
    spark: SparkSession, root: str, past_reports: bool = False
) -> dict[str, int]:
    """Recursively find output directories that new readers do not use, mapped to their sizes in bytes.

    These are superseded versions, uncommitted attempts and, with `past_reports`, reports for all dates except
    the latest. They can be deleted as long as no job is writing to the output.
    """
    fs = Files(spark, root)
    subdirs = [
        name
        for name in fs.folders_in(root)
        if not name.startswith(("_", ".")) and name != _STREAM_CHECKPOINT_DIR
    ]
    partition_keys = [name.partition("=")[0] for name in subdirs if "=" in name]
    if not partition_keys:
        subdir_results = [
            find_superseded_folders(spark, f"{root}/{name}", past_reports)
            for name in subdirs
        ]
        return {
            folder: size for result in subdir_results for folder, size in result.items()
        }
    output = VersionedOutput(spark, root, min(partition_keys))
    only_latest = output.key in _VERSION_PARTITION_KEYS or (
        past_reports and output.key == "report_date"
    )
    return {
        folder: fs.bytes_in(folder) for folder in output.unused_folders(only_latest)
    }
