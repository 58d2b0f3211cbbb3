"""Atomic publishing of versioned outputs using commit markers.

Each attempt to write a version gets a new directory, `<root>/<key>=<label>/attempt=<id>`. It becomes visible only
once the label's single commit marker, `_PUBLISHED`, points to it. An interrupted run leaves an uncommitted
directory that readers ignore, and nothing is ever overwritten.

When concurrent runs write the same label, the first to commit wins. The others delete their output and fail.
This relies on an atomic rename of the marker, which HDFS and local file systems provide. On object stores without
atomic rename, readers still see only complete versions, but each output should have a single writer at a time.

A superseded version is cleaned up after its successor is committed, but a run only deletes what it wrote itself.
Use `find_superseded_folders` to list directories left by earlier runs for manual cleanup.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtally.errors import ConcurrentRunError, CorruptTableError, NoInputError
from fundtally.files import Files
from fundtally.schemas import empty_dataframe

_COMMIT_MARKER = "_PUBLISHED"

logger = logging.getLogger(__name__)


class OutputVersion(NamedTuple):
    """A committed version: its label, its directory and its size in bytes at commit time."""

    label: str
    folder: str
    size: int


class VersionedOutput:
    """The versions of an output under one root, each identified by a label such as a date or batch ID."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root
        self.key = key
        self._files = Files(spark, root)
        self._sealed: dict[str, OutputVersion] = {}
        self._intact: set[OutputVersion] = set()

    def published(self) -> dict[str, OutputVersion]:
        """Return committed versions, keyed and sorted by label. Markers are immutable, so each is read once."""
        labels = []
        for name in sorted(self._files.names_in(self.root)):
            if name.startswith(f"{self.key}="):
                labels.append(name.partition("=")[2])
            elif not name.startswith(("_", ".")):
                raise CorruptTableError(
                    f"{self.root} holds something that was not published there: {name}"
                )
        versions = (
            self._sealed.get(label) or self._read_seal(label) for label in labels
        )
        self._sealed = {version.label: version for version in versions if version}
        return dict(self._sealed)

    def unused_folders(self, only_latest: bool) -> list[str]:
        """List uncommitted attempt directories and, with `only_latest`, the directories of superseded versions."""
        versions = list(self.published().values())
        superseded_dirs = {
            posixpath.dirname(version.folder)
            for version in versions[:-1]
            if only_latest
        }
        matched_paths = self._files.matching(self.root, f"{self.key}=*/attempt=*")
        attempt_dirs = {
            "/".join([self.root, *path.split("/")[-2:]]) for path in matched_paths
        }
        uncommitted_dirs = attempt_dirs - {version.folder for version in versions}
        return sorted(
            superseded_dirs
            | {
                folder
                for folder in uncommitted_dirs
                if posixpath.dirname(folder) not in superseded_dirs
            }
        )

    def current_folder(self) -> str:
        """Return the directory of the version with the highest label."""
        versions = self.published()
        if not versions:
            raise NoInputError(f"Nothing has been published under {self.root}.")
        return self.verified(versions[max(versions)])

    @contextmanager
    def publishing(self, label: str) -> Iterator[str]:
        """Yield a new output directory and commit it if the block exits without an error."""
        folder = self._files.new_folder(self._folder(label, "run"))
        try:
            yield folder
        except Exception:
            self._files.remove_own(folder)
            raise
        self._seal(label, folder)

    @contextmanager
    def replacing(self, spared: int = 0) -> Iterator[str]:
        """Publish under the next version number, then clean up all but the last `spared` previous versions."""
        previous_versions = self.published()
        with self.publishing(
            f"{int(max(previous_versions, default=0)) + 1:010d}"
        ) as folder:
            yield folder
        self.retire(list(reversed(previous_versions.values()))[spared:])

    def retire(self, versions: Iterable[OutputVersion]) -> None:
        """Delete the given superseded versions, skipping any that this run did not write."""
        for version in versions:
            self._sealed.pop(version.label, None)
            if self._files.remove_own(
                self._seal_of(version.label)
            ) and self._files.remove_own(version.folder):
                logger.info("Retired %s", version.folder)

    def publish_partitions(self, df: DataFrame, labels: Sequence[str]) -> None:
        """Publish multiple versions in one Spark job. The key column holds each row's label."""
        attempt_id = f"run{uuid.uuid4().hex}"
        df.withColumn("attempt", F.lit(attempt_id)).write.partitionBy(
            self.key, "attempt"
        ).parquet(self.root, "append")
        for label in labels:
            self._files.make_folder(self._folder(label, attempt_id))
            self._seal(label, self._folder(label, attempt_id))

    def verified(self, version: OutputVersion) -> str:
        """Return a version's directory, raising if its size has changed since commit. Successful checks are cached."""
        if (
            version not in self._intact
            and self._files.bytes_in(version.folder) != version.size
        ):
            raise CorruptTableError(
                f"{version.folder} has changed since it was published"
            )
        self._intact.add(version)
        return version.folder

    def read(self, versions: Sequence[OutputVersion], schema: StructType) -> DataFrame:
        """Read the given versions as Parquet. Corrupt files fail the job and are never skipped."""
        if not versions:
            return empty_dataframe(self.spark, schema)
        return (
            self._reader()
            .schema(schema)
            .parquet(*map(self.verified, versions))
            .select(schema.names)
        )

    def read_as_stored(self, versions: Sequence[OutputVersion]) -> DataFrame:
        """Read the given versions with an inferred schema. The key column holds each row's label."""
        if not versions:
            raise NoInputError(f"Nothing has been published under {self.root}.")
        return self._reader().parquet(*map(self.verified, versions)).drop("attempt")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(basePath=self.root, ignoreCorruptFiles=False)

    def _folder(self, label: str, attempt_id: str) -> str:
        return f"{self.root}/{self.key}={label}/attempt={attempt_id}"

    def _seal_of(self, label: str) -> str:
        return f"{self.root}/{self.key}={label}/{_COMMIT_MARKER}"

    def _seal(self, label: str, folder: str) -> None:
        """Commit an attempt by writing a marker that records its ID and size."""
        size = self._files.bytes_in(folder)
        marker_value = f"{folder.rpartition('=')[2]}.{size}"
        if self._files.claim(self._seal_of(label), marker_value) != marker_value:
            self._files.remove_own(folder)
            raise ConcurrentRunError(
                f"Another run has published {self.key}={label} under {self.root}."
            )
        logger.info("Published %s (%d bytes)", folder, size)

    def _read_seal(self, label: str) -> OutputVersion | None:
        if (marker_value := self._files.claimed(self._seal_of(label))) is None:
            return None
        attempt_id, size = marker_value.split(".")
        return OutputVersion(label, self._folder(label, attempt_id), int(size))
