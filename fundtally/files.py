"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession

# Fully qualified paths of the folders created by this process. It never deletes any other folder.
_own_folders: set[str] = set()
# Parent folders created only to hold one of those. Other runs may write there too, so delete them only when empty.
_own_parents: set[str] = set()

# Matches a marker's value file, excluding checksum files and the staging folders of runs that lost the race.
_CLAIMED_VALUE = "[^_.]*"


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def to_glob_pattern(path: str) -> str:
    """Return a glob pattern that matches only the given path."""
    folder, separator, name = _escape_glob(path).rpartition("/")
    return f"{folder}{separator}{{{name}}}"


class Files:
    """Hadoop FileSystem wrapper for listing, creating and marking folders at the given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI with a PyArrow-compatible scheme."""
        return re.sub(
            "^s3[an]:",
            "s3:",
            self._system.makeQualified(self._path(path)).toUri().toASCIIString(),
        )

    def matching(self, folder: str, pattern: str) -> list[str]:
        """List the paths under a folder that match a glob pattern."""
        statuses = self._system.globStatus(
            self._path(f"{_escape_glob(folder)}/{pattern}")
        )
        if not statuses:
            return []
        # Concatenate the paths in the JVM, since fetching them individually takes three Py4J calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
            .split("\0")
        )

    def names_in(self, folder: str) -> list[str]:
        """List the file and subfolder names in a folder. The list is empty if the folder does not exist."""
        return [path.rpartition("/")[2] for path in self.matching(folder, "*")]

    def folders_in(self, folder: str) -> list[str]:
        """List the names of a folder's immediate subfolders."""
        statuses = self._system.globStatus(self._path(f"{_escape_glob(folder)}/*"))
        return [
            status.getPath().getName()
            for status in statuses or []
            if status.isDirectory()
        ]

    def bytes_in(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return (
            self._system.getContentSummary(self._path(folder)).getLength()
            if self.exists(folder)
            else 0
        )

    def touch(self, path: str) -> None:
        """Create an empty file and any missing parent folders. The file must not already exist."""
        self._system.create(self._path(path), False).close()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def claimed(self, marker: str) -> str | None:
        """Return a marker's value, or None if it has not been set with `claim`."""
        return min(
            (path.rpartition("/")[2] for path in self.matching(marker, _CLAIMED_VALUE)),
            default=None,
        )

    def claim(self, marker: str, value: str) -> str:
        """Set a marker's value if absent and return the stored value. Its name must start with an underscore.

        A marker is a folder containing one empty file named after the value. It is staged under a temporary name
        and then renamed. Only one concurrent run can win: the others' staging folders are moved inside the marker.
        """
        if stored_value := self.claimed(marker):
            return stored_value
        staging_folder = self.new_folder(f"{marker}-")
        self.touch(f"{staging_folder}/{value}")
        self._system.rename(self._path(staging_folder), self._path(marker))
        self.remove_own(staging_folder)
        if (stored_value := self.claimed(marker)) is None:
            raise OSError(f"Could not create {marker}.")
        if stored_value == value:
            _own_folders.add(self.qualified(marker))
        return stored_value

    def new_folder(self, prefix: str) -> str:
        """Return a unique folder path with the given prefix, and register it as owned by this run."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        qualified_path = self.qualified(folder)
        _own_folders.add(qualified_path)
        if not self.exists(parent := posixpath.dirname(qualified_path)):
            _own_parents.add(parent)
        return folder

    def remove_own(self, folder: str) -> bool:
        """Delete a folder only if this run owns it (see `new_folder`), and return whether it was deleted."""
        folder = self.qualified(folder)
        if folder not in _own_folders:
            return False
        self._system.delete(self._path(folder), True)
        _own_folders.discard(folder)
        if (parent := posixpath.dirname(folder)) in _own_parents and not self.names_in(
            parent
        ):
            self._system.delete(self._path(parent), False)
            _own_parents.discard(parent)
        return True
