"""File system operations missing from the DataFrame API, using the session's Hadoop configuration."""

import re

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    @property
    def encoded_uri(self) -> str:
        """The percent-encoded URI as it appears in `_metadata.file_path`, e.g. with '%20' for a space."""
        return to_metadata_path(
            self._system.makeQualified(self._path).toUri().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def require(self) -> "Location":
        if not self.exists():
            raise FileNotFoundError(f"Input not found: {self.uri}")
        return self

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        # One JVM call per entry is slow for large directories, so fetch a single string: '{fs:/a/x,fs:/a/y}'.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(re.findall(r"(?<=/)([^/]+)(?:,[\w+.-]+:/|}\Z)", listing))

    def touch(self) -> None:
        """Create an empty file. It has no content, so readers can never see a partial write."""
        self._system.createNewFile(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory within its file system. The target must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current run."""
        self._system.delete(self._path, True)


def to_metadata_path(uri: str) -> str:
    """Normalize a file URI to the format used in the `_metadata` column."""
    return re.sub(r"^(\w+:)///", r"\1/", uri)


def is_within_folder(uri: str, folder_uri: str) -> bool:
    """Return whether `uri` equals `folder_uri` or is nested under it. Both must be absolute."""
    return f"{uri}/".startswith(f"{folder_uri.rstrip('/')}/")


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
