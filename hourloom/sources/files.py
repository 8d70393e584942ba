"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re

from pyspark.sql import SparkSession

from hourloom.errors import ConfigurationError

# Prefixes of the entries that a completed or interrupted write leaves in a table's folder.
_TABLE_FILE_PATTERN = re.compile(
    r"\.?part-|\.?_SUCCESS|_temporary|_journal|\.spark-staging-|\w+="
)


class Location:
    """A file or folder on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def contains(self, other: "Location") -> bool:
        """Return whether `other` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder."""
        return self._files.getFileStatus(self._path).isDirectory()

    def child_names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def check_replaceable(self) -> None:
        """Raise if the path holds non-table data, to avoid overwriting a mistyped target."""
        if not self.exists() or self._files.exists(self._path.suffix("/_SUCCESS")):
            return
        if not self.is_folder() or not all(
            map(_TABLE_FILE_PATTERN.match, self.child_names())
        ):
            raise ConfigurationError(
                f"{self.uri} exists and is not a table; it is left as it is"
            )

    def read_text(self) -> str:
        """Read a small text file, returning '' if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file with `text`."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file with `content`."""
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the folder and its parents."""
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the Spark application exits."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._files.deleteOnExit(self._path)
        self._is_temporary = True

    def remove_temporary_folder(self) -> None:
        """Delete the temporary folder immediately. It must have been created by this instance."""
        if not self._is_temporary:
            raise PermissionError(f"{self.uri} is not a temporary folder of this run")
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def move_to(self, target: "Location") -> None:
        """Move the file or folder to `target` on the same file system."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")
