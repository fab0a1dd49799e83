"""Small-file I/O and directory listing for any Hadoop-compatible file system."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    count,
    lit,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)


class HadoopFolder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.root).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, as Spark resolves it."""
        return self._files.makeQualified(self._hadoop_path(self.root)).toString()

    def path(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._resolve(relative_path))

    def names_in(self, relative_path: str) -> list[str]:
        """Return a subdirectory's sorted non-hidden names, or an empty list if it is missing."""
        if not self.exists(relative_path):
            return []
        entries = self._files.listStatus(self._resolve(relative_path))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, without fetching every match."""
        entries = self._files.globStatus(self._resolve(pattern))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str, draft: str) -> None:
        """Create a file atomically by writing to the temporary path ``draft`` and renaming it."""
        stream = self._files.create(self._resolve(draft), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target = self._resolve(relative_path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(draft), target
        ):
            raise FileExistsError(
                f"another run has already written {self.path(relative_path)}"
            )

    def _resolve(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))


def base_name(file_uri: Column) -> Column:
    """Extract the decoded file name from the percent-encoded URI that Spark reports."""
    encoded_name = substring_index(file_uri, "/", -1)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or modified.

    Only file paths, sizes and modification times are read.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata_hash = xxhash64("path", "length", "modificationTime")
    n_files, checksum = files_df.agg(count("*"), bit_xor(metadata_hash)).first()
    return f"{n_files}:{checksum}"
