"""File system operations that the DataFrame API does not provide."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        # Concatenate the paths in the JVM to avoid a Py4J call per path.
        entries = self._fs.listStatus(self._path(folder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return [
            path.rpartition("/")[2]
            for path in path_seq.mkString("\t").split("\t")
            if path
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def first_sizes(self, path: str, limit: int) -> list[int]:
        """List the size of a file, or the sizes of up to ``limit`` entries in a folder."""
        entries = self._fs.listStatusIterator(self._path(path))
        sizes = []
        while len(sizes) < limit and entries.hasNext():
            sizes.append(entries.next().getLen())
        return sizes

    def qualified(self, path: str) -> str:
        """Return the fully qualified path as Spark reports it: absolute and with its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def partition_name(self, column: str, value: object) -> str:
        """Return Spark's partition folder name for a string, numeric or date value."""
        catalog_utils = getattr(
            self._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
        )
        return catalog_utils.getPartitionPathString(
            column, None if value is None else str(value)
        )

    def read(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write(self, path: str, text: str) -> None:
        with closing(self._fs.create(self._path(path))) as stream:
            stream.write(text.encode())

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path)).close()

    def rename(self, path: str, target: str) -> None:
        if not self._fs.rename(self._path(path), self._path(target)):
            raise OSError(f"could not rename {path} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))
