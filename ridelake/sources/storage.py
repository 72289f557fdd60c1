"""Helpers for metadata files and directory listings on any file system that Spark supports."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system rather than HDFS or an object store."""
    fs, _ = get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df`` without transferring the list to Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


class Manifest:
    """A small, versioned JSON document that is updated atomically.

    Each version is a new numbered file, renamed into place once fully written. Only one writer at
    a time is supported; a write fails if its version number already exists.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory
        self._edition = 0

    def read(self) -> dict:
        """Read the latest version, or return an empty dict if none has been published."""
        step = 1
        while step:
            if exists(self._spark, self._path(self._edition + step)):
                self._edition += step
                step *= 2
            else:
                step //= 2
        if not self._edition:
            return {}
        fs, hadoop_path = get_filesystem_and_path(
            self._spark, self._path(self._edition)
        )
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, content: dict) -> None:
        """Commit ``content`` as the version after the one last read or published."""
        fs, temp_path = get_filesystem_and_path(
            self._spark, f"{self._folder}/draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        _, target_path = get_filesystem_and_path(
            self._spark, self._path(self._edition + 1)
        )
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"another writer has changed {self._folder}")
        self._edition += 1

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
