"""A log of versions that says which files of a stored table are in force."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class VersionLog:
    """Committed versions of a table: one small JSON file each, created and never changed.

    Two writers can't commit the same version: the second one fails. A file that a crash cut
    short is passed over.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    def _file(self, spark: SparkSession, name: str = ""):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def latest(self, spark: SparkSession) -> dict | None:
        folder, path = self._file(spark)
        if not folder.exists(path):
            return None
        for name in sorted((s.getPath().getName() for s in folder.listStatus(path)), reverse=True):
            store, file = self._file(spark, name)
            stream = store.open(file)
            try:
                text = bytes(stream.readAllBytes()).decode("utf-8", "replace")
            finally:
                stream.close()
            if text.endswith("\n"):
                return json.loads(text)
        return None

    def commit(self, spark: SparkSession, version: int, entry: dict) -> str:
        name = f"{version:012d}.json"
        store, file = self._file(spark, name)
        stream = store.create(file, False)
        try:
            stream.write(bytearray(json.dumps(entry | {"version": version}).encode() + b"\n"))
        finally:
            stream.close()
        return f"{self.path}/{name}"
