"""Results kept current by merging every batch of rows into what is stored.

A merge is a function of a DataFrame whose result is the same however its rows are divided:
sums per group, the newest k rows, the latest row of each key. A `MergedTable` stores merged
parts and a log of versions. Each version names the parts in force and the batches that they
hold, so a batch delivered twice counts once, a crash leaves the last version standing, and a
reader sees whole versions only.

Parts are merged in tiers: as soon as `fanout` parts of a tier exist, they become one of the
next. A row is then rewritten once per tier, not once per batch, and few parts are in force.
With a fanout of 1 there is a single part, which suits results of a bounded size.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.sources.versions import VersionLog

KEPT_VERSIONS = 100  # readers may use a version until this many newer ones exist

Ranges = list[list[int]]


def add_to_ranges(ranges: Ranges, numbers: list[int] | Ranges) -> Ranges:
    """Sorted ranges (first, last) that hold the given numbers or ranges too, neighbours joined."""
    joined: Ranges = []
    for first, last in sorted([*ranges, *([n, n] if isinstance(n, int) else n for n in numbers)]):
        if joined and first <= joined[-1][1] + 1:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return joined


def in_ranges(column: Column, ranges: Ranges) -> Column:
    found = F.lit(False)
    for first, last in ranges:
        found |= column.between(first, last)
    return found


class MergedTable:
    """A stored result that grows by merging; see the module's description.

    `merge` maps rows to merged rows of the same columns. Version files and parts that this
    writer made and later replaced are removed once `KEPT_VERSIONS` newer versions exist.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], fanout: int = 8) -> None:
        self.path = path.rstrip("/")
        self.merge = merge
        self.fanout = fanout
        self.log = VersionLog(f"{self.path}/versions")
        self._replaced: deque[tuple[int, str]] = deque()
        self._made: set[str] = set()

    def state(self, spark: SparkSession) -> dict:
        """The version in force: its parts, and the batches merged so far by source."""
        return self.log.latest(spark) or {"version": -1, "parts": [], "batches": {}, "notes": {}}

    def _write(self, merged: DataFrame) -> str:
        part = f"{self.path}/parts/{uuid.uuid4().hex}"
        merged.write.parquet(part)
        self._made.add(part)
        return part

    def _parts(self, spark: SparkSession, parts: list[dict], schema: str) -> DataFrame:
        return spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*[p["path"] for p in parts])

    def add(self, rows: DataFrame, batches: dict[str, list[int]], notes: dict | None = None) -> None:
        """Merge rows in and commit. `batches` says which batch ids of which source they are.

        `notes` are kept with the version for the caller.
        """
        spark = rows.sparkSession
        now = self.state(spark)
        schema, parts, gone = rows.schema.json(), list(now["parts"]), []
        if self.fanout == 1 and parts:
            rows, gone, parts = rows.unionByName(self._parts(spark, parts, schema)), parts, []
        parts.append({"path": self._write(self.merge(rows)), "tier": 0})
        tier = 0
        while self.fanout > 1 and len(full := [p for p in parts if p["tier"] == tier]) >= self.fanout:
            whole = self._write(self.merge(self._parts(spark, full, schema)))
            parts = [p for p in parts if p["tier"] != tier] + [{"path": whole, "tier": tier + 1}]
            gone, tier = gone + full, tier + 1
        held = {source: add_to_ranges(now["batches"].get(source, []), batches.get(source, []))
                for source in now["batches"] | batches}
        version = now["version"] + 1
        file = self.log.commit(spark, version, {"parts": parts, "batches": held, "schema": schema,
                                                "notes": now["notes"] if notes is None else notes})
        self._made.add(file)
        self._replaced.extend((version, path) for path in [file, *(p["path"] for p in gone)])
        self._remove_replaced(spark, version)

    def _remove_replaced(self, spark: SparkSession, version: int) -> None:
        while self._replaced and self._replaced[0][0] <= version - KEPT_VERSIONS:
            _, path = self._replaced.popleft()
            if path in self._made:  # what an earlier run made stays
                self._made.remove(path)
                file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(file, True)

    def holds(self, spark: SparkSession, source: str, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self.state(spark)["batches"].get(source, []))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a stream's micro-batch (`foreachBatch`); a repeated delivery changes nothing."""
        if not self.holds(batch.sparkSession, "stream", batch_id):
            self.add(batch, {"stream": [batch_id]})

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged rows of the version in force."""
        now = self.state(spark)
        if not now["parts"]:
            raise ValueError(f"nothing has been merged into {self.path} yet")
        return self.merge(self._parts(spark, now["parts"], now["schema"]))
