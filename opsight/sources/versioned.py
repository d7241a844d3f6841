"""Stored tables that take changes by key: only the buckets that changes touch are written anew.

Rows lie in buckets by a hash of their key. Each merge writes the touched buckets to a new folder and
then publishes a version, a small file that names the folder of every bucket. Readers see the last
published version as a whole; a merge that fails leaves it as it was. One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


class VersionedTable:
    """A table below ``path`` with one row per ``key``; ``buckets`` counts when it is first written.

    Folders of earlier versions stay, so that queries that still read them don't fail.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self._new = {"version": 0, "buckets": buckets, "folders": {}}
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def published(self) -> dict:
        """Number, bucket count and bucket folders of the last version."""
        versions = self._hadoop.Path(f"{self.path}/versions")
        if not self._files.exists(versions):
            return self._new
        names = [s.getPath().getName() for s in self._files.listStatus(versions)]
        last = max((n for n in names if n.endswith(".json") and not n.startswith((".", "_"))), default=None)
        return json.loads(self.spark.read.text(f"{self.path}/versions/{last}", wholetext=True).first()[0]) if last else self._new

    def _publish(self, version: dict) -> None:
        name = f"{version['version']:012d}.json"
        draft = self._hadoop.Path(f"{self.path}/versions/_{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(json.dumps(version).encode())
        out.close()
        if not self._files.rename(draft, self._hadoop.Path(f"{self.path}/versions/{name}")):
            raise RuntimeError(f"version {name} of {self.path} could not be published")

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """All rows of the last version."""
        return self._rows(sorted(self.published()["folders"].values()))

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the rows of touched buckets by ``combine(changes, rows)``; returns these buckets.

        ``changes`` has the key column and is read twice. Without changes no version is published.
        """
        last = self.published()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(last["buckets"])).cast("int")
        touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())  # as many as there are buckets at most
        if not touched:
            return touched
        rows = self._rows([last["folders"][str(b)] for b in touched if str(b) in last["folders"]])
        folder = f"data/{last['version'] + 1:012d}-{uuid.uuid4().hex[:8]}"
        merged = combine(changes, rows).select(*self.schema.names).withColumn(BUCKET, bucket)
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        written = {s.getPath().getName() for s in self._files.listStatus(self._hadoop.Path(f"{self.path}/{folder}"))}
        folders = {b: f for b, f in last["folders"].items() if int(b) not in touched}
        folders |= {str(b): f"{folder}/{BUCKET}={b}" for b in touched if f"{BUCKET}={b}" in written}
        self._publish({"version": last["version"] + 1, "buckets": last["buckets"], "folders": folders})
        return touched
