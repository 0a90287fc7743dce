"""Snapshots that come one per increment, and the removal of those nobody needs.

A reader opens a snapshot with a lease, a small file beside it. Removing first marks the snapshot as gone, so that nobody
new finds it, then deletes its files unless a lease is left; in that case the last reader deletes them when done.
Whichever comes first, mark or lease, the other side sees it, so no reader loses files that it has open.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.storage import fresh_path

LEASE_SECONDS = 24 * 3600.0


class SnapshotStore:
    """Snapshots in a new folder of their own, by batch id.

    Only the store that created the folder removes from it; there is no way to open another one's folder.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = fresh_path(spark, "snapshots")
        self._files = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *filter(None, parts)]))

    def _rows(self, batch_id: int):
        return self._at("rows", f"batch_id={batch_id}")

    def _names(self, folder) -> list[str]:
        return [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []

    def publish(self, rows: DataFrame, batches: DataFrame) -> None:
        """Store `rows` as one snapshot per `batch_id`; a batch in `batches` without rows gets an empty one.

        The list of snapshots is written after the rows, so a snapshot is found only when it is whole.
        """
        self._schema = rows.drop("batch_id").schema
        rows.repartition("batch_id").write.partitionBy("batch_id").parquet(self._at("rows").toString())
        stored = self.spark.read.schema(rows.schema).parquet(self._at("rows").toString())
        counts = stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
        (batches.select("batch_id").distinct().join(counts, "batch_id", "left").na.fill(0, ["n_rows"])
         .write.parquet(self._at("list").toString()))

    def published(self) -> DataFrame:
        """batch_id and n_rows of every snapshot ever published here, removed ones included."""
        return self.spark.read.parquet(self._at("list").toString())

    def available(self) -> DataFrame:
        """batch_id and n_rows of the snapshots that can be opened."""
        gone = [(int(name),) for name in self._names(self._at("gone"))]
        return self.published().join(self.spark.createDataFrame(gone, "batch_id BIGINT"), "batch_id", "left_anti")

    @contextmanager
    def reading(self, batch_id: int) -> Iterator[DataFrame]:
        """The rows of one snapshot, which stays readable until the block ends. A removed or unknown one raises KeyError."""
        lease = self._at("leases", str(batch_id), uuid.uuid4().hex)
        self._files.create(lease, False).close()
        try:
            if self._files.exists(self._at("gone", str(batch_id))) or self.published().where(F.col("batch_id") == batch_id).isEmpty():
                raise KeyError(batch_id)
            if self._files.exists(self._rows(batch_id)):
                yield self.spark.read.schema(self._schema).parquet(self._rows(batch_id).toString())
            else:
                yield self.spark.createDataFrame([], self._schema)
        finally:
            self._files.delete(lease, False)
            if self._files.exists(self._at("gone", str(batch_id))):
                self._delete_unread(batch_id, LEASE_SECONDS)

    def _delete_unread(self, batch_id: int, lease_seconds: float) -> bool:
        """Delete the files of a snapshot marked as gone, unless a lease younger than `lease_seconds` is left."""
        leases = self._at("leases", str(batch_id))
        if self._files.exists(leases):
            oldest = (time.time() - lease_seconds) * 1000
            if any(f.getModificationTime() >= oldest for f in self._files.listStatus(leases)):
                return False
        return self._files.delete(self._rows(batch_id), True)

    def keep_only(self, needed: Iterable[int], lease_seconds: float = LEASE_SECONDS) -> int:
        """Remove all snapshots but the `needed` ones; returns how many had their files deleted now.

        A snapshot that a reader has open goes when that reader is done. A reader that died holds it for `lease_seconds`;
        the next call then deletes it.
        """
        needed, deleted = set(needed), 0
        gone = {int(name) for name in self._names(self._at("gone"))}
        stored = {int(name.partition("=")[2]) for name in self._names(self._at("rows")) if name.startswith("batch_id=")}
        for batch_id in sorted({r["batch_id"] for r in self.published().select("batch_id").collect()} - needed):
            if batch_id not in gone:
                self._files.create(self._at("gone", str(batch_id)), True).close()
            if batch_id in stored:
                deleted += self._delete_unread(batch_id, lease_seconds)
        return deleted
