"""A merge-on-read table upserted by key from streaming micro-batches.

Batch ``n`` writes its changed rows to ``<path>/_batch=<n>/``, replacing that
folder if the batch is replayed. A snapshot ``<path>/_snapshot/_batch=<n>/``
holds the whole current state as of batch ``n``; readers start from the
latest snapshot at or below the batch they read up to and apply the later
batches, taking per key the row of the highest batch and dropping rows
marked deleted. Snapshots keep reads proportional to the state plus recent
changes instead of the whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.sources.sinks import hadoop_fs

BATCH = "_batch"
DELETED = "_deleted"
SNAPSHOTS = "_snapshot"


class UpsertTable:
    def __init__(self, path: str, keys: list[str], snapshot_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = keys
        self.snapshot_every = snapshot_every

    def write(self, changes: DataFrame, batch_id: int, deleted=None) -> None:
        """Write one batch of changed rows; ``deleted`` is a boolean column marking removals.

        Every ``snapshot_every`` batches a snapshot follows, so that readers never open more folders than that.
        """
        flag = deleted if deleted is not None else F.lit(False)
        changes.withColumn(DELETED, flag).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")
        if self.snapshot_every and batch_id % self.snapshot_every == self.snapshot_every - 1:
            self.snapshot(changes.sparkSession, batch_id)

    def _ids(self, spark: SparkSession, folder: str) -> list[int]:
        fs, root = hadoop_fs(spark, folder)
        if not fs.exists(root):
            return []
        jvm = spark.sparkContext._jvm
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(BATCH + "=") and name[len(BATCH) + 1:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[len(BATCH) + 1:]))
        return sorted(out)

    def history(self, spark: SparkSession, before: int | None = None,
                snapshot_before: int | None = None) -> DataFrame | None:
        """Rows of the latest snapshot below ``snapshot_before`` (default ``before``) plus the later batches."""
        limit = before if before is not None else 1 << 62
        snap_limit = snapshot_before if snapshot_before is not None else limit
        snaps = [s for s in self._ids(spark, f"{self.path}/{SNAPSHOTS}") if s < snap_limit]
        base = snaps[-1] if snaps else -1
        batches = [b for b in self._ids(spark, self.path) if base < b < limit]
        frames = [self._read(spark, self.path, batches)] if batches else []
        if snaps:
            frames.append(self._read(spark, f"{self.path}/{SNAPSHOTS}", [base]))
        return reduce(DataFrame.unionByName, frames) if frames else None

    @staticmethod
    def _read(spark: SparkSession, root: str, ids: list[int]) -> DataFrame:
        found = spark.read.option("basePath", root).parquet(*[f"{root}/{BATCH}={i}" for i in ids])
        return found.withColumn(BATCH, F.col(BATCH).cast("long"))

    def latest(self, spark: SparkSession, before: int | None = None, keep_deleted: bool = False,
               keys: DataFrame | None = None, snapshot_before: int | None = None) -> DataFrame | None:
        """The current row per key (as of batches before ``before``), optionally only for ``keys``."""
        df = self.history(spark, before, snapshot_before)
        if df is None:
            return None
        if keys is not None:
            df = df.join(keys.select(*self.keys).distinct(), self.keys, "left_semi")
        w = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc())
        cur = df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        if not keep_deleted:
            cur = cur.where(~F.col(DELETED))
        return cur

    def read(self, spark: SparkSession) -> DataFrame | None:
        cur = self.latest(spark)
        return None if cur is None else cur.drop(BATCH, DELETED)

    def snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Write the whole state as of batch ``batch_id`` (inclusive) as a snapshot."""
        cur = self.latest(spark, before=batch_id + 1, snapshot_before=batch_id)
        if cur is not None:
            cur.drop(BATCH).write.mode("overwrite").parquet(f"{self.path}/{SNAPSHOTS}/{BATCH}={batch_id}")
