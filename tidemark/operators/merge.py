"""A keyed table that takes upserts batch by batch.

Each batch is written once under its own ``batch_no`` partition; writing the same
batch again replaces that partition, so re-applying a batch never changes the table.
Reading resolves every key to its latest row, ordered by (batch_no, position in the
batch), with a grouped ``max_by`` that is partially aggregated before the shuffle,
so a key with many revisions is never gathered in one place.  The cost of a merge is
the size of the batch, not of the table, which suits streams of small updates.

``compact`` writes the resolved rows as a snapshot under the hidden ``_snapshots``
folder. Reads then take the newest complete snapshot and only the batches after it, so
older batches are pruned by partition instead of being read again. Nothing is deleted,
and a snapshot that already exists is never rewritten, so replays stay safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_no"
ORDER = "batch_pos"


SNAPSHOTS = "_snapshots"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system client."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


class KeyedTable:
    """Latest row per key over all merged batches.

    ``keys`` are compared exactly; a null key value is a value of its own.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def merge(self, batch: DataFrame, batch_no: int, order: str | Column | None = None) -> None:
        """Upsert one batch. Within the batch, the row latest in ``order`` wins a key; a
        column named by ``order`` is used for ordering only and not stored."""
        position = F.col(order) if isinstance(order, str) else order
        staged = batch.withColumn(ORDER, position if position is not None else F.lit(0))
        if isinstance(order, str):
            staged = staged.drop(order)
        staged = staged.withColumn(BATCH, F.lit(int(batch_no)).cast("long"))
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def snapshots(self) -> list[int]:
        """Batch numbers of the complete snapshots, oldest first (a listing of folders only)."""
        hpath, fs = _file_system(self.spark, f"{self.path}/{SNAPSHOTS}")
        if not fs.exists(hpath):
            return []
        done = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("at=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                done.append(int(name[3:]))
        return sorted(done)

    def read(self, columns: list[str] | None = None) -> DataFrame:
        """The resolved table: one row per key, the latest revision winning wholesale."""
        raw = self.spark.read.parquet(self.path)
        taken = self.snapshots()
        if taken:
            newest = taken[-1]
            order_type = raw.schema[ORDER].dataType
            snapshot = self.spark.read.parquet(f"{self.path}/{SNAPSHOTS}/at={newest}").select(
                *[c for c in raw.columns if c not in (BATCH, ORDER)],
                F.lit(None).cast(order_type).alias(ORDER),
                F.lit(newest).cast("long").alias(BATCH),
            )
            raw = snapshot.unionByName(raw.where(F.col(BATCH) > newest))
        values = [c for c in raw.columns if c not in self.keys and c not in (BATCH, ORDER)]
        latest = (
            raw.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*values), F.struct(BATCH, ORDER)).alias("latest"))
            .select(*self.keys, "latest.*")
        )
        return latest.select(*(columns or [c for c in raw.columns if c not in (BATCH, ORDER)]))

    def compact(self, batch_no: int) -> None:
        """Snapshot the rows resolved through ``batch_no``, the last batch merged so far.

        A snapshot that already exists for ``batch_no`` is kept as it is, so replaying the
        batch that triggered it changes nothing.
        """
        if batch_no in self.snapshots():
            return
        self.read().write.mode("overwrite").parquet(f"{self.path}/{SNAPSHOTS}/at={int(batch_no)}")
