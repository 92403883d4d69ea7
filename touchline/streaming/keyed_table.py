"""A stored table with one current row per key, updated batch by batch.

Layout under the table path:

* `log/batch_id=<n>/` holds the rows written by batch n. A batch replaces
  its own folder when it runs again, so a replayed batch (a streaming
  engine re-runs a cut-off batch with the same id and input) rewrites the
  same rows and the table stays exactly-once without coordination.
* `snapshot/upto=<n>/` holds the whole current table as of batch n, written
  by `compact`; `_snapshots` lists the finished snapshots, one row each,
  appended only after the snapshot's files are complete.

Reading takes the newest finished snapshot and the batches after it, and
keeps per key the row of the highest batch, or the one that comes last by
the table's own `order` columns. A table of `totals` adds up a key's rows
instead: its batches hold only what they add. The work of a batch is
proportional to the batch; compaction bounds what a read has to resolve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


@dataclass(frozen=True)
class KeyedTable:
    path: str
    keys: tuple[str, ...]
    schema: T.StructType
    #: Stored columns that rank the rows of a key, whatever batch brought them; `read` leaves them out.
    order: tuple[str, ...] = ()
    #: Batches hold what they add to the columns beside the keys, not the current values.
    totals: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest_first = [F.col(c).desc() for c in self.order or [BATCH]]
        rank = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*latest_first))
        return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).select(*self.columns)

    def _current(self, versions: DataFrame) -> DataFrame:
        if not self.totals:
            return self._latest(versions)
        added = [F.sum(c).alias(c) for c in self.columns if c not in self.keys]
        return versions.groupBy(*self.keys).agg(*added).select(*self.columns)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's rows, of a table with `order` only the last one per key.

        Without `order` or `totals` the batch must hold at most one row per key.
        """
        if self.order:
            rows = self._latest(rows)
        rows.select(*self.columns).write.mode("overwrite").parquet(f"{self.path}/log/{BATCH}={batch_id}")

    def _snapshot_upto(self, spark: SparkSession) -> int | None:
        try:
            row = spark.read.schema("upto long").parquet(f"{self.path}/_snapshots").agg(F.max("upto")).first()
        except AnalysisException as err:
            if _missing(err):
                return None
            raise
        return row[0] if row else None

    def _log(self, spark: SparkSession) -> DataFrame | None:
        schema = T.StructType(list(self.schema.fields) + [T.StructField(BATCH, T.LongType())])
        try:
            return spark.read.schema(schema).parquet(f"{self.path}/log")
        except AnalysisException as err:
            if _missing(err):
                return None
            raise

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        """Snapshot rows (as batch `upto`) and the logged batches after it."""
        log = self._log(spark)
        upto = self._snapshot_upto(spark)
        if upto is None:
            return log
        snap = spark.read.schema(self.schema).parquet(f"{self.path}/snapshot/upto={upto}").withColumn(
            BATCH, F.lit(upto).cast("long")
        )
        if log is None:
            return snap
        return snap.unionByName(log.where(F.col(BATCH) > F.lit(upto)))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        versions = self._versions(spark)
        if versions is None:
            return spark.createDataFrame([], self.schema).drop(*self.order)
        return self._current(versions).drop(*self.order)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the current table as of batch `upto` as a snapshot, then list it.

        A snapshot that is already listed stays as it is.
        """
        listed = self._snapshot_upto(spark)
        if listed is not None and listed >= upto:
            return
        versions = self._versions(spark)
        if versions is None:
            return
        current = self._current(versions.where(F.col(BATCH) <= F.lit(upto)))
        current.write.mode("overwrite").parquet(f"{self.path}/snapshot/upto={upto}")
        spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(f"{self.path}/_snapshots")

    def write_and_compact(self, rows: DataFrame, batch_id: int, compact_every: int | None = 100) -> None:
        """`write_batch`, then a snapshot after every `compact_every` batches."""
        self.write_batch(rows, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            self.compact(rows.sparkSession, batch_id)
