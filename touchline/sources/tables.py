"""Reading the source tables and finding a place for stored intermediates."""

from __future__ import annotations

import tempfile
import uuid
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.sources.schemas import SOURCES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One source table from a folder of Parquet tables, with its declared schema.

    The declared schema binds Parquet columns by name; columns a query does
    not use are pruned from the scan by the optimizer.
    """
    return spark.read.schema(SOURCES[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register every source table as a temporary view named after it.

    After this, `spark.sql("SELECT ... FROM fd_shots JOIN fd_players ...")`
    plans the same way as the DataFrame jobs; the views are lazy scans with
    the declared schemas.
    """
    for name in SOURCES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(SOURCES)


class FileRows(NamedTuple):
    """A Parquet file and the positions of its rows, from `start` up to `end`, in the concatenated files."""

    file: str
    start: int
    end: int


def file_rows(spark: SparkSession, path: str) -> list[FileRows]:
    """The row positions of every file under `path`, files in path order: one entry per file, whatever its rows."""
    file = F.col("_metadata.file_path").alias("file")
    counts = spark.read.parquet(path).groupBy(file).agg(F.count(F.lit(1)).alias("n")).orderBy("file").collect()
    ends = list(accumulate(r["n"] for r in counts))
    return [FileRows(r["file"], end - r["n"], end) for r, end in zip(counts, ends)]


def read_in_file_order(
    spark: SparkSession, path: str, schema, position: str = "file_position", files: list[FileRows] | None = None
) -> DataFrame:
    """Read Parquet files and number every row by its place in the files.

    Files are taken in path order and rows in their order inside each file,
    so the number is the 0-based position in the concatenated files. The
    position comes from the scan itself (`_metadata.row_index`), plus an
    offset per file computed from one small aggregate with a row per file;
    no row is moved to give it a number. With `files`, some of those that
    `file_rows` lists, only these are read, and the positions stay the same.
    """
    scan = spark.read.schema(schema).parquet(path)
    cols = [F.col(f.name) for f in schema.fields]
    tagged = scan.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    if files is None:
        per_file = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_file.select(
            "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
        )
    else:
        tagged = tagged.where(F.col("_file").isin([f.file for f in files]))
        offsets = spark.createDataFrame([(f.file, f.start) for f in files], "_file string, _offset long")
    # One row per input file: a size bound that does not grow with the rows.
    return tagged.join(F.broadcast(offsets), "_file").select(
        *cols, (F.col("_offset") + F.col("_row")).alias(position)
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (`spark.checkpoint.dir`).

    When the session names none, which only happens in local runs such as
    tests, a fresh local folder is created and registered. On a cluster the
    folder must be set, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder, for one run's tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"



def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, its lineage cut.

    A lost executor then re-reads the written partitions instead of
    recomputing the plan that produced them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
