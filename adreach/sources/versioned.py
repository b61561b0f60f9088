"""Tables written as committed folders, so reruns and restarts are safe.

A table folder holds data folders and a ``_commits`` folder of one-line JSON
records that Spark appends. A data folder counts only once its commit record
exists: a job stopped mid-write leaves a folder no reader looks at, and a rerun
writes a fresh one. Nothing is ever deleted or overwritten.

Two uses: *versions* (each commit replaces the table's content, as a merge
does) and *batches* (each commit adds a micro-batch's rows; a batch id
committed once is skipped when a restarted stream replays it).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.session import small_table

COMMIT_SCHEMA = "seq long, batch long, path string, committed_at long"


def commits(spark: SparkSession, table: str) -> DataFrame:
    """The commit records of a table (empty when it has none yet)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{table}/_commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return small_table(spark, [], COMMIT_SCHEMA)


def _commit(spark: SparkSession, table: str, seq: int, batch: int | None, path: str) -> None:
    record = small_table(spark, [(seq, batch, path, time.time_ns())], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{table}/_commits")


def _next_seq(spark: SparkSession, table: str) -> int:
    row = commits(spark, table).agg(F.max("seq").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table's next version and commit it; returns its folder."""
    spark = df.sparkSession
    path = f"{table}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit_version(spark, table, path)
    return path


def commit_version(spark: SparkSession, table: str, path: str) -> None:
    """Make an already written folder the table's current version."""
    _commit(spark, table, _next_seq(spark, table), None, path)


def current_version(spark: SparkSession, table: str) -> str | None:
    row = commits(spark, table).orderBy(F.col("seq").desc()).first()
    return None if row is None else row["path"]


def read_current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    path = current_version(spark, table)
    if path is None:
        return small_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def batch_committed(spark: SparkSession, table: str, batch: int) -> bool:
    return commits(spark, table).where(F.col("batch") == batch).limit(1).count() > 0


def committed_batches(spark: SparkSession, table: str) -> set[int]:
    """Ids of the batches stored so far (one small row per batch)."""
    return {r["batch"] for r in commits(spark, table).where(F.col("batch").isNotNull()).select("batch").collect()}


def append_batch(df: DataFrame, table: str, batch: int, partition_by: list[str] | None = None,
                 check: bool = True) -> bool:
    """Add one micro-batch's rows unless that batch id is already committed.

    Returns False when the batch was skipped as a replay. ``check=False`` skips
    the lookup when the caller already knows the batch is new.
    """
    spark = df.sparkSession
    if check and batch_committed(spark, table, batch):
        return False
    path = f"{table}/batch-{batch}-{uuid.uuid4().hex}"
    writer = df.withColumn("batch", F.lit(batch).cast("long")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _commit(spark, table, batch, batch, path)
    return True


def committed_batch_paths(spark: SparkSession, table: str, after: int | None = None) -> list[str]:
    """Folders of committed batches (after batch ``after``), the first commit of each id."""
    stored = commits(spark, table).where(F.col("batch").isNotNull())
    if after is not None:
        stored = stored.where(F.col("batch") > after)
    rows = stored.groupBy("batch").agg(F.min_by("path", "committed_at").alias("path")).collect()
    return [r["path"] for r in sorted(rows, key=lambda r: r["batch"])]


def read_batch(spark: SparkSession, table: str, schema: str, batch: int) -> DataFrame:
    """The stored rows of one committed batch."""
    stored = commits(spark, table).where(F.col("batch") == batch).orderBy("committed_at").first()
    return spark.read.schema(schema).parquet(stored["path"])


SNAPSHOT_SCHEMA = "upto long, path string, committed_at long"


def latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """(last batch covered, folder) of the newest committed snapshot, if any."""
    try:
        snaps = spark.read.schema(SNAPSHOT_SCHEMA).json(f"{table}/_snapshots")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = snaps.orderBy(F.col("upto").desc(), F.col("committed_at").desc()).first()
    return None if row is None else (int(row["upto"]), row["path"])


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The stored rows with their ``batch`` id: the newest snapshot (its rows carry
    the last batch it covers) and every committed batch after it."""
    full = schema + ", batch long"
    snapshot = latest_snapshot(spark, table)
    paths = [snapshot[1]] if snapshot else []
    paths += committed_batch_paths(spark, table, after=snapshot[0] if snapshot else None)
    if not paths:
        return small_table(spark, [], full)
    return spark.read.schema(full).parquet(*paths)


def compact(spark: SparkSession, table: str, schema: str, consolidate) -> int | None:
    """Fold every stored batch into one snapshot folder and commit it.

    ``consolidate`` maps the stored rows (with ``batch``) to the job's result
    rows (without it); readers then read the snapshot plus later batches only,
    so the number of folders a reader opens stops growing. Batches committed
    while this runs are left for the next snapshot. Returns the last batch
    covered (None when nothing is stored).
    """
    done = committed_batches(spark, table)
    if not done:
        return None
    upto = max(done)
    stored = read_batches(spark, table, schema).where(F.col("batch") <= upto)
    path = f"{table}/snapshot-{upto}-{uuid.uuid4().hex}"
    consolidate(stored).withColumn("batch", F.lit(upto).cast("long")).write.mode("errorifexists").parquet(path)
    record = small_table(spark, [(upto, path, time.time_ns())], SNAPSHOT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{table}/_snapshots")
    return upto
