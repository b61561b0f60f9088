"""Where jobs put their files, and the shared folder they cut lineage into.

Jobs that write files take an output folder as an argument. When a job needs a
scratch or output folder of its own it makes a fresh one under the shared
folder the cluster names in ``spark.checkpoint.dir``; a machine-local temporary
folder would not be visible to other executors.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/adreach/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/adreach/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint rather than from the start of a long lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows that the caller holds, as a table.

    They are handed over as an Arrow table: Spark would start a Python worker on
    every core to read a list of tuples.
    """
    target = to_arrow_schema(T.StructType.fromDDL(schema))
    columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(target)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=target))
