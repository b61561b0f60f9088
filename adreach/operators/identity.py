"""Publisher identity: which site ids and name spellings are the same publisher.

A delivery row links its site id to its normalised name. Sites that share a
name are linked to the smallest of them, and connected sites are one publisher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.functions.text import normalise_publisher
from adreach.operators.components import connected_components
from adreach.operators.joins import keep_listed
from adreach.session import cut_lineage


def publisher_components(df: DataFrame, publisher: str = "site_dcm") -> DataFrame:
    """Each site id with the smallest site id of its publisher and the spellings of its name."""
    edges = cut_lineage(
        df.select("site_id", normalise_publisher(F.col(publisher)).alias("name"))
        .where(F.col("site_id").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )
    first = edges.groupBy("name").agg(F.min("site_id").alias("b"))
    links = edges.join(first, "name").select(F.col("site_id").alias("a"), "b")
    labels = connected_components(links).select(F.col("node").alias("site_id"), F.col("component").alias("label"))
    spellings = df.groupBy("site_id").agg(F.array_sort(F.collect_set(publisher)).alias("spellings"))
    return labels.join(spellings, "site_id", "right").select(
        "site_id", F.coalesce(F.col("label"), F.col("site_id")).alias("publisher_key"), "spellings"
    )


def rows_of_publisher(df: DataFrame, name: str, publisher: str = "site_dcm") -> DataFrame:
    """Rows of every site that is the same publisher as a site called ``name``, in any spelling.

    Rows come back unchanged; a name that occurs nowhere keeps none.
    """
    sites = publisher_components(df, publisher).select("site_id", "publisher_key")
    called = df.where(normalise_publisher(F.col(publisher)) == normalise_publisher(F.lit(name))).select("site_id")
    keys = keep_listed(sites, "site_id", called).select("publisher_key")
    return keep_listed(df, "site_id", keep_listed(sites, "publisher_key", keys).select("site_id"))
