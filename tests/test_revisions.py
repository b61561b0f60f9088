"""Rows that are alone with their key are told apart from the others before versions are compared."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adreach.operators.joins import split_listed
from adreach.operators.revisions import current_versions, latest_versions, split_single

KEY = ("a", "b")


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up cells: 2,000 with one version, 50 with three, one with equal copies, one with nulls in its key."""
    rows = [(i, "x", 1, i, 10) for i in range(2000)]
    rows += [(i, "y", e, i, e) for i in range(50) for e in (1, 2, 3)]
    rows += [(7, "copy", 1, 1, 5)] * 2 + [(None, None, e, 1, e) for e in (1, 2)]
    return spark.createDataFrame(rows, "a int, b string, export_id bigint, line_no int, n int").withColumn(
        "__exported_at", F.lit(datetime(2024, 1, 1)))


def test_only_repeated_keys_are_compared(versions):
    single, several = split_single(versions, KEY)
    assert single.groupBy(*KEY).count().where("count > 1").count() == 0
    assert single.join(several, [single[k].eqNullSafe(several[k]) for k in KEY], "left_semi").count() == 0
    assert single.count() + several.count() == versions.count()
    assert 154 <= several.count() < 500  # the rows of repeated keys, and few others


def test_current_versions_are_the_latest_ones(versions):
    rows = lambda df: sorted((tuple(r) for r in df.select("a", "b", "export_id", "line_no", "n").collect()), key=repr)
    got = rows(current_versions(versions, KEY))
    assert got == rows(latest_versions(versions, KEY))
    assert len(got) == 2052


def test_without_repeated_keys_nothing_is_compared(versions):
    single, several = split_single(versions.where("b = 'x'"), KEY)
    assert (single.count(), several.count()) == (2000, 0)


@pytest.mark.parametrize("listed", [[], range(0, 5000, 50), range(5000)])
def test_rows_with_a_listed_hash_are_split_off(spark, listed):
    hashes = spark.createDataFrame([(i,) for i in listed], "id long").select(F.xxhash64("id").alias("hash"))
    absent, possible = ({r[0] for r in part.collect()} for part in split_listed(spark.range(5000), F.xxhash64("id"), hashes))
    assert absent | possible == set(range(5000)) and not absent & possible
    # One in thirty-two others comes along by chance.
    assert set(listed) <= possible and len(possible - set(listed)) < 230
