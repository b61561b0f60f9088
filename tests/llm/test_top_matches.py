import numpy as np
import pytest
from pyspark.sql import functions as F

from adreach.llm import top_matches
from adreach.llm.vectors import whole_vectors


def searched(spark, rows, k=3):
    """Matches of all rows with an even id, as {query id: sorted list of its (rank, id, score) rows}."""
    df = spark.createDataFrame(rows, "id long, x array<int>").withColumn("rank", F.lit("own"))
    found = {}
    for r in top_matches.top_matches(df, F.col("id") % 2 == 0, k).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    return {q: sorted(m) for q, m in found.items()}


def all_scores(rows, k=3):
    found = {}
    for i, (query, x) in enumerate(rows):
        if query is not None and query % 2 == 0:
            others = [(-int(np.dot(x, y)), top_matches.NO_ID if n is None else n) for j, (n, y) in enumerate(rows) if i != j]
            best = [(rank, None if n == top_matches.NO_ID else n, -s) for rank, (s, n) in enumerate(sorted(others)[:k], 1)]
            found.setdefault(query, []).extend(best)
    return {q: sorted(m) for q, m in found.items() if m}


@pytest.mark.parametrize("scale", [3, 200, 1 << 27])
def test_equals_scoring_every_pair(spark, scale):
    draw = np.random.default_rng(scale)
    rows = [(n, draw.integers(-scale, scale + 1, 12).tolist()) for n in range(300)]
    assert searched(spark, rows) == all_scores(rows)


def test_blocks_of_queries_and_tiles_give_the_same(spark, monkeypatch):
    draw = np.random.default_rng(1)
    rows = [(n, draw.integers(-50, 51, 8).tolist()) for n in range(200)]
    monkeypatch.setattr(top_matches, "QUERY_VALUES", 160)
    monkeypatch.setattr(top_matches, "TILE", 7)
    assert searched(spark, rows) == all_scores(rows)


@pytest.mark.parametrize("rows", [
    [], [(2, [1, 2])], [(2, [1, 2]), (3, [0, 0])], [(1, [1, 2]), (3, [2, 1])],
    [(2, [1, 1])] * 3 + [(2, [4, 4]), (None, [1, 1]), (None, [9, 9]), (5, [1, 1])],
    [(n, [-3, 1]) for n in range(40)],
], ids=["empty", "alone", "zeros", "no queries", "repeated and without id", "all equal"])
def test_odd_tables(spark, rows):
    assert searched(spark, rows) == all_scores(rows)


def test_vectors_as_whole_numbers(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.25]), (2, None), (3, [0.1, None]), (4, [nan, 0.1]), (5, [0.2, -inf]), (6, []), (7, [1.0]), (8, [0.0, 2.0])]
    df = whole_vectors(spark.createDataFrame(rows, "id long, x array<float>"), "x", 10, 100)
    assert {r["id"]: r["x"] for r in df.collect()} == {1: [105, 97], 8: [100, 120]}
