"""Exact search for the vectors with the highest inner products, by MaxScore.

Every dimension is a term. In a shard of vectors, a term can add at most its
query weight times the extreme component of the shard. The weakest terms, whose
bounds together stay well below the score a query has to beat, are not
essential: only the essential terms are worked out for all vectors, and the
others are probed one by one for vectors that can still reach that score. The
shards' best matches are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adreach.llm.vectors import matrix
from adreach.session import cut_lineage, fresh_dir

# Queries sent to all tasks at once: 50,000 vectors of 64 components are 25 MB.
QUERY_VALUES = 3_200_000
# Queries that a task works on at a time.
TILE = 512
# The terms that are not essential may together add this part of the score to beat.
WEAK_SHARE = 0.25
# One vector in so many is searched first, for a score to beat from the start.
FIRST_LOOK = 16
NO_ID = np.iinfo(np.int64).max


def candidates(queries: np.ndarray, x: np.ndarray, beat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a query and a row of ``x`` whose inner product reaches the query's ``beat``.

    Returns query numbers, row numbers and exact scores. Sums in floating point
    get the benefit of their rounding errors; whole numbers decide.
    """
    weights, values = queries.astype(np.float64), x.astype(np.float64)
    bounds = np.maximum(weights * values.max(0), weights * values.min(0))
    order = np.argsort(bounds, axis=1)
    rising = np.cumsum(np.take_along_axis(bounds, order, 1), axis=1)
    n_weak = (rising <= np.where(beat > 0, WEAK_SHARE * beat, -np.inf)[:, None]).sum(1)
    weak = np.zeros(bounds.shape, bool)
    np.put_along_axis(weak, order, np.arange(bounds.shape[1]) < n_weak[:, None], 1)
    rest = np.where(weak, bounds, 0).sum(1)
    least = beat - np.abs(bounds).sum(1) * 2.0 ** -48
    scores = np.where(weak, 0, weights) @ values.T
    query, row = np.nonzero(scores + rest[:, None] >= least[:, None])
    score, rest = scores[query, row], rest[query]
    for step in range(1, n_weak.max(initial=0) + 1):
        more = n_weak[query] >= step
        term = order[query, np.maximum(n_weak[query] - step, 0)]
        score += np.where(more, weights[query, term] * values[row, term], 0)
        rest -= np.where(more, bounds[query, term], 0)
        still = score + rest >= least[query]
        query, row, score, rest = query[still], row[still], score[still], rest[still]
    exact = np.einsum("ij,ij->i", queries[query], x[row])
    good = exact >= beat[query]
    return query[good], row[good], exact[good]


def best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of (query, score, id) columns, the ``k`` highest scores of each query; ties go to smaller ids."""
    query, score, ids = found
    order = np.lexsort((ids, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[place < k]
    return [c[order] for c in found]


def shard_matches(vectors: DataFrame, shared, k: int) -> DataFrame:
    """Every task's ``k`` best matches for the ``shared`` queries (vectors, scores to beat)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, beat = shared.value
        beat, found = beat.copy(), {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x, ids = matrix(batch, "x"), batch.column("id").fill_null(NO_ID).to_numpy()
            for start in range(0, len(queries), TILE):
                tile = slice(start, start + TILE)
                query, row, score = candidates(queries[tile], x, beat[tile])
                new = [query, score, ids[row]]
                now = best([np.concatenate(c) for c in zip(found[start], new)] if start in found else new, k)
                full = np.flatnonzero(np.bincount(now[0], minlength=len(queries[tile])) == k)
                last = np.searchsorted(now[0], full, side="right") - 1
                beat[start + full] = now[1][last]
                found[start] = now
        for start, (query, score, ids) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(query + start), pa.array(score), pa.array(ids)], ["query", "score", "id"])

    return vectors.select("id", "x").mapInArrow(run, "query long, score long, id long")


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """The shards' matches merged: ``k`` rows a query with their ``place`` from 1."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
    return matches.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def top_matches(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` that ``is_query`` selects, the ``k`` other rows with the highest inner products.

    ``vectors`` has ``id`` (long) and ``x``, whole numbers in vectors of one length. Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id, rows
    without an id last. A row is never its own match, but a copy of it can be.
    Repeated query rows each get their matches. Queries go out in blocks of
    bounded size, and each block meets all vectors.
    """
    spark = vectors.sparkSession
    vectors = cut_lineage(vectors.select("id", "x"))
    queries = cut_lineage(vectors.where(is_query).groupBy("id", "x").agg(F.count("*").alias("copies")))
    size = queries.agg(F.count("*"), F.max(F.size("x"))).first()
    blocks = -(-size[0] * (size[1] or 0) // QUERY_VALUES)
    out = fresh_dir(spark, "top_matches")
    kind = "query_id long, rank int, id long, score long"
    spark.createDataFrame([], kind).write.parquet(out)
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id", "x"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        own = matrix(chosen.to_batches()[0], "x")
        # One match more than asked for, as a query meets its own row too.
        look = spark.sparkContext.broadcast((own, np.full(len(own), -np.inf)))
        first = vectors.where(F.pmod(F.xxhash64("id", "x"), F.lit(FIRST_LOOK)) == 0)
        beat = np.full(len(own), -np.inf)
        for r in ranked(shard_matches(first, look, k + 1), k + 1).where(F.col("place") == k + 1).select("query", "score").collect():
            beat[r["query"]] = r["score"]
        shared = spark.sparkContext.broadcast((own, beat))
        asked = spark.createDataFrame(pa.table({
            "query": np.arange(len(own)), "query_id": chosen["id"], "own_score": (own * own).sum(1), "copies": chosen["copies"]}))
        merged = ranked(shard_matches(vectors, shared, k + 1), k + 1).join(F.broadcast(asked), "query")
        itself = (F.col("id") == F.col("query_id")) & (F.col("score") == F.col("own_score"))
        own_place = F.coalesce(F.min(F.when(itself, F.col("place"))).over(Window.partitionBy("query")), F.lit(k + 2))
        others = (merged.withColumn("own_place", own_place).where("place <> own_place")
                  .withColumn("rank", F.col("place") - (F.col("place") > F.col("own_place")).cast("int")).where(F.col("rank") <= k)
                  .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
        others.select("query_id", "rank", F.nullif("id", F.lit(int(NO_ID))).alias("id"), "score").write.mode("append").parquet(out)
        look.unpersist()
        shared.unpersist()
    return spark.read.schema(kind).parquet(out)
