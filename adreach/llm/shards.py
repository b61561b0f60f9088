"""Deal documents to shards of equal size that keep linked documents together.

Balanced label propagation: documents with a link start spread evenly; in every
round each asks to move to the shard where most of its neighbours are, and as
many requests are granted as the shards have room for or as cancel out between
two shards. Documents without links fill what is left, so that the shards end
at most one document apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.llm.columns import numbered
from adreach.session import cut_lineage


def granted_moves(requests: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many of the requested moves (from, to) keep every shard within its quota."""
    granted = {(a, b): min(n, requests.get((b, a), 0)) for (a, b), n in requests.items()}
    left = list(room)
    for (a, b), n in sorted(requests.items(), key=lambda r: (-r[1], r[0])):
        more = min(n - granted[a, b], left[b])
        granted[a, b] += more
        left[b] -= more
    return granted


def propagate(linked: DataFrame, n_linked: int, quotas: list[int], rounds: int) -> DataFrame:
    """``linked`` (doc_id, link, shard, ...) after rounds of moves towards neighbours."""
    rank = lambda n: F.struct(n, F.xxhash64("link", "shard").alias("tie"), F.col("shard").alias("to"))
    for _ in range(rounds):
        held = {r["shard"]: r["n"] for r in linked.groupBy("shard").agg(F.count("*").alias("n")).collect()}
        room = [q - held.get(s, 0) for s, q in enumerate(quotas)]
        open_shards = [s for s, r in enumerate(room) if r > 0] or list(range(len(quotas)))
        near = linked.groupBy("link", "shard").agg(F.count("*").alias("n")).withColumn("rank", rank(F.col("n")))
        best = near.where(F.col("shard").isin(open_shards)).groupBy("link").agg(F.max("rank").alias("best"))
        # One row per link and shard; documents of one link and shard all want the same.
        moves = (near.join(best, "link").where(F.col("best") > F.col("rank"))
                 .select("link", "shard", F.col("best.to").alias("to")))
        asked = cut_lineage(linked.join(moves, ["link", "shard"], "left"))
        requests = {(r["shard"], r["to"]): r["n"] for r in
                    asked.where("to is not null").groupBy("shard", "to").agg(F.count("*").alias("n")).collect()}
        granted = {k: n for k, n in granted_moves(requests, room).items() if n}
        if not granted:
            break
        limit = F.create_map(*[F.lit(x) for (a, b), n in granted.items() for x in (a * len(quotas) + b, n)])
        movers = numbered(asked.where("to is not null"), n_linked, "__turn", ["shard", "to"], ["link", "doc_id", "__row"])
        allowed = F.coalesce(limit[F.col("shard") * len(quotas) + F.col("to")], F.lit(0))
        moved = movers.withColumn("shard", F.when(F.col("__turn") < allowed, F.col("to")).otherwise(F.col("shard")))
        linked = cut_lineage(asked.where("to is null").drop("to").unionByName(moved.drop("to", "__turn")))
    return linked


def balanced_shards(docs: DataFrame, link: str, shards: int = 16, rounds: int = 8) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``docs`` has a ``doc_id``; rows with equal ``link`` values are linked, a null
    links to nothing. Shard sizes differ by one row at most, whatever the links.
    A link larger than a shard fills whole shards before it spreads further.
    Rows that repeat a document are placed each; an empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    nodes = cut_lineage(docs.withColumn("__row", F.xxhash64(*docs.columns)).withColumnRenamed(link, "link"))
    total = nodes.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    groups = nodes.where("link is not null").groupBy("link").agg(F.count("*").alias("__members")).where("__members > 1")
    marked = cut_lineage(nodes.join(groups, "link", "left"))
    linked = marked.where("__members is not null").drop("__members")
    single = marked.where("__members is null").drop("__members")
    order = ["doc_id", "__row"]
    n_linked = linked.count()
    placed = numbered(linked, n_linked, "shard", [], order).withColumn("shard", (F.col("shard") % shards).cast("int"))
    placed = propagate(cut_lineage(placed), n_linked, quotas, rounds)
    held = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    room = [q - held.get(s, 0) for s, q in enumerate(quotas)]
    place = F.lit(shards - 1)
    for s in reversed(range(shards - 1)):
        place = F.when(F.col("__turn") < sum(room[:s + 1]), F.lit(s)).otherwise(place)
    rest = numbered(single, total - n_linked, "__turn", [], order).withColumn("shard", place.cast("int")).drop("__turn")
    return (numbered(cut_lineage(placed.unionByName(rest)), total, "slot", ["shard"], order)
            .drop("__row").withColumnRenamed("link", link))
