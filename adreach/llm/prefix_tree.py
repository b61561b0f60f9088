"""The tree of conversation beginnings, and what sharing them saves.

A node stands for a sequence of first turns that one or more conversations
share. Totals over whole subtrees come from an Euler tour: every node is
entered once and left once, the arcs form one list, pointer jumping gives each
arc its place in the list, and running totals at the two arcs of a node
enclose its subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.llm.ordered import PART, laid_out, running
from adreach.operators.joins import bounded_broadcast
from adreach.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
KEYS = ["key_a", "key_b"]
# Arcs of the tour that one task follows at a time.
PART_ARCS = 1_000_000


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, from 0: conv_id, depth, words of the last turn, keys, keys of the parent.

    Equal sequences of turns have equal keys: 128 bits, joined by exclusive or
    from one hash of each place, role and text.
    """
    order = ["turn", "hash_a", "hash_b"]
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("hash_a"), F.xxhash64(F.lit(1), text, role).alias("hash_b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = running(laid_out(slim, "conv_id", *order), ["conv_id"], {"depth": F.lit(1)})
    own = placed.select("conv_id", "depth", "words", PART, *(F.xxhash64("depth", h).alias(h) for h in order[1:]))
    keyed = running(own, ["conv_id"], {k: F.col(h) for k, h in zip(KEYS, order[1:])}, np.bitwise_xor)
    above = [F.col(k).bitwiseXOR(F.col(h)).alias(f"above_{k}") for k, h in zip(KEYS, order[1:])]
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
        *(F.lit(0).cast("long").alias(k) for k in KEYS), *(F.lit(None).cast("long").alias(f"above_{k}") for k in KEYS))
    return cut_lineage(roots.unionByName(keyed.select("conv_id", "depth", "words", *KEYS, *above)))


def joined_digests(rows: DataFrame) -> DataFrame:
    """Per node (depth, keys), the SHA-256 of its conversation ids in ascending order, joined by commas.

    A node's ids may be many: each part joins its own, and the digest takes in
    one part after another, so no task holds more than one part's text.
    """
    node = ["depth", *KEYS]
    kinds = {"depth": pa.int64(), "key_a": pa.int64(), "key_b": pa.int64()}

    def batch_of(found: list[tuple], last: str) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*kinds.values(), pa.string()])], [*node, last])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each node of a sorted batch."""
        for batch in batches:
            ids, keys = batch.column("conv_id").to_pylist(), [batch.column(k).to_numpy() for k in node]
            new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], 0)) + 1 if len(ids) > 1 else []
            cuts = [0, *new, len(ids)] if ids else []
            yield batch_of([(*(int(k[a]) for k in keys), ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:])], "ids")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == now:
                    digest.update(b",")
                else:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = key, sha256()
                digest.update(ids.encode())
            yield batch_of(done, "ends_sha256")
        yield batch_of([(*now, digest.hexdigest())] if now else [], "ends_sha256")

    keys = "depth long, key_a long, key_b long"
    texts = laid_out(rows.select(*node, "conv_id"), *node, "conv_id").mapInArrow(joined, f"{keys}, ids string")
    placed = texts.withColumn("place", F.monotonically_increasing_id())
    return placed.repartition(*node).sortWithinPartitions(*node, "place").select(*node, "place", "ids").mapInArrow(
        digests, f"{keys}, ends_sha256 string")


def tree_nodes(rows: DataFrame) -> DataFrame:
    """One row for each node: its number, members, parent, place among its siblings and digest of the ids that end there.

    Nodes are numbered from 1 without gaps, by smallest member and depth.
    """
    key, above = ["depth", *KEYS], ["above_key_a", "above_key_b"]
    longest = rows.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("last")).select("conv_id", "last.*")
    groups = rows.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        *(F.max(a).alias(a) for a in above)).join(joined_digests(longest), key, "left")
    numbered = cut_lineage(running(laid_out(groups, "conv_id", "depth"), [], {"node": F.lit(1)}).drop(PART))
    parents = numbered.select((F.col("depth") + 1).alias("depth"), *(F.col(k).alias(a) for k, a in zip(KEYS, above)),
                              F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A node may have very many children; Spark splits the partition that holds them.
    placed = laid_out(numbered.drop(*KEYS).join(parents, ["depth", *above], "left").drop(*above), "parent", "node")
    return cut_lineage(running(placed, ["parent"], {"sibling": F.lit(1)}).drop(PART))


def tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a list: ``arc`` and the ``next`` one, null at the end, with the weights of entered nodes.

    Node n is entered by arc 2n and left by arc 2n + 1. After entering a node
    comes its first child, after leaving it its next sibling, if there is one.
    ``leaf`` is 1 on entering a node without children, ``saved`` what the node itself saves.
    """
    node, parent = F.col("node"), F.col("parent")
    wanted = nodes.select(F.explode(F.array(
        F.struct((2 * node).alias("arc"), node.alias("parent"), F.lit(1).cast("long").alias("sibling"),
                 (2 * node + 1).alias("otherwise"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")),
        F.struct((2 * node + 1).alias("arc"), parent, (F.col("sibling") + 1).alias("sibling"),
                 (2 * parent + 1).alias("otherwise"), F.lit(0).cast("long").alias("saved")),
    )).alias("w")).select("w.*")
    there = nodes.where("depth > 0").select("parent", "sibling", (2 * node).alias("found"))
    leaf = F.col("found").isNull() & (F.col("arc") % 2 == 0)
    return wanted.join(there, ["parent", "sibling"], "left").select(
        "arc", F.coalesce("found", "otherwise").alias("next"), leaf.cast("long").alias("leaf"), "saved")


def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the list from every arc of a part until it leaves the part, adding up the steps in ``to_end``."""
    batches = list(batches)
    if not batches:
        return
    arcs = pa.Table.from_batches(batches).sort_by("arc")
    arc, ahead, steps = arcs["arc"].to_numpy(), arcs["next"].fill_null(-1).to_numpy().copy(), arcs["to_end"].to_numpy().copy()
    while len(arc):
        there = np.minimum(np.searchsorted(arc, ahead), len(arc) - 1)
        inside = np.flatnonzero(arc[there] == ahead)
        if not len(inside):
            break
        there = there[inside]
        steps[inside] += steps[there]
        ahead[inside] = ahead[there]
    new = {"next": pa.array(ahead, mask=ahead < 0), "to_end": pa.array(steps)}
    for name, values in new.items():
        arcs = arcs.set_column(arcs.column_names.index(name), name, values)
    yield from arcs.to_batches()


def list_ranked(arcs: DataFrame) -> DataFrame:
    """``arcs`` (arc, next and more) with ``to_end``, the number of arcs after each in the list.

    Each part first follows the list as far as it stays inside the part, so only
    arcs that another part leads to are left to rank. In every round they are
    dealt to as few parts as hold them and followed there; then each jumps to
    where its next arc points, so the rounds grow with the logarithm of their number.
    """
    start = arcs.withColumn("to_end", F.col("next").isNotNull().cast("long"))
    parts = cut_lineage(start.repartitionByRange("arc").mapInArrow(followed, start.schema))
    entered = parts.where("next is not null").select(F.col("next").alias("arc")).distinct()
    ranked = cut_lineage(parts.select("arc", "next", "to_end").join(entered, "arc"))
    few = ranked.count() // PART_ARCS + 1
    while True:
        dealt = ranked if few == 1 else ranked.repartitionByRange("arc")
        ranked = cut_lineage(dealt.coalesce(few).mapInArrow(followed, ranked.schema))
        if few == 1 or ranked.where("next is not null").isEmpty():
            break
        ahead = ranked.select(F.col("arc").alias("next"), F.col("next").alias("jump"), F.col("to_end").alias("more"))
        ranked = ranked.join(ahead, "next", "left").select(
            "arc", F.col("jump").alias("next"), (F.col("to_end") + F.coalesce("more", F.lit(0))).alias("to_end"))
    rest = bounded_broadcast(ranked.select(F.col("arc").alias("next"), F.col("to_end").alias("more")))
    return parts.join(rest, "next", "left").withColumn("to_end", F.col("to_end") + F.coalesce("more", F.lit(0))).drop("next", "more")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has conv_id, turn, role and text; turns go by number (null first,
    ties in an order that only their content decides), and a null role or text is empty. ``conversations`` names
    all conversations by conv_id, those without turns too. Rows without a
    conv_id are ignored, and an empty table gives no rows.

    conv_id is the smallest member and names the node together with its depth;
    n_convs counts members, n_children and n_leaves nodes (a node lies in its
    own subtree). saved_tokens sums up, over the subtree, the words of each last
    turn for every member but the first.
    """
    nodes = tree_nodes(prefixes(turns, conversations))
    placed = list_ranked(tour(nodes)).withColumn("place", -F.col("to_end")).drop("to_end")
    totals = running(laid_out(placed, "place"), [], {"leaves": F.col("leaf"), "savings": F.col("saved")})
    entering = F.col("arc") % 2 == 0
    # What was added from entering a node, itself included, to leaving it; and one count for each child.
    arcs = totals.select(F.shiftright("arc", 1).alias("node"), *(
        F.when(entering, F.col(w) - F.col(c)).otherwise(F.col(c)).alias(c) for c, w in (("leaves", "leaf"), ("savings", "saved"))),
        F.lit(0).alias("children"))
    children = nodes.where("depth > 0").select(F.col("parent").alias("node"), *(F.lit(0).alias(c) for c in ("leaves", "savings")), F.lit(1).alias("children"))
    inside = arcs.unionByName(children).groupBy("node").agg(
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("savings").alias("saved_tokens"))
    return nodes.join(inside, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
