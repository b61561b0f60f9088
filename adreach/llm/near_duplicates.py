"""Join documents whose word shingles are nearly the same (Jaccard similarity).

Texts with equal words are first reduced to one. Minhash bands then bring
similar texts together: two texts meet if any band agrees. Members of a bucket
are compared on their whole shingle sets, block against block, and a task
returns only how many links each text has and which texts hang together, so
that a large group never turns into a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.llm.shingles import Bands, band_hashes, choose_bands, shingle_hashes
from adreach.llm.texts import with_text_columns
from adreach.operators.components import connected_components
from adreach.operators.joins import split_listed
from adreach.session import cut_lineage

SIMILARITY = 0.8
RECALL = 0.99999
# Texts of a bucket that one task compares at a time with as many others.
BLOCK_TEXTS = 256
# Cells of the incidence matrix that is held at once.
MATRIX_CELLS = 1 << 22


def with_signatures(docs: DataFrame, text: str, bands: Bands) -> DataFrame:
    """``docs`` with ``words_hash`` (equal for equal words; null without words) and ``bands``."""

    def make():
        def run(texts: pa.Array) -> list:
            some, hashes, ordered = band_hashes(texts, bands)
            same: list = [None] * len(texts)
            found: list = [None] * len(texts)
            for i, own, value in zip(some.tolist(), ordered, hashes):
                same[i], found[i] = own.tobytes(), value
            return [pa.array(same, pa.binary()), pa.array(found, pa.list_(pa.int64()))]

        return run

    return with_text_columns(docs, text, make, "words_hash binary, bands array<long>")


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """For all pairs of hash sets, whether their Jaccard similarity is ``least`` or more."""
    sizes = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    width = max(1, MATRIX_CELLS // len(sets))
    for begin in range(0, int(code[-1]) + 1, width):
        a, b = np.searchsorted(code, [begin, begin + width])
        held = np.zeros((len(sets), min(width, int(code[b - 1]) - begin + 1)), np.float32)
        held[row[a:b], code[a:b] - begin] = 1
        shared += held @ held.T
    union = sizes[:, None] + sizes[None, :] - shared
    return shared >= least * union - 1e-3


def linked_texts(band: int, blocks: tuple[int, int], own_block: np.ndarray, ids: np.ndarray, texts: pa.Array,
                 bands: Bands, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links found in one bucket between two of its blocks (or inside one).

    A pair counts only in the first band that its texts share. Returns the ids
    that have links, the smallest id each hangs together with, and link counts.
    """
    shingles, starts = shingle_hashes(texts)
    link = similar([np.unique(shingles[a:b]) for a, b in zip(starts, starts[1:])], least)
    if blocks[0] != blocks[1]:
        link &= own_block[:, None] != own_block[None, :]
    np.fill_diagonal(link, False)
    if band:
        _, hashes, _ = band_hashes(texts, bands)
        for earlier in hashes.T[:band]:
            link &= earlier[:, None] != earlier[None, :]
    counts = link.sum(1)
    some = np.flatnonzero(counts)
    root, link = ids[some], link[np.ix_(some, some)] | np.eye(len(some), dtype=bool)
    while len(some):
        lower = np.where(link, root[None, :], np.iinfo(np.int64).max).min(1)
        if (lower == root).all():
            break
        root = lower
    return ids[some], root, counts[some]


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = SIMILARITY,
                           recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the smallest id among the documents connected by links;
    ``n_links`` counts the different texts that are similar to the document's own,
    and ``n_copies`` the documents with the same words, itself included. A pair
    of the least similarity is found with probability ``recall``, a closer pair
    more surely. A text without words (or null) is alone in its class. Ids are
    whole numbers; rows that repeat an id count as copies, rows without an id are left out.
    """
    bands = choose_bands(least, recall)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    signed = cut_lineage(with_signatures(source, "text", bands).drop("text"))
    worded = signed.where("words_hash is not null")
    copies = worded.groupBy("words_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    members = cut_lineage(signed.drop("bands").join(copies, "words_hash", "left").select(
        "doc_id", F.coalesce("first_id", "doc_id").alias("first_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))

    texts = worded.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    placed = texts.select("doc_id", F.posexplode("bands").alias("band", "value"))
    buckets = (placed.groupBy("band", "value").agg(F.count("*").alias("n"), F.sum(
        F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who")).where("n > 1"))
    # Bands that gather the same texts again add nothing; the first of them is kept.
    buckets = buckets.groupBy("n", "who").agg(F.min(F.struct("band", "value")).alias("b")).select("b.*", "n")
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    dealt = cut_lineage(
        placed.join(buckets, ["band", "value"])
        .withColumn("own", F.pmod(F.xxhash64("doc_id", "band"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("doc_id", "band", "value", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    key = ["band", "value", "i", "j"]
    # Only texts that meet another one are moved.
    _, met = split_listed(source, F.xxhash64("doc_id"), dealt.select(F.xxhash64("doc_id").alias("hash")).distinct())
    together = dealt.join(met, "doc_id").repartition(*key).sortWithinPartitions(*key)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(group: pa.Table) -> tuple:
            _, once = np.unique(group["doc_id"].to_numpy(), return_index=True)
            group = group.take(pa.array(once)).combine_chunks()
            band, i, j = (group[c][0].as_py() for c in ("band", "i", "j"))
            text = pa.concat_arrays(group["text"].chunks)
            return linked_texts(band, (i, j), group["own"].to_numpy(), group["doc_id"].to_numpy(), text, bands, least)

        def out(parts: list) -> Iterator[pa.RecordBatch]:
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names=["a", "b", "n"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([table[c].to_numpy() for c in key])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            cuts = [0, *cuts.tolist()]
            yield from out([found(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])
            rest = table.slice(cuts[-1])
        if rest is not None and len(rest):
            yield from out([found(rest)])

    links = cut_lineage(together.select(*key, "own", "doc_id", "text").mapInArrow(compare, "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n_links"))
    classes = connected_components(links).select(F.col("node").alias("first_id"), "component")
    return (members.join(counts, "first_id", "left").join(classes, "first_id", "left")
            .select("doc_id", F.coalesce("component", "first_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"))
