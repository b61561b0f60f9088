"""Token ids stored with the fewest bits that hold the vocabulary.

A stored table has one row per document, in ascending document order over its
files. ``packed`` holds the ids in blocks of ``BLOCK`` ids; every block starts
on a byte, at the offset listed in ``block_offsets``, so that any stretch of a
document can be unpacked alone. Files are written and read by Spark, hence on
any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.llm.texts import PerWord, SplitTexts, slices, split_texts, spread, with_text_columns

BLOCK = 4096

# White space around a plain space: the only places where a piece of the
# tokenizer's split can reach over that space.
SPACE_RUN = r"[\s\v\x1c-\x1f\x85\p{Z}] (?:[\s\v\x1c-\x1f\x85\p{Z}]|$)"


def bits_for(vocabulary: int) -> int:
    """Bits that hold the ids 0 to ``vocabulary`` - 1."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids packed to ``bits`` bits each, lowest bit first, eight ids to ``bits`` bytes."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        shifted = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, first + k] |= (shifted >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack` stored."""
    rows = -(-count // 8)
    data = np.zeros(rows * bits, np.uint8)
    data[: len(packed)] = np.frombuffer(packed, np.uint8)
    data = data.reshape(rows, bits)
    ids, mask = np.empty((rows, 8), np.uint32), np.uint64((1 << bits) - 1)
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        value = np.zeros(rows, np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= data[:, first + k].astype(np.uint64) << np.uint64(8 * k)
        ids[:, lane] = (value >> np.uint64(shift)) & mask
    return ids.reshape(-1)[:count]


def pack_texts(ids: np.ndarray, starts: np.ndarray, end_id: int, bits: int) -> tuple[pa.Array, pa.Array]:
    """All texts of a slice packed at once, each with ``end_id`` after its ids, and the byte offsets of their blocks.

    A text fills whole groups of eight ids; the places after its end are 0.
    """
    if BLOCK % 8:
        raise ValueError("a block must hold whole groups of eight ids")
    counts = np.diff(starts)
    groups = np.concatenate([[0], np.cumsum((counts + 8) // 8)])
    padded = np.zeros(groups[-1] * 8, np.uint64)
    padded[np.arange(len(ids)) + np.repeat(8 * groups[:-1] - starts[:-1], counts)] = ids
    padded[8 * groups[:-1] + counts] = end_id
    packed = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer((groups * bits).astype(np.int32)), pa.py_buffer(pack(padded, bits))])
    blocks = np.concatenate([[0], np.cumsum(counts // BLOCK + 1)])
    place = np.arange(blocks[-1]) - np.repeat(blocks[:-1], np.diff(blocks))
    return packed, pa.ListArray.from_arrays(pa.array(blocks.astype(np.int32)), pa.array(place * (BLOCK * bits // 8)))


def unpack_texts(packed: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts that :func:`pack_texts` packed, padding included, and where each text's ids start."""
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1].astype(np.int64)
    data = packed.buffers()[2][int(offsets[0]):int(offsets[-1])] if len(packed) else b""
    return unpack(data, bits, len(data) // bits * 8), (offsets[:-1] - offsets[0]) // bits * 8


def read_span(packed: bytes, block_offsets: np.ndarray, bits: int, n_tokens: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one document, unpacking only the blocks they lie in."""
    start, stop = max(0, start), min(stop, n_tokens)
    if start >= stop:
        return np.empty(0, np.uint32)
    first, last = start // BLOCK, (stop - 1) // BLOCK
    end = block_offsets[last + 1] if last + 1 < len(block_offsets) else len(packed)
    count = min(n_tokens, (last + 1) * BLOCK) - first * BLOCK
    ids = unpack(packed[block_offsets[first]:end], bits, count)
    return ids[start - first * BLOCK: stop - first * BLOCK]


# Longer slices, since a slice looks up each of its distinct words once.
SLICE = 7 << 20
# Words that go to the tokenizer in one string.
WORDS_PER_CALL = 64


@cache
def text_encoder(tokenizer_file: str):
    """A function from Arrow texts to (all ids, start of each text), as the tokenizer encodes whole texts.

    A byte-level tokenizer cuts a text before every space that follows a word,
    so each distinct word, with its space, is encoded once. Texts with longer
    runs of white space are encoded whole. Each worker process keeps its encoder.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    # A byte-level token has one character for each byte it stands for.
    width = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        width[i] = len(special[i].encode()) if i in special else len(token)

    def encode(items: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(items, add_special_tokens=False)]

    def encode_words(words: list[str]) -> list[bytes]:
        """Each word's ids; words that keep their cuts in a row are encoded in rows."""
        rows = [w[:1] == " " and len(w) > 1 and not w[1].isspace() and not w[-1].isspace() for w in words]
        plain = [w for w, row in zip(words, rows) if row]
        other = iter(encode([w for w, row in zip(words, rows) if not row]))
        found = encode(["".join(plain[i:i + WORDS_PER_CALL]) for i in range(0, len(plain), WORDS_PER_CALL)])
        ids = np.concatenate(found) if found else np.empty(0, "<u4")
        ends = np.cumsum(pc.binary_length(pa.array(plain, pa.string())).to_numpy().astype(np.int64))
        cuts = (np.searchsorted(np.cumsum(width[ids]), ends) + 1) * 4
        data, begin, out = ids.tobytes(), 0, []
        ends = iter(cuts.tolist())
        for row in rows:
            if row:
                end = next(ends)
                out.append(data[begin:end])
                begin = end
            else:
                out.append(next(other).tobytes())
        return out

    known = PerWord(encode_words)

    def run(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        odd = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
        whole = encode(texts.filter(pa.array(odd)).to_pylist()) if odd.any() else []
        split = split_texts(pc.if_else(pa.array(odd), "", texts))
        # A text's first word has no space before it, so it is a word of its own kind.
        first = split.starts[:-1]
        heads, which = np.unique(split.codes[first], return_inverse=True)
        codes = split.codes.copy()
        codes[first] = len(split.words) + which
        words = [" " + w for w in split.words] + [split.words[h] for h in heads]
        ids, starts = spread(known(words), SplitTexts(split.starts, codes, words), "<u4")
        if not whole:
            return ids, starts
        parts, k = [], 0
        for i, is_odd in enumerate(odd):
            parts.append(whole[k] if is_odd else ids[starts[i]:starts[i + 1]])
            k += is_odd
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, vocabulary: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and store the packed ids under ``path``.

    Documents are dealt to files by ranges of ``doc_id`` and sorted inside each
    file. A null text is empty and holds the end id alone; rows that repeat a
    document are stored each. Other columns are not stored.
    """
    bits = bits_for(vocabulary)
    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def make():
        encode, shard, done = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0

        def run(texts: pa.Array) -> list:
            nonlocal done
            ids, starts = encode(texts)
            counts = np.diff(starts) + 1
            first = done + np.cumsum(counts) - counts
            done += int(counts.sum())
            packed, blocks = pack_texts(ids, starts, end_id, bits)
            return [np.full(len(texts), shard), first, counts, np.full(len(texts), bits), blocks, packed]

        return run

    (with_text_columns(ordered, "text", make, "shard int, shard_start long, n_tokens long, bits int, "
                                              "block_offsets array<long>, packed binary", SLICE)
     .drop("text").write.option("compression", "zstd").parquet(path))


def read_token_files(spark, path: str) -> DataFrame:
    """Stored documents with ``start``: the number of ids in all documents before each."""
    stored = spark.read.parquet(path)
    # One row per file, so the running sum stays small whatever the corpus holds.
    before = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()
    rows, total = [], 0
    for row in sorted(before, key=lambda r: r["shard"]):
        rows.append((row["shard"], total))
        total += row["n"]
    offsets = spark.createDataFrame(rows, "shard int, before long")
    return (stored.join(F.broadcast(offsets), "shard")
            .withColumn("start", F.col("before") + F.col("shard_start")).drop("before"))


def unpacked_checksums(stored: DataFrame) -> DataFrame:
    """``stored`` with ``ids_crc32``: the checksum of each document's ids as 32-bit integers."""
    source = stored.select("doc_id", "start", "n_tokens", "bits", "packed")

    def run(batches):
        for batch in batches:
            doc, start, count, bits, packed = batch.columns
            sums = np.zeros(len(batch), np.int64)
            for width in np.unique(bits.to_numpy()):
                rows = np.flatnonzero(bits.to_numpy() == width)
                for a, b in slices(some := packed.take(pa.array(rows))):
                    part, sizes = some.slice(a, b - a), count.to_numpy()[rows[a:b]]
                    ids, starts = unpack_texts(part, int(width))
                    data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                    sums[rows[a:b]] = [zlib.crc32(data[4 * i:4 * (i + n)]) for i, n in zip(starts.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays([doc, start, count, pa.array(sums)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = stored.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
