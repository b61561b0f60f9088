"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

Every piece of text is a row of symbols. The leaves of a row's tree hold the
merge rank of each adjacent pair with its position; the root is therefore the
lowest-ranked, leftmost pair that can still merge. A merge changes three leaves,
each with one path to the root, and the row is done when its root is empty.
Pieces of similar length advance together as rows of the same arrays.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from adreach.llm.texts import PerWord, split_texts, spread, with_text_columns

NONE = np.int64(np.iinfo(np.int64).max)
# Symbols that the trees of one pass may hold together; each takes about 100 bytes while it lasts.
PASS_SYMBOLS = 1 << 17
# Texts encoded together, and words whose ids stay known. Every core has a worker process that
# holds both, beside the memory of Spark itself, so they are kept small.
SLICE_BYTES = 1 << 20
KNOWN_WORDS = 100_000
# Pieces longer than this are merged one at a time.
ROW_SYMBOLS = 128


class MergeTable:
    """Merge rules: for a pair of token ids, its rank and the id it becomes."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray, vocabulary: int):
        keys = pairs[:, 0].astype(np.int64) * vocabulary + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged, self.vocabulary, self._rules = np.asarray(merged, np.int64), vocabulary, None

    def rules(self) -> dict[tuple[int, int], int]:
        """The same ranks, by pair; built when first asked for."""
        if self._rules is None:
            pairs = zip((self.keys // self.vocabulary).tolist(), (self.keys % self.vocabulary).tolist())
            self._rules = dict(zip(pairs, self.ranks.tolist()))
        return self._rules

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NONE`` for pairs without a rule or without a neighbour (id -1)."""
        if not len(self.keys):
            return np.full(len(left), NONE)
        key = left * self.vocabulary + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)


def merge_rows(symbols: np.ndarray, table: MergeTable) -> np.ndarray:
    """Merge every row of ``symbols`` (ids, then -1 to a width of a power of two) to the end.

    Returns the array with merged-away symbols set to -1.
    """
    symbols = symbols.copy()
    rows, width = symbols.shape
    after = np.tile(np.arange(1, width + 1), (rows, 1))
    before = np.tile(np.arange(-1, width - 1), (rows, 1))
    tree = np.full((rows, 2 * width), NONE)

    def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        rank = table.rank(left, right)
        return np.where(rank == NONE, NONE, rank * width + at)

    left, right = symbols[:, :-1].ravel(), symbols[:, 1:].ravel()
    tree[:, width:-1] = leaf(left, right, np.tile(np.arange(width - 1), rows)).reshape(rows, -1)
    level = width
    while level > 1:
        level //= 2
        tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])

    def symbol(row: np.ndarray, at: np.ndarray) -> np.ndarray:
        inside = (at >= 0) & (at < width)
        return np.where(inside, symbols[row, np.where(inside, at, 0)], -1)

    live = np.arange(rows)
    while True:
        best = tree[live, 1]
        live, best = live[best != NONE], best[best != NONE]
        if not len(live):
            return symbols
        at, rank = best % width, best // width
        gone = after[live, at]
        following, preceding = after[live, gone], before[live, at]
        symbols[live, at] = table.merged[rank]
        symbols[live, gone] = -1
        after[live, at] = following
        has = following < width
        before[live[has], following[has]] = at[has]
        changed = [(gone, np.full(len(live), NONE)),
                   (at, leaf(symbols[live, at], symbol(live, following), at)),
                   (preceding, leaf(symbol(live, preceding), symbols[live, at], preceding))]
        for place, value in changed:
            row, node, value = live[place >= 0], place[place >= 0] + width, value[place >= 0]
            tree[row, node] = value
            while len(node) and node[0] > 1:
                node = node // 2
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])


def merge_long(symbols: list[int], table: MergeTable) -> list[int]:
    """The same merges on one long piece, which has no company to share array steps with."""
    width = 1 << max(1, (len(symbols) - 1).bit_length())
    rules, none = table.rules(), width * (len(table.keys) + 1)
    symbols = symbols + [-1] * (width - len(symbols))
    after, before = list(range(1, width + 1)), list(range(-1, width - 1))

    def leaf(at: int, following: int) -> int:
        rank = rules.get((symbols[at], symbols[following])) if following < width else None
        return none if rank is None else rank * width + at

    tree = [none] * width + [leaf(at, at + 1) for at in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != none:
        rank, at = divmod(tree[1], width)
        gone, preceding = after[at], before[at]
        following = after[gone]
        symbols[at], symbols[gone], after[at] = int(table.merged[rank]), -1, following
        if following < width:
            before[following] = at
        for place, value in ((gone, none), (at, leaf(at, following)),
                             *([(preceding, leaf(preceding, at))] if preceding >= 0 else [])):
            node = place + width
            tree[node] = value
            while node > 1:
                node //= 2
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least
    return [s for s in symbols if s >= 0]


def merge_pieces(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> list[bytes]:
    """Token ids (32-bit, as bytes) of each piece, given the ids of all pieces' single symbols in a row."""
    starts = np.cumsum(lengths) - lengths
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
    out: list = [b""] * len(lengths)
    for i in np.flatnonzero(widths > ROW_SYMBOLS):
        out[i] = np.array(merge_long(symbols[starts[i]:starts[i] + lengths[i]].tolist(), table), "<u4").tobytes()
    for width in np.unique(widths[widths <= ROW_SYMBOLS]):
        members = np.flatnonzero(widths == width)
        step = max(1, PASS_SYMBOLS // int(width))
        for begin in range(0, len(members), step):
            some = members[begin:begin + step]
            places = np.arange(width)
            inside = places < lengths[some][:, None]
            rows = np.where(inside, symbols[np.where(inside, starts[some][:, None] + places, 0)], -1)
            merged = merge_rows(rows, table)
            kept = merged >= 0
            data, cut = merged[kept].astype("<u4").tobytes(), 0
            for i, end in zip(some.tolist(), (4 * np.cumsum(kept.sum(1))).tolist()):
                out[i] = data[cut:end]
                cut = end
    return out


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def normalizer(step: dict) -> Callable[[str], str]:
    """The function of one normalisation step of a tokenizer file."""
    if step["type"] == "NFC":
        return partial(unicodedata.normalize, "NFC")
    if step["type"] == "Replace":
        return partial(regex.compile(step["pattern"]["Regex"]).sub, step["content"])
    if step["type"] == "Lowercase":
        # Letter by letter: a capital sigma has one small form wherever it stands.
        return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"unknown normalisation {step['type']}")


class WordEndCodec:
    """Encoder and decoder of a tokenizer file whose words end in a suffix.

    Read from the file: the normalisation steps, the split pattern, the special
    tokens, the vocabulary and the merges. Text between matches of the split
    pattern is dropped, as the file says.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        suffix = model["end_of_word_suffix"]
        if spec["decoder"] is not None or not suffix or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError("not a byte-level tokenizer file with word ends and no decoder")
        self.steps = [normalizer(step) for step in spec["normalizer"]["normalizers"]]
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        vocab = model["vocab"]
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.table = MergeTable(np.array([[vocab[a], vocab[b]] for a, b in pairs]),
                                np.array([vocab[a + b] for a, b in pairs]), size)
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters])
        self.last = np.array([vocab[c + suffix] for c in characters])
        self.token_array = pa.array(self.tokens)
        self.known = PerWord(self._encode_words, KNOWN_WORDS)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        parts: list[list] = []
        new: dict[str, int] = {}
        for word in words:
            own: list = []
            for part in self.specials.split(word) if self.specials else [word]:
                if part in self.special:
                    own.append(-self.special[part] - 1)
                elif part:
                    for step in self.steps:
                        part = step(part)
                    own += [new.setdefault(p, len(new)) for p in self.pieces.findall(part)]
            parts.append(own)
        data = np.frombuffer("".join(new).encode(), np.uint8)
        lengths = np.fromiter((len(p.encode()) for p in new), np.int64, len(new))
        symbols, ends = self.inner[data], np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        merged = merge_pieces(symbols, lengths, self.table)
        return [b"".join([merged[p] if p >= 0 else np.array([-p - 1], "<u4").tobytes() for p in own]) for own in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in text order, and where each text's ids start.

        No piece reaches over a space, so each distinct word is encoded once.
        """
        split = split_texts(texts)
        return spread(self.known(split.words), split, "<u4")

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The decoded text of each document: its tokens joined by single spaces."""
        tokens = self.token_array.take(pa.array(ids))
        lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), tokens)
        return pc.binary_join(lists, " ")


@cache
def codec(tokenizer_file: str) -> WordEndCodec:
    """The codec of a tokenizer file; each worker process keeps its own."""
    return WordEndCodec(tokenizer_file)


def with_token_ids(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` of each whole text.

    An empty or null text has no tokens and decodes to the empty string. Other
    columns stay; columns named like the new ones are replaced.
    """

    def make():
        bpe = codec(tokenizer_file)

        def run(texts: pa.Array) -> list:
            ids, starts = bpe.encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
            return [lists, bpe.decode(ids, starts)]

        return run

    return with_text_columns(docs, text, make, "token_ids array<int>, decoded string", SLICE_BYTES)
