"""Language spans of mixed texts: scripts narrow the candidates, then Viterbi labels the words.

Each language has a letter-trigram model learned from labelled texts. A word's
scores are its log-likelihoods under the languages that use its script; the
best path over a text's words pays a penalty for every change of language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.llm.texts import PerWord, bounded_sample, slices, split_texts, value_counts, with_text_columns

# First code points of runs of one script; letters outside the named scripts are "other".
SCRIPT_STARTS = (
    (0x0000, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "other"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
TRIGRAMS = 1 << 18
# Training texts of each language.
TRAINING_DOCS = 4_000
# Bytes of training text that are turned to letters together.
TRAINING_SLICE = 1 << 20
SWITCH_PENALTY = 12.0
# A script counts as a language's own from this share of its letters.
SCRIPT_SHARE = 0.01


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words in lower case with a mark at both ends of each word.

    Returns code points (0 for anything but a letter), which of them are
    letters, each one's script, and where each word starts.
    """
    small = [f"\0{w.lower()}\0" for w in words]
    points = np.frombuffer("".join(small).encode("utf-32-le", "replace"), np.uint32)
    kinds, code = np.unique(points, return_inverse=True)
    letter = np.array([chr(p).isalpha() for p in kinds.tolist()], bool)
    script_at = np.searchsorted([s for s, _ in SCRIPT_STARTS], kinds, side="right") - 1
    script = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])[script_at]
    starts = np.cumsum([0, *map(len, small)])[:-1]
    return np.where(letter, kinds, 0)[code], letter[code], script[code], starts


def trigrams(points: np.ndarray) -> np.ndarray:
    """Table slot of the trigram that ends at each letter."""
    x = np.concatenate([[0, 0], points]).astype(np.uint64)
    mixed = (x[:-2] * np.uint64(0x9E3779B1) + x[1:-1]) * np.uint64(0x85EBCA77) + x[2:]
    return ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(46)).astype(np.int64) % TRIGRAMS


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of every trigram slot under each language, and the scripts each one uses.

    ``usual`` is the mean log-likelihood of a letter in the language's own training texts.
    """

    names: tuple[str, ...]
    logs: np.ndarray
    scripts: np.ndarray
    usual: np.ndarray

    def word_scores(self, words: list[str]) -> list[bytes]:
        """Per word, as 32-bit floats: its score under each language against the best one, letters, and the best log-likelihood."""
        points, letter, script, starts = letters_of(words)
        counts = np.add.reduceat(letter.astype(np.float32), starts)
        scores = np.add.reduceat(np.where(letter[:, None], self.logs[trigrams(points)], 0), starts, axis=0)
        own = np.zeros((len(words), len(SCRIPTS)), np.float32)
        np.add.at(own, (np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(points)))), script), letter)
        fits = self.scripts[:, own.argmax(1)].T
        fits |= ~fits.any(1, keepdims=True)
        best = scores.max(1, keepdims=True)
        scores = np.where(fits, scores - best, -1e4)
        rows = np.column_stack([np.where(counts[:, None] > 0, scores, 0), counts, best]).astype(np.float32)
        data, size = rows.tobytes(), 4 * rows.shape[1]
        return [data[i:i + size] for i in range(0, len(data), size)]


def letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every trigram slot, and after those of every script, in texts of each language."""
    for batch in batches:
        for start, stop in slices(batch["text"], TRAINING_SLICE):
            langs, texts = batch["lang"].slice(start, stop - start), batch["text"].slice(start, stop - start)
            for name in pc.unique(langs):
                words = pc.split_pattern_regex(texts.filter(pc.equal(langs, name)), r"[ \t-\r]+").flatten().value_counts()
                points, letter, script, starts = letters_of(words.field("values").to_pylist())
                times = np.repeat(words.field("counts").to_numpy(), np.diff(np.append(starts, len(points)))) * letter
                seen = np.bincount(np.append(trigrams(points), TRIGRAMS + script), np.append(times, times))
                slots = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(slots), pa.string()), pa.array(slots.astype(np.int32)),
                                                  pa.array(seen[slots].astype(np.int64))], names=["lang", "slot", "n"])


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
                  training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn trigram models from about ``training_docs`` texts of each language; rows without a label or text are not used."""
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key")).where(
        "lang is not null and text is not null")
    counts = (bounded_sample(known, training_docs, "lang", value_counts(known, "lang"), "key").select("lang", "text")
              .mapInArrow(letter_counts, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    return language_model(counts)


def language_model(counts: pa.Table) -> LanguageModel:
    """The model of the summed ``letter_counts``."""
    names = tuple(sorted(pc.unique(counts["lang"]).to_pylist()))
    seen = np.zeros((TRIGRAMS + len(SCRIPTS), len(names)), np.float64)
    for i, name in enumerate(names):
        own = counts.filter(pc.equal(counts["lang"], name))
        seen[own["slot"].to_numpy(), i] = own["n"].to_numpy()
    seen, used = seen[:TRIGRAMS], seen[TRIGRAMS:].T
    logs = np.log((seen + 0.02) / (seen.sum(0) + 0.02 * 20_000)) if names else seen
    usual = (seen * logs).sum(0) / np.maximum(seen.sum(0), 1)
    return LanguageModel(names, logs.astype(np.float32), used >= SCRIPT_SHARE * np.maximum(used.sum(1, keepdims=True), 1), usual)


def best_paths(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word. Texts advance word by word side by side, longest first."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, ordered = starts[:-1][order], lengths[order]
    longest = int(ordered[0]) if len(ordered) else 0
    active = np.searchsorted(-ordered, -np.arange(longest), side="left")
    number = np.min_scalar_type(-max(scores.shape[1], 1))
    came = np.zeros(scores.shape, number)
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=number)
    for step in range(longest):
        k = active[step]
        at, now = first[:k] + step, value[:k]
        top = now.argmax(1)
        best = now[np.arange(k), top][:, None] - (penalty if step else 0)
        switch = best > now
        came[at] = np.where(switch, top[:, None], own)
        value[:k] = np.where(switch, best, now) + scores[at]
    path = np.zeros(len(scores), number)
    state = value.argmax(1)
    for step in range(longest - 1, -1, -1):
        k = active[step]
        at = first[:k] + step
        path[at] = state[:k]
        state[:k] = came[at, state[:k]]
    return path


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``likeness`` and ``lang_spans``.

    ``lang_spans`` lists runs of words (cut at spaces) of one language, as
    (start, stop, lang); ``lang_pred`` is the language with most letters and
    ``score`` its share of the text's letters. ``likeness`` is the mean
    log-likelihood of a letter under the languages found, less the usual one of
    their training texts: near 0 for a known language, far below for others.
    A text that is null or has no letters is ``und`` with score and likeness 0
    and no spans, as is every text when the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        known = PerWord(model.word_scores) if model.names else None
        names = np.array([*model.names, "und"], object)

        def run(texts: pa.Array) -> list:
            split = split_texts(texts)
            size = len(model.names)
            if known is None:
                return [["und"] * len(texts), [0.0] * len(texts), [0.0] * len(texts), pa.array([[]] * len(texts), SPANS)]
            table = np.frombuffer(b"".join(known(split.words)), np.float32).reshape(-1, size + 2)
            rows = table[split.codes]
            path = best_paths(rows[:, :size], split.starts, penalty)
            doc = np.repeat(np.arange(len(texts)), np.diff(split.starts))
            letters = np.bincount(doc * size + path, rows[:, size], len(texts) * size).reshape(-1, size)
            total, top = letters.sum(1), letters.argmax(1)
            score = letters.max(1) / np.maximum(total, 1)
            found = rows[np.arange(len(rows)), path] + rows[:, size + 1]
            likeness = (np.bincount(doc, found, len(texts)) - letters @ model.usual) / np.maximum(total, 1)
            edge = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])))
            edge = edge[total[doc[edge]] > 0]
            start = edge - split.starts[doc[edge]]
            last = np.append(doc[edge][1:] != doc[edge][:-1], True)
            stop = np.where(last, np.diff(split.starts)[doc[edge]], np.append(start[1:], 0))
            offsets = np.searchsorted(doc[edge], np.arange(len(texts) + 1))
            spans = pa.StructArray.from_arrays(
                [pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(names[path[edge]], pa.string())],
                names=["start", "stop", "lang"])
            return [pa.array(names[np.where(total > 0, top, size)], pa.string()), score, likeness,
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)]

        return run

    return with_text_columns(docs, text, make, "lang_pred string, score double, likeness double, "
                                               "lang_spans array<struct<start:int,stop:int,lang:string>>", SLICE)


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())]))
# Longer slices, since every text of a slice advances in the same steps.
SLICE = 12 << 20
