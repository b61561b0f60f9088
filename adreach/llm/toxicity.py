"""Toxicity scores from a small recurrent network over overlapping windows of words.

A word enters the network as four numbers learned by counting in labelled
texts: how strongly the word itself, and the runs of letters inside it, go with
toxic texts. A gated recurrent network reads each window in both directions,
attention pools its states, and a text scores as its most toxic window. All
training is numpy on the driver, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.llm.texts import PerWord, SplitTexts, bounded_sample, slices, split_texts, value_counts, with_text_columns

# Training texts of each label.
TRAINING_DOCS = 4_000
# Distinct words whose inputs are worked out together.
WORDS_AT_ONCE = 50_000
# Words end at any white space.
SPACES = r"[\t-\r\x{85}\pZ]+"
WINDOW, STRIDE = 48, 24
STATES = 8
INPUTS = 4
SLOTS = 1 << 20
RUN_LENGTHS = (3, 4, 5)
# Imagined occurrences that hold a rare word or run back from looking certain.
CAUTION = 8.0


def slot_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of every word and of the letter runs in it.

    Returns one slot per word, the slots of all runs, and where each word's runs start.
    """
    small = ["".join(c for c in w.lower() if c.isalnum()) if not w.isalnum() else w.lower() for w in words]
    marked = [f"<{w}>" for w in small]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(w) for w in marked])
    stop = np.repeat(ends, [len(w) for w in marked])
    at = np.arange(len(points))
    slots, owner = [], []
    for n in RUN_LENGTHS:
        value = np.full(len(points), n, np.uint64)
        padded = np.append(points, np.zeros(n, np.uint64))
        for k in range(n):
            value = (value ^ padded[k:k + len(points)]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        whole = at + n <= stop
        slots.append(value[whole])
        owner.append(np.searchsorted(ends, at[whole], side="right"))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    runs = (np.concatenate(slots)[order] >> np.uint64(40)).astype(np.int64) % (SLOTS // 2)
    starts = np.searchsorted(owner[order], np.arange(len(words) + 1))
    sums = np.add.reduceat(points * (at.astype(np.uint64) - np.repeat(ends - [len(w) for w in marked], [len(w) for w in marked]).astype(np.uint64)
                                     + np.uint64(7)) * np.uint64(0xD1342543DE82EF95), np.append(0, ends[:-1])) if len(words) else points
    own = ((sums * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % (SLOTS // 2) + SLOTS // 2
    return own, runs, starts


@dataclass
class WordOdds:
    """In how many toxic and clean training texts each slot occurred."""

    toxic: np.ndarray
    clean: np.ndarray
    n_toxic: int
    n_clean: int

    def inputs(self, words: list[str], without: int | None = None) -> np.ndarray:
        """Network inputs of each word; ``without`` leaves out one text of that label (1 toxic, 0 clean)."""
        own, runs, starts = slot_runs(words)
        share = (self.n_toxic + 1) / (self.n_toxic + self.n_clean + 2)
        toxic = lambda s: np.maximum(self.toxic[s] - (without == 1), 0)
        clean = lambda s: np.maximum(self.clean[s] - (without == 0), 0)
        odds = lambda s: np.log((toxic(s) + CAUTION * share) / (clean(s) + CAUTION * (1 - share))) - np.log(share / (1 - share))
        out = np.zeros((len(words), INPUTS), np.float32)
        out[:, 0] = odds(own)
        some = np.flatnonzero(np.diff(starts))
        if len(some):
            values = odds(runs)
            out[some, 1] = np.maximum.reduceat(values, starts[some])
            out[some, 2] = np.add.reduceat(values, starts[some]) / np.diff(starts)[some]
        out[:, 3] = 1
        return out / np.float32(2)


def windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of all windows; every word lies in one, most in two."""
    lengths = np.diff(starts)
    n = np.maximum(-(-(lengths - (WINDOW - STRIDE)) // STRIDE), 1)
    text = np.repeat(np.arange(len(lengths)), n)
    shift = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    return starts[text] + shift, np.minimum(lengths[text] - shift, WINDOW), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


class Network:
    """Bidirectional gated recurrent network with attention pooling and one output."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        make = lambda *shape: (draw.standard_normal(shape) * 0.4).astype(np.float32)
        self.weights = {"attend": make(2 * STATES), "out": make(2 * STATES), "bias": np.zeros(1, np.float32)}
        for side in ("f", "b"):
            self.weights |= {side + "_in": make(INPUTS, 3 * STATES), side + "_gates": make(STATES, 2 * STATES),
                             side + "_new": make(STATES, STATES)}

    def read(self, x: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """States after each step of ``x`` (steps, windows, inputs); ``keep`` also returns what training needs."""
        w, n = self.weights, x.shape[1]
        states, h, steps = np.empty((len(x), n, STATES), np.float32), np.zeros((n, STATES), np.float32), []
        fed = x @ w[side + "_in"]
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            gates = sigmoid(fed[t, :, :2 * STATES] + h @ w[side + "_gates"])
            z, r = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(fed[t, :, 2 * STATES:] + (r * h) @ w[side + "_new"])
            if keep:
                steps.append((t, h, z, r, new))
            h = h + z * (new - h)
            states[t] = h
        return states, steps

    def forward(self, x: np.ndarray, length: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Log-odds of each window; steps past ``length`` have zero inputs and no attention."""
        w = self.weights
        (f, f_steps), (b, b_steps) = self.read(x, "f", keep), self.read(x, "b", keep)
        states = np.concatenate([f, b], 2)
        look = np.where(np.arange(len(x))[:, None] < length, states @ w["attend"], -1e9).astype(np.float32)
        look = np.exp(look - look.max(0))
        look /= look.sum(0)
        pooled = np.einsum("tn,tns->ns", look, states)
        return pooled @ w["out"] + w["bias"], (x, states, look, pooled, f_steps, b_steps)

    def gradients(self, error: np.ndarray, held: tuple) -> dict[str, np.ndarray]:
        """Gradients of the weights, given that of each window's log-odds."""
        w, (x, states, look, pooled, f_steps, b_steps) = self.weights, held
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["bias"][0], grad["out"] = error.sum(), pooled.T @ error
        d_pooled = error[:, None] * w["out"]
        d_look = look * (np.einsum("tns,ns->tn", states, d_pooled) - (pooled * d_pooled).sum(1))
        grad["attend"] = np.einsum("tn,tns->s", d_look, states)
        d_states = look[:, :, None] * d_pooled + d_look[:, :, None] * w["attend"]
        for side, steps, part in (("f", f_steps, slice(0, STATES)), ("b", b_steps, slice(STATES, None))):
            carry = np.zeros_like(steps[0][1])
            for t, h, z, r, new in reversed(steps):
                d = carry + d_states[t, :, part]
                d_new, d_z = d * z * (1 - new * new), d * (new - h) * z * (1 - z)
                d_rh = d_new @ w[side + "_new"].T
                d_gates = np.concatenate([d_z, d_rh * h * r * (1 - r)], 1)
                grad[side + "_new"] += (r * h).T @ d_new
                grad[side + "_gates"] += h.T @ d_gates
                grad[side + "_in"] += x[t].T @ np.concatenate([d_gates, d_new], 1)
                carry = d * (1 - z) + d_rh * r + d_gates @ w[side + "_gates"].T
        return grad


def gather(inputs: np.ndarray, codes: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Network inputs (steps, windows, inputs) of the given windows."""
    step = np.arange(WINDOW)[:, None]
    inside = step < length
    x = inputs[codes[np.where(inside, first + step, 0)]] if len(codes) else np.zeros((*inside.shape, INPUTS), np.float32)
    return x * inside[:, :, None]


def window_odds(network: Network, inputs: np.ndarray, split: SplitTexts, batch: int = 1024) -> tuple[np.ndarray, tuple]:
    """Log-odds of every window of the texts, and the windows."""
    first, length, text = windows(split.starts)
    parts = [network.forward(gather(inputs, split.codes, first[i:i + batch], length[i:i + batch]), length[i:i + batch])[0]
             for i in range(0, len(first), batch)]
    return np.concatenate(parts) if parts else np.empty(0, np.float32), (first, length, text)


@dataclass
class ToxicityModel:
    odds: WordOdds
    network: Network


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 training_docs: int = TRAINING_DOCS, rounds: int = 6, counts: dict | None = None) -> ToxicityModel:
    """Train on about ``training_docs`` texts of each label, whole.

    ``counts`` holds how many texts had each label before any were left out
    (by default, those of ``labelled``); scores are set to that share of toxic texts.

    In every round each text is represented by its window that looks most
    toxic: that is the one that decides its score. Rows without a text or label
    are not used; with no rows at all every text scores as undecided or clean.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.col(key).alias("key")).where(
        "text is not null and label in (0, 1)")
    present = value_counts(rows, "label")
    counts = counts or present
    table = bounded_sample(rows, training_docs, "label", present, "key").select("text", "label").toArrow()
    texts, labels = pa.concat_arrays([*table["text"].chunks, pa.array([], table["text"].type)]), table["label"].to_numpy()
    odds = WordOdds(np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32), int(labels.sum()), int((1 - labels).sum()))
    for begin, end in slices(texts, 1 << 20):
        part = split_texts(texts.slice(begin, end - begin), SPACES, regex=True)
        own, runs, run_starts = slot_runs(part.words)
        for i, y in enumerate(labels[begin:end]):
            used = np.unique(part.codes[part.starts[i]:part.starts[i + 1]])
            found = [own[used], *(runs[run_starts[c]:run_starts[c + 1]] for c in used)]
            (odds.toxic if y else odds.clean)[np.unique(np.concatenate(found))] += 1
    split = split_texts(texts, SPACES, regex=True)
    network, draw = Network(), np.random.default_rng(11)
    # A text's own label is left out of the odds that the network learns from.
    inputs = np.concatenate([np.zeros((0, INPUTS), np.float32), *(
        odds.inputs(split.words[i:i + WORDS_AT_ONCE], label) for label in (0, 1) for i in range(0, len(split.words), WORDS_AT_ONCE))])
    codes = split.codes + np.repeat(labels, np.diff(split.starts)).astype(np.int64) * len(split.words)
    split = SplitTexts(split.starts, codes, split.words)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    first, length, text_of = windows(split.starts)
    score, step = np.zeros(len(first), np.float32), 0
    if len(labels):
        strongest = inputs[codes].max(1)
        score = np.array([strongest[a:a + n].max(initial=0) for a, n in zip(first, length)])
    for _ in range(rounds if len(labels) else 0):
        order = np.lexsort((score, text_of))
        top = order[np.append(text_of[order][1:] != text_of[order][:-1], True)]
        for _ in range(3):
            for some in np.array_split(draw.permutation(top), max(1, len(top) // 128)):
                odd, held = network.forward(gather(inputs, codes, first[some], length[some]), length[some], keep=True)
                grad = network.gradients((sigmoid(odd) - labels[text_of[some]]).astype(np.float32) / len(some), held)
                step += 1
                for k, g in grad.items():
                    mean, square = moments[k]
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    network.weights[k] -= np.float32(0.01) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        score = window_odds(network, inputs, split)[0]
    if odds.n_toxic and odds.n_clean:
        network.weights["bias"] += np.float32(np.log(counts[1] / counts[0]) - np.log(odds.n_toxic / odds.n_clean))
    return ToxicityModel(odds, network)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``: the probability that a whole text is toxic, 0 for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        known = PerWord(lambda words: [x.tobytes() for x in model.odds.inputs(words)])

        def run(texts: pa.Array) -> list:
            split = split_texts(texts, SPACES, regex=True)
            inputs = np.frombuffer(b"".join(known(split.words)), np.float32).reshape(-1, INPUTS)
            odds, (_, _, text_of) = window_odds(model.network, inputs, split)
            top = np.full(len(texts), -np.inf)
            np.maximum.at(top, text_of, odds)
            empty = np.array([not w.strip() for w in split.words])
            blank = np.add.reduceat(~empty[split.codes], split.starts[:-1]) == 0
            return [np.where(blank, 0.0, 1 / (1 + np.exp(-np.clip(top, -60, 60))))]

        return run

    return with_text_columns(docs, text, make, "toxicity double")
