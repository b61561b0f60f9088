"""Text quality by weak supervision: rules vote, and their agreement tells how far to trust each.

Every rule votes good, bad or abstains on a document. Expectation-maximisation
over the counts of vote patterns estimates how often each rule votes either way
on good and on bad texts; a document's probability of being good follows from
its votes. Only the pattern counts, a table bounded by the rules, leave Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.llm.columns import let

SPACES = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each rule: a name, when it votes bad, when it votes good (else it abstains),
# over the columns of text_measures. A fault is rarely seen by every rule, so
# the absence of one fault is no vote for a text.
RULES = (
    ("plain_words", "n_plain_words < 0.75 * n_words", "n_plain_words >= 0.9 * n_words"),
    ("symbols", "n_symbols > 0.1 * n_words", "false"),
    ("capitals", "n_capitals > 0.4 * word_chars", "false"),
    ("exclamations", "n_exclamations > 0.1 * n_words", "false"),
    ("repeated_words", "n_repeat_words > 0.4 * n_words", "false"),
    ("repeated_lines", "n_dup_lines > 0.3 * n_lines", "false"),
    ("word_length", "word_chars not between 3 * n_words and 12 * n_words", "false"),
)
# Letters with their combining marks, and numbers; between and after them single
# punctuation marks, apostrophes or hyphens, and quotes or brackets around them.
# A quote, dash or stop may also stand alone, as French sets them.
QUOTES = r"[\p{Ps}\p{Pe}\p{Pi}\p{Pf}\"'`]{0,2}+"
STOPS = r"(?:\.\.\.|[.,;:?!/\p{Pd}\u2026\u00b7\u3001\u3002\uff0c\uff1a\uff1b\uff1f\uff01\u060c\u061b\u061f\u06d4\u0964\u0965])?+"
PLAIN_WORD = (rf"^[\p{{Pi}}\p{{Pf}}\p{{Pd}};:?!]$|^{QUOTES}[\u00bf\u00a1]?+(?:[+\u2212\p{{Pd}}]?+\p{{Sc}}?+(?=\p{{N}}))?+"
              rf"(?:[\p{{L}}\p{{M}}\p{{N}}\u200c\u200d]++(?:(?<=\p{{N}})[%\u00b0])?+{QUOTES}{STOPS}{QUOTES})++\p{{Sc}}?+$")


def repeated_window_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the same text.

    Windows are compared by a 64-bit hash whose lowest bits give way to the
    window's place, so that one sort of plain numbers brings equal windows together.
    """

    def positions(w: Column, mask: Column) -> Column:
        marks = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))
        return let(F.sort_array(marks), lambda m: F.sort_array(F.transform(
            F.filter(m, lambda x, j: F.coalesce(x.bitwiseOR(mask) == F.get(m, j - 1).bitwiseOR(mask), F.lit(False))
                     | F.coalesce(x.bitwiseOR(mask) == F.get(m, j + 1).bitwiseOR(mask), F.lit(False))),
            lambda x: x.bitwiseAND(mask))))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, j + 1) - x, F.lit(3).cast("long"))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def count(w: Column) -> Column:
        bits = F.ceil(F.log2(F.size(w).cast("double"))).cast("int")
        return let(F.pow(F.lit(2.0), bits).cast("long") - 1,
                   lambda mask: let(positions(w, mask), covered))

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(count(words))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules look at; a null text has none of anything.

    Columns of ``docs`` that are named like the counts are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    measured = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        F.size(F.filter(w, lambda x: x.rlike(PLAIN_WORD))).cast("long").alias("n_plain_words"),
        repeated_window_words(w).alias("n_repeat_words")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.withColumns({"__words": measured, "__lines": line_counts})
            .withColumns({
                "n_words": F.col("__words.n_words"), "word_chars": F.col("__words.word_chars"),
                "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": F.col("__lines.n_dup_lines"), "n_repeat_words": F.col("__words.n_repeat_words"),
                "n_plain_words": F.col("__words.n_plain_words"), "n_lines": F.col("__lines.n_lines"),
                "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long"),
                "n_exclamations": F.regexp_count(whole, F.lit("!")).cast("long")})
            .drop("__words", "__lines"))


def votes(rules=RULES) -> list[Column]:
    """One column per rule: 1 for good, -1 for bad, 0 for no vote."""
    return [F.expr(f"case when {bad} then -1 when {good} then 1 else 0 end") for _, bad, good in rules]


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of a good text: ``prior``, plus for each rule what its vote (-1, 0, 1) adds."""

    prior: float
    weights: tuple[dict[int, float], ...]

    def probability(self, rules=RULES) -> Column:
        odds = F.lit(self.prior)
        for vote, weight in zip(votes(rules), self.weights):
            odds = odds + F.when(vote == -1, weight[-1]).when(vote == 1, weight[1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-odds))


def fit_votes(measured: DataFrame, rules=RULES, rounds: int = 50) -> VoteModel:
    """Estimate the rules' accuracies from the vote patterns of all documents, without labels.

    Starts from texts with two votes against them as bad, which also fixes which
    class is the good one. An empty table gives the model of equal odds and the starting weights.
    """
    pattern = F.array(*votes(rules))
    counted = [(tuple(r["p"]), r["n"]) for r in
               measured.groupBy(pattern.alias("p")).agg(F.count("*").alias("n")).collect()]
    good = {p: 1 / (1 + math.exp(2 * p.count(-1) - p.count(1) - 1)) for p, _ in counted}
    model = VoteModel(0.0, tuple({-1: -1.0, 0: 0.0, 1: 1.0} for _ in rules))
    for _ in range(rounds if counted else 0):
        total = sum(n for _, n in counted)
        n_good = sum(good[p] * n for p, n in counted)
        weights = []
        for k in range(len(rules)):
            # One imagined document of each kind keeps rare votes from being certain.
            seen = {v: (1 + sum(good[p] * n for p, n in counted if p[k] == v),
                        1 + sum((1 - good[p]) * n for p, n in counted if p[k] == v)) for v in (-1, 0, 1)}
            weight = {v: math.log(a / (n_good + 3)) - math.log(b / (total - n_good + 3)) for v, (a, b) in seen.items()}
            weights.append(weight)
        model = VoteModel(math.log((n_good + 1) / (total - n_good + 1)), tuple(weights))
        for p, _ in counted:
            odds = model.prior + sum(w[v] for w, v in zip(weights, p))
            good[p] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return model


def with_verdict(measured: DataFrame, model: VoteModel, rules=RULES) -> DataFrame:
    """``measured`` with ``quality`` (probability), ``base_failed`` and ``kept``.

    Texts under 50 words, or mostly made of repeated 3-word windows, fail whatever the votes say.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumns({"quality": model.probability(rules), "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
