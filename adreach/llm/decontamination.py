"""Find benchmark passages in training documents by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words. A document holds a
window only if it holds every word of it, so one necessary word per window is
enough to find all candidates; the rarest word of the corpus gives the fewest.
Each candidate's place follows from the word's place in the window, must lie
inside the document, and is verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adreach.operators.joins import bounded_broadcast
from adreach.session import cut_lineage

WINDOW_WORDS = 13
# A document is contaminated when at least one word in this many is in a benchmark passage.
HIT_SHARE = 20
# Benchmark tables up to this many windows are sent to every executor.
BROADCAST_WINDOWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    parts = F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text",
                      size: int = WINDOW_WORDS) -> DataFrame:
    """Each item's distinct windows of ``size`` words; an item of fewer words is one window."""
    words = items.select(F.col(item_id).alias("item_id"), ascii_words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window")).distinct())


def rarest_words(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the word of each that the corpus holds least often, and its offset.

    ``documents`` has a column ``words``. Words the corpus lacks come first.
    """
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    used = (documents.select(F.explode_outer("words").alias("word"))
            .join(bounded_broadcast(vocabulary), "word").groupBy("word").agg(F.count("*").alias("uses")))
    places = windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
    first = Window.partitionBy("item_id", "window").orderBy(F.coalesce("uses", F.lit(0)), "word", "offset")
    return (places.join(used, "word", "left").withColumn("__order", F.row_number().over(first))
            .where("__order = 1").drop("__order", "uses"))


def covered_words(spans: Column) -> Column:
    """Number of positions in the union of [start, stop) spans."""
    begin = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans), begin,
        lambda s, x: F.struct(F.greatest(s["reach"], x["stop"]).alias("reach"),
                              (s["n"] + F.greatest(x["stop"] - F.greatest(x["start"], s["reach"]), F.lit(0))).alias("n")),
        lambda s: s["n"])


def is_hit(start: Column) -> Column:
    """Whether a window stands in ``words`` from ``start`` on."""
    return F.coalesce((start >= 0) & (start + F.col("len") <= F.col("n_words"))
                      & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("len")) == F.col("window")), F.lit(False))


def as_found(rows: DataFrame, start: Column) -> DataFrame:
    """Item and span of hits; other rows keep their document alone."""
    return rows.select("doc_id", "n_words", F.when(F.col("hit"), F.col("item_id")).alias("item_id"),
                       F.when(F.col("hit"), F.struct(start.alias("start"), (start + F.col("len")).alias("stop"))).alias("span"))


def hits_of_few_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Every executor holds all windows, so texts stay where they are."""
    start = F.col("place") - F.col("offset")
    # The outer explode keeps one row of every document, with or without words or hits.
    rows = (documents.select("doc_id", "words", "n_words", F.posexplode_outer("words").alias("place", "word"))
            .join(F.broadcast(windows), "word", "left").withColumn("hit", is_hit(start)))
    return as_found(rows.where(F.col("hit") | (F.coalesce("place", F.lit(0)) == 0)), start)


def hits_of_many_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Words meet windows without their texts; each text then comes once to the places to verify."""
    start = F.col("place") - F.col("offset")
    places = (documents.select("doc_id", "n_words", F.posexplode("words").alias("place", "word")).join(windows, "word")
              .where((start >= 0) & (start + F.col("len") <= F.col("n_words")))
              .select(F.col("doc_id").alias("__doc"), start.alias("start"), "len", "window", "item_id"))
    rows = documents.join(places, F.col("doc_id").eqNullSafe(F.col("__doc")), "left").withColumn("hit", is_hit(F.col("start")))
    return as_found(rows, F.col("start"))


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside benchmark passages), ``items`` and ``contaminated``.

    A text that is null or has no words has no hits. Rows that repeat a document
    count once, and so do repeated items; an item without an id still marks its
    words but is not listed. An empty benchmark leaves every document clean.
    """
    documents = docs.select(F.col(doc_id).alias("doc_id"), ascii_words(F.col(text)).alias("words"))
    windows = cut_lineage(rarest_words(documents, benchmark_windows(items, item_id, item_text, size)))
    windows = windows.withColumn("len", F.size("window"))
    few = windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    found = (hits_of_few_windows if few else hits_of_many_windows)(documents.withColumn("n_words", F.size("words")), windows)
    per_doc = found.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), covered_words(F.collect_set("span")).alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return per_doc.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))
