"""Turn raw documents into clean token ids, one stored table per stage.

``run`` applies the stages to the ``documents`` of a data folder. Every stage
is a function of (spark, docs, data folder) that works on all documents its
predecessor kept; its result is written to the shared folder and read again,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm import decontamination, jobs, languages, merge_tree, near_duplicates, quality
from adreach.operators.joins import drop_listed, keep_listed
from adreach.session import cut_lineage, fresh_dir
from adreach.sources.tables import read_table

# A document stays if one language has at least this share of its letters.
MAIN_LANGUAGE_SHARE = 0.5
# A letter's mean log-likelihood may lie this far below the usual one of its language.
# Learned languages stay near 0; texts in one that was never learned fall 3 to 8 below.
LEAST_LIKENESS = -2.0


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules together judge bad; null and very short texts go.

    The measures are stored beside the rows, as both the fit and the verdict read them.
    """
    out = fresh_dir(spark, "text_measures")
    quality.text_measures(docs.select(F.struct("*").alias("__row"), "text")).drop("text").write.parquet(out)
    measured = spark.read.parquet(out)
    return quality.with_verdict(measured, quality.fit_votes(measured)).where("kept").select("__row.*")


def keep_one_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, without a language of half the letters, or in a language never learned."""
    rows = docs.select(F.struct("*").alias("__row"), "text")
    found = languages.with_languages(rows, languages.fit_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MAIN_LANGUAGE_SHARE)
                       & (F.col("likeness") >= LEAST_LIKENESS)).select("__row.*")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Keep one row of every doc_id, the least when written as JSON; rows without an id all stay."""
    repeated = cut_lineage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    least = keep_listed(docs, "doc_id", repeated).groupBy("doc_id").agg(F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("__row"))
    return drop_listed(docs, "doc_id", repeated).unionByName(least.select("__row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-duplicates, and one row of every id.

    Rows without an id cannot be told apart by it: they are not compared and all stay.
    """
    docs = one_row_per_id(docs)
    classes = near_duplicates.near_duplicate_classes(docs)
    return drop_listed(docs, "doc_id", classes.where("doc_id <> class_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return drop_listed(docs, "doc_id", hits.where("contaminated").select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left: the token ids of every document."""
    ids = merge_tree.with_token_ids(docs.select("doc_id", "text"), jobs.tokenizer_path("word_bpe_49k.json"))
    return ids.select("doc_id", "token_ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("language identification", keep_one_language),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        out = fresh_dir(spark, "pipeline")
        stage(spark, docs, data_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
