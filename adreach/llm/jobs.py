"""The text jobs over a data folder: each applies one operator to a whole table.

A data folder holds ``documents`` (doc_id, text, ...), ``benchmark`` (item_id,
text), ``labels`` (doc_id, toxic, ...), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from hashlib import sha256
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.llm import (
    chat, decontamination, languages, merge_tree, near_duplicates, page_text, quality, shards, token_files, top_matches, toxicity,
    whitening,
)
from adreach.llm.texts import bounded_sample, value_counts, with_text_columns
from adreach.llm.vectors import whole_vectors
from adreach.operators.joins import bounded_broadcast
from adreach.session import cut_lineage, fresh_dir
from adreach.sources.tables import read_table


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as packed token ids and read them back.

    One row per document: where its ids start in the corpus, how many they are
    (with the end id) and their checksum.
    """
    out = out_dir or fresh_dir(spark, "token_ids")
    path = tokenizer_file or tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), out, path, end_id=0, vocabulary=50_257)
    return token_files.unpacked_checksums(token_files.read_token_files(spark, out))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_file)


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: token count, digest of the ids (32-bit integers) and of the text they decode to."""
    path = tokenizer_file or tokenizer_path("word_bpe_49k.json")

    def make():
        bpe = merge_tree.codec(path)

        def run(texts: pa.Array) -> list:
            ids, starts = bpe.encode(texts)
            data = memoryview(ids.astype("<u4").tobytes())
            return [np.diff(starts), [sha256(data[4 * a:4 * b]).hexdigest() for a, b in zip(starts, starts[1:])],
                    [sha256(t.as_buffer()).hexdigest() for t in bpe.decode(ids, starts)]]

        return run

    return with_text_columns(docs.select("doc_id", "text"), "text", make,
                             "n_tokens long, ids_sha256 string, decoded_sha256 string").drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that lie in benchmark passages and the items they come from."""
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the measures that the quality rules use and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = cut_lineage(quality.text_measures(docs).drop("text"))
    return quality.with_verdict(measured, quality.fit_votes(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Deal all documents to shards of equal row counts, copies of a text together where they fit."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("same_text"))
    return shards.balanced_shards(docs, "same_text", n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its class of near-duplicates and its number of links to different texts."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.fit_languages(docs.where(~held_out))
    found = languages.with_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known = labels.where(~held_out & F.col("toxic").isin(0, 1))
    counts = value_counts(known, "toxic")
    chosen = bounded_sample(known, toxicity.TRAINING_DOCS, "toxic", counts, "doc_id")
    model = toxicity.fit_toxicity(docs.join(bounded_broadcast(chosen), "doc_id"), counts=counts)
    found = toxicity.with_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def formatted_conversations(turns: DataFrame, out_dir: str | None = None, tokenizer_file: str | None = None) -> DataFrame:
    """Store all conversations as token ids with their loss masks and read them back as digests."""
    spark, path = turns.sparkSession, tokenizer_file or tokenizer_path("byte_bpe_50k.json")
    out = out_dir or fresh_dir(spark, "conversations")
    turns = turns.select("conv_id", "turn", "role", "text")
    chat.with_turn_tokens(turns, path).drop("role", "text").write.parquet(out)
    return chat.conversation_digests(spark.read.parquet(out), path)


def similar_vectors(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """For each embedding whose id is divisible by ``every``, the ``k`` others with the highest inner products.

    Components are taken in steps of 1/256, so that scores are exact whole numbers.
    """
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("x")), "x", 256)
    return top_matches.top_matches(vectors, F.col("id") % every == 0, k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """Every embedding on the main components of all distinct embeddings, each scaled to unit variance.

    Entries are taken in steps of 1/64 from a base of a million; the fit counts equal vectors once.
    """
    vectors = cut_lineage(whole_vectors(read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").alias("x")), "x", 64, 1_000_000))
    return whitening.whitened_rows(vectors, whitening.fit_whitening(vectors, "x", components), "vec_id")
