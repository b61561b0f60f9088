from pyspark.sql import functions as F

import corpus_pipeline
from adreach.llm.merge_tree import codec
from adreach.session import cut_lineage
from adreach.sources.tables import read_table
from tests.llm.helpers import documents, tokenizer


def test_each_stage_filters_and_the_last_encodes(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, small_dir))
        assert docs.columns == columns and 0 < docs.count() <= left, name
        left = docs.count()
    assert corpus_pipeline.run(spark, small_dir).count() == left


def test_result_holds_the_token_ids(spark):
    rows = corpus_pipeline.encode(spark, documents(spark, ["The quick brown fox", "jumps"]), "").orderBy("doc_id").collect()
    tokens = codec(tokenizer("word_bpe_49k.json")).tokens
    assert ["".join(tokens[i] for i in r["token_ids"]).replace("</w>", " ") for r in rows] == ["the quick brown fox ", "jumps "]


def test_texts_of_unknown_or_no_main_language_are_dropped(spark):
    # Made-up sentences; the Finnish one has no label, so its language is never learned.
    en = "the house is by the water and the trees are green with rain while people walk along the river"
    de = "das haus steht nicht bei dem wasser und der baum ist schön wenn die leute durch den wald gehen"
    fr = "la maison est près de la rivière et les arbres sont verts quand les gens marchent dans la forêt"
    fi = "talo seisoo järven rannalla ja puut ovat vihreitä kun ihmiset kävelevät metsän läpi kotiin"
    docs = spark.createDataFrame([(1, en, "en"), (2, de, "de"), (3, fr, "fr"), (4, fi, None), (5, f"{en} {de} {fr}", None)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_language(spark, docs, "").collect()} == {1, 2, 3}


def test_rows_loaded_twice_stay_once(spark):
    texts = ["one two three four five six seven", "the path follows the stream for an hour"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (None, texts[1]), (None, texts[1])],
                                 "doc_id long, text string")
    kept = [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [1, 3, None, None]


def test_rows_with_map_columns_pass_the_filters(spark):
    docs = documents(spark, ["one two three four five six seven"] * 2).withColumns({
        "doc_id": F.lit(1).cast("long"), "tags": F.create_map(F.lit("a"), F.col("doc_id"))})
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 1
    assert corpus_pipeline.keep_good_texts(spark, docs, "").columns == docs.columns
