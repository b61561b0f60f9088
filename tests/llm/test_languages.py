import numpy as np
import pytest

from adreach.llm.languages import best_paths, fit_languages, with_languages
from adreach.sources.tables import read_table
from tests.llm.helpers import ODD_TEXTS, documents


@pytest.mark.parametrize("languages", [1, 3, 129, 300])
def test_paths_among_any_number_of_languages(languages):
    scores = np.zeros((6, languages), np.float32)
    scores[:3, -1], scores[3:, 0] = 9, 9
    assert best_paths(scores, np.array([0, 6]), 1.0).tolist() == [languages - 1] * 3 + [0] * 3


def test_held_out_accuracy(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents").where("lang is not null and text is not null")
    model = fit_languages(docs.where("doc_id % 3 <> 0"))
    right = with_languages(docs.where("doc_id % 3 = 0"), model).selectExpr("avg(cast(lang = lang_pred as int)) as share").first()
    assert right["share"] > 0.97


def test_mixed_text_is_cut_where_the_language_changes(spark):
    lines = {"en": "the house is by the water and the trees are green with rain", "de": "das haus steht nicht bei dem wasser und der baum ist schön"}
    docs = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(lines.items())], "doc_id long, text string, lang string")
    mixed = documents(spark, [f"{lines['en']} {lines['de']}"])
    row = with_languages(mixed, fit_languages(docs), penalty=4.0).first()
    assert [s["lang"] for s in row["lang_spans"]] == ["en", "de"] and abs(row["lang_spans"][0]["stop"] - 13) <= 1


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rows = [(i, f"the house is by the water and tree {i}", "en") for i in range(3000)] + [(3000, "das haus steht nicht bei dem wasser", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, training_docs=20)
    assert model.names == ("de", "en")
    assert with_languages(docs.where("doc_id = 3000"), model).first()["lang_pred"] == "de"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, "de"), (3, "x", None)], "doc_id long, text string, lang string")
    for model in (fit_languages(docs), fit_languages(docs.limit(0))):
        rows = {r["doc_id"]: r for r in with_languages(documents(spark, extra="score source"), model).collect()}
        assert len(rows) == len(ODD_TEXTS) and rows[0]["source"] == "own"
        assert [rows[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
        assert all(0 <= r["score"] <= 1 for r in rows.values())
        assert with_languages(documents(spark, []), model).count() == 0
