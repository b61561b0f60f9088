import re
import time

import pytest

from adreach.llm import decontamination
from adreach.llm.decontamination import benchmark_hits
from tests.llm.helpers import ODD_TEXTS, documents

ITEM = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"


def brute(texts, items):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for text in texts:
        words, hit, found = find(text), set(), set()
        for name, item in items:
            item = find(item)
            for k in range(max(1, len(item) - 12) if item else 0):
                window = item[k:k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(name)} - {"None"}
        yield len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def check(spark, texts, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = {r["doc_id"]: r for r in benchmark_hits(documents(spark, texts, "word start n_words"), table).collect()}
    for i, expected in enumerate(brute(texts, items)):
        assert tuple(rows[i])[1:] == expected, texts[i]


@pytest.mark.parametrize("broadcast_windows", [200_000, 0])
def test_windows_short_items_overlaps_and_odd_rows(spark, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    texts = [*ODD_TEXTS, ITEM.upper(), "so " + ITEM + " end " * 10, ITEM[:60], "nu xi nu xi omicron", (ITEM + ", ") * 3,
             "filler " * 400 + ITEM, ITEM.replace("kappa", "other")]
    check(spark, texts, [(1, ITEM), (2, "nu xi"), (2, "nu xi"), (3, ""), (4, None), (None, "lazy dog"), (10, ITEM + " pi rho")])


def test_long_texts_meet_a_large_benchmark_in_time(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    texts = [" ".join(f"w{(i * k) % 997}" for i in range(10_000)) + " " + ITEM for k in range(1, 21)]
    table = spark.createDataFrame([(1, ITEM), (2, "w5 w10 w15")], "item_id long, text string")
    began = time.monotonic()
    assert benchmark_hits(documents(spark, texts), table).agg({"n_hit": "min"}).first()[0] >= 14
    assert time.monotonic() - began < 60


def test_empty_tables(spark):
    check(spark, ODD_TEXTS, [])
    check(spark, [], [(1, ITEM)])
