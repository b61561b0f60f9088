import random
import re

from adreach.llm import near_duplicates
from adreach.llm.near_duplicates import near_duplicate_classes
from tests.llm.helpers import ODD_TEXTS, documents


def test_classes_and_links_equal_brute_force(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    texts = list(ODD_TEXTS)
    for size in (2, 3, 12, 300):
        base = [word() for _ in range(120)]
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[-1].upper(), texts[-1] + "!"]
    sets, words = [], []
    for text in texts:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        words.append(tuple(w))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4) if w else 0)})
    root, links = list(range(len(texts))), [set() for _ in texts]
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and shared >= 0.8 * (len(a) + len(sets[j]) - shared):
                root[max(find(i), find(j))] = min(find(i), find(j))
                if words[i] != words[j]:
                    links[i].add(words[j])
                    links[j].add(words[i])
    rows = {r["doc_id"]: r for r in near_duplicate_classes(documents(spark, texts, "band n_links")).collect()}
    assert [rows[i]["class_id"] for i in range(len(texts))] == [find(i) for i in range(len(texts))]
    assert [rows[i]["n_links"] for i in range(len(texts))] == [len(x) for x in links]


def test_empty_table_and_repeated_ids(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
    twice = documents(spark, ["a b c d e f g", "other words here"])
    assert {tuple(r)[:3] for r in near_duplicate_classes(twice.union(twice)).collect()} == {(0, 0, 0), (1, 1, 0)}


def test_texts_are_not_stored_again(spark, monkeypatch):
    stored, store = [], near_duplicates.cut_lineage
    monkeypatch.setattr(near_duplicates, "cut_lineage", lambda df: stored.append(df.columns) or store(df))
    assert near_duplicate_classes(documents(spark)).count() == len(ODD_TEXTS)
    assert stored and not any("text" in columns for columns in stored)
