import re
from collections import Counter

from adreach.llm.quality import fit_votes, text_measures, with_verdict
from tests.llm.helpers import ODD_TEXTS, documents


def test_measures_equal_direct_counts(spark):
    texts = [*ODD_TEXTS, "a b c a b c", "a b c d a b c d\na b\na b\n\n\n", "x y z x y", "a a a a", "a b\x0bc\x85d #$%"]
    rows = {r["doc_id"]: r for r in text_measures(documents(spark, texts, "n_words n_lines")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(words, words[1:], words[2:]))
        counts = Counter(triples)
        repeated = {k + j for k, t in enumerate(triples) if counts[t] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = rows[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"], row["n_symbols"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text or ""))), text


def test_votes_part_made_up_junk_from_prose(spark):
    prose = [" ".join(f"{w}{i} and".translate({ord(c): chr(ord(c) + 49) for c in "0123456789"}) for w in "river stone cloud".split()
                      for i in range(k, k + 30)) for k in range(40)]
    junk = [re.sub(r"(\w+)", r"\1%%%", t) for t in prose[:8]] + [t.upper().replace(" ", "!! ") for t in prose[8:12]]
    measured = text_measures(documents(spark, prose + junk + [None, "short"]))
    kept = {r["doc_id"] for r in with_verdict(measured, fit_votes(measured)).where("kept").collect()}
    assert kept == set(range(len(prose)))


def test_plain_words_of_any_script_and_with_figures(spark):
    plain = ["नदी के किनारे गाँव था।", "l'e\u0301te\u0301 « pre\u0300s » c'est-a\u0300-dire", "(12.5% of $3,400), 1999-2004 the \"best result\" so…", "தமிழ் மொழி", "don’t well-known."]
    junk = ["word*** to%%% the&&& | ### NO!!", "a_b = {x} <b>"]
    rows = text_measures(documents(spark, plain + junk)).orderBy("doc_id").collect()
    assert all(r["n_plain_words"] == r["n_words"] for r in rows[:len(plain)])
    assert [r["n_plain_words"] for r in rows[len(plain):]] == [0, 1]


def test_empty_table(spark):
    measured = text_measures(documents(spark, []))
    assert with_verdict(measured, fit_votes(measured)).count() == 0
