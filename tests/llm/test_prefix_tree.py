import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

import adreach.llm.prefix_tree as prefix_tree_module
from adreach.llm.prefix_tree import prefix_tree


def found(spark, turns, ids):
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "'own' as depth", "1 as words")
    rows = prefix_tree(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    return sorted(tuple(r) for r in rows)


def every_prefix(turns, ids):
    """The same rows by listing every beginning of every conversation."""
    talks = {i: [] for i in ids if i is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(rows)] for c, rows in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below, convs = children[node], members[node]
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = (len(convs) - 1) * words + sum(saved[b] for b in below)
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(below), leaves[node],
                    saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("part_arcs", [1_000_000, 20])
def test_equals_listing_every_prefix(spark, monkeypatch, part_arcs):
    monkeypatch.setattr(prefix_tree_module, "PART_ARCS", part_arcs)
    draw = np.random.default_rng(4)
    # Made-up turns of few different texts, so that conversations share beginnings of many lengths.
    turns = [(conv, turn, ["user", "assistant"][turn % 2], "a b  c"[:int(draw.integers(1, 7))])
             for conv in range(60) for turn in range(int(draw.integers(0, 7)))]
    assert found(spark, turns, range(60)) == every_prefix(turns, range(60))


@pytest.mark.parametrize("turns, ids", [
    ([], []),
    ([], [3, 1, None]),
    ([(1, 0, "user", "a")], [1]),
    ([(c, t, "user", "same text") for c in range(30) for t in range(3)], range(30)),
    ([(1, None, None, None), (1, None, "", ""), (1, 0, "user", "x"), (2, 5, None, None), (None, 1, "user", "y")], [1, 2, None]),
    ([(7, t, "user", f"long {t}") for t in range(300)] + [(8, t, "user", f"long {t}") for t in range(200)], [7, 8, 9]),
    ([(1, 0, "user", "x")] * 2 + [(2, 0, "user", "x"), (2, 1, "user", "x")], [1, 1, 2]),
], ids=["empty", "no turns", "one turn", "all equal", "nulls", "long", "repeated rows"])
def test_odd_conversations(spark, turns, ids):
    assert found(spark, turns, ids) == every_prefix(turns, ids)
