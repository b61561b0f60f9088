import pytest

from adreach.llm.shards import balanced_shards, granted_moves


def place(spark, links, shards=4):
    docs = spark.createDataFrame(list(enumerate(links)), "doc_id long, link string").selectExpr("*", "'own' as shard")
    rows = balanced_shards(docs, "link", shards).collect()
    assert len(rows) == len(links)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    return {r["doc_id"]: r["shard"] for r in rows}


def test_groups_stay_together_where_they_fit(spark):
    links = [f"g{i // 3}" for i in range(30)] + [None] * 10 + [f"own{i}" for i in range(60)]
    shard = place(spark, links)
    assert all(len({shard[3 * g + j] for j in range(3)}) == 1 for g in range(10))


def test_a_group_larger_than_a_shard_fills_whole_shards(spark):
    shard = place(spark, ["big"] * 60 + [None] * 60)
    assert len({shard[i] for i in range(60)}) == 2


@pytest.mark.parametrize("links", [[], ["a"], ["a"] * 7, [None, None, "b", "b"]])
def test_tiny_tables(spark, links):
    place(spark, links)


def test_moves_cancel_out_when_shards_are_full():
    assert granted_moves({(0, 1): 5, (1, 0): 3}, [0, 0]) == {(0, 1): 3, (1, 0): 3}
    assert granted_moves({(0, 1): 5}, [0, 2]) == {(0, 1): 2}
