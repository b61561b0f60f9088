"""Valid input of any size or shape gives a result: long values, long chains, odd names."""

import pytest
from pyspark.sql import functions as F

from adreach.functions.text import csv_fields, strip_carriage_return
from adreach.operators.components import connected_components
from adreach.operators.identity import publisher_components
from adreach.operators.sampling import sample_rows
from adreach.operators.splits import read_piece, write_split
from adreach.sources.textfiles import export_lines_from_files


def test_long_quoted_value_and_single_carriage_return(spark):
    long = '"' + "x," * 25_000 + '""' * 1000 + '"'
    df = spark.createDataFrame([(f"a,{long},b\r\r",)], "line string").select(csv_fields(strip_carriage_return(F.col("line"))).alias("f"))
    assert df.first()["f"] == ["a", long, "b\r"]


def test_chain_of_publishers_resolves(spark):
    # Made-up sites: each shares a spelling with the next, the smallest id at one end.
    rows = [(i, f"name {j}") for i in range(1, 151) for j in (i, i + 1)]
    keys = publisher_components(spark.createDataFrame(rows, "site_id long, site_dcm string"))
    assert {r["publisher_key"] for r in keys.collect()} == {1}


def test_components_of_odd_links(spark):
    links = spark.createDataFrame([(5, 4), (4, 5), (7, 7), (None, 1), (9, 8), (8, 4), (20, 21)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(4, 4), (5, 4), (8, 4), (9, 4), (20, 20), (21, 20)}
    assert connected_components(links.limit(0)).count() == 0


def test_null_and_empty_have_pieces_of_their_own(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, "null")], "n int, v string")
    write_split(rows, "v", scratch_dir + "/s")
    for n, value in rows.collect():
        assert [r["n"] for r in read_piece(spark, scratch_dir + "/s", "n int, v string", "v", value).collect()] == [n]


def test_sample_equals_the_smallest_digests(spark):
    rows = spark.range(20_000).selectExpr("id as export_id", "0 as line_no").repartition(9)
    digest = F.md5(F.concat(F.lit("42:"), F.col("export_id"), F.lit(":0")))
    expected = [r["export_id"] for r in rows.orderBy(digest).limit(50).collect()]
    assert [r["export_id"] for r in sample_rows(rows, 50).collect()] == expected


def test_files_with_odd_names_are_matched_and_unknown_ones_reported(spark, scratch_dir):
    (open(f"{scratch_dir}/a b+c%20.csv", "w")).write("one\ntwo\n")
    known = spark.createDataFrame([(1, "in/a b+c%20.csv")], "export_id long, file_name string")
    assert sorted(tuple(r) for r in export_lines_from_files(spark, scratch_dir, known).collect()) == [(1, 1, "one"), (1, 2, "two")]
    with pytest.raises(ValueError, match="registration"):
        export_lines_from_files(spark, scratch_dir, known.limit(0)).count()
