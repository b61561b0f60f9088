"""Laws the jobs must keep, on small tables built here and on the shared data."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from adreach.operators import filters, identity, markets, positions, revisions, sampling
from adreach.plans import quality
from adreach.sources import delimited, tables
from tests.fixtures import delivery_rows, market_rows


def _odd_tables(spark):
    # Made-up rows with null and variant keys.
    d = delivery_rows(spark, [
        {"export_id": 1, "line_no": 11, "date": "2024-03-01", "campaign": "A", "campaign_id": 1, "site_dcm": "P, Inc",
         "site_id": 10, "designated_market_area_dma": "Boston", "impressions": 5, "clicks": 1},
        {"export_id": 1, "line_no": 12, "date": None, "campaign": "A", "campaign_id": 1, "site_dcm": "P Inc",
         "site_id": 10, "designated_market_area_dma": None, "impressions": None, "clicks": 2},
        {"export_id": 1, "line_no": 12, "date": None, "campaign": "A", "campaign_id": 1, "site_dcm": "P Inc",
         "site_id": 10, "designated_market_area_dma": None, "impressions": None, "clicks": 2},
        {"export_id": 2, "line_no": 11, "date": "03/05/2024", "campaign": "B", "campaign_id": 2, "site_dcm": "Q ",
         "site_id": 11, "designated_market_area_dma": "boston", "impressions": 7, "clicks": 0},
        {"export_id": 2, "line_no": 13, "date": "2024-04-02", "campaign": "B", "campaign_id": 2, "site_dcm": "q",
         "site_id": 12, "designated_market_area_dma": "Denver ", "impressions": 9, "clicks": 9},
    ])
    m = market_rows(spark, [
        {"market_id": "1", "region": "East", "state": "MA", "dma": "Boston", "serviced": "Yes"},
        {"market_id": "2", "region": "East", "state": "NH", "dma": "Boston", "serviced": "No"},
        {"market_id": "3", "region": "West", "state": "CO", "dma": "Denver", "serviced": " Yes"},
    ])
    return d, m


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_in_and_out_of_market_partition_the_rows(spark):
    d, m = _odd_tables(spark)
    inside = markets.in_market_rows(d, m)
    outside = markets.out_of_market_rows(d, m)
    assert _rows(inside.unionByName(outside)) == _rows(d)
    assert inside.count() == 1


def test_no_serviced_market_keeps_everything_out(spark):
    d, m = _odd_tables(spark)
    none = m.where("serviced = 'nothing'")
    assert markets.in_market_rows(d, none).count() == 0
    assert markets.out_of_market_rows(d, none).count() == d.count()


def test_unknown_column_fails_before_reading(spark):
    d, _ = _odd_tables(spark)
    with pytest.raises(ValueError):
        filters.filter_equals(d, "no_such_column", "x")
    with pytest.raises(ValueError):
        filters.filter_month(d, "2024-3")


def test_row_at_large_n_path_matches_sort(spark):
    d, _ = _odd_tables(spark)
    ordered = [tuple(r) for r in d.orderBy("export_id", "line_no").collect()]
    for n in range(0, len(ordered) + 2):
        fast = [tuple(r) for r in filters.row_at(d, n).collect()]
        located = [tuple(r) for r in positions.locate_position(d, n, ("export_id", "line_no")).collect()] if n >= 1 else []
        want = [ordered[n - 1]] if 1 <= n <= len(ordered) else []
        assert fast == want
        assert located == want


def test_row_at_located_on_shared_data(spark, data_root):
    d = tables.delivery(spark, os.path.join(data_root, "sf0.01"))
    for n in (1, 999, 4321):
        want = [tuple(r) for r in d.orderBy("export_id", "line_no").offset(n - 1).limit(1).collect()]
        got = [tuple(r) for r in positions.locate_position(d, n, ("export_id", "line_no")).collect()]
        assert got == want


def test_latest_revision_is_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    d, e = tables.delivery(spark, data_dir), tables.exports(spark, data_dir)
    once = revisions.latest_revision_rows(d, e)
    twice = revisions.latest_revision_rows(once, e)
    assert _rows(once) == _rows(twice)


def test_merge_is_idempotent_and_order_free(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    d, e = tables.delivery(spark, data_dir), tables.exports(spark, data_dir)
    cols = tables.column_names(tables.PARSED_SCHEMA)
    source = d.where("line_no % 3 = 0").select(*cols).withColumn("impressions", F.col("impressions") + 1)
    once = revisions.merge_latest(d, source, e, cols)
    twice = revisions.merge_latest(once, source, e, cols)
    reordered = revisions.merge_latest(d, source.orderBy(F.desc("line_no")), e, cols)
    assert _rows(once) == _rows(twice) == _rows(reordered)


def test_split_pieces_reassemble_the_table(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch_dir, "split")
    summary = quality.split_by_month(spark, data_dir, out)
    pieces = spark.read.schema(tables.DELIVERY_SCHEMA + ", month string").parquet(out)
    assert pieces.count() == tables.delivery(spark, data_dir).count()
    assert summary.agg(F.sum("rows")).first()[0] == tables.delivery(spark, data_dir).count()
    march = pieces.where(F.col("month") == "2024-03").drop("month", "piece")
    assert _rows(march) == _rows(filters.filter_month(tables.delivery(spark, data_dir), "2024-03"))


def test_csv_round_trip_keeps_odd_text(spark, scratch_dir):
    # Made-up values with commas, quotes, accents, edge spaces, empty text and nulls.
    d = delivery_rows(spark, [
        {"export_id": 1, "line_no": 11, "campaign": 'Fall "Hot", 2024', "site_dcm": " Río, S.A. ",
         "placement": "", "impressions": 3, "media_cost": 1.25},
        {"export_id": 1, "line_no": 12, "campaign": "x", "site_dcm": None, "impressions": None, "media_cost": None},
    ])
    data, sidecar = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "meta")
    delimited.write_headerless_csv(d, data, sidecar)
    types = {n: t for n, t in (p.strip().split(" ", 1) for p in tables.DELIVERY_SCHEMA.split(","))}
    back = delimited.read_headerless_csv(spark, data, sidecar, types)
    assert back.columns == d.columns
    assert _rows(back) == _rows(d)


@pytest.mark.parametrize("compression", ["gzip", None])
def test_csv_keeps_line_breaks_in_text(spark, scratch_dir, compression):
    # Made-up names that could break a record.
    names = [None, "", " edge ", "#x", "A\nB", "A\rB", "A\r\nB\n", "a,b", 'say "hi"', '"', "back\\slash", "\n", 'x\n"\n,']
    df = spark.createDataFrame([(n, i, n) for i, n in enumerate(names)], "first string, n long, last string").repartition(3)
    paths = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "meta")
    delimited.write_headerless_csv(df, *paths, compression)
    assert _rows(delimited.read_headerless_csv(spark, *paths, {"n": "long"})) == _rows(df)


def test_csv_files_with_windows_line_ends(spark, scratch_dir):
    data, meta = os.path.join(scratch_dir, "data.csv"), os.path.join(scratch_dir, "meta.csv")
    with open(data, "wb") as f:
        f.write(b'"a\r\nb",1\r\nc,2\r\n')
    with open(meta, "w") as f:
        f.write("name,n\n")
    assert _rows(delimited.read_headerless_csv(spark, data, meta, {"n": "long"})) == [("a\r\nb", 1), ("c", 2)]


def test_report_leaves_a_leading_number_sign_plain(spark, scratch_dir):
    from adreach.operators.report import REPORT_SCHEMA

    report = spark.createDataFrame([("#1", "A\nB", "p", None, *range(12))], REPORT_SCHEMA)
    path = os.path.join(scratch_dir, "report")
    delimited.write_report_tsv(report, path)
    assert delimited.report_records(spark, path).first()["record"].startswith('#1\t"A\nB"\tp\t\t0')
    assert _rows(delimited.read_report_tsv(spark, path, REPORT_SCHEMA)) == _rows(report)


def test_report_tsv_round_trip(spark, data_root, scratch_dir):
    from adreach.operators.report import snapshot_monthly
    from adreach.operators.report import REPORT_SCHEMA

    data_dir = os.path.join(data_root, "odd")
    report = snapshot_monthly(tables.delivery(spark, data_dir), tables.markets(spark, data_dir))
    path = os.path.join(scratch_dir, "report")
    delimited.write_report_tsv(report, path)
    back = delimited.read_report_tsv(spark, path, REPORT_SCHEMA)
    assert _rows(back) == _rows(report)
    first = open(os.path.join(path, sorted(f for f in os.listdir(path) if f.startswith("part-"))[0])).readline()
    assert first.rstrip("\n").split("\t") == report.columns


def test_sample_is_exact_size_and_repeatable(spark, data_root):
    d = tables.delivery(spark, os.path.join(data_root, "sf0.01"))
    a = [tuple(r) for r in sampling.sample_rows(d, 750, 42).collect()]
    b = [tuple(r) for r in sampling.sample_rows(d, 750, 42).collect()]
    assert len(a) == 750 and a == b
    small = d.limit(10)
    assert sampling.sample_rows(small, 750, 42).count() == 10


def test_publisher_components_match_union_find(spark):
    # Made-up publisher spellings: 1 and 2 share a name, 2 and 3 share another, 4 is alone.
    d = delivery_rows(spark, [
        {"export_id": 1, "line_no": 1, "site_id": 1, "site_dcm": "Acme, Inc"},
        {"export_id": 1, "line_no": 2, "site_id": 2, "site_dcm": "ACME INC "},
        {"export_id": 1, "line_no": 3, "site_id": 2, "site_dcm": "Beta  Media"},
        {"export_id": 1, "line_no": 4, "site_id": 3, "site_dcm": "beta media"},
        {"export_id": 1, "line_no": 5, "site_id": 4, "site_dcm": "Gamma"},
        {"export_id": 1, "line_no": 6, "site_id": 5, "site_dcm": '"Gamma"'},
        {"export_id": 1, "line_no": 7, "site_id": 6, "site_dcm": "Delta"},
    ])
    got = {r["site_id"]: (r["publisher_key"], r["spellings"]) for r in identity.publisher_components(d).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    assert got[2][1] == ["ACME INC ", "Beta  Media"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publisher_components_on_shared_data(spark, data_root, folder):
    path = os.path.join(data_root, folder, "delivery_report.parquet")
    edges = duckdb.sql(
        f"SELECT DISTINCT site_id, trim(regexp_replace(lower(translate(site_dcm, ',\"', '')), ' +', ' ', 'g')) AS n "
        f"FROM '{path}'"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for site, name in edges:
        a, b = find(("s", site)), find(("n", name))
        if a != b:
            parent[a] = b
    groups = {}
    for site, _ in edges:
        groups.setdefault(find(("s", site)), set()).add(site)
    want = {s: min(g) for g in groups.values() for s in g}
    got = {r["site_id"]: r["publisher_key"] for r in identity.publisher_components(
        spark.read.parquet(path)).collect()}
    assert got == want


def test_merge_matches_a_pandas_upsert(spark, data_root, scratch_dir):
    from adreach.plans.exports import read_ingested

    data_dir = os.path.join(data_root, "sf0.001")
    merged = quality.merge_new_exports(spark, data_dir, os.path.join(scratch_dir, "merge"))
    cols = tables.column_names(tables.PARSED_SCHEMA)
    ingest_path = [
        r["path"] for r in spark.read.json(os.path.join(scratch_dir, "merge", "ingest", "_commits")).collect()
    ][0]
    source = read_ingested(spark, ingest_path).toPandas()
    target = tables.delivery(spark, data_dir).select(*cols).toPandas()
    regs = tables.exports(spark, data_dir).select("export_id", "exported_at").distinct().toPandas()
    import pandas as pd

    both = pd.concat([target, source], ignore_index=True).merge(regs, on="export_id", how="left")
    key = ["date", "campaign_id", "site_id", "placement_id", "designated_market_area_dma"]
    both = both.sort_values(["exported_at", "export_id", "line_no"], na_position="first", kind="mergesort")
    latest = both.groupby(key, dropna=False, sort=False).tail(1)[cols]
    want = sorted((tuple(None if pd.isna(v) else v for v in row) for row in latest.itertuples(index=False)), key=repr)
    got = sorted((tuple(r) for r in merged.collect()), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_validation_splits_lines_into_clean_and_quarantine(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch_dir, "checked")
    failed = quality.validate_delivery_rows(spark, data_dir, out)
    stored = spark.read.parquet(os.path.join(out, "lines"))
    clean = stored.where(F.col("status") == "clean")
    lines = tables.delivery(spark, data_dir).select("export_id", "line_no").distinct()
    assert clean.count() + failed.count() == lines.count()
    assert clean.where(F.size("reasons") > 0).count() == 0
    assert failed.where(F.size("reasons") == 0).count() == 0
    keys = clean.select("export_id", "line_no").unionByName(failed.select("export_id", "line_no"))
    assert keys.distinct().count() == lines.count()
