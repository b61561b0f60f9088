"""Stored report records, restated figures, repaired market names and files with display headers."""

import os

import duckdb

from adreach.operators import markets, report
from adreach.operators.identity import rows_of_publisher
from adreach.operators.report import REPORT_SCHEMA
from adreach.plans import exports, quality, reports
from adreach.sources import tables, versioned
from adreach.sources.delimited import report_records, write_report_tsv
from tests.oracle import rows_of_duck, rows_of_spark

# Made-up names that could break a tab-separated record.
ODD_NAMES = [None, "", " edge ", "#note", "A\nB", "A\rB", "A\r\nB\n", "a\tb", "a,b", 'say "hi"', '"', "back\\slash", "é ", "\u0001"]


def _field(value):
    if value is None:
        return ""
    if value == "" or any(c in value for c in '\t"\n\r'):
        return '"' + value.replace('"', '""') + '"'
    return value


def test_records_hold_every_name_as_written(spark, scratch_dir):
    rows = [("2024-01", name, "p", None, *range(12)) for name in ODD_NAMES]
    path = os.path.join(scratch_dir, "report")
    write_report_tsv(spark.createDataFrame(rows, REPORT_SCHEMA).repartition(5), path)
    got = [tuple(r) for r in report_records(spark, path).orderBy("position").collect()]
    ordered = sorted(ODD_NAMES, key=lambda n: (n is not None, n or ""))
    numbers = "\t".join(str(i) for i in range(12))
    assert got == [(i + 1, f"2024-01\t{_field(n)}\tp\t\t{numbers}") for i, n in enumerate(ordered)]


def test_second_run_replaces_the_stored_report(spark, small_dir, scratch_dir):
    first = reports.report_tsv_output(spark, small_dir, scratch_dir).count()
    earlier = versioned.current_version(spark, scratch_dir)
    assert reports.report_tsv_output(spark, small_dir, scratch_dir).count() == first
    assert versioned.current_version(spark, scratch_dir) != earlier


def test_restatements(spark):
    old = spark.createDataFrame([(None, "a", "p", "m", *[1] * 12), ("2024-01", "gone", "p", "m", *[0] * 12)], REPORT_SCHEMA)
    new = spark.createDataFrame([(None, "a", "p", "m", 5, *[1] * 11)], REPORT_SCHEMA)
    got = rows_of_spark(report.restatements(old, new))
    assert (None, "a", "p", "m", "total_imps", 1, 5) in got
    gone = [r for r in got if r[1] == "gone"]
    assert len(got) == 13 and len(gone) == 12 and all(r[5:] == (0, None) for r in gone)
    assert report.restatements(old, old).count() == 0


def test_restatements_compare_only_what_the_report_reads(spark, small_dir, scratch_dir, monkeypatch):
    compared, latest = [], reports.latest_revision_rows
    monkeypatch.setattr(reports, "latest_revision_rows", lambda rows, exports: compared.append(rows) or latest(rows, exports))
    got = rows_of_spark(reports.report_restatements(spark, small_dir, scratch_dir))
    assert not {"placement", "media_cost", "viewable_impressions"} & set(compared[0].columns)
    whole = report.snapshot_monthly(latest(tables.delivery(spark, small_dir), tables.exports(spark, small_dir)), tables.markets(spark, small_dir))
    new = report.snapshot_monthly(versioned.read_current(spark, f"{scratch_dir}/merge/delivery", tables.PARSED_SCHEMA), tables.markets(spark, small_dir))
    assert got == rows_of_spark(report.restatements(whole, new))


def test_refreshed_report_is_the_report_of_the_merged_rows(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    got = rows_of_spark(reports.refresh_monthly_report(spark, folder, scratch_dir))
    assert rows_of_spark(reports.refresh_monthly_report(spark, folder, scratch_dir)) == got
    con = duckdb.connect()
    merged = versioned.current_version(spark, f"{scratch_dir}/merge/delivery").removeprefix("file:")
    con.execute(f"CREATE VIEW delivery_report AS SELECT * FROM read_parquet('{merged}/*.parquet')")
    con.execute(f"CREATE VIEW dma_markets AS SELECT * FROM read_parquet('{folder}/dma_markets.parquet')")
    assert got == rows_of_duck(con, reports.MONTHLY_SNAPSHOT_SQL)


def test_repaired_names_need_exactly_one_listed_name(spark):
    listings = spark.createDataFrame([("New York", "Yes"), ("Reno", "No"), ("reno ", "Yes"), ("Älm", "Yes")], "dma string, serviced string")
    seen = spark.createDataFrame([(n,) for n in ("new\t york ", "New York", "RENO", "Alm", "ÄLM", "", None)], "name string")
    assert rows_of_spark(markets.repaired_names(seen, listings)) == [("new\t york ", "New York"), ("ÄLM", "Älm")]


def test_market_names_by_position(spark):
    lines = ['1,West,NV,,"Reno, NV",811,PT,Yes', '2,West,NV,Sub,Reno,811,PT,Yes', '3,West,NV,,Reno,811,PT,', '4,"",x', ""]
    got = markets.positional_market_names(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert rows_of_spark(got) == [("Reno", True), ("Reno NV", True)]


def test_files_with_display_headers(spark, scratch_dir):
    # Made-up export files: one per header layout, one whose names clean alike.
    files = {1: 'Clicks,Date,Site (DCM),Extra\r\n"1,026",2024-01-01,"A, ""B""",x\r\n\r\n1,2\r\nn/a,,"",y\r\n', 2: "Date,date\n2024-01-01,2\n",
             -3: "Site (DFA),Media Cost\nZ,1.5\nZ,1.5\n", 4: ""}
    for export_id, text in files.items():
        os.makedirs(f"{scratch_dir}/in/export_id={export_id}")
        with open(f"{scratch_dir}/in/export_id={export_id}/a file.txt", "w", newline="") as f:
            f.write(text)
    out = f"{scratch_dir}/out"
    got = exports.load_display_header_files(spark, f"{scratch_dir}/in", out)
    assert len(got.columns) == 22
    assert rows_of_spark(got.select("export_id", "date", "site_dcm", "site_dfa", "clicks", "media_cost")) == sorted([
        (1, "2024-01-01", 'A, "B"', None, "1,026", None), (1, None, None, None, "n/a", None),
        (-3, None, None, "Z", None, "1.5"), (-3, None, None, "Z", None, "1.5")], key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))
    aside = spark.read.parquet(out).where("outcome = 'set_aside'").select("export_id", "reason", "line")
    assert sorted(map(tuple, aside.collect())) == [(1, "field_count", "1,2"), (2, "name_collision", "2024-01-01,2")]


def test_publisher_rows_over_all_spellings(spark, small_dir):
    delivery = tables.delivery(spark, small_dir)
    got = rows_of_spark(quality.publisher_rows_normalised(spark, small_dir))
    exact = rows_of_spark(delivery.where("site_dcm = 'Belultem Media, Inc'"))
    assert got and set(exact) <= set(got)
    assert rows_of_spark(rows_of_publisher(delivery, ' BELULTEM  "media" inc')) == got
    assert rows_of_publisher(delivery, "no such publisher").count() == 0
