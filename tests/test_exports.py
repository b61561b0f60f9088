"""Raw export parsing: header names, edge lines, and a brute-force parser."""

import csv
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adreach.functions.text import clean_header_name, clean_header_name_py, csv_fields, unquote, unquote_stripping
from adreach.sources import exports

HEADER_CASES = [
    ("Site (DCM)", "site_dcm"),
    ("Designated Market Area (DMA)", "designated_market_area_dma"),
    ("Orders : Web - New: Click-through Conversions", "orders_web_new_click_through_conversions"),
    ("% Viewable", "percent_viewable"),
    ("Cost/Click", "cost_click"),
    ("Avg. Time", "avg._time"),
    ("Acme Inc., Leads", "acme_inc__leads"),
    ("Cost, Net", "cost__net"),
]


@pytest.mark.parametrize("display,expected", HEADER_CASES)
def test_header_rules(spark, display, expected):
    assert clean_header_name_py(display) == expected
    got = spark.createDataFrame([(display,)], "n string").select(clean_header_name(F.col("n"))).first()[0]
    assert got == expected


# Made-up CSV lines, some deliberately malformed.
LINE_CASES = [
    ("a,b,c", ["a", "b", "c"], ["a", "b", "c"]),
    ('a,"b, x",c', ["a", "b x", "c"], ["a", "b, x", "c"]),
    ('"a,1","b",c', ["a1", "b", "c"], ["a,1", "b", "c"]),
    ("a, b ,c", ["a", " b ", "c"], ["a", " b ", "c"]),
    ('a,"b ""q"" x",c', ["a", "b q x", "c"], ["a", 'b "q" x', "c"]),
    ("a,,c", ["a", "", "c"], ["a", "", "c"]),
    ('a,"",c', ["a", "", "c"], ["a", "", "c"]),
    ('a^z,"b",c', ["a^z", "b", "c"], ["a^z", "b", "c"]),
    ('a,"b ""q"", x",c', ["a", "b q x", "c"], ["a", 'b "q", x', "c"]),
    ("a,b", ["a", "b"], ["a", "b"]),
    ("a,b,c,d", ["a", "b", "c", "d"], ["a", "b", "c", "d"]),
]


@pytest.mark.parametrize("line,stripped,standard", LINE_CASES)
def test_line_fields(spark, line, stripped, standard):
    df = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f"))
    row = df.select(F.transform("f", unquote_stripping).alias("s"), F.transform("f", unquote).alias("u")).first()
    assert row["s"] == stripped
    assert row["u"] == standard
    assert standard == next(csv.reader([line]))


def _brute_force(path):
    """Parse export lines with Python's csv module: (good rows, corrupt lines)."""
    table = pq.read_table(path).to_pylist()
    by_export = {}
    for r in table:
        by_export.setdefault(r["export_id"], {})[r["line_no"]] = r["line"]
    good, bad = {}, {}
    targets = dict(exports.FIELD_SOURCES)
    for eid, lines in by_export.items():
        last = max(lines)
        header = [clean_header_name_py(n) for n in next(csv.reader([lines[10].rstrip("\r")]))] if 10 in lines else []
        pos = {}
        for t, sources in targets.items():
            for s in sources:
                if s in header:
                    pos[t] = header.index(s)
                    break
        for no, text in lines.items():
            if no <= 10 or no >= last:
                continue
            text = re.sub("\r$", "", text)
            if text.strip() == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                bad[(eid, no)] = "field_count"
                continue
            row, ok = {}, True
            for t in targets:
                v = fields[pos[t]] if t in pos else None
                v = None if v == "" else v
                if t in exports.NUMERIC_FIELDS and v is not None:
                    digits = v.replace(",", "")
                    if not re.fullmatch(r"-?[0-9]+", digits):
                        ok = False
                        v = None
                    else:
                        v = int(digits)
                row[t] = v
            if ok:
                good[(eid, no)] = row
            else:
                bad[(eid, no)] = "bad_number"
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_python_csv(spark, data_root, folder):
    path = os.path.join(data_root, folder, "export_lines.parquet")
    good, bad = _brute_force(path)
    lines = spark.read.parquet(path)
    got_good = {(r["export_id"], r["line_no"]): r.asDict() for r in exports.ingest_lines(lines).collect()}
    got_bad = {(r["export_id"], r["line_no"]): r["reason"] for r in exports.corrupt_lines(lines).collect()}
    assert got_bad == bad
    assert set(got_good) == set(good)
    for key, want in good.items():
        row = got_good[key]
        assert {k: row[k] for k in want} == want, key


def test_parse_stripping_marks_corrupt_lines(spark, data_root):
    path = os.path.join(data_root, "odd", "export_lines.parquet")
    _, bad = _brute_force(path)
    parsed = exports.parse_lines_stripping(spark.read.parquet(path))
    corrupt = {(r["export_id"], r["line_no"]) for r in parsed.where("is_corrupt").collect()}
    wrong_size = {k for k, reason in bad.items() if reason == "field_count"}
    assert wrong_size <= corrupt
    sized_wrong = parsed.where(F.col("is_corrupt") & F.col("campaign").isNotNull())
    assert all((r["export_id"], r["line_no"]) not in wrong_size for r in sized_wrong.collect())


def test_envelope_of_short_file_is_empty(spark):
    rows = [(1, i, f"line {i}") for i in range(1, 12)] + [(2, i, f"line {i}") for i in range(1, 14)]
    lines = spark.createDataFrame(rows, "export_id bigint, line_no int, line string")
    got = sorted((r["export_id"], r["line_no"]) for r in exports.strip_envelope(lines).collect())
    assert got == [(2, 11), (2, 12)]


def test_schema_check_flags_missing_and_collisions(spark):
    header = "Date,Campaign,Site (DFA),Clicks,Clicks"
    lines = spark.createDataFrame([(7, 10, header)], "export_id bigint, line_no int, line string")
    row = exports.export_schema_check(lines).first()
    assert row["publisher_naming"] == "dfa"
    assert row["has_collision"] and not row["valid"]
    assert "impressions" in row["missing"] and "site_dcm" not in row["missing"]
    assert row["missing"] == sorted(row["missing"])


def test_display_header_csv_gets_clean_names(spark, scratch_dir):
    from adreach.sources.delimited import read_display_header_csv

    path = os.path.join(scratch_dir, "named.csv")
    # Made-up export rows under display headers.
    with open(path, "w") as f:
        f.write('Date,Site (DCM),"Cost, Net",% Viewable,Impressions\n')
        f.write('2024-03-01,"News, Inc",12.5,0.5,"1,200"\n')
    df = read_display_header_csv(spark, path, {"cost__net": "double"})
    assert df.columns == ["date", "site_dcm", "cost__net", "percent_viewable", "impressions"]
    row = df.first()
    assert row["site_dcm"] == "News, Inc" and row["cost__net"] == 12.5


def test_display_header_collision_is_an_error(spark, scratch_dir):
    from adreach.sources.delimited import read_display_header_csv

    path = os.path.join(scratch_dir, "clash.csv")
    with open(path, "w") as f:
        f.write("Clicks,clicks\n1,2\n")
    with pytest.raises(ValueError):
        read_display_header_csv(spark, path)


def test_positional_market_names(spark):
    from adreach.operators.markets import positional_geo_values

    # Made-up market lines: an 8-field line, and one whose empty field drops out.
    lines = spark.createDataFrame(
        [("1,East,MA,Metro,Boston,x,x,Yes",), ('2,East,DC,,"Washington, DC",x,x,Yes',), ("5,West,CO,,Denver,x,x,yes",)],
        "value string",
    )
    got = sorted(r["value"] for r in positional_geo_values(lines).collect())
    assert got == ["Boston", "Denver", "Washington DC"]


def test_number_fields_at_the_edges(spark):
    # Made-up export: header on line 10, data lines 11-16, footer on line 17.
    header = ("Date,Campaign,Campaign ID,Site (DCM),Site ID (DCM),Placement,Placement ID,Placement Cost Structure,"
              "Designated Market Area (DMA),Impressions,Clicks," + ",".join(exports.CONVERSION_HEADERS))
    tail = ",0,0,0,0,0,0"
    data = [
        '2024-01-01,C,1,S,2,P,3,CPM,Boston,"1,234",5' + tail,
        "2024-01-01,C,1,S,2,P,3,CPM,Boston,1234567890123456789,5" + tail,
        "2024-01-01,C,1,S,2,P,3,CPM,Boston,99999999999999999999,5" + tail,
        "2024-01-01,C,1,S,2,P,3,CPM,Boston,-,5" + tail,
        "2024-01-01,C,1,S,2,P,3,CPM,Boston,,-7" + tail,
        "2024-01-01,C,1,S,2,P,3,CPM,Boston, 12,5" + tail,
    ]
    rows = [(9, i, f"preamble {i}") for i in range(1, 10)] + [(9, 10, header)]
    rows += [(9, 11 + i, line) for i, line in enumerate(data)] + [(9, 17, "Grand Total:")]
    lines = spark.createDataFrame(rows, "export_id bigint, line_no int, line string")
    got = {r["line_no"]: (r["impressions"], r["clicks"], r["reason"]) for r in exports.classify_lines(lines).collect()}
    assert got == {
        11: (1234, 5, None),
        12: (1234567890123456789, 5, None),
        13: (None, 5, "bad_number"),
        14: (None, 5, "bad_number"),
        15: (None, -7, None),
        16: (None, 5, "bad_number"),
    }
    stripped = {r["line_no"]: r["is_corrupt"] for r in exports.parse_lines_stripping(lines).collect()}
    assert stripped == {11: False, 12: False, 13: True, 14: True, 15: False, 16: True}


def test_prepare_export_writes_trimmed_data_and_sidecars(spark, data_root, scratch_dir):
    from adreach.plans.exports import prepare_export

    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "prepared")
    sample = prepare_export(spark, data_dir, out)
    assert sample.count() == 750
    (run,) = [f for f in os.listdir(out) if f.startswith("run-")]
    assert prepare_export(spark, data_dir, out).count() == 750
    table = pq.read_table(os.path.join(data_dir, "export_lines.parquet")).to_pylist()
    by_export = {}
    for r in table:
        by_export.setdefault(r["export_id"], {})[r["line_no"]] = r["line"]
    for eid, lines in by_export.items():
        last = max(lines)
        want = [re.sub("\r$", "", lines[n]) for n in sorted(lines) if 10 < n < last]
        folder = os.path.join(out, run, "data", f"export_id={eid}")
        assert all(f.endswith(".gz") for f in os.listdir(folder) if f.startswith("part-"))
        got = [r["value"] for r in spark.read.text(folder).collect()]
        assert got == want
        sidecar = spark.read.text(os.path.join(out, run, "sidecar", f"export_id={eid}")).collect()
        header = next(csv.reader([lines[10].rstrip("\r")]))
        assert [r["value"] for r in sidecar] == [",".join(clean_header_name_py(h) for h in header)]


def test_lines_are_parsed_where_they_are(spark):
    rows = spark.range(1, 100).selectExpr("id % 3 as export_id", "cast(id as int) as line_no", "'a,b' as line")
    small = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(small)
    spark.conf.set(small, "-1")
    try:
        plan = exports.with_outcome(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(small, before)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_stored_lines_are_not_sorted_by_outcome(spark, data_root, scratch_dir):
    from adreach.plans.exports import read_ingested, read_quarantine, write_ingest

    lines = spark.read.parquet(os.path.join(data_root, "odd", "export_lines.parquet"))
    out = os.path.join(scratch_dir, "ingest")
    write_ingest(lines, out)
    # A folder for each outcome would make every task sort its lines.
    assert not [name for name in os.listdir(out) if "=" in name]
    assert read_ingested(spark, out).count() == exports.ingest_lines(lines).count() > 0
    assert read_quarantine(spark, out).count() == exports.corrupt_lines(lines).count() > 0
