"""Physical plans: one scan of the facts, broadcast markets, pushed filters, no Python."""

import os

from adreach.operators import filters, report
from adreach.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_monthly_report_scans_facts_once_and_broadcasts_markets(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    df = report.snapshot_monthly(tables.delivery(spark, d), tables.markets(spark, d))
    text = _formatted(df)
    assert text.count("delivery_report.parquet") == 1
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 3  # markets dedupe, broadcast, one shuffle of partial aggregates


def test_month_filter_reaches_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    text = _formatted(filters.filter_month(tables.delivery(spark, d), "2024-03"))
    assert "StringStartsWith(date,2024-03)" in text


def test_report_reads_only_needed_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    text = _formatted(report.market_split_totals(tables.delivery(spark, d), tables.markets(spark, d)))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "impressions" in line][0]
    assert "placement:" not in read_schema and "site_dcm" not in read_schema


def test_top_k_keeps_a_partial_limit_before_the_shuffle(spark, data_root):
    from adreach.operators.analytics import top_campaigns_by_month

    d = os.path.join(data_root, "sf0.01")
    text = _formatted(top_campaigns_by_month(tables.delivery(spark, d)))
    assert "WindowGroupLimit" in text


def _job_functions():
    import inspect

    from adreach.plans import analytics, delivery, exports, quality, reports

    writers = {"validate_delivery_rows", "split_by_buy_model", "split_by_month", "merge_new_exports",
               "ingest_raw_exports", "prepare_export", "monthly_snapshot_report", "lifetime_snapshot_report",
               "publisher_identity_resolution"}
    for module in (analytics, delivery, exports, quality, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in writers:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    yield name, fn


def test_no_job_runs_python_code(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    checked = 0
    for name, fn in _job_functions():
        text = _formatted(fn(spark, d))
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert marker not in text, name
        checked += 1
    assert checked > 40


def test_export_lines_are_not_shuffled_before_parsing(spark, data_root):
    from adreach.sources import exports

    d = os.path.join(data_root, "sf0.01")
    tree = _formatted(exports.classify_lines(tables.export_lines(spark, d))).split("\n\n")[0]
    # Every exchange sits under a broadcast (per-export facts); none carries the lines themselves.
    exchanges = [line for line in tree.splitlines() if "Exchange" in line]
    broadcasts = [line for line in exchanges if "BroadcastExchange" in line]
    assert broadcasts and len(exchanges) == len(broadcasts) + 1  # one shuffle for the per-export maximum
