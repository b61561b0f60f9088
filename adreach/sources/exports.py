"""Raw delivery exports: one row per text line, keyed by (export_id, line_no).

An export file holds nine preamble lines, the display header on line 10, the
data lines, and one footer line (``Grand Total:``). Column order differs
between report layouts, so every export is parsed by its own header.

Everything here is column expressions and joins: lines are never collected or
grouped whole. Per-export facts (the footer's line number, the header's field
positions) are reduced to one row per export and joined back, broadcast when
their checked size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreach.functions.text import (
    clean_header_name,
    clean_header_name_py,
    csv_fields,
    empty_to_null,
    integer_text,
    strip_carriage_return,
    unquote,
    unquote_stripping,
)
from adreach.operators.joins import bounded_broadcast

HEADER_LINE = 10
LEADING_LINES = 10

# Display names of the six conversion columns in report headers, in the order of
# lead_ct, lead_vt, order_am_ct, order_am_vt, order_nc_ct, order_nc_vt.
CONVERSION_HEADERS = (
    "Activity Group : Lead Signup: Click-through Conversions",
    "Activity Group : Lead Signup: View-through Conversions",
    "Order Confirm : Plan Order - AM: Click-through Conversions",
    "Order Confirm : Plan Order - AM: View-through Conversions",
    "Order Confirm : Plan Order - NC: Click-through Conversions",
    "Order Confirm : Plan Order - NC: View-through Conversions",
)
CONVERSION_TARGETS = ("lead_ct", "lead_vt", "order_am_ct", "order_am_vt", "order_nc_ct", "order_nc_vt")

# Output column -> cleaned header names that may carry it (first found wins).
FIELD_SOURCES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("date", ("date",)),
    ("campaign", ("campaign",)),
    ("campaign_id", ("campaign_id",)),
    ("site_dcm", ("site_dcm", "site_dfa")),
    ("site_id", ("site_id_dcm", "site_id_dfa")),
    ("placement", ("placement",)),
    ("placement_id", ("placement_id",)),
    ("placement_cost_structure", ("placement_cost_structure",)),
    ("designated_market_area_dma", ("designated_market_area_dma",)),
    ("impressions", ("impressions",)),
    ("clicks", ("clicks",)),
) + tuple((t, (clean_header_name_py(h),)) for t, h in zip(CONVERSION_TARGETS, CONVERSION_HEADERS))

NUMERIC_FIELDS = frozenset(
    ("campaign_id", "site_id", "placement_id", "impressions", "clicks") + CONVERSION_TARGETS
)

REQUIRED_NAMES = tuple(
    sorted(
        ("date", "campaign", "placement_cost_structure", "designated_market_area_dma", "impressions", "clicks")
        + tuple(clean_header_name_py(h) for h in CONVERSION_HEADERS)
    )
)

# Columns of a table of export files loaded by display header, named by the cleaned header names.
DISPLAY_COLUMNS = (
    "date", "campaign", "campaign_id", "site_dcm", "site_id_dcm", "site_dfa", "site_id_dfa", "placement", "placement_id",
    "placement_cost_structure", "designated_market_area_dma", "impressions", "clicks", "media_cost", "percent_viewable",
) + tuple(clean_header_name_py(h) for h in CONVERSION_HEADERS)


def strip_envelope(lines: DataFrame, leading: int = LEADING_LINES) -> DataFrame:
    """Lines after the first ``leading`` and before the last line of each export.

    The last line number per export (one row per export) is joined back to the
    lines, which stay where they are.
    """
    last = bounded_broadcast(lines.groupBy(F.col("export_id").alias("__eid")).agg(F.max("line_no").alias("__last")))
    joined = lines.join(last, lines["export_id"] == last["__eid"])
    return joined.where((F.col("line_no") > leading) & (F.col("line_no") < F.col("__last"))).drop("__eid", "__last")


def header_names(lines: DataFrame, header_line: int = HEADER_LINE) -> DataFrame:
    """(export_id, display, names): display names and cleaned names of line 10."""
    header = lines.where(F.col("line_no") == header_line).select(
        "export_id", F.transform(csv_fields(strip_carriage_return(F.col("line"))), unquote).alias("display")
    )
    return header.withColumn("names", F.transform("display", clean_header_name))


def clean_header_names(lines: DataFrame) -> DataFrame:
    """One row per (export, position) with the display and cleaned name."""
    exploded = header_names(lines).select("export_id", F.posexplode("display").alias("pos", "display_name"))
    named = exploded.select(
        "export_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "display_name",
        clean_header_name(F.col("display_name")).alias("column_name"),
    )
    same = Window.partitionBy("export_id", "column_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(same) > 1)


def export_schema_check(lines: DataFrame) -> DataFrame:
    """Per export: column count, publisher naming, missing required names, collisions."""
    h = header_names(lines)
    names = F.col("names")
    naming = F.when(F.array_contains(names, "site_dcm"), F.lit("dcm")).when(
        F.array_contains(names, "site_dfa"), F.lit("dfa")
    )
    required = F.array(*[F.lit(n) for n in REQUIRED_NAMES])
    required = F.when(naming.isNull(), F.array_union(required, F.array(F.lit("site_dcm")))).otherwise(required)
    missing = F.array_sort(F.array_except(required, names))
    collision = F.size(F.array_distinct(names)) < F.size(names)
    return h.select(
        "export_id",
        F.size(names).cast("int").alias("n_columns"),
        naming.alias("publisher_naming"),
        missing.alias("missing"),
        collision.alias("has_collision"),
        ((F.size(missing) == 0) & ~collision).alias("valid"),
    )


def _field_positions(lines: DataFrame) -> DataFrame:
    """Per export: the field count of its header and the 1-based position of each
    output column (0 when the header lacks it)."""
    h = header_names(lines)
    cols = [F.col("export_id").alias("__eid"), F.size("names").alias("__n_fields")]
    for target, sources in FIELD_SOURCES:
        pos = F.lit(0)
        for s in reversed(sources):
            p = F.array_position(F.col("names"), s)
            pos = F.when(p > 0, p).otherwise(pos)
        cols.append(pos.cast("int").alias(f"__pos_{target}"))
    selected = h.select(*cols)
    numeric = [F.col(f"__pos_{t}") for t, _ in FIELD_SOURCES if t in NUMERIC_FIELDS]
    return selected.withColumn("__numeric_pos", F.filter(F.array(*numeric), lambda p: p > 0))


def _data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines with the carriage return removed and fields split."""
    body = strip_envelope(lines).withColumn("line", strip_carriage_return(F.col("line")))
    return body.where(F.trim(F.col("line")) != "").withColumn("__fields", csv_fields(F.col("line")))


def _field(target: str) -> Column:
    pos = F.col(f"__pos_{target}")
    return F.when(pos > 0, F.get(F.col("__fields"), pos - 1))


def _with_positions(lines: DataFrame) -> DataFrame:
    data = _data_lines(lines)
    positions = bounded_broadcast(_field_positions(lines))
    joined = data.join(positions, data["export_id"] == positions["__eid"], "inner")
    return joined.withColumn("__count_ok", F.size("__fields") == F.col("__n_fields"))


def _staged_values(lines: DataFrame, value_of, verdict: Column) -> DataFrame:
    """Data lines with one ``__v_<column>`` text value per output column.

    Built in stages (raw field, then its value, then digits) so each
    intermediate is computed once per row and the generated code stays small.
    """
    data = _with_positions(lines).withColumn("__verdict", verdict)
    raw = data.select(
        "export_id", "line_no", "line", "__count_ok", "__verdict",
        *[_field(t).alias(f"__raw_{t}") for t, _ in FIELD_SOURCES],
    )
    return raw.select(
        "export_id", "line_no", "line", "__count_ok", "__verdict",
        *[empty_to_null(value_of(F.col(f"__raw_{t}"))).alias(f"__v_{t}") for t, _ in FIELD_SOURCES],
    )


def _typed(staged: DataFrame, strip_commas_in_numbers: bool) -> DataFrame:
    """Cast count and id values to bigint (null when not a number)."""
    digits = []
    for t, _ in FIELD_SOURCES:
        v = F.col(f"__v_{t}")
        if t in NUMERIC_FIELDS and strip_commas_in_numbers:
            v = F.translate(v, ",", "")
        digits.append(v.alias(f"__d_{t}"))
    stage = staged.select("export_id", "line_no", "line", "__count_ok", "__verdict", *digits)
    out = ["export_id", "line_no", "line", "__count_ok", "__verdict"]
    for t, _ in FIELD_SOURCES:
        d = F.col(f"__d_{t}")
        if t in NUMERIC_FIELDS:
            number = F.when(integer_text(d), d).try_cast("bigint")
            out.append(number.alias(t))
        else:
            out.append(d.alias(t))
    return stage.select(*out)


def _not_a_number(text: Column) -> Column:
    """Present text that is not an optional minus and digits (or overflows bigint)."""
    return text.isNotNull() & (~integer_text(text) | text.try_cast("bigint").isNull())


_SEPARATOR = "\u0001"
_NUMERIC_COUNT = sum(1 for t, _ in FIELD_SOURCES if t in NUMERIC_FIELDS)
# Every number field empty, or a minus and 1 to 18 digits (always inside bigint).
_PLAIN_NUMBERS = f"^((-?[0-9]{{1,18}})?{_SEPARATOR}){{{_NUMERIC_COUNT - 1}}}(-?[0-9]{{1,18}})?$"


def _numbers_look_plain(value_of) -> Column:
    """One regular expression over the line's number fields joined together.

    It clears nearly every line at once; only lines it does not clear go
    through the exact per-field check, which can also accept 19-digit values.
    """
    parts = [
        F.coalesce(value_of(F.get(F.col("__fields"), F.col(f"__pos_{t}") - 1)), F.lit(""))
        for t, _ in FIELD_SOURCES
        if t in NUMERIC_FIELDS
    ]
    return F.concat_ws(_SEPARATOR, *parts).rlike(_PLAIN_NUMBERS)


def _bad_number_standard() -> Column:
    """Some count or id field of the line is not a number once commas are removed.

    Computed from the field array alone, so a filter on it stays small when
    Catalyst pushes it below the value projections.
    """
    exact = F.exists(
        F.col("__numeric_pos"),
        lambda p: _not_a_number(F.translate(empty_to_null(unquote(F.get(F.col("__fields"), p - 1))), ",", "")),
    )
    return ~_numbers_look_plain(lambda raw: F.translate(unquote(raw), ",", "")) & exact


def _bad_number_stripping() -> Column:
    exact = F.exists(
        F.col("__numeric_pos"),
        lambda p: _not_a_number(empty_to_null(unquote_stripping(F.get(F.col("__fields"), p - 1)))),
    )
    return ~_numbers_look_plain(unquote_stripping) & exact


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines by standard CSV rules, with a quarantine verdict.

    Returns the delivery columns plus ``reason`` (null for a good line,
    ``field_count`` or ``bad_number``) and ``line`` (the text without its
    carriage return). Text keeps its commas; count and id fields drop their
    thousands separators.
    """
    reason = F.when(~F.col("__count_ok"), F.lit("field_count")).when(_bad_number_standard(), F.lit("bad_number"))
    typed = _typed(_staged_values(lines, unquote, reason), strip_commas_in_numbers=True)
    return typed.select("export_id", "line_no", *[t for t, _ in FIELD_SOURCES], F.col("__verdict").alias("reason"), "line")


def with_outcome(lines: DataFrame) -> DataFrame:
    """Classified data lines as ingest jobs store them: ``outcome`` is ``delivery`` or
    ``quarantine``, and only quarantined lines keep their text."""
    bad = F.col("reason").isNotNull()
    return classify_lines(lines).withColumn("line", F.when(bad, F.col("line"))).withColumn(
        "outcome", F.when(bad, F.lit("quarantine")).otherwise(F.lit("delivery")))


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Typed delivery rows of the good data lines."""
    return classify_lines(lines).where(F.col("reason").isNull()).drop("reason", "line")


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed, with the reason, for quarantine."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("export_id", "line_no", "reason", "line")


def parse_lines_stripping(lines: DataFrame) -> DataFrame:
    """Parse data lines with comma stripping, the legacy report input rule.

    Every comma and double quote inside a quoted field is deleted (``"News,
    Inc"`` gives ``News Inc``, ``"1,026"`` gives 1026); a count or id field that
    is not an optional minus and digits becomes null; ``is_corrupt`` marks a
    line with the wrong field count (whose columns are then all null) or a
    nulled number.
    """
    corrupt = ~F.col("__count_ok") | _bad_number_stripping()
    typed = _typed(_staged_values(lines, unquote_stripping, corrupt), strip_commas_in_numbers=False)
    ok = F.col("__count_ok")
    return typed.select(
        "export_id", "line_no",
        *[F.when(ok, F.col(t)).alias(t) for t, _ in FIELD_SOURCES],
        F.col("__verdict").alias("is_corrupt"),
    )


def display_header_rows(lines: DataFrame, columns: tuple[str, ...] = DISPLAY_COLUMNS) -> DataFrame:
    """Lines of files that begin with a display header, as text columns matched by cleaned name.

    A column that a file lacks is null; header names outside ``columns`` are
    dropped. ``reason`` is null for a good row, ``field_count`` for a line of
    the wrong size and ``name_collision`` for every line of a file in which two
    names clean alike. ``line`` keeps the text. Blank lines are left out.
    """
    names = F.col("names")
    # One row per file; the lines stay where they are.
    files = bounded_broadcast(header_names(lines, header_line=1).select(
        F.col("export_id").alias("__eid"), F.size(names).alias("__n_fields"),
        (F.size(F.array_distinct(names)) < F.size(names)).alias("__collides"),
        F.array(*[F.array_position(names, c).cast("int") for c in columns]).alias("__at"),
    ))
    text = strip_carriage_return(F.col("line"))
    data = lines.where(F.col("line_no") > 1).withColumn("line", text).where(F.trim("line") != "")
    joined = data.withColumn("__fields", csv_fields(F.col("line"))).join(files, F.col("export_id") == F.col("__eid"))
    reason = F.when(F.col("__collides"), "name_collision").when(F.size("__fields") != F.col("__n_fields"), "field_count")
    value = lambda at: F.when(at > 0, empty_to_null(unquote(F.get("__fields", at - 1))))
    rows = joined.select("export_id", F.transform("__at", value).alias("__values"), reason.alias("reason"), "line")
    return rows.select("export_id", *[F.get("__values", F.lit(i)).alias(c) for i, c in enumerate(columns)], "reason", "line")
