"""Text expressions: CSV fields of a raw line, header names, publisher names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field per match, matched on the line with a comma put in front, so
# every field is "comma, then value" and no match is ever empty: the value is a
# quoted field (doubled quotes inside) closed right before a comma or the end,
# or else a run of non-comma characters. The
# possessive repeats never back up, so a value may have any length.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into its raw fields (quotes still on), as array<string>."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def is_quoted(field: Column) -> Column:
    return (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')


def unquote(field: Column) -> Column:
    """Standard CSV value of a raw field: outer quotes off, doubled quotes single."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted(field), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def unquote_stripping(field: Column) -> Column:
    """Value of a raw field with every comma and quote of a quoted field deleted.

    This is the legacy report input rule: ``"News, Inc"`` becomes ``News Inc``
    and ``"1,026"`` becomes ``1026``.
    """
    return F.when(is_quoted(field), F.translate(field, ',"', "")).otherwise(field)


def empty_to_null(value: Column) -> Column:
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def clean_header_name(name: Column) -> Column:
    """Database-friendly column name of a report display header.

    The rules are literal replacements applied in this order: lower-case; in a
    name holding a comma '.,' then ',' become '_'; delete line breaks and
    parentheses; '%' becomes 'percent'; ' - ' then '-' become '_'; ' : ' becomes
    '_', then ': ' and '_:' each become a space; '/' becomes '_'; each space
    becomes '_'; trim outer whitespace.
    """
    n = F.lower(name)
    n = F.when(n.contains(","), F.replace(F.replace(n, F.lit(".,"), F.lit("_")), F.lit(","), F.lit("_"))).otherwise(n)
    n = F.translate(n, "\n\r()", "")
    n = F.replace(n, F.lit("%"), F.lit("percent"))
    n = F.replace(F.replace(n, F.lit(" - "), F.lit("_")), F.lit("-"), F.lit("_"))
    n = F.replace(n, F.lit(" : "), F.lit("_"))
    n = F.replace(F.replace(n, F.lit(": "), F.lit(" ")), F.lit("_:"), F.lit(" "))
    n = F.replace(n, F.lit("/"), F.lit("_"))
    n = F.replace(n, F.lit(" "), F.lit("_"))
    return F.trim(n, F.lit(" \t\n\r"))


def clean_header_name_py(name: str) -> str:
    """The same rules as :func:`clean_header_name`, for names known on the driver."""
    n = name.lower()
    if "," in n:
        n = n.replace(".,", "_").replace(",", "_")
    for ch in "\n\r()":
        n = n.replace(ch, "")
    n = n.replace("%", "percent").replace(" - ", "_").replace("-", "_")
    n = n.replace(" : ", "_").replace(": ", " ").replace("_:", " ")
    n = n.replace("/", "_").replace(" ", "_")
    return n.strip(" \t\n\r")


def normalise_publisher(name: Column) -> Column:
    """Publisher name for matching spellings: no commas or quotes, lower case,
    runs of spaces collapsed, trimmed."""
    n = F.lower(F.translate(name, ',"', ""))
    return F.trim(F.regexp_replace(n, " +", " "))


def integer_text(value: Column) -> Column:
    """True when text is an optional minus and digits."""
    return value.rlike(r"^-?[0-9]+$")
