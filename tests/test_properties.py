"""Property checks of the text expressions against Python on random input."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adreach.functions.text import clean_header_name, clean_header_name_py, csv_fields, unquote

HEADER_ALPHABET = st.sampled_from(list("abcXYZ .,%-:/()_\n\t") + ["é", " - ", " : ", ": ", "_:", ".,"])
FIELD_ALPHABET = st.sampled_from(list('ab ,"x1-') + ["é", "  "])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(HEADER_ALPHABET, max_size=12).map("".join), min_size=200, max_size=200))
def test_header_expression_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(clean_header_name(F.col("n"))).collect()]
    assert got == [clean_header_name_py(n) for n in names]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.lists(FIELD_ALPHABET, max_size=6).map("".join), min_size=1, max_size=6),
                min_size=200, max_size=200))
def test_csv_split_matches_python_writer(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", F.transform(csv_fields(F.col("line")), unquote).alias("f")).collect()}
    for i, fields in enumerate(rows):
        want = fields if fields != [""] else [""]
        assert got[i] == want, lines[i]
