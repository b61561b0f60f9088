import numpy as np
import pytest
from pyspark.sql import functions as F

from adreach.llm.ordered import laid_out, running


@pytest.mark.parametrize("groups", [[1] * 500, [1] * 20 + [None] * 400 + [2] * 30, [n // 3 for n in range(300)], []],
                         ids=["one", "a large one", "small ones", "empty"])
@pytest.mark.parametrize("combine", [np.add, np.bitwise_xor])
def test_groups_that_span_parts(spark, groups, combine):
    rows = [(g, n, (n * 7919) % 1000 - 500) for n, g in enumerate(groups)]
    df = laid_out(spark.createDataFrame(rows, "g long, n long, v long").repartition(5), "g", "n")
    totals, want = {}, {}
    for g, n, v in rows:
        totals[g] = want[n] = int(combine(np.int64(totals.get(g, 0)), np.int64(v)))
    assert {r["n"]: r["total"] for r in running(df, ["g"], {"total": F.col("v")}, combine).collect()} == want
