"""Fixed-size, repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int = 750, seed: int = 42, key: tuple[str, ...] = ("export_id", "line_no")) -> DataFrame:
    """The ``n`` rows with the smallest md5 of ``seed:key...`` (ties by key).

    Unlike ``DataFrame.sample`` this gives exactly ``min(n, rows)`` rows and the
    same rows on every run. Only rows whose digest lies below a bar that about
    ``4 n`` rows pass are ordered, however many tasks read the table; should
    fewer than ``n`` pass, the bar is raised.
    """
    parts = [F.lit(str(seed))]
    for k in key:
        parts += [F.lit(":"), F.col(k).cast("string")]
    digest = F.md5(F.concat(*parts))
    rows, wanted = df.count(), 4 * n + 100
    while wanted < rows:
        bar = f"{int(wanted / rows * 16**8):08x}"
        chosen = df.where(digest < bar)
        if chosen.count() >= n:
            return chosen.orderBy(digest, *key).limit(n)
        wanted *= 4
    return df.orderBy(digest, *key).limit(n)
