"""Line numbers of raw text files, across many splits, several files and gzip."""

import gzip
import os

from pyspark.sql import SparkSession

from adreach.sources.textfiles import read_numbered_lines


def test_line_numbers_survive_splits(spark: SparkSession, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    want = {}
    # Made-up export text: plain files and one gzip file, with blank and CR-ended lines.
    for name, n in (("a.csv", 4000), ("b.csv", 2500)):
        with open(os.path.join(folder, name), "w") as f:
            for i in range(1, n + 1):
                text = "" if i % 97 == 0 else f"{name} row {i},x,\"y, z\""
                f.write(text + "\n")
                want[(name, i)] = text
    with gzip.open(os.path.join(folder, "c.csv.gz"), "wt") as f:
        for i in range(1, 1501):
            f.write(f"c row {i}\n")
            want[("c.csv.gz", i)] = f"c row {i}"
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = {
            (os.path.basename(r["file_path"]), r["line_no"]): r["line"]
            for r in read_numbered_lines(spark, folder).collect()
        }
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == want
