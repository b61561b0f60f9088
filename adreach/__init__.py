"""adreach: out-of-market delivery reporting for online advertising, on Spark.

The library loads delivery exports (raw text or parsed tables), matches every
delivery row against the advertiser's serviced markets, and reports total and
out-of-market impressions, clicks and conversions by month, campaign, publisher
and buy model, plus the data-quality, revision and analysis jobs a reporting
team runs around that report.

Layout:

* ``functions``  column expressions (dates, header names, CSV fields, metrics)
* ``sources``    readers and writers: parquet tables, headerless CSV with a
                 sidecar of names, raw export files, versioned output tables
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the jobs, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
