"""Structured Streaming versions of the incremental jobs.

Exports land as files in a folder, one file (or folder of parts) per export;
the stream reads them oldest first. Each job writes through ``foreachBatch``
into a table of committed batch folders (:mod:`adreach.sources.versioned`):
Spark's checkpoint records which files were read, and the commit log makes a
replayed batch a no-op, so a stop and restart neither repeats nor skips an
export.
"""
