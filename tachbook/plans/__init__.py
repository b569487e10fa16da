"""Batch jobs and reports that read stored tables, apply operators and write output tables.

Each job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write tables
also take ``out_dir``; if it is omitted, they write to new directories under ``spark.checkpoint.dir``.
Output tables are declared in ``tachbook.outputs``.

The job docstrings use these terms:

registered aircraft
    A distinct aircraft id in the snapshot. Duplicate rows are collapsed to the minimum model and
    the maximum finite starting hours.
plausible duration
    More than zero hours and at most 24.
usable flight
    A log row with an aircraft id, a valid date in yyyy-MM-dd format and a plausible duration.
record
    A non-blank line of an uploaded CSV file, excluding the first line (the header).
routed event
    An object-created event in the monitored bucket.
marker
    An object named ``processed/<table>/_SUCCESS``, which signals that the table is complete.

Ids and names are compared exactly, and log rows are not deduplicated unless a job states otherwise.
"""
