"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output directory, and resumes from its
checkpoint if one exists. The ``(spark, data_dir)`` entry points run a job on an input table, await
termination and return the output table. All jobs stop once the available data is processed, unless
``every`` sets a trigger interval such as ``"10 seconds"``.

No job uses a watermark: late rows are never dropped, and results are independent of arrival order,
batch boundaries and restarts. See ``tachbook.plans`` for terminology.
"""
