"""End-to-end batch jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)`` plus keyword parameters, reads the
tables it needs with their declared schemas and returns a DataFrame with
the documented columns; nothing is collected. ``as_of`` defaults to the
close of the reporting period the landed tables cover.
"""

PERIOD_END = "2025-07-01 00:00:00"
