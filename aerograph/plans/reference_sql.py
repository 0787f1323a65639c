"""DuckDB statements stating what some history jobs return, as an independent check.

Each statement reads the landed tables registered as views under their table
names. The clean-history CTE is shared; ``statement(name)`` prefixes it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# jobs whose result the SQL states, with the job defaults (1h range, period close as the clock)
STATED = ("drop_incomplete", "filter_time_range", "filter_locations", "metric_series", "sort_chronological",
          "history_range_counts", "historical_view_job", "history_requests_batch", "history_window_stats")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def statement(name: str) -> str:
    """The full DuckDB statement for the job ``name``."""
    return _read("clean_history") + "\n" + _read(name)


def statements() -> dict[str, str]:
    return {name: statement(name) for name in STATED}
