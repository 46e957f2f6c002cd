"""SQL statements of what queries return, kept beside the code of each query.

Each ``<query>.sql`` file next to a plan, source or streaming module states that query's
result in plain SQL over the stored tables (views named ``station_readings``,
``zone_boxes``, ``feed_lines``, ``feed_messages``, ``feed_snapshots``). The tests run
each statement on DuckDB beside the Spark query and compare the two results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["velodeck.plans", "velodeck.sources", "velodeck.streaming"]


def sql_statements() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file beside the query modules."""
    out = {}
    for package in _PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
