"""Reference SQL (DuckDB dialect) stating what some queries return, used as tests.

Each statement reads the raw tables by their names and computes the same result as
the Spark job of the same name, written independently and set-at-a-time. The
statements live beside the jobs they check; this module gathers them.
"""

from __future__ import annotations


def queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    from carestar.jobs import analyses, cleaning, loading, reports

    return {**cleaning.REFERENCE_SQL, **loading.REFERENCE_SQL, **analyses.REFERENCE_SQL, **reports.REFERENCE_SQL}
