"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<name>.sql`` file computes the result of the job of the same name over
the raw tables registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its DuckDB SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
