"""SQL statements of query results over the raw tables, used to test the jobs."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Every ``<query>.sql`` beside this module, with the shared CTEs prepended."""
    common = (HERE / "_common.sql").read_text() if (HERE / "_common.sql").exists() else ""
    out = {}
    for f in sorted(HERE.glob("*.sql")):
        if f.name.startswith("_"):
            continue
        out[f.stem] = common + f.read_text()
    return out
