"""Reference SQL (DuckDB dialect) stating what some queries return, over views named after the raw tables.

``star_views.sql`` defines the cleaned star tables as common table
expressions; each ``<query>.sql`` is the final statement over them. They are
an independent statement of the results, used by the tests to check the
Spark plans; the Spark queries never run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text()
    prelude = (_HERE / "star_views.sql").read_text().rstrip().rstrip(",")
    if "UNION ALL\n    SELECT st.supplier_id" in body or body.lstrip().startswith("-- recursive"):
        prelude = prelude.replace("WITH\n", "WITH RECURSIVE\n", 1)
    return prelude + "\n" + body


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "star_views")
