"""Reference SQL for each report, as plain SQL over the source tables.

Each report in ``sql/<name>.sql`` is stated a second time as one SQL query over views
named like the source tables, written from the report's definition rather than from
the DataFrame code.  It runs on any engine with DuckDB's dialect and checks the
DataFrame plans.  ``{as_of}`` in the text stands for the run clock, and ``{sql:NAME}``
includes another reference query as a subquery.
"""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, as_of: datetime | str) -> str:
    """The reference query for ``name`` with the run clock filled in as a literal."""
    when = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S")
    text = (SQL_DIR / f"{name}.sql").read_text()
    text = INCLUDE.sub(lambda m: "(\n" + _strip_comments(reference_sql(m.group(1), when)) + "\n)", text)
    return text.replace("{as_of}", f"TIMESTAMP '{when}'")


INCLUDE = re.compile(r"\{sql:(\w+)\}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
