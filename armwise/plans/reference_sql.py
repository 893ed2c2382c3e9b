"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `sql/<job>.sql` file is a single SELECT over the tables registered as
views under their own names.  The tests run it in DuckDB and compare it with
the Spark job.  Shared pieces are written once and expanded here:
`ITEM_CODE(x)` (canonical item code of a raw header), `STRIP(x)` (remove
white space at both ends) and `SQL_OF(job)` (another job's query, inlined
as a subquery).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_INSTRUMENTS = ("STAI", "PROMIS", "PSS", "PANAS", "MAAS", "FFMQ")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _item_code(x: str) -> str:
    h = _strip(x)
    words = " + ".join(
        f"regexp_matches({h}, '(^|[^A-Za-z0-9]){w}([^A-Za-z0-9]|$)')::INT" for w in _INSTRUMENTS)
    alts = "|".join(_INSTRUMENTS)
    return (
        f"(CASE WHEN regexp_matches({h}, '^AQ[0-9]+$') THEN {h} "
        f"WHEN regexp_matches({h}, '^[0-9]+([. ]|$)') AND ({words}) = 1 THEN "
        f"regexp_extract({h}, '(^|[^A-Za-z0-9])({alts})([^A-Za-z0-9]|$)', 2) || '_' || "
        f"regexp_extract({h}, '^([0-9]+)', 1) END)"
    )


def _expand(text: str) -> str:
    text = re.sub(r"SQL_OF\(([a-z_0-9]+)\)", lambda m: reference_sql(m.group(1)), text)

    def repl(fn):
        return lambda m: fn(m.group(1))
    text = re.sub(r"ITEM_CODE\(([A-Za-z_][A-Za-z_0-9.]*)\)", repl(_item_code), text)
    return re.sub(r"STRIP\(([A-Za-z_][A-Za-z_0-9.]*)\)", repl(_strip), text)


@cache
def reference_sql(name: str) -> str:
    """The expanded reference SQL of job `name`."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
