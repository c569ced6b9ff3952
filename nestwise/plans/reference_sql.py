"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside the job code computes that job's result from
the raw tables (registered as views under their table names).  The shared
cleaning, feature and summary definitions live in ``clean_tables.sql`` and are
prepended as common table expressions.  A few short placeholders keep the
files readable: ``{ws}`` is the white-space class, ``{num:c}`` parses text
column ``c`` as a number, ``{bad:c}`` flags a cell that failed to parse,
``{tidy:c}`` trims and collapses a text, ``{text:c}`` normalises a search text
and ``{prio:c}`` reads a Low/Medium/High priority.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
SHARED = "clean_tables.sql"

# Same characters as the Spark-side white-space class.
WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]"
NUMERAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def _expand(sql: str) -> str:
    def num(m):
        c = m.group(1)
        s = _strip(c)
        return f"CASE WHEN regexp_full_match({s}, '{NUMERAL}') THEN CAST({s} AS DOUBLE) END AS {c}"

    def bad(m):
        c = m.group(1)
        return f"CAST(({c} IS NOT NULL AND NOT coalesce(regexp_full_match({_strip(c)}, '{NUMERAL}'), false)) AS INTEGER)"

    def tidy(m):
        c = m.group(1)
        t = f"regexp_replace({_strip(c)}, '{WS}+', ' ', 'g')"
        return f"CASE WHEN {t} = '' OR lower({t}) = 'nan' THEN NULL ELSE {t} END AS {c}"

    def text(m):
        c = m.group(1)
        t = f"regexp_replace(regexp_replace(coalesce({c}, ''), '^{WS}+|{WS}+$', '', 'g'), '{WS}+', ' ', 'g')"
        return f"lower(regexp_replace({t}, '[!?,.;:]{{2,}}', ' ', 'g'))"

    def prio(m):
        c = m.group(1)
        return f"CASE lower({_strip(c)}) WHEN 'low' THEN 'Low' WHEN 'high' THEN 'High' ELSE 'Medium' END AS {c}"

    sql = re.sub(r"\{num:(\w+)\}", num, sql)
    sql = re.sub(r"\{bad:(\w+)\}", bad, sql)
    sql = re.sub(r"\{tidy:(\w+)\}", tidy, sql)
    sql = re.sub(r"\{text:(\w+)\}", text, sql)
    sql = re.sub(r"\{prio:(\w+)\}", prio, sql)
    return sql.replace("{ws}", WS)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB SQL."""
    shared = _expand(_strip_comments((SQL_DIR / SHARED).read_text()))
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name == SHARED:
            continue
        body = _expand(_strip_comments(path.read_text())).strip()
        joiner = " " if body.upper().startswith("SELECT") else ", "
        out[path.stem] = f"WITH {shared}{joiner}{body}"
    return out
