"""Reference SQL for the warehouse queries, for DuckDB over the raw tables registered as views.

Each query has a ``sql/<query>.sql`` file beside this module. Shared
building blocks are common-table-expression files (``warehouse.sql`` for the
feeds-to-star chain, ``landing.sql`` for landed lines), prepended to every
query. Three helpers are written as pseudo-functions in the files and
expanded here into DuckDB expressions that match Spark's semantics:

* ``hround(x, n)``: round half away from zero on the shortest decimal text of
  the double, as Spark's ``round`` does;
* ``months(a, b)``: whole months plus the day difference over 31, no
  fraction when the days are equal or both are month ends, rounded;
* ``month_start(d)``: the month's first day as a timestamp.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from trailmart import settings

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("warehouse", "landing")
# Queries whose SQL reads other queries' results, made available as named CTEs.
USES = {
    "check_unique": ("customer_insights", "product_insights"),
    "check_not_null": ("customer_insights", "product_insights"),
    "check_suite": ("customer_insights", "product_insights"),
    "revenue_by_tier": ("customer_insights",),
    "customer_changes": ("history_customers",),
    "erase_inactive_customers": ("history_customers",),
}
TABLES = ("customer_information", "product_information", "sales_details", "customer_extras",
          "customer_location", "product_category", "landing_files")


def _call_args(sql: str, start: int) -> tuple[list[str], int]:
    """Split the arguments of the call whose '(' is at ``start``; return them and the index after ')'."""
    depth, args, current = 0, [], []
    for i in range(start, len(sql)):
        ch = sql[i]
        if ch == "(":
            depth += 1
            if depth == 1:
                continue
        elif ch == ")":
            depth -= 1
            if depth == 0:
                args.append("".join(current))
                return args, i + 1
        elif ch == "," and depth == 1:
            args.append("".join(current))
            current = []
            continue
        current.append(ch)
    raise ValueError("unbalanced parentheses in reference SQL")


def _expand(sql: str) -> str:
    templates = {
        "hround": lambda a: f"round(CAST(CAST(CAST(({a[0]}) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,12)), {a[1]})::DOUBLE",
        "months": lambda a: (
            f"round((year({a[0]}) * 12 + month({a[0]})) - (year({a[1]}) * 12 + month({a[1]})) + "
            f"CASE WHEN day({a[0]}) = day({a[1]}) OR ({a[0]} = last_day({a[0]}) AND {a[1]} = last_day({a[1]})) "
            f"THEN 0 ELSE (day({a[0]}) - day({a[1]})) / 31.0 END)::INT"),
        "month_start": lambda a: f"date_trunc('month', {a[0]})::TIMESTAMP",
    }
    changed = True
    while changed:
        changed = False
        for name, build in templates.items():
            pos = sql.find(name + "(")
            while pos != -1 and pos > 0 and (sql[pos - 1].isalnum() or sql[pos - 1] == "_"):
                pos = sql.find(name + "(", pos + 1)
            if pos != -1:
                args, end = _call_args(sql, pos + len(name))
                sql = sql[:pos] + build([a.strip() for a in args]) + sql[end:]
                changed = True
    return sql


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def query_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def reference_sql(name: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                  run_ts: dt.datetime = settings.DEFAULT_RUN_TS) -> str:
    """The full DuckDB statement for one query."""
    ctes = [_read(s).strip() for s in SHARED]
    ctes += [f"{dep} AS (\n{_read(dep).strip()}\n)" for dep in USES.get(name, ())]
    sql = "WITH " + ",\n".join(ctes) + "\n" + _read(name)
    sql = sql.replace("{as_of}", as_of.isoformat()).replace(
        "{run_ts}", run_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S+00"))
    return _expand(sql)


def reference_queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in query_names()}
