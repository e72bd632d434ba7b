"""Reference SQL for the jobs whose result plain SQL can state.

Each statement is DuckDB SQL over views named after the tables of a
snapshot, with the jobs' default parameters.  The statements live beside
the plans they check (``*_SQL`` constants); this module only collects them.
"""

from __future__ import annotations

from hostelry.plans import availability, billing, outlook, reports, rooming

ORACLE_SQL: dict[str, str] = {
    name.removesuffix("_SQL").lower(): sql
    for module in (reports, availability, billing, rooming, outlook)
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and isinstance(sql, str)
}
