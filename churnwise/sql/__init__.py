"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``<name>.sql`` file computes, over views named after the input tables,
what the job of the same name returns.  Files starting with ``_`` are shared
CTE fragments, pulled in by a line ``-- include: <fragment> [key=value ...]``
whose keys fill the fragment's ``{placeholders}``.  Files ending in
``__unstamped.sql`` state a job's result without its run-time stamp column;
tests compare them with the job's output minus that column.  Money and rates
are computed in integer hundredths, because DuckDB divides decimals as doubles
and would misround ties.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^-- include: (\w+)(.*)$", re.MULTILINE)
_DEFAULTS = {
    "dimension": {"raw": "raw_input", "sfx": "", "extra": ""},
    "changes": {},
    "states": {},
    "revenue": {"src": "dim", "group": "", "sfx": ""},
}


def _fragment(name: str) -> str:
    return resources.files(__package__).joinpath(f"_{name}.sql").read_text()


def _expand(sql: str) -> str:
    def repl(m: re.Match) -> str:
        name = m.group(1)
        params = dict(_DEFAULTS.get(name, {}))
        for part in m.group(2).split():
            k, v = part.split("=", 1)
            params[k] = v
        if "group" in params:
            group = params.pop("group")
            params["groups_select"] = f"{group}," if group else ""
            params["group_by"] = f"GROUP BY {group}" if group else ""
        text = _fragment(name)
        for k, v in params.items():
            text = text.replace("{" + k + "}", v)
        return text.rstrip()

    return _INCLUDE.sub(repl, sql)


def reference_sql(name: str) -> str:
    """The expanded SQL of one reference query."""
    return _expand(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def reference_names(include_unstamped: bool = False) -> list[str]:
    """Names of the reference SQL files (stamped ones only when asked)."""
    names = []
    for entry in resources.files(__package__).iterdir():
        n = entry.name
        if not n.endswith(".sql") or n.startswith("_"):
            continue
        stem = n[: -len(".sql")]
        if stem.endswith("__unstamped") and not include_unstamped:
            continue
        names.append(stem)
    return sorted(names)


def reference_queries() -> dict[str, str]:
    """Expanded SQL of every query whose whole result SQL states (no run-time stamps)."""
    return {n: reference_sql(n) for n in reference_names()}
