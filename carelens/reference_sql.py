"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``.sql`` file beside a job's code states what the job returns over the
raw tables ``health_readings``, ``care_facilities`` and ``census_ages``
registered as views. A file may name the silver and gold tables (for
example ``stg_ltc_facilities``); ``reference_sql`` prefixes the definitions
of the tables a file names as common table expressions, so the result is one
self-contained query.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent

# Derived tables a reference query may name, and the file that defines each.
DERIVED = {
    "stg_health_records": "plans/clean_health_records.sql",
    "stg_ltc_facilities": "plans/clean_facilities.sql",
    "raw_population": "plans/senior_population.sql",
    "gold_ltc_gap": "plans/capacity_gap.sql",
    "gold_health_weekly": "plans/health_weekly.sql",
    "gold_ltc_health_cross": "plans/health_capacity_cross.sql",
    "county_health_means": "plans/county_health_means.sql",
    "county_metrics": "plans/merge_county_metrics.sql",
}

# Jobs whose result equals another job's reference query.
SAME_AS = {
    "scan_table": "capacity_gap",
    "replace_table": "clean_health_records",
    "sink_csv": "clean_facilities",
}


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def _text(path: Path) -> str:
    lines = [ln for ln in path.read_text(encoding="utf-8").splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _names(sql: str) -> list[str]:
    return [n for n in DERIVED if re.search(rf"\b{n}\b", sql)]


def _ordered_dependencies(sql: str) -> list[str]:
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _names(_text(_ROOT / DERIVED[name])):
            if dep != name:
                visit(dep)
        order.append(name)

    for n in _names(sql):
        visit(n)
    return order


def reference_sql(job: str) -> str:
    """Self-contained reference SQL of ``job`` over the raw table views."""
    job = SAME_AS.get(job, job)
    main = _text(_files()[job])
    deps = [d for d in _ordered_dependencies(main) if _ROOT / DERIVED[d] != _files()[job]]
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_text(_ROOT / DERIVED[d])}\n)" for d in deps)
    if re.match(r"(?is)^\s*WITH\s", main):
        return "WITH " + ctes + ",\n" + re.sub(r"(?is)^\s*WITH\s", "", main, count=1)
    return "WITH " + ctes + "\n" + main


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(set(_files()) | set(SAME_AS))
