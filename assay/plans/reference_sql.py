"""All reference SQL by query name (DuckDB over the stored tables as views)."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from . import housing_sql, mall_sql, profiles_sql, stats_sql, tax_model_sql

    out: dict[str, str] = {}
    for module in (housing_sql, profiles_sql, mall_sql, tax_model_sql, stats_sql):
        out.update(module.REFERENCE_SQL)
    return out
