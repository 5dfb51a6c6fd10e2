"""Collects the reference SQL of every analysis that has one."""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the input tables."""
    from kestrel.plans import ratings_sql

    out: dict[str, str] = {}
    out.update(ratings_sql.ORACLES)
    from kestrel.plans import commerce_sql, frames_sql, purchases_sql
    from kestrel.streaming import streams_sql

    for module in (commerce_sql, frames_sql, purchases_sql, streams_sql):
        out.update(module.ORACLES)
    return out
