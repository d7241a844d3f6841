"""Repeatable random draws keyed on row content.

``rand(seed)`` depends on how rows are partitioned, so a rerun on a different cluster would
draw different values. Here every draw is a hash of ``'<seed>:<salt>:<key>'``: the first
8 hex digits of its MD5 give an integer ``h`` in [0, 2^32) and ``u = h / 2^32`` in [0, 1).
The same seed, salt and key give the same value on any partitioning, and the formula is
plain SQL, so other engines can reproduce it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def _key_text(key) -> Column:
    if isinstance(key, (list, tuple)):
        return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("")) for k in key])
    col = F.col(key) if isinstance(key, str) else key
    return col.cast("string")


def hash32(key, salt: str, seed: int = 42) -> Column:
    """Integer draw in [0, 2^32) for ``key`` (a column name, Column, or list of them)."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), _key_text(key))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(key, salt: str, seed: int = 42) -> Column:
    """Uniform double in [0, 1)."""
    return hash32(key, salt, seed) / F.lit(TWO_32)


def uniform_int(key, salt: str, lo: int, hi: int, seed: int = 42) -> Column:
    """Uniform whole number in [lo, hi], bounds inclusive, computed exactly in integers."""
    width = hi - lo + 1
    return (F.lit(lo) + F.shiftright(hash32(key, salt, seed) * F.lit(width), 32)).cast("int")


def uniform_range(key, salt: str, lo: float, hi: float, seed: int = 42) -> Column:
    """Uniform double in [lo, hi)."""
    return F.lit(lo) + uniform(key, salt, seed) * F.lit(hi - lo)


def normal(key, salt: str, mean: float, sd: float, seed: int = 42) -> Column:
    """Normal draw by the Box-Muller transform of two independent keyed uniforms."""
    u1 = (hash32(key, salt + ":n1", seed) + F.lit(0.5)) / F.lit(TWO_32)
    u2 = uniform(key, salt + ":n2", seed)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def weighted_choice(u: Column, choices: list[tuple[str, float]]) -> Column:
    """Pick a category from cumulative weights using one uniform draw ``u``."""
    expr = None
    acc = 0.0
    for i, (value, weight) in enumerate(choices):
        acc += weight
        if i == len(choices) - 1:
            expr = F.lit(value) if expr is None else expr.otherwise(F.lit(value))
        else:
            cond = u < F.lit(acc)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def duck_hash32(key_sql: str, salt: str, seed: int = 42) -> str:
    """The same draw written for DuckDB SQL, for reference queries."""
    return f"('0x' || substr(md5('{seed}:{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
