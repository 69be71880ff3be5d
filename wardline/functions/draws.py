"""Deterministic pseudo-random draws keyed by row identity.

``rand(seed)`` depends on partitioning and re-evaluation order, so a re-run or
a retried task could draw different values. Here every draw is a hash of
(seed, salt, row key): the same row always gets the same value on any cluster,
partitioning or retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_draw(key: Column, salt: str, n: int, seed: int) -> Column:
    """Uniform integer in ``[0, n)`` for a row key.

    The text ``'<seed>:<salt>:<key>'`` is hashed with MD5; the first 8 hex
    digits, read as an unsigned 32-bit integer, are reduced modulo ``n``.
    """
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(n).cast("bigint"))


def keyed_fraction(key: Column, salt: str, seed: int, resolution: int = 1_000_000) -> Column:
    """A stable draw in ``[0, 1)`` with ``resolution`` steps."""
    return keyed_draw(key, salt, resolution, seed).cast("double") / resolution


def weighted_choice(draw: Column, choices: Sequence[tuple[object, float]], total: float | None = None) -> Column:
    """Pick a value by cumulative weight from a draw in ``[0, total)``.

    ``choices`` is a list of ``(value, weight)``; a value of ``None`` yields NULL.
    Weights are cumulated in order, so the draw falls in exactly one band.
    """
    total = total if total is not None else float(sum(w for _, w in choices))
    expr = None
    bound = 0.0
    for value, weight in choices:
        bound += weight
        cond = draw < F.lit(bound)
        lit = F.lit(value)
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr


def skewed_key(row_key: Column, n: int, hot: int, hot_share: float, seed: int, salt: str) -> Column:
    """A key in ``[1, n]`` where ``hot_share`` of rows go to keys ``1..hot``.

    Two independent draws: one decides hot versus uniform, the other picks the
    key within the chosen range. The uniform branch can also land on hot keys,
    as in a real skewed workload.
    """
    pick_hot = keyed_fraction(row_key, f"{salt}:hot", seed) < hot_share
    hot_key = keyed_draw(row_key, f"{salt}:hotkey", hot, seed) + 1
    any_key = keyed_draw(row_key, f"{salt}:key", n, seed) + 1
    return F.when(pick_hot, hot_key).otherwise(any_key)


# SQL statement of the per-line draw used for reproducible sampling of bill lines.
KEYED_DRAW_SQL = """
SELECT id,
       CAST(CAST('0x' || substr(md5('42:payer:' || CAST(id AS VARCHAR)), 1, 8) AS UBIGINT) % 100 AS BIGINT) AS draw
FROM (SELECT DISTINCT id FROM bill_lines)
"""
