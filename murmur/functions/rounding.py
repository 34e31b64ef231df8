"""Exact half-up rounding of means and shares.

Scores carry two decimals, so a sum of scores is an exact count of
hundredths. Means and shares are then rounded half-up to four places in
integer arithmetic and converted to DOUBLE only at the end. Rounding the
floating-point mean instead disagrees on exact ties, which means of
two-place scores hit often.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths(c: Column | str) -> Column:
    """A two-place score as a whole number of hundredths (BIGINT)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col * 100).cast("long")


def mean_from_hundredths(total: str, n: str) -> Column:
    """Half-up mean to 4 places of ``n`` values summing to ``total`` hundredths; NULL if n = 0.

    Both arguments are column names of BIGINT aggregates.
    """
    return F.expr(
        f"CASE WHEN {n} > 0 THEN CAST((200 * {total} + {n}) div (2 * {n}) AS DOUBLE) / 10000 END")


def half_up_ratio(k: str, n: str, none: float | None = None) -> Column:
    """Half-up share ``k / n`` to 4 places; ``none`` (NULL by default) when k = 0 or n = 0.

    Both arguments are column names of BIGINT counts.
    """
    empty = "NULL" if none is None else repr(float(none))
    return F.expr(
        f"CASE WHEN {n} > 0 AND {k} > 0 THEN CAST((20000 * {k} + {n}) div (2 * {n}) AS DOUBLE) / 10000"
        f" WHEN {n} > 0 THEN {empty} END")


def half_up_2dp(weight: Column, total: Column) -> Column:
    """Half-up ``weight / total`` to 2 places for integer columns, as DOUBLE."""
    q = F.floor((weight * 200 + total) / (total * 2))
    # The operands are small integers here (token counts), so double division is exact enough
    # to floor correctly; the result is the whole number of hundredths.
    return q.cast("double") / 100
