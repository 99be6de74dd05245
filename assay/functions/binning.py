"""Bin expressions: equal-width bins and right-closed bands on given edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(x: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """Bin number 1..bins of ``x`` on equal-width edges from ``lo`` to ``hi``.

    Bin b covers [low_b, high_b); the last bin also holds ``hi``.  When lo
    equals hi every value is in bin 1.  Null for null ``x``.
    """
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(1))
    width = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    # Snap to the reported edges so that low_b <= x < high_b holds exactly.
    low = F.lit(lo) + (guess - 1).cast("double") * F.lit(width)
    high = F.when(guess == bins, F.lit(float("inf"))).otherwise(F.lit(lo) + guess.cast("double") * F.lit(width))
    return F.when(x.isNull(), F.lit(None)).when(x < low, guess - 1).when(x >= high, guess + 1).otherwise(guess)


def bin_edges(lo: float | None, hi: float | None, bins: int) -> list[tuple[int, float | None, float | None]]:
    """(bin, low, high) for each bin, matching ``equal_width_bin``."""
    if lo is None or hi is None:
        return [(b, None, None) for b in range(1, bins + 1)]
    width = (hi - lo) / bins
    out = []
    for b in range(1, bins + 1):
        low = lo + (b - 1) * width
        high = hi if b == bins else lo + b * width
        out.append((b, low, high))
    return out


def band_label(x: Column, edges: list[float], labels: list[str] | None = None) -> Column:
    """The band (lo, hi] holding ``x``, labelled '(lo, hi]' with edges as written.

    A value outside every band, or null, gives null.
    """
    if labels is None:
        labels = [f"({_fmt(a)}, {_fmt(b)}]" for a, b in zip(edges[:-1], edges[1:])]
    expr = None
    for (a, b), label in zip(zip(edges[:-1], edges[1:]), labels):
        cond = (x > F.lit(a)) & (x <= F.lit(b))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def _fmt(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else repr(float(v))
