"""Finding the range of a key among sorted splitters with DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending splitters lie below the key.

    Looks among every k-th splitter first and then within that stretch, so a
    row compares with about twice the square root of their number.
    """
    if not splitters:
        return F.lit(0)
    step = max(1, round(len(splitters) ** 0.5))
    stretches = [splitters[k:k + step] for k in range(0, len(splitters), step)]

    def below(among: Column) -> Column:
        return F.size(F.filter(among, lambda splitter: splitter < key))

    whole = below(F.array(*[F.lit(s[-1]) for s in stretches]))
    inside = F.element_at(F.array(*[F.array(*map(F.lit, s)) for s in [*stretches, [splitters[-1]]]]), whole + 1)
    return F.when(key > splitters[-1], len(splitters)).otherwise(whole * step + below(inside)).cast("int")
