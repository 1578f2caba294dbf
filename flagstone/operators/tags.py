"""Turning per-flag decisions into tag lists and flag maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_list(decisions: Sequence[tuple[str, Column]]) -> Column:
    """Names whose decision is true, in the given order; null (never empty) if none."""
    if not decisions:
        return F.lit(None).cast("array<string>")
    tags = F.array_compact(F.array(*[F.when(value, F.lit(name)) for name, value in decisions]))
    return F.when(F.size(tags) > 0, tags)


def flag_map(decisions: Sequence[tuple[str, Column]]) -> Column:
    """Map from flag name to its decided value (false values included)."""
    if not decisions:
        return F.create_map().cast("map<string,boolean>")
    return F.map_from_arrays(F.array(*[F.lit(n) for n, _ in decisions]),
                             F.array(*[v for _, v in decisions]))
