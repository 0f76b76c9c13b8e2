"""Placing values in ranges between sorted bounds."""

from __future__ import annotations

from math import isqrt

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def range_index(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``; 0 for null.

    A first pass over every n-th bound picks the stretch that a second pass
    counts, so thousands of bounds cost a few hundred comparisons and stay
    one literal in the plan.
    """
    if not bounds:
        return F.lit(0)
    step = isqrt(len(bounds)) + 1
    every = F.lit(np.array(bounds[step - 1::step] or [bounds[-1]], "int64"))
    skipped = F.size(F.filter(every, lambda b: b < value)) * step if len(bounds) >= step else F.lit(0)
    stretch = F.slice(F.lit(np.array(bounds, "int64")), skipped + 1, F.lit(step))
    return F.coalesce(skipped + F.size(F.filter(stretch, lambda b: b < value)), F.lit(0))
