"""Exact arithmetic for the sigma-band outlier test.

A group count x lies strictly more than k population deviations from the mean of
n counts with sum S and sum of squares Q exactly when

    (n*x - S)^2 > k^2 * (n*Q - S^2).

Both sides are whole numbers, so the test is decided without rounding; doubles
misjudge values that sit exactly on the bound, such as counts [1, 1, 1, 1, 6].
Once n, S and Q are known, the test is equivalent to two whole-number cut-offs
on x, found with an integer square root, so rows are filtered with plain
``bigint`` comparisons inside generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SigmaBand:
    """Counts below ``low_max + 1`` or above ``high_min - 1`` are flagged."""

    n: int
    s: int
    q: int
    k: int = 2

    @property
    def spread(self) -> int:
        return self.n * self.q - self.s * self.s

    @property
    def high_min(self) -> int | None:
        """The smallest flagged count above the mean (None when nothing can be)."""
        if self.n == 0:
            return None
        # n*x - S > isqrt(k^2 * spread)  <=>  (n*x - S)^2 > k^2 * spread, for n*x - S >= 0
        return (self.s + math.isqrt(self.k * self.k * self.spread)) // self.n + 1

    @property
    def low_max(self) -> int | None:
        """The largest flagged count below the mean."""
        if self.n == 0:
            return None
        bound = self.s - math.isqrt(self.k * self.k * self.spread)
        # S - n*x > isqrt(...)  <=>  n*x < bound  <=>  x <= ceil(bound / n) - 1
        return -((-bound) // self.n) - 1

    def mean(self) -> float | None:
        return float(self.s) / float(self.n) if self.n else None

    def deviation(self) -> float | None:
        return math.sqrt(float(self.spread)) / float(self.n) if self.n else None

    def flags(self, x: Column) -> Column:
        if self.n == 0:
            return F.lit(False)
        return (x >= F.lit(self.high_min)) | (x <= F.lit(self.low_max))

    def is_flagged(self, x: int) -> bool:
        return (self.n * x - self.s) ** 2 > self.k * self.k * self.spread
