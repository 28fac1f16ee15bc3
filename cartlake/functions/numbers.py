"""Exact sums and rounding, so that results are deterministic regardless of partitioning or batching."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    pmod,
    rint,
    struct,
    try_divide,
    when,
)

from cartlake.functions.times import integer_divide

_SUBUNITS_PER_UNIT = 100_000_000
_SUBUNITS_PER_CENT = _SUBUNITS_PER_UNIT // 100
_MAX_EXACT_AMOUNT = 1e15


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    return when(is_finite(number), number)


def or_zero(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers exactly and round half away from zero. Return null unless the denominator is positive."""
    dividend = numerator.cast("decimal(30,0)")
    divisor = denominator.cast("decimal(30,0)")
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return when(
        divisor > 0,
        integer_divide(dividend * (2 * 10**scale) + rounding_offset, divisor * 2)
        / 10**scale,
    )


@dataclass(frozen=True)
class Money:
    """A fixed-point amount, split into whole ``units`` and subunits of 10^-8 (``grains``) for exact summation.

    Both parts are integer-valued doubles. Their sums are therefore exact in any order, like
    decimal sums, but run at the speed of doubles, never overflow, and propagate NaN and
    infinity as usual. For amounts in cents this holds up to ten billion rows per group
    and totals of 10^13; beyond that, precision degrades as it does for any double.
    """

    units: Column
    grains: Column

    @classmethod
    def of(cls, amount: Column | str) -> Money:
        amount = col(amount) if isinstance(amount, str) else amount
        units = rint(amount)
        return cls(units, nanvl(rint((amount - units) * _SUBUNITS_PER_UNIT), lit(0.0)))

    @classmethod
    def stored(cls, name: str) -> Money:
        """Read an amount from a struct column created by :meth:`alias`."""
        return cls(col(f"{name}.units"), col(f"{name}.grains"))

    def alias(self, name: str) -> Column:
        return struct(self.units.alias("units"), self.grains.alias("grains")).alias(
            name
        )

    def _both(self, transform: Callable[[Column], Column]) -> Money:
        return Money(transform(self.units), transform(self.grains))

    def __add__(self, other: Money) -> Money:
        return Money(self.units + other.units, self.grains + other.grains)

    def __mul__(self, count: Column | int) -> Money:
        return self._both(lambda part: part * count)

    def or_zero(self) -> Money:
        return self._both(or_zero)

    def sum(self, window: WindowSpec | None = None) -> Money:
        """Sum over a group or window, ignoring nulls. Return null if there are no non-null values."""
        return self._both(
            F.sum if window is None else lambda part: F.sum(part).over(window)
        )

    def is_exact(self) -> Column:
        """Return false for amounts that would make a sum lose precision: NaN, infinite or very large values."""
        return F.abs(self.units) < _MAX_EXACT_AMOUNT

    def unrounded(self) -> Column:
        return self.units + self.grains / _SUBUNITS_PER_UNIT

    def cents(self) -> Column:
        """Return the amount in whole cents, rounded half away from zero."""
        remainder = pmod(self.grains, _SUBUNITS_PER_CENT)
        floor_cents = self.units * 100 + (self.grains - remainder) / _SUBUNITS_PER_CENT
        return floor_cents + (
            remainder * 2 + (floor_cents >= 0).cast("int") > _SUBUNITS_PER_CENT
        ).cast("int")

    def rounded(self) -> Column:
        """Round the amount to two decimal places, half away from zero."""
        return self.cents() / 100

    def rounded_mean(self, count: Column) -> Column:
        """Divide the amount by ``count`` and round to two decimal places, half away from zero."""
        total_subunits = self.units.cast(
            "decimal(18,0)"
        ) * _SUBUNITS_PER_UNIT + self.grains.cast("decimal(28,0)")
        exact_mean = rounded_ratio(
            total_subunits, count.cast("decimal(19,0)") * _SUBUNITS_PER_UNIT, 2
        )
        return when(self.is_exact(), exact_mean).otherwise(
            try_divide(self.units, count)
        )
