"""Parsing, validation and rounding of numeric readings."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    concat,
    isnan,
    lit,
    reflect,
    rint,
    when,
)

from tilth.config import DECIMALS

MEAN_TOLERANCE = 1e-9

_MAX_DECIMALS = 6
_DECIMAL_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def sql_double(number: float) -> str:
    """Return a SQL expression for the exact double value, including infinities."""
    return f"double('{float(number)!r}')"


def means_differ(left: str, right: str) -> str:
    """Return a SQL predicate: exactly one mean is null, or they differ by more than summation error."""
    return f"NOT ({left} <=> {right}) AND coalesce(abs({left} - {right}) > {MEAN_TOLERANCE}, true)"


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent; return null for any other input."""
    number = when(text.rlike(_DECIMAL_NUMBER_PATTERN), text.try_cast("double"))
    return when(is_finite(number), number)


def fixed_point(value: Column, decimals: int = DECIMALS) -> Column:
    """Format a double with exactly ``decimals`` decimal places, never as ``-0.0``; return null if not finite.

    Rounds half to even on the exact binary value: 0.25 gives 0.2, 0.35 gives 0.3 and
    0.45 gives 0.5. ``round`` and ``bround`` use the decimal string representation and would differ.
    ``format_number`` is also correct, except at the tie next to zero and beyond about 15 digits, but slow.
    Scaling never moves a value across a tie, so the fast path rounds any scaled non-tie to an integer.
    """
    if not 0 <= decimals <= _MAX_DECIMALS:
        raise ValueError(f"decimals must be from 0 to {_MAX_DECIMALS}")
    half_unit = 0.5 / 10**decimals
    zero_text, positive_tie_text, negative_tie_text = (
        f"{number:z.{decimals}f}" for number in (0.0, half_unit, -half_unit)
    )
    magnitude = F.abs(value)
    exact = reflect(lit("scala.math.BigDecimal"), lit("exact"), value)
    scaled = value * 10.0**decimals
    use_fast_path = (magnitude < 10.0 ** (9 - decimals)) & (
        F.abs(scaled - rint(scaled)) < 0.5
    )
    rounded_units = rint(scaled).cast("int").cast("decimal(10,0)")
    return (
        when(
            use_fast_path,
            (rounded_units * lit(Decimal(1).scaleb(-decimals))).cast("string"),
        )
        .when(magnitude < half_unit, zero_text)
        .when(
            magnitude == half_unit,
            when(value > 0, positive_tie_text).otherwise(negative_tie_text),
        )
        .when(
            magnitude < 10.0 ** (15 - decimals),
            call_function("format_number", value, lit(zero_text)),
        )
        .when(
            magnitude < 2.0**53,
            bround(exact.cast("decimal(38,22)"), decimals).cast("string"),
        )
        .when(is_finite(value), concat(exact, lit(zero_text[1:])))
    )


def round_reading(value: Column, decimals: int = DECIMALS) -> Column:
    """Round a value using `fixed_point` and return it as a double."""
    return fixed_point(value, decimals).cast("double")
