"""Column functions for the sensor samples before and after a frame."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Minimum speed in m/s at which the vehicle is considered moving.
MIN_SPEED = 1.0

# Gear values up to and including this one are none, park and reverse.
_REVERSE_GEAR = 2


def is_too_slow(speed: str, min_speed: float = MIN_SPEED) -> Column:
    """Check whether the speed is below ``min_speed``. False for null and NaN."""
    return expr(f"({speed} < double('{min_speed}')) IS TRUE")


def is_forward_gear(gear: str) -> Column:
    """Check whether the gear is a forward gear. Null is treated as forward."""
    return expr(f"({gear} <= {_REVERSE_GEAR}) IS NOT TRUE")


def is_moving_forward(speed: str, gear: str, min_speed: float = MIN_SPEED) -> Column:
    return ~is_too_slow(speed, min_speed) & is_forward_gear(gear)


def padded_pair(before: str, after: str, field: str) -> Column:
    """Return ``field`` from both samples as ``[before, after]``.

    A null sample falls back to the other one. If both are null, the result is ``[0, 0]``.
    """
    first = f"coalesce({before}, {after})"
    last = f"coalesce({after}, {before})"
    return expr(
        f"IF({first} IS NULL, array(0, 0), array({first}.{field}, {last}.{field}))"
    )


def count_present_samples(before: str, after: str) -> Column:
    """Count how many of the two samples are non-null."""
    return expr(f"int({before} IS NOT NULL) + int({after} IS NOT NULL)")
