"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END")


def deterministic_uniform(seed: int, *keys: str) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    return expr(
        f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(keys)}), 11) / {2**53}D"
    )


def great_circle_m(origin: str, target: str) -> Column:
    """Return the haversine distance in metres between two ``lat``/``long`` structs in degrees."""
    haversine = f"""
        pow(sin(radians({target}.lat - {origin}.lat) / 2), 2)
        + cos(radians({origin}.lat)) * cos(radians({target}.lat))
          * pow(sin(radians({target}.long - {origin}.long) / 2), 2)
    """
    return expr(
        f"2 * {EARTH_RADIUS_M} * asin(sqrt(IF({haversine} > 1, 1, {haversine})))"
    )
