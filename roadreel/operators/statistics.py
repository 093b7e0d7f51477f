"""Summary statistics for labels and pixel values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from roadreel.functions.numbers import finite_or_null
from roadreel.operators.alignment import LABELS, bracket_frames
from roadreel.operators.gate import (
    DEFAULT_GATE_CONFIG,
    MotionGateConfig,
    apply_motion_gate,
)
from roadreel.operators.images import with_channel_moments
from roadreel.operators.recordings import pick_frames
from roadreel.operators.sensors import sensor_table

# Maps each label in the export report to its sensor.
_REPORTED_LABELS = {"angle": "steering", "lat": "gps", "long": "gps"}

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def label_statistics(bracketed_frames: DataFrame) -> DataFrame:
    """Compute the mean, population stddev and range of the angles and positions around frames.

    A sample is counted once for every frame it brackets, and padding is excluded. Non-finite
    values are counted as ``skipped``.
    """
    neighbour_structs = ", ".join(
        f"struct(steering_{side} AS steering, gps_{side} AS gps)"
        for side in ("before", "after")
    )
    finite_values = {
        name: finite_or_null(f"{kind}.{name}")
        for name, kind in _REPORTED_LABELS.items()
    }
    summary_structs = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS n,
                   count({kind}) - count({name}) AS skipped,
                   avg({name}) AS mean, stddev_pop({name}) AS std,
                   min({name}) AS minimum, max({name}) AS maximum)"""
        for name, kind in _REPORTED_LABELS.items()
    )
    return (
        bracketed_frames.selectExpr(f"inline(array({neighbour_structs}))")
        .withColumns(finite_values)
        .selectExpr(f"array({summary_structs}) AS summaries")
        .selectExpr("inline(summaries)")
    )


def corpus_channel_statistics(
    messages: DataFrame, gate_config: MotionGateConfig = DEFAULT_GATE_CONFIG
) -> DataFrame:
    """Compute per-channel normalization statistics over valid frames that pass the motion gate.

    ``mean`` is the mean of the per-image means and ``std`` is the square root of the mean
    per-image variance, so all images are weighted equally regardless of size.
    """
    gate_results = apply_motion_gate(messages, gate_config).withColumnRenamed(
        "kept", "wanted"
    )
    channel_structs = ", ".join(
        f"""struct('{channel}' AS channel, count(moments) AS images,
                   avg(moments.mean_{channel[0]}) AS mean,
                   sqrt(avg(moments.var_{channel[0]})) AS std)"""
        for channel in ("red", "green", "blue")
    )
    return (
        with_channel_moments(pick_frames(messages, gate_results))
        .selectExpr(f"array({channel_structs}) AS channels")
        .selectExpr("inline(channels)")
    )


def _quantile_aggregates(value_col: str, percentiles: Sequence[int]) -> list:
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(value_col, probabilities, _QUANTILE_ACCURACY)
    return [count(value_col).alias("n"), estimates.alias("estimates")]


def _explode_percentiles(
    quantiles: DataFrame, percentiles: Sequence[int], output_col: str
) -> DataFrame:
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    exploded = quantiles.select(
        "*", explode(percentile_map).alias("percentile", output_col)
    )
    return exploded.select(
        *quantiles.drop("n", "estimates").columns, "percentile", "n", output_col
    )


def label_quantiles(messages: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of steering angle, torque and speed, per drive and overall."""
    measures = LABELS["steering"]
    quantiles = (
        sensor_table(messages, "steering")
        .withColumns({measure: finite_or_null(measure) for measure in measures})
        .unpivot("dataset", list(measures), "measure", "value")
        .groupingSets([("measure", "dataset"), ("measure",)], "measure", "dataset")
        .agg(
            expr("grouping(dataset) = 1 AS is_total"),
            *_quantile_aggregates("value", percentiles),
        )
        .selectExpr(
            "is_total", "coalesce(dataset, '') AS dataset", "measure", "n", "estimates"
        )
    )
    return _explode_percentiles(quantiles, percentiles, "estimate")


def bracket_lag_quantiles(messages: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the lag between frames and their previous and next samples."""
    lag_exprs = ", ".join(f"""'{kind}', 'previous', stamp_ns - {kind}_before.stamp_ns,
            '{kind}', 'next', {kind}_after.stamp_ns - stamp_ns""" for kind in LABELS)
    quantiles = (
        bracket_frames(messages)
        .selectExpr(
            f"stack({2 * len(LABELS)}, {lag_exprs}) AS (sensor, direction, lag)"
        )
        .groupBy("sensor", "direction")
        .agg(*_quantile_aggregates("lag", percentiles))
    )
    return _explode_percentiles(quantiles, percentiles, "lag_ns")
