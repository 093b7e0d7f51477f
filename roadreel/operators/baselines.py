"""Linear baselines that validate time alignment: failure to learn indicates misaligned sensors."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, isnull, lit

from roadreel.functions.clock import SECOND
from roadreel.functions.numbers import finite_or_null
from roadreel.operators.alignment import (
    asof_join,
    drive_events,
    event_timeline,
    select_frame_events,
)
from roadreel.operators.images import filter_valid_images, with_pixels
from roadreel.operators.sensors import (
    IDENTITY,
    filter_topics,
    select_camera_frames,
    select_cameras,
    sensor_table,
)
from roadreel.operators.timeline import previous
from roadreel.runtime import checkpoint
from roadreel.topics import get_topics

logger = logging.getLogger(__name__)

# Hold out every fifth 10-second block. A row-level split would leak, as adjacent rows are similar.
_HOLDOUT_PREDICATE = f"pmod(stamp_ns, {50 * SECOND}) < {10 * SECOND}"

# Rows and columns of the brightness grid used as an image's features.
_GRID = (8, 16)

# Task completion order affects the last digits of the weights. Round them for reproducibility.
_WEIGHT_DECIMALS = 7


class Baseline(NamedTuple):
    predictions: DataFrame
    """The rows with ``held_out``, ``label`` and ``prediction``."""
    error: float | None
    """The root mean square error (RMSE) on the held-out rows."""
    constant_error: float | None
    """The held-out RMSE of always predicting the mean training label."""


def fit_steering_baseline(messages: DataFrame, max_age_ns: int = SECOND) -> Baseline:
    """Predict the steering angle from the center camera's image."""
    frames = with_pixels(
        filter_valid_images(
            select_camera_frames(select_cameras(messages, center_only=True))
        )
    )
    grid_expr = (
        f"roadreel_brightness_grid(pixels, width, height, {_GRID[0]}, {_GRID[1]})"
    )
    features_df = frames.selectExpr(*IDENTITY, f"{grid_expr} AS features")
    samples = {"steering": sensor_table(messages, "steering")}
    examples = (
        asof_join(checkpoint(features_df), samples, keep_ties=False)
        .where(f"stamp_ns - steering.stamp_ns <= {max_age_ns}")
        .select(*IDENTITY, "features", finite_or_null("steering.angle").alias("label"))
        .dropna(subset="label")
    )
    return _fit("steering angle", examples, ridge=0.01)


def fit_acceleration_baseline(
    messages: DataFrame, max_age_ns: int = 2 * SECOND
) -> Baseline:
    """Predict forward acceleration from throttle, brake and speed."""
    inputs = {"throttle": "throttle_input", "brake": "brake_input", "steering": "speed"}
    kinds = ("imu", *inputs)
    # Treat IMU samples as frames so that they form the left side of the as-of join.
    events = drive_events(filter_topics(messages, get_topics(*kinds)), kinds)
    timeline = event_timeline(events.withColumn("is_sample", isnull("imu")))
    matched = select_frame_events(
        timeline.scan(**{f"last_{kind}": previous(kind) for kind in inputs})
    )

    oldest_input_ns = f"least({', '.join(f'last_{kind}.stamp_ns' for kind in inputs)})"
    feature_cols = [
        finite_or_null(f"last_{kind}.{field}").alias(field)
        for kind, field in inputs.items()
    ]
    examples = (
        matched.where(f"stamp_ns - {oldest_input_ns} <= {max_age_ns}")
        .select(*IDENTITY, finite_or_null("imu.ax").alias("label"), *feature_cols)
        .dropna()
        .withColumn("features", array(*inputs.values()))
    )
    return _fit("forward acceleration", examples, ridge=1e-4)


def _fit(target_name: str, examples: DataFrame, ridge: float) -> Baseline:
    examples = checkpoint(examples.withColumn("held_out", expr(_HOLDOUT_PREDICATE)))
    train_df = examples.where("NOT held_out")
    label_stats = train_df.selectExpr("nvl(avg(label), 0)", "min(label) < max(label)")
    mean_label, has_variance = label_stats.first()

    prediction = lit(mean_label)
    if has_variance:
        vectors = train_df.select(
            array_to_vector("features").alias("features"), "label"
        )
        model = LinearRegression(solver="normal", regParam=ridge).fit(vectors)
        weights = ", ".join(
            f"{weight:.{_WEIGHT_DECIMALS}f}D" for weight in model.coefficients
        )
        terms = f"zip_with(features, array({weights}), (feature, weight) -> feature * weight)"
        intercept = f"{model.intercept:.{_WEIGHT_DECIMALS}f}D"
        prediction = expr(
            f"aggregate({terms}, {intercept}, (total, term) -> total + term)"
        )

    predictions = examples.withColumn("prediction", prediction).drop("features")
    rmse_df = predictions.where("held_out").selectExpr(
        "sqrt(avg(pow(prediction - label, 2)))",
        f"sqrt(avg(pow({mean_label}D - label, 2)))",
    )
    baseline = Baseline(predictions, *rmse_df.first())
    logger.info(
        "%s: held-out error %s, against %s for the mean label",
        target_name,
        *baseline[1:],
    )
    return baseline
