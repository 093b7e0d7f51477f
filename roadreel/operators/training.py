"""Build training examples from motion-gated frames and their neighbouring sensor samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from roadreel.functions.names import camera_side
from roadreel.functions.numbers import deterministic_uniform
from roadreel.operators.alignment import (
    LABELS,
    bracket_pairs,
    drive_timeline,
    select_frame_events,
    neighbours,
)
from roadreel.operators.gate import DEFAULT_GATE_CONFIG, MotionGateConfig, with_gate
from roadreel.operators.images import (
    transcode_images,
    filter_valid_images,
    validate_images,
)
from roadreel.operators.recordings import pick_frames
from roadreel.operators.timeline import Timeline
from roadreel.runtime import stage
from roadreel.schemas import MESSAGE_KEY
from roadreel.sources.examples import LABEL_FEATURES, TEXT_COLUMNS

# The sensors that an export reads in addition to the cameras.
EXPORT_KINDS = ("steering", "gps", "gear")

# Maps selection flags (see ``pick_frames``) to the selected frames with their ``camera`` payload.
ImageSource = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sampling:
    """Sampling and train/validation split settings. One random value per frame determines both."""

    split: str | float = "train"
    """``train``, ``validation``, or the fraction of sampled frames assigned to validation."""
    keep: float = 1.0
    """The fraction of frames to sample. 0, or any value above 1, keeps all frames."""
    seed: int = 0

    def __post_init__(self):
        if not self.keep >= 0:
            raise ValueError(f"keep must not be negative, but is {self.keep}")
        try:
            is_valid_split = 0 <= self.validation_share <= 1
        except ValueError:
            is_valid_split = False
        if not is_valid_split:
            raise ValueError(
                f"split must be 'train', 'validation' or a share from 0 to 1, not {self.split!r}"
            )

    @property
    def validation_share(self) -> float:
        return float({"train": 0, "validation": 1}.get(self.split, self.split))

    @property
    def used_below(self) -> float:
        return self.keep if 0 < self.keep <= 1 else 1.0

    @property
    def train_below(self) -> float:
        return self.used_below - self.validation_share * self.used_below


def sample_frames(frames: DataFrame, keep: float, seed: int = 0) -> DataFrame:
    """Sample each frame with probability ``keep``. The result is deterministic for a given seed."""
    return frames.where(
        deterministic_uniform(seed, *MESSAGE_KEY) < Sampling(keep=keep).used_below
    )


def assign_split(frames: DataFrame, sampling: Sampling) -> DataFrame:
    """Add each frame's camera ``side``, random ``draw`` and ``split`` (null for unused frames).

    Validation uses only the center camera. Side frames sampled for it are not reassigned to train.
    """
    split = f"""CASE WHEN draw < {sampling.train_below}D THEN 'train'
                     WHEN draw < {sampling.used_below}D AND side = 'center' THEN 'validation' END"""
    random_value = deterministic_uniform(sampling.seed, *MESSAGE_KEY)
    annotated = frames.withColumns({"side": camera_side(), "draw": random_value})
    return annotated.withColumn("split", expr(split))


def label_frames(
    events: Timeline, gate_config: MotionGateConfig = DEFAULT_GATE_CONFIG
) -> DataFrame:
    """Return each frame with its motion gate result and its previous and next sensor samples."""
    return select_frame_events(with_gate(events, gate_config, **neighbours()))


def select_sampled_images(
    frames: DataFrame, condition: str, load_images: ImageSource, sampling: Sampling
) -> DataFrame:
    """Load the images of the frames that are assigned to a split and match ``condition``.

    Sampling is reapplied after loading so that it does not fragment runs of equal selection flags.
    """

    def sample(df: DataFrame) -> DataFrame:
        return assign_split(df, sampling).where("split IS NOT NULL")

    return sample(
        load_images(
            sample(frames).selectExpr(*MESSAGE_KEY, f"({condition}) IS TRUE AS wanted")
        )
    )


def with_outcomes(
    labelled_frames: DataFrame, images: DataFrame, sampling: Sampling
) -> DataFrame:
    """Add each frame's export ``outcome``. Only written frames have a ``split``.

    ``images`` must include every frame that passes the motion gate and sampling. Matching frames
    get the ``error``, ``width`` and ``height`` columns from image validation.
    """
    validated = validate_images(images).select(*MESSAGE_KEY, "error", "width", "height")
    outcome = f"""CASE
        WHEN NOT kept THEN 'gated'
        WHEN draw >= {sampling.used_below}D THEN 'unsampled'
        WHEN split IS NULL THEN 'side_validation'
        WHEN error IS NOT NULL THEN 'invalid'
        ELSE 'written' END"""
    return (
        assign_split(
            labelled_frames.join(validated, list(MESSAGE_KEY), "left"), sampling
        )
        .withColumn("outcome", expr(outcome))
        .withColumn("split", expr("IF(outcome = 'written', split, NULL)"))
    )


def outcome_counts(frame_outcomes: DataFrame) -> DataFrame:
    """Count the ``frames`` written to each split and those discarded for each reason."""
    return frame_outcomes.groupBy("outcome", "split").agg(count("*").alias("frames"))


def export_events(transitions: DataFrame, frame_outcomes: DataFrame) -> DataFrame:
    """Report why frames were dropped or padded, with one row per message and ``event``.

    A steering sample can emit ``gate_opened`` or ``gate_shut``. A frame that passes the motion gate
    can emit ``no_next_steering``, ``no_prev_gps``, ``no_next_gps`` and ``invalid_image``.
    """
    conditions = {
        "no_next_steering": "steering_after IS NULL",
        "no_prev_gps": "gps_before IS NULL",
        "no_next_gps": "gps_after IS NULL",
        "invalid_image": "error IS NOT NULL",
    }
    exprs = ", ".join(
        f"IF({cond}, '{event}', NULL)" for event, cond in conditions.items()
    )
    id_columns = (*MESSAGE_KEY, "dataset", "stamp_ns")
    gate_events = transitions.selectExpr(
        *id_columns,
        "IF(opened, 'gate_opened', 'gate_shut') AS event",
        "frame_ns",
        "speed",
        "gear",
    )
    frame_events = (
        frame_outcomes.where("kept")
        .selectExpr(
            *id_columns,
            "side",
            "error",
            f"explode(array_compact(array({exprs}))) AS event",
        )
        .withColumn("frame_ns", col("stamp_ns"))
        .withColumn("error", expr("IF(event = 'invalid_image', error, NULL)"))
    )
    return gate_events.unionByName(frame_events, allowMissingColumns=True)


def build_examples(
    frames: DataFrame,
    image_format: str,
    dataset_id: int | Column = 0,
    keep: Sequence[str] = MESSAGE_KEY,
) -> DataFrame:
    """Build all training features except the image from valid frames with neighbouring samples.

    Labels are cast to 32-bit floats, and null labels become NaN.
    """
    features = {
        "timestamp": col("stamp_ns"),
        "frame_id": expr("coalesce(frame_id, '')"),
        "channels": lit(3),
        "colorspace": lit("RGB"),
        "format": lit(image_format),
        "dataset_id": lit(dataset_id),
    }
    for kind in LABELS:
        features |= bracket_pairs(kind)

    cast_exprs = []
    for feature in LABEL_FEATURES:
        value = feature.column
        if feature.kind == "float":
            value = f"transform({value}, label -> coalesce(label, double('NaN')))"
        sql_type = "STRING" if feature.column in TEXT_COLUMNS else feature.sql_type
        cast_exprs.append(f"CAST({value} AS {sql_type}) AS {feature.column}")
    return frames.withColumns(features).selectExpr(*keep, *cast_exprs)


def example_table(
    messages: DataFrame,
    image_format: str,
    gate_config: MotionGateConfig = DEFAULT_GATE_CONFIG,
) -> DataFrame:
    """Build full examples from valid frames, decoding only those that pass the motion gate."""
    frames = stage(
        label_frames(drive_timeline(messages, EXPORT_KINDS, ["frame_id"]), gate_config)
    )
    images = pick_frames(messages, frames.withColumnRenamed("kept", "wanted"))
    encoded = transcode_images(filter_valid_images(images), image_format)
    key = list(MESSAGE_KEY)
    joined = frames.where("kept").join(
        encoded.select(*key, "width", "height", "encoded"), key
    )
    examples = build_examples(joined, image_format, keep=[*key, "encoded"])
    return examples.selectExpr("* EXCEPT (encoded)", "encoded")
