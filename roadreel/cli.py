"""Command-line interface: ``python -m roadreel <job> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import SparkSession

import roadreel
from roadreel import schemas
from roadreel.functions.clock import MILLISECOND, SECOND
from roadreel.functions.images import IMAGE_FORMATS
from roadreel.operators.gate import DEFAULT_GATE_CONFIG, MotionGateConfig
from roadreel.operators.readback import IMAGE_SIZE
from roadreel.operators.shards import SHARD_SIZE
from roadreel.operators.training import Sampling
from roadreel.plans.catalog_store import CatalogStore
from roadreel.plans.describe import describe_recordings
from roadreel.plans.dump import dump_recordings, dumped_topics
from roadreel.plans.export import ExportOptions, export_recordings
from roadreel.plans.incremental import IncrementalDump
from roadreel.plans.ingest import MessageStore, ingest_recordings
from roadreel.plans.inputs import Recordings
from roadreel.plans.merge import merge_exports
from roadreel.plans.repair import repair_recordings
from roadreel.plans.verify import verify_training_set
from roadreel.queries import all_queries
from roadreel.runtime import build_session
from roadreel.streaming.arrivals import Inbox
from roadreel.streaming.files import CatalogStream, IngestStream, VerifyStream
from roadreel.streaming.frames import (
    AlignStream,
    BufferOptions,
    ExportStream,
    ReorderStream,
)
from roadreel.streaming.interpolation import InterpolateStream
from roadreel.streaming.progress import ProgressStream

_MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "ingest": IngestStream,
    "verify": VerifyStream,
    "catalog": CatalogStream,
    "reorder": ReorderStream,
    "align": AlignStream,
    "interpolate": InterpolateStream,
    "progress": ProgressStream,
    "export": ExportStream,
}
_BUFFERED_STREAMS = ("reorder", "align", "export")
_FILE_STREAMS = ("ingest", "verify")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return arguments.run(build_session(arguments.master), arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadreel", description=roadreel.__doc__)
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    dump = _add_job(subparsers, "dump", _dump)
    export = _add_job(subparsers, "export", _export)
    ingest = _add_job(subparsers, "ingest", _ingest)
    describe = _add_job(subparsers, "describe", _describe)
    repair = _add_job(subparsers, "repair", _repair)
    for job in (dump, export, ingest, describe, repair):
        job.add_argument("input", help="folder tree with one folder of bags per drive")
        job.add_argument("output", help="output folder")
    for job in (dump, export):
        job.add_argument(
            "--from-store", action="store_true", help="input is an ingest's output"
        )
    dump.add_argument("--image-format", choices=IMAGE_FORMATS, default="jpg")
    dump.add_argument(
        "--messages-only", action="store_true", help="write sensor tables only"
    )
    export.add_argument("--resume", action="store_true", help="finish a stopped export")
    _add_export_options(export)

    refresh = _add_job(subparsers, "refresh", _refresh)
    refresh.add_argument("input", help="an ingest's output")
    refresh.add_argument("output", help="folder of the interpolated table")

    merge = _add_job(subparsers, "merge-scans", _merge_scans)
    merge.add_argument("input", help="Parquet table of scan results")
    merge.add_argument("output", help="folder of the catalog")

    verify = _add_job(subparsers, "verify", _verify)
    verify.add_argument("input", help="folder of shards")
    verify.add_argument("--split", default="train")
    verify.add_argument("--report", help="folder for the list of failing records")

    combine = _add_job(subparsers, "merge-exports", _merge_exports)
    combine.add_argument("input", help="folder tree with the shards of earlier exports")
    combine.add_argument("output", help="output folder")
    combine.add_argument(
        "--shard-size", type=int, default=SHARD_SIZE, help="records per shard"
    )
    for job in (verify, combine):
        job.add_argument(
            "--size", type=int, nargs=2, default=IMAGE_SIZE, metavar=("W", "H")
        )

    stream = _add_job(subparsers, "stream", _stream)
    _add_stream_commands(
        stream.add_subparsers(required=True, metavar="stream", dest="stream")
    )
    query = _add_job(subparsers, "query", _run_query)
    _add_query_commands(query.add_subparsers(required=True, metavar="query"))
    return parser


def _add_stream_commands(subparsers) -> None:
    for name, job_class in _STREAMS.items():
        job = _add_command(subparsers, name, job_class)
        job.add_argument("input", help="folder in which the input arrives")
        job.add_argument("output", help="folder for the tables and the checkpoint")
        # Mutually exclusive because a stream with a processing-time timeout never terminates.
        mode = job.add_mutually_exclusive_group()
        mode.add_argument(
            "--once", action="store_true", help="take what has arrived, then stop"
        )
        if name in _BUFFERED_STREAMS:
            mode.add_argument(
                "--flush", action="store_true", help="--once, releasing all frames"
            )
            mode.add_argument(
                "--idle-seconds", type=int, help="silence that ends a drive"
            )
            job.add_argument(
                "--buffer-seconds", type=int, help="how long to hold frames back"
            )
            job.add_argument(
                "--run-name", help="stored with the frames of a --once or --flush run"
            )
            job.set_defaults(buffer_seconds=BufferOptions.length_ns // SECOND)
        if name in _FILE_STREAMS:
            job.add_argument(
                "--unfinished", metavar="PATTERN", help="names of uploads in progress"
            )
    subparsers.choices["progress"].add_argument(
        "--scans", help="Parquet table of announced files"
    )
    _add_export_options(subparsers.choices["export"])


def _add_query_commands(subparsers) -> None:
    for name, query_fn in all_queries().items():
        job = _add_command(subparsers, name, query_fn, query=query_fn)
        job.add_argument("corpus", help="folder of the corpus's Parquet tables")
        job.add_argument(
            "--output", help="new folder to store the result in, as Parquet"
        )


def _add_job(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    return _add_command(subparsers, name, handler, run=handler)


def _add_command(
    subparsers, name: str, doc_source, **defaults
) -> argparse.ArgumentParser:
    """Add a subcommand, using the first docstring line of ``doc_source`` as its help text."""
    summary = doc_source.__doc__.splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(**defaults)
    return parser


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--image-format", choices=IMAGE_FORMATS, default="jpg")
    add("--split", default="train", help="train, validation or a validation share")
    add("--keep", type=float, default=1.0, help="share of the frames to use")
    add("--seed", type=int, default=0, help="seed for --split and --keep")
    add("--center-only", action="store_true", help="ignore the side cameras")
    add(
        "--min-speed",
        type=float,
        default=DEFAULT_GATE_CONFIG.min_speed,
        help="m/s that count as moving",
    )
    add(
        "--warmup",
        type=int,
        default=DEFAULT_GATE_CONFIG.warmup,
        help="samples before the gate opens",
    )
    add(
        "--steering-offset-ms",
        type=int,
        default=0,
        help="added to steering and gear stamps",
    )
    add("--gps-offset-ms", type=int, default=0, help="added to GPS stamps")
    add(
        "--shard-size",
        type=int,
        default=SHARD_SIZE,
        help="examples per shard, at least",
    )


def _build_export_options(arguments: argparse.Namespace) -> ExportOptions:
    return ExportOptions(
        image_format=arguments.image_format,
        sampling=Sampling(arguments.split, arguments.keep, arguments.seed),
        center_only=arguments.center_only,
        gate=MotionGateConfig(arguments.min_speed, arguments.warmup),
        steering_offset_ns=arguments.steering_offset_ms * MILLISECOND,
        gps_offset_ns=arguments.gps_offset_ms * MILLISECOND,
        shard_size=arguments.shard_size,
    )


def _open_recordings(
    spark: SparkSession,
    arguments: argparse.Namespace,
    topics: Iterable[str],
    check_images=False,
) -> AbstractContextManager[Recordings]:
    if arguments.from_store:
        return nullcontext(MessageStore.existing(spark, arguments.input).recordings())
    return Recordings.from_bags(spark, arguments.input, topics, check_images)


def _dump(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write images, sensor tables and interpolated labels for each drive."""
    topics = dumped_topics(arguments.messages_only)
    check_images = not arguments.messages_only
    with _open_recordings(spark, arguments, topics, check_images) as recordings:
        dump = dump_recordings(
            recordings,
            arguments.output,
            arguments.image_format,
            arguments.messages_only,
        )
    dump.counts().orderBy("dataset").show(_MAX_DISPLAY_ROWS, truncate=False)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export frames captured while driving forward as a sharded training set."""
    options = _build_export_options(arguments)
    with _open_recordings(spark, arguments, options.topics) as recordings:
        export = export_recordings(
            recordings, arguments.output, options, arguments.resume
        )
    export.counts().orderBy("outcome", "split").show()
    export.label_statistics().show()


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Decode new bags into a message table shared by downstream jobs."""
    store = ingest_recordings(spark, arguments.input, arguments.output)
    store.quarantine().groupBy("reason").count().show(truncate=False)


def _describe(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write a YAML description of each accepted bag."""
    describe_recordings(spark, arguments.input, arguments.output)


def _repair(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild unindexed and truncated bags from their intact chunks."""
    files_df = repair_recordings(spark, arguments.input, arguments.output).files()
    files_df.groupBy("status").sum("chunks", "messages").show()


def _merge_exports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge valid records from previous exports into one evenly sharded dataset."""
    image_size = tuple(arguments.size)
    merge_exports(
        spark, arguments.input, arguments.output, image_size, arguments.shard_size
    )


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally refresh the interpolated table, recomputing only drives with new files."""
    IncrementalDump(spark, arguments.output).refresh(
        MessageStore.existing(spark, arguments.input)
    )


def _merge_scans(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Upsert scan results into the file catalog, keeping the latest scan of each file."""
    scans_df = spark.read.schema(schemas.RESCANS).parquet(arguments.input)
    CatalogStore(spark, arguments.output).merge(scans_df.fillna(False, "removed"))


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Validate a training set, failing if it is empty or any record is invalid."""
    result = verify_training_set(
        spark, arguments.input, arguments.split, arguments.report, tuple(arguments.size)
    )
    return 0 if 0 < result.records_read == result.examples_passed else 1


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint on restart."""
    name = arguments.stream
    trigger = {"availableNow": True} if arguments.once else {}
    if name in _BUFFERED_STREAMS:
        return _run_buffered_stream(spark, arguments)
    job = _STREAMS[name](spark, arguments.output)
    if name in _FILE_STREAMS:
        query = job.watch(arguments.input, unfinished=arguments.unfinished, **trigger)
    else:
        if name == "progress" and arguments.scans:
            job.announce(spark.read.schema(schemas.SCANS).parquet(arguments.scans))
        schema = schemas.SCANS if name == "catalog" else schemas.MESSAGES
        query = job.start(Inbox(spark, arguments.input, schema).stream(), **trigger)
    return query.awaitTermination()


def _run_buffered_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    inbox = Inbox(spark, arguments.input, schemas.MESSAGES)
    buffer_options = BufferOptions(
        arguments.buffer_seconds * SECOND, arguments.idle_seconds
    )
    kwargs = (
        {"options": _build_export_options(arguments)}
        if arguments.stream == "export"
        else {}
    )
    job = _STREAMS[arguments.stream](
        spark, arguments.output, inbox, buffer_options, **kwargs
    )
    if arguments.once or arguments.flush:
        job.catch_up(arguments.flush, arguments.run_name)
    else:
        job.start().awaitTermination()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a predefined query on a corpus of Parquet tables."""
    result_df = arguments.query(spark, arguments.corpus)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)
