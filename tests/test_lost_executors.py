"""Tests that jobs produce the same output when executors repeatedly lose their shuffle files."""

import random
import threading
from contextlib import contextmanager

from roadreel.plans import dump, export
from roadreel.streaming.frames import AlignStream
from tests import builders as build
from tests import odd_corpus
from tests.brute_force import drives, table
from tests.compare import assert_same_rows, read_files_recursively, select_columns
from tests.delivery import InboxRunner, cut


@contextmanager
def losing_shuffle_files(spark, times: int = 60):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        for _ in range(times):
            if stop_event.wait(random.uniform(0.05, 0.4)):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_dump_and_export_write_same_files_despite_shuffle_loss(spark, tmp_path):
    bags_dir = build.write_tree(tmp_path / "in", odd_corpus.bag_tree())

    def run_jobs(output_dir) -> dict[str, bytes]:
        dump.dump_datasets(spark, bags_dir, str(output_dir / "dump"))
        options = export.ExportOptions(shard_size=3)
        export.export_training_set(spark, bags_dir, str(output_dir / "export"), options)
        return read_files_recursively(output_dir)

    baseline = run_jobs(tmp_path / "undisturbed")
    with losing_shuffle_files(spark):
        assert run_jobs(tmp_path / "disturbed") == baseline


def test_stateful_stream_emits_each_frame_exactly_once(spark, tmp_path, awkward_corpus):
    messages = sorted(table(awkward_corpus, "messages"), key=drives.ARRIVAL_ORDER)
    runner = InboxRunner(spark, tmp_path)
    job = runner.buffered(AlignStream)

    with losing_shuffle_files(spark):
        for batch in cut(messages, 3):
            runner.send(batch)
            runner.run(job)
        job.finish()

    expected = drives.align(messages, 240 * build.SECOND)
    assert_same_rows(
        job.frames(),
        select_columns(expected, "bag_path", "seq", "position", "run_length"),
    )
