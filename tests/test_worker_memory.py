"""Tests that Python worker memory usage does not grow with task input size."""

import tracemalloc

import pyarrow as pa
import pytest

from roadreel import workers
from roadreel.sources import bags, files
from roadreel.storage import Folder

MB = 1 << 20


@pytest.fixture
def plain_session(spark):
    """Return a Spark session with no explicit byte limit for Arrow batches."""
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    return session


@pytest.fixture
def as_task(monkeypatch):
    """Patch map_batches so readers and writers return the function their tasks would run."""
    for module in (workers, files, bags):
        monkeypatch.setattr(
            module, "map_batches", lambda df, transform, schema: transform
        )


def make_blank_files_df(spark, num_files: int, file_size: int):
    # These synthetic files are not valid bags.
    df = spark.range(num_files, numPartitions=1)
    return files.as_inline_files(
        df.selectExpr(
            "concat(id, '.bag') AS file_path", f"binary(space({file_size})) AS content"
        )
    )


def measure_rows_and_peak_bytes(batches) -> tuple[int, int]:
    tracemalloc.start()
    try:
        return sum(map(len, batches)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_map_batches_limits_batch_bytes_without_session_config(plain_session):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    sizes_df = workers.map_batches(
        make_blank_files_df(plain_session, 40, MB), get_batch_sizes, "size BIGINT"
    )
    total_bytes, max_batch_bytes = sizes_df.selectExpr("sum(size)", "max(size)").first()
    assert total_bytes > 40 * MB and max_batch_bytes < 9 * MB


def test_read_catalog_does_not_retain_file_content(spark, as_task):
    task = bags.read_catalog(make_blank_files_df(spark, 1, 1))
    batch = pa.RecordBatch.from_pylist([{"file_path": "a.bag", "content": bytes(MB)}])
    row_count, peak_bytes = measure_rows_and_peak_bytes(task([batch] * 100))
    assert row_count == 100 and peak_bytes < 10 * MB


def test_write_files_does_not_copy_entire_batch(spark, as_task, tmp_path):
    files_df = make_blank_files_df(spark, 80, MB // 4).select("file_path", "content")
    task = files.write_files(files_df, Folder.at(spark, tmp_path))
    batch = pa.record_batch(
        {"file_path": [*map(str, range(80))], "content": [bytes(MB // 4)] * 80}
    )
    row_count, peak_bytes = measure_rows_and_peak_bytes(task([batch]))
    assert row_count == 80 and peak_bytes < 5 * MB
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [MB // 4] * 80


def test_slice_batches_preserves_all_values():
    lists = [[i] * (i % 3) for i in range(2500)]
    slices = list(workers.slice_batches([pa.record_batch({"lists": lists})]))
    assert [
        value for batch in slices for value in workers.values_of(batch["lists"])
    ] == lists
    assert max(map(len, slices)) == workers.BATCH_ROWS


def test_decode_bags_reports_unreadable_files_incrementally(spark, as_task):
    task = bags.decode_bags(make_blank_files_df(spark, 1, 1))
    batch = pa.RecordBatch.from_pylist(
        [{"file_path": "a.bag", "dataset": ".", "content": b""}]
    )
    batch_sizes = [len(output_batch) for output_batch in task([batch] * 2500)]
    assert sum(batch_sizes) == 2500 and max(batch_sizes) <= workers.BATCH_ROWS


def test_decode_bags_unpacks_requested_message_positions_incrementally(spark, as_task):
    task = bags.decode_bags(make_blank_files_df(spark, 1, 1))
    span = {
        "file_path": "a.bag",
        "dataset": ".",
        "content": b"",
        "seqs": [*range(1000, 3000)],
    }
    row_count, peak_bytes = measure_rows_and_peak_bytes(
        task([pa.RecordBatch.from_pylist([span] * 300)])
    )
    assert row_count == 300 and peak_bytes < 12 * MB


def test_write_concatenated_files_reports_results_incrementally(
    spark, as_task, tmp_path
):
    task = files.write_concatenated_files(
        make_blank_files_df(spark, 1, 1), Folder.at(spark, tmp_path)
    )
    pieces = [{"file_path": str(i), "pieces": 1, "content": b"x"} for i in range(1500)]
    batch_sizes = [
        len(output_batch) for output_batch in task([pa.RecordBatch.from_pylist(pieces)])
    ]
    assert sum(batch_sizes) == 1500 and max(batch_sizes) <= workers.BATCH_ROWS
