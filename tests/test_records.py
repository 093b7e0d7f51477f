"""Tests for reading shards: record framing, checksums, feature parsing, batching and audits."""

import itertools
import logging
import re
from collections import Counter, defaultdict
from functools import cache

from roadreel.operators import readback
from roadreel.plans.verify import verify_training_set
from roadreel.queries import records as queries
from roadreel.sources.files import as_inline_files
from roadreel.sources.records import filter_shards
from tests import builders as build
from tests.brute_force import read_file_tree
from tests.brute_force.files import read_shards
from tests.compare import assert_same_rows, select_columns

RECORD_KEY = ("shard_path", "record_index")


@cache
def records_of(corpus: str) -> list[dict]:
    return list(read_shards(read_file_tree(corpus, "record_shards")))


def get_parsed_records(corpus: str, split: str) -> list[dict]:
    return [
        r
        for r in records_of(corpus)
        if r["split"] == split and r["timestamp"] is not None
    ]


def test_crc32c_helper_matches_published_check_value():
    assert build.crc32c(b"123456789") == 0xE3069283


def test_records_are_split_and_verified(spark, corpus):
    expected = select_columns(
        records_of(corpus), *RECORD_KEY, "split", "status", "byte_offset", "payload"
    )
    assert_same_rows(queries.read_records(spark, corpus), expected)


def test_features_are_parsed_with_defaults(spark, corpus):
    valid_records = [
        record for record in records_of(corpus) if record["status"] == "ok"
    ]
    expected = select_columns(
        valid_records,
        *RECORD_KEY,
        "error",
        "encoded",
        "timestamp",
        "steer_angle",
        "steer_timestamp",
    )
    assert_same_rows(queries.parse_examples(spark, corpus), expected)


def test_batches_span_shard_boundaries(spark, corpus):
    expected = [
        {
            **{"split": split, "batch": batch_index},
            **{
                "first_shard": batch[0]["shard_path"],
                "first_index": batch[0]["record_index"],
            },
            "timestamps": [example["timestamp"] for example in batch],
            "prev_angles": [example["steer_angle"][0] for example in batch],
            "next_angles": [example["steer_angle"][1] for example in batch],
        }
        for split in ("train", "validation")
        for batch_index, batch in enumerate(
            itertools.batched(get_parsed_records(corpus, split), 10)
        )
        if len(batch) == 10
    ]
    assert_same_rows(queries.batch_examples(spark, corpus), expected)


def test_limit_counts_only_parsed_examples(spark, corpus):
    examples = select_columns(
        get_parsed_records(corpus, "train")[:200],
        *RECORD_KEY,
        "timestamp",
        "steer_angle",
    )
    expected = [
        example | {"position": position} for position, example in enumerate(examples)
    ]
    assert_same_rows(queries.limit_examples(spark, corpus), expected)


def test_reads_more_shards_until_limit_is_reached(spark):
    files = [
        (
            f"train-{n:05d}",
            build.record(build.example(("image/timestamp", [n]))) if n % 2 else b"",
        )
        for n in range(200)
    ]
    shards = filter_shards(
        as_inline_files(
            spark.createDataFrame(files, "file_path STRING, content BINARY")
        )
    )
    rows = readback.limit_examples(shards, 50).orderBy("position").collect()
    assert [row.timestamp for row in rows] == list(range(1, 100, 2))


def test_audit_detects_missing_extra_and_corrupt_shards(spark, corpus):
    shard_sets = defaultdict(list)
    for path, content in read_file_tree(corpus, "record_shards").items():
        if match := re.fullmatch(
            r"(?:(.*)/)?(train|validation)-(\d{5})-of-(\d{5})", path
        ):
            shard_sets[match[1] or ".", match[2]].append(
                (path, int(match[3]), int(match[4]), content)
            )

    expected = []
    for (folder, split), files in shard_sets.items():
        paths, indices, declared_last_indices, contents = zip(*files)
        valid_flags = [
            r["status"] == "ok" for r in records_of(corpus) if r["shard_path"] in paths
        ]
        expected_indices = list(range(max(declared_last_indices) + 1))
        expected.append(
            {
                **{
                    "folder": folder,
                    "split": split,
                    "files": len(files),
                    "last_index": expected_indices[-1],
                },
                "missing": len(set(expected_indices) - set(indices)),
                "surplus": sum(index not in expected_indices for index in indices),
                "empty_files": contents.count(b""),
                **{
                    "records": valid_flags.count(True),
                    "damaged": valid_flags.count(False),
                },
                "complete": sorted(indices) == expected_indices
                and all(contents)
                and all(valid_flags),
            }
        )
    assert_same_rows(queries.audit_shard_sets(spark, corpus), expected)


def test_feature_profile_counts_every_shape(spark, corpus):
    examples = [
        record for record in records_of(corpus) if record["features"] is not None
    ]
    totals = Counter(example["split"] for example in examples)
    shape_counts = Counter(
        (example["split"], name, kind, len(values))
        for example in examples
        for name, (kind, values) in example["features"].items()
    )
    columns = ("split", "feature", "kind", "value_count", "records", "split_records")
    expected = [
        dict(zip(columns, (*shape, n, totals[shape[0]])))
        for shape, n in shape_counts.items()
    ]
    assert_same_rows(queries.shard_feature_profile(spark, corpus), expected)


def test_verification_batches_valid_records_and_quarantines_failures(
    spark, corpus, tmp_path
):
    train = [record for record in records_of(corpus) if record["split"] == "train"]
    passed = [record for record in train if record["verdict"] == "passed"]
    labels = select_columns(
        passed[: len(passed) // 10 * 10], *RECORD_KEY, "timestamp", "steer_angle"
    )

    result = verify_training_set(
        spark, build.write_tree(tmp_path, read_file_tree(corpus, "record_shards"))
    )

    assert (result.records_read, result.examples_passed) == (len(train), len(passed))
    assert_same_rows(
        result.batches, [row | {"batch": n // 10} for n, row in enumerate(labels)]
    )
    failed = [record for record in train if record["verdict"] != "passed"]
    assert_same_rows(
        result.quarantine.where("reason IS NOT NULL"),
        select_columns(failed, *RECORD_KEY, "verdict"),
    )


def test_verification_warns_when_no_shards_match(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        result = verify_training_set(spark, str(tmp_path), "validation")
    assert result.batches.isEmpty()
    assert "no shards of split 'validation'" in caplog.text
