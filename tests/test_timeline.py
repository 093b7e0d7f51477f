"""Tests that sliced windows match regular window results and split skewed groups."""

import random
import re

import pytest

from roadreel.operators import timeline as measures
from roadreel.operators.timeline import Timeline
from tests.compare import assert_same_rows, physical_plan

ALL_MEASURES = {
    "before": measures.previous("value"),
    "after": measures.following("value"),
    "seen": measures.count_before("value > 0"),
    "highest": measures.max_before("value"),
    "lowest": measures.min_before("value"),
    "peak": measures.group_max("value"),
    "size": measures.group_count(),
}


def compute_expected_measures(
    group_key: str | None, values: list[int | None]
) -> list[dict]:
    rows = []
    for index in range(len(values)):
        preceding = [value for value in values[:index] if value is not None]
        following = [value for value in values[index + 1 :] if value is not None]
        rows.append(
            {
                **{"name": group_key, "place": index, "size": len(values)},
                "before": preceding[-1] if preceding else None,
                "after": following[0] if following else None,
                "seen": sum(value > 0 for value in preceding),
                "highest": max(preceding, default=None),
                "lowest": min(preceding, default=None),
                "peak": max(
                    (value for value in values if value is not None), default=None
                ),
            }
        )
    return rows


@pytest.mark.parametrize("share_known", [0.003, 0.7])
def test_measures_are_correct_across_slice_boundaries(spark, cut_groups, share_known):
    rng = random.Random(3)
    groups = {
        name: [
            rng.randint(-99, 99) if rng.random() < share_known else None
            for _ in range(n)
        ]
        for name, n in {
            "hot": 1500,
            "Hot": 600,
            None: 500,
            "it's \\ small": 20,
            "one": 1,
        }.items()
    }
    rows = [
        (name, *entry) for name, values in groups.items() for entry in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "name STRING, place BIGINT, value BIGINT")

    timeline = Timeline.of(df, ["name"], ["place"])

    assert timeline.is_cut
    expected = [
        row
        for name, values in groups.items()
        for row in compute_expected_measures(name, values)
    ]
    assert_same_rows(timeline.scan(**ALL_MEASURES).table(), expected)


def test_skewed_group_with_single_timestamp_is_split(spark):
    df = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS drive",
        "IF(id % 3 = 0, 0, id) AS stamp",
        "id AS seq",
    )
    timeline = Timeline.of(df, ["drive"], ["stamp", "seq"])

    (max_slice_size,) = (
        timeline.rows.groupBy(timeline.slice_key).count().groupBy().max("count").first()
    )
    assert max_slice_size < 900_000 / 8
    numbered_df = timeline.scan(place=measures.count_before()).rows
    assert numbered_df.where("drive = -1 AND place != seq div 3").isEmpty()


def test_balanced_groups_are_not_split(spark, cut_groups):
    df = spark.range(5000).selectExpr("id % 100 AS drive", "id")
    assert not Timeline.of(df, ["drive"], ["id"]).is_cut


def test_dependent_scans_share_one_shuffle_and_one_sort(spark, cut_groups):
    timeline = Timeline.of(
        spark.range(999).selectExpr("id % 2 AS drive", "id"), ["drive"], ["id"]
    )
    scanned = timeline.scan(n=measures.count_before()).scan(m=measures.max_before("n"))

    plan = physical_plan(scanned.table())
    assert timeline.is_cut
    assert plan.count("Exchange hashpartitioning") == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_slice_aggregates_skip_unsplit_groups_via_partition_pruning(spark, cut_groups):
    df = spark.range(2000).selectExpr("IF(id < 1000, -1, id % 100) AS drive", "id")
    scanned = Timeline.of(df, ["drive"], ["id"]).scan(n=measures.count_before())
    plan = physical_plan(scanned.cut_slices().max("n"), "formatted")
    assert re.search(r"PartitionFilters: .*\(_is_cut#\d+ = 1\)", plan)
