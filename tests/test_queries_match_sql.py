"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

from roadreel import queries
from roadreel.queries import alignment, catalog, gate, geography, quality, training
from tests.compare import assert_same_rows, sql_rows

SQL_BY_QUERY = {
    getattr(module, name.removesuffix("_SQL").lower()): statement
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    for module in [importlib.import_module(module_info.name)]
    for name, statement in vars(module).items()
    if name.endswith("_SQL") and not name.startswith("_")
}

ORDERED_QUERIES = [
    alignment.order_by_event_time,
    alignment.next_gps_fix,
    alignment.bracket_frames,
    alignment.fill_timeline,
    alignment.interpolate_frames,
    catalog.admit_files,
    catalog.topic_index,
    catalog.regroup_orphan_files,
    gate.motion_gate,
    gate.gate_transitions,
    gate.driving_segments,
    geography.estimate_gps_clock_offset,
    quality.sampling_intervals,
    quality.disorder_profile,
    training.assign_shards,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query, corpus):
    assert_same_rows(query(spark, corpus), sql_rows(SQL_BY_QUERY[query], corpus))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_handles_empty_corpus(spark, query, empty_corpus):
    assert_same_rows(
        query(spark, empty_corpus), sql_rows(SQL_BY_QUERY[query], empty_corpus)
    )


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_slicing_long_drives_preserves_results(
    spark, query, awkward_corpus, cut_groups
):
    expected = sql_rows(SQL_BY_QUERY[query], awkward_corpus)
    assert expected
    assert_same_rows(query(spark, awkward_corpus), expected)
