"""Tests for source mixing: Poisson copy counts, target source shares and shuffled output order."""

from collections import Counter
from itertools import pairwise
from math import exp, factorial

import pytest
from pyspark.sql.functions import lit, xxhash64

from roadreel.llm.mixing import mix_sources, compute_source_rates
from roadreel.runtime import BROADCAST_BYTES_SETTING
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm import corpora


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'0123456789' AS text", source_expr
    )


def test_computes_shares_and_rates_from_source_sizes(spark):
    sizes = {"a": 900, "b": 100, "hollow": 0}
    rows = [
        {"source": source, "text": "x" * size or None} for source, size in sizes.items()
    ]
    assert_same_rows(
        compute_source_rates(corpora.frame(spark, rows), epochs=2),
        [
            {"source": "a", "size": 900, "share": 0.75, "rate": 1500 / 900},
            {"source": "b", "size": 100, "share": 0.25, "rate": 5.0},
            {"source": "hollow", "size": 0, "share": 0.0, "rate": 0.0},
        ],
    )
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(corpora.frame(spark, rows), {"a": -1})


def test_copy_counts_match_inverse_poisson_cdf_of_row_hash(docs):
    mixed_df = mix_sources(
        docs, compute_source_rates(docs, {"web": 2, "books": 2, None: 1}), seed=3
    )
    rows = collect_rows(mixed_df)
    rates = {"web": 0.5, "books": 8 / 3, None: 4.0}
    copy_counts = Counter(r["doc_id"] for r in rows)
    for row in collect_rows(
        docs.withColumn("hash", xxhash64(lit(3), "doc_id", "text"))
    ):
        remaining = (row["hash"] % 2**64 >> 11) / 2**53
        rate = rates[row["source"]]
        count = 0
        while (
            remaining := remaining - exp(-rate) * rate**count / factorial(count)
        ) >= 0:
            count += 1
        assert copy_counts[row["doc_id"]] == count

    source_counts = Counter(row["source"] for row in rows)
    assert source_counts == pytest.approx(
        {"web": 8000, "books": 8000, None: 4000}, rel=0.05
    )
    assert all(
        prev["shuffle_key"] < curr["shuffle_key"] for prev, curr in pairwise(rows)
    )
    assert len({row["source"] for row in rows[:50]}) == 3
    assert "Python" not in physical_plan(mixed_df)


def test_large_sampling_rate_does_not_underflow(docs):
    subset_df = docs.where("doc_id < 2 OR doc_id = 16000")
    mixed_df = mix_sources(
        subset_df, compute_source_rates(subset_df, {"books": 1}, epochs=10_000)
    )
    copies = sorted(row.copy for row in mixed_df.select("copy").collect())
    assert copies == list(range(len(copies))) and len(copies) == pytest.approx(
        30_000, abs=800
    )


def test_mixing_edge_cases_is_independent_of_partitioning_and_broadcast(spark):
    edge_case_df = corpora.frame(spark, corpora.edge_case_documents())
    rates = compute_source_rates(edge_case_df, size=lit(1), epochs=5)
    expected = collect_rows(mix_sources(edge_case_df, rates))
    spark.conf.set(BROADCAST_BYTES_SETTING, "0")
    try:
        assert collect_rows(mix_sources(edge_case_df.repartition(3), rates)) == expected
    finally:
        spark.conf.unset(BROADCAST_BYTES_SETTING)
    assert {row["source"] for row in expected} == {"web", "books", None}
    assert sum(row["doc_id"] == 7 for row in expected) % 2 == 0
