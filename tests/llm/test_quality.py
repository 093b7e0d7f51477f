"""Tests for quality statistics against SQL, and learned rules against known rules and held-out labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from roadreel.llm import quality, queries
from roadreel.llm.decision_lists import first_matching_rule, learn_rules
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm import corpora


def test_statistics_match_reference_sql(spark, tmp_path, small_corpus):
    half_repeated = " ".join(["x"] * 25 + corpora.random_words(25, 0))
    boundary_texts = [
        corpora.random_text(49, 0),
        half_repeated,
        f"x {half_repeated}",
        "a b c",
        "a b c",
        "a b a b a",
        "#<é>|",
    ]
    texts = [
        *corpora.EDGE_CASE_TEXTS[:-1],
        *boundary_texts,
        *(r["text"] for r in corpora.stored(small_corpus)),
    ]
    corpus_dir = corpora.write_corpus(tmp_path, corpora.make_documents(texts))
    statistics = corpora.sql_rows(queries.QUALITY_STATISTICS_SQL, corpus_dir)
    expected = [row | {"kept": not row["base_failed"]} for row in statistics]
    assert_same_rows(queries.quality_verdicts(spark, corpus_dir), expected)


def test_every_row_is_evaluated_with_edge_case_documents_and_labels(spark, odd_texts):
    results = collect_rows(queries.quality_verdicts(spark, odd_texts))
    assert len(results) == len(corpora.edge_case_documents())
    assert sorted(row["n_words"] for row in results if row["kept"]) == [60, 70, 30_000]
    assert {row["rejected_by"] for row in results} == {
        None,
        "n_words <= 49",
        "repeat_share > 0.5",
    }


def test_known_rules_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcde"}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )

    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))

    assert [{condition.feature for condition in rule.conditions} for rule in rules] == [
        {"a"},
        {"b", "c"},
    ]
    matched_rule = first_matching_rule(rules, {name: col(name) for name in features})
    df = spark.createDataFrame(pa.table(features | {"truth": true_labels}))
    assert df.where(matched_rule.isNotNull() != col("truth")).count() < 30
    assert df.where("a > 0.9").select(matched_rule).distinct().collect() == [
        (str(rules[0]),)
    ]


def test_noise_and_constant_features_produce_no_rules():
    rng = np.random.default_rng(1)
    features = {"noise": rng.random(5000), "constant": np.ones(5000)}
    assert learn_rules(features, rng.random(5000) < 0.1) == []


def test_learned_rules_generalize_to_held_out_labels(spark, medium_corpus):
    docs, labels = (
        queries.read_table(spark, medium_corpus, t) for t in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    evaluated_df = quality.evaluate_quality(docs, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    rows = collect_rows(evaluated_df.where("NOT base_failed").select("kept", "quality"))
    assert rules and sum(row["kept"] == row["quality"] for row in rows) > 0.97 * len(
        rows
    )

    filtered_df = quality.drop_low_quality(docs, rules)
    assert (
        filtered_df.columns == docs.columns
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
