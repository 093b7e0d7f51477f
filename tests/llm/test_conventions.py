"""Operator contract tests: empty tables, column name conflicts, invalid UTF-8 and executor loss."""

import pytest
from pyspark.sql.functions import lit

from roadreel.llm import (
    byte_bpe,
    languages,
    mixing,
    neighbours,
    quality,
    queries,
    repeats,
    secret_scan,
    token_counts,
    token_store,
)
from roadreel.runtime import new_scratch_uri
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.test_lost_executors import losing_shuffle_files

EXPECTED_COLUMNS = {
    queries.document_token_counts: "doc_id n_bytes n_tokens over_limit:boolean",
    queries.stored_token_ids: "doc_id start n_tokens ids_crc32",
    queries.mixed_documents: "doc_id text:string lang:string source:string n_chars copy",
    queries.near_duplicate_components: "doc_id n_shingles component_id kept:boolean",
    queries.predicted_languages: "doc_id held_out:boolean lang_pred:string score:double",
    queries.byte_bpe_digests: "doc_id n_tokens ids_sha256:string decoded_sha256:string",
    queries.nearest_embeddings: "query_id rank:int vec_id score:double",
    queries.removed_repeats: "doc_id n_bytes n_removed n_spans kept_sha256:string",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256:string spans:string",
}

OPERATORS = {
    "count": lambda docs: token_counts.count_tokens(docs, queries.COUNTING_TOKENIZER),
    "store": lambda docs: token_store.write_token_store(
        docs, new_scratch_uri(docs.sparkSession, "tokens"), queries.STORING_TOKENIZER, 2
    ).documents(),
    "mix": lambda docs: mixing.mix_sources(
        docs, mixing.compute_source_rates(docs, epochs=3)
    ),
    "language": lambda docs: languages.identify_languages(
        docs, languages.learn_profiles(docs)
    ),
    "encode": lambda docs: byte_bpe.round_trip(docs, queries.MERGE_RANKS),
    "search": lambda docs: neighbours.build_index(docs).search(docs, k=1),
    "repeats": repeats.remove_repeats,
    "quality": lambda docs: quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, docs)
    ),
    "secrets": lambda docs: secret_scan.find_secrets(
        docs, secret_scan.learn_cutoffs(docs)
    ),
}
CONFLICTING_COLUMNS = """N_BYTES n_tokens place shard copy shuffle_key row draw rate size count score lang_pred
    ids decoded id vector lists block kept n_words bad symbol_share secrets level a.b""".split()


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result = query(spark, corpora.write_corpus(tmp_path))
    columns = " ".join(
        f"{name}:{dtype}".removesuffix(":bigint") for name, dtype in result.dtypes
    )
    assert columns.startswith(EXPECTED_COLUMNS[query]) and result.collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_input_columns_do_not_affect_results(spark, name):
    rows = corpora.make_documents(
        [corpora.random_text(60, 0), corpora.random_text(70, 0)],
        lang="xx",
        source="web",
    )
    docs = corpora.frame(spark, rows).selectExpr(
        "*", "doc_id AS vec_id", "array(1F, float(doc_id)) AS embedding", "1 AS quality"
    )
    conflicting_df = docs.select(
        "*", *(lit("other").alias(column) for column in CONFLICTING_COLUMNS)
    )
    result = OPERATORS[name](conflicting_df)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert_same_rows(result, collect_rows(OPERATORS[name](docs)))


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The malformed text is synthetic test data.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    decoded = byte_bpe.round_trip(docs, queries.MERGE_RANKS).select("decoded").first()
    assert decoded == ("a\N{REPLACEMENT CHARACTER}b",)


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_token_ids,
        queries.near_duplicate_components,
        queries.removed_repeats,
    ],
)
def test_shuffle_file_loss_does_not_affect_results(spark, small_corpus, query):
    expected = collect_rows(query(spark, small_corpus))
    with losing_shuffle_files(spark, times=30):
        assert_same_rows(query(spark, small_corpus), expected)
