"""End-to-end tests that the pipeline output reflects every stage."""

import corpus_pipeline
from roadreel.llm import byte_bpe, queries
from tests.compare import collect_rows
from tests.llm import corpora


def test_only_clean_deduplicated_and_redacted_documents_are_tokenized(spark, tmp_path):
    # The passwords and low-quality texts are synthetic test data.
    clean = [
        f"{corpora.random_text(150, seed)} password=hunter{seed}"
        for seed in range(100, 160)
    ]
    low_quality = [
        corpora.random_text(150, seed).replace(" ", "### ") for seed in range(200, 220)
    ]
    near_duplicates = [f"Reposted: {text}" for text in clean[:30]]
    rows = corpora.make_documents(clean + low_quality + near_duplicates, source="web")
    labels = [{"doc_id": n, "quality": int(n < len(clean))} for n in range(0, 80, 2)]
    rows += [row | {"doc_id": None} for row in corpora.edge_case_documents()[:12]]
    corpus_dir = corpora.write_corpus(tmp_path, rows, labels)

    result = collect_rows(
        byte_bpe.decode(corpus_pipeline.run(spark, corpus_dir), queries.MERGE_RANKS)
    )

    assert 40 <= len(result) <= 80 and len({row["doc_id"] for row in result}) < len(
        result
    )
    for row in result:
        assert (
            row["decoded"]
            == clean[row["doc_id"]].partition("password")[0] + "[REDACTED]"
        )
        assert row["decodes_to_text"] and row["n_tokens"] == len(row["ids"])


def test_all_stages_except_last_preserve_input_schema(spark, tmp_path):
    corpus_dir = corpora.write_corpus(tmp_path)
    docs = queries.read_table(spark, corpus_dir, "documents").selectExpr(
        "*", "1 AS copy", "2 AS kept"
    )
    *results, final_df = (
        stage(spark, docs, corpus_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        result.dtypes == docs.dtypes and result.collect() == [] for result in results
    )
    assert final_df.collect() == []
