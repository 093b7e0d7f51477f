"""Test regex secret detection against a Python reference, and the statistical randomness tests.

Every credential in this file is fake.
"""

import base64
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from roadreel.llm import queries
from roadreel.llm.randomness import ENCODINGS, infer_encoding
from roadreel.llm.secret_scan import find_secrets, learn_cutoffs, redact_secrets
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
EDGE_CASES = [
    "\U0001f600é API_KEY\" :  'abc.de' and apikey=short",
    "token=ab secret=123456 passwd=token:abcdef to\N{KELVIN SIGN}en=123456",
    f"AKIA{'Z' * 15} xAKIA{'0' * 24}a akia{'Z' * 16}",
    f"{'a' * 23} {'b' * 24} password={'c' * 30}",
]
NAME_PARTS = (
    """abstract buffer client default event factory handler input manager output proxy
    reader request service stream table value window""".split()
)


def by_plain_matching(row: dict) -> dict:
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            KINDS.items()
        )
        for match in pattern.finditer(row.get("text") or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in matches)
    digest = sha256(spans.encode()).hexdigest()
    counts = {f"n_{kind}": spans.count(kind) for kind in KINDS}
    return {
        "doc_id": row.get("doc_id"),
        **counts,
        "base_sha256": digest,
        "spans": spans,
    }


def test_secret_spans_query_matches_regex_reference(spark, tmp_path, medium_corpus):
    rows = (
        corpora.stored(medium_corpus)
        + corpora.edge_case_documents()
        + corpora.make_documents(EDGE_CASES)
    )
    spans_df = queries.secret_spans(spark, corpora.write_corpus(tmp_path, rows))
    assert_same_rows(spans_df, map(by_plain_matching, rows))


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_mean_statistic_matches_degrees_of_freedom_on_random_strings(encoding):
    rng = random.Random(0)
    tokens = ["".join(rng.choices(encoding.alphabet, k=40)) for _ in range(1500)]
    results = [encoding.battery(token) for token in tokens]
    for test, (_, dof) in results[0].items():
        assert np.mean([result[test][0] for result in results]) == pytest.approx(
            dof, rel=0.15
        )


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("AbstractSingletonProxyFactoryBean", "classes"),
        ("aZ3kE9aZ3kE9aZ3kE9aZ3kE9aZ3kE9", "symbols"),
        ("qzkaxmbeuwdhtQZKAXMBEUWDHT80417", "runs"),
        ("0112333456778899abbcdeefffedccba9876", "serial"),
    ],
)
def test_each_statistic_detects_its_non_random_pattern(token, test):
    statistic, dof = infer_encoding(token).battery(token)[test]
    assert statistic > 15 + dof


def test_p_value_separates_long_random_bytes_from_encoded_prose():
    payloads = (
        random.Random(0).randbytes(900),
        corpora.random_text(200, 0).encode()[:900],
    )
    p_random, p_prose = (
        ENCODINGS[-2].p_value(base64.b64encode(data).decode()) for data in payloads
    )
    assert p_random < 1e-50 and p_prose == 1


def test_detects_random_keys_among_identifiers_with_few_false_positives(spark):
    rng = random.Random(1)
    keys = {
        "".join(rng.choices(encoding.alphabet, k=rng.randint(32, 60)))
        for encoding in ENCODINGS * 40
    }
    identifiers = {
        separator.join(map(case_fn, rng.sample(NAME_PARTS, rng.randint(3, 7))))
        + rng.choice(["", "2"])
        for separator in ("", "_", "-", "/") * 300
        for case_fn in (str.title, str.lower, str.upper)
    }
    docs_df = corpora.frame(
        spark, [{"text": f"é {token}."} for token in sorted(keys | identifiers)]
    )

    rows = collect_rows(find_secrets(docs_df, learn_cutoffs(docs_df)))

    detected = {
        row["text"][span["start"] : span["end"]]
        for row in rows
        for span in row["secrets"]
    }
    assert len(detected & keys) >= 0.85 * len(keys)
    assert len(detected - keys) <= 0.02 * len(detected)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = "".join(random.Random(2).choices(ENCODINGS[-2].alphabet, k=70))
    cases = {
        f"é token={'a' * 30} and {key}== end": "é [REDACTED] and [REDACTED] end",
        f"AKIA{'Z' * 16}": "[REDACTED]",
        "clean": "clean",
        None: None,
    }
    docs_df = spark.createDataFrame(list(cases.items()), "text STRING, redacted STRING")
    expected = [{"text": text, "redacted": text} for text in cases.values()]
    assert_same_rows(redact_secrets(docs_df, learn_cutoffs(docs_df)), expected)
