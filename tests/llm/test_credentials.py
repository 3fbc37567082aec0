"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from evenkeel.llm.automata import infer_automaton
from evenkeel.llm.credentials import fit_secret_model, redact_secrets, find_secret_spans
from evenkeel.llm.queries import secret_scan
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, prose

ALPHANUMERIC = string.ascii_letters + string.digits

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}

ORDINARY_TOKENS = """internationalization_settings getElementsByTagNameIgnoringCase
    DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT /usr/local/lib/python3/site-packages 4111111111111111
    www.example.org/news/2024/03/04 123e4567-e89b-12d3-a456-426614174000 sk-learn-is-a-library-name
    AbstractSingletonProxyFactoryBean 314159265358979323846264338 --------------------------------
    """.split()


def token(seed, length, alphabet=ALPHANUMERIC):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [f"{prose(n)} token: acme.{token(n, 14, '01234')}" for n in range(90)]
    )
    labelled = [("badge", f"BDG/{token(n, 13, 'XYZ789')}") for n in range(90)] + [
        ("badge", None)
    ]
    return fit_secret_model(
        docs, spark.createDataFrame(labelled, "kind string, value string")
    )


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    automaton = infer_automaton(
        [f"key_{token(n, 20, string.digits)}" for n in range(300)]
    )
    assert len(automaton.moves) <= 6
    log_likelihood = automaton.log_likelihood(f"key_{token(-1000, 20, string.digits)}")
    assert log_likelihood == pytest.approx(20 * math.log(0.1), rel=0.03)
    for invalid_key in ("kye_" + "1" * 20, "key_" + "1" * 19, "key_" + "1" * 19 + "k"):
        assert automaton.log_likelihood(invalid_key) == -math.inf


def test_rule_spans_match_reference_regexes(spark, tmp_path):
    fragments = "password PASSWD ſecret toKen api_key apikey = : ' \" AKIA ABCD1234 abcdef01".split()
    fragments += ["x", "🧾", " ", "\n", "token=", "0123456789abcdef", "secret : '"]
    texts = [
        None,
        *("".join(random.Random(n).choices(fragments, k=n % 60)) for n in range(600)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = secret_scan(spark, str(tmp_path)).collect()
    for row in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
            for match in filter(is_valid, re.finditer(pattern, texts[row.doc_id] or ""))
        )
        expected = [span[2] for span in spans]
        assert row[1:4] == tuple(
            sum(span[1] == rank for span in spans) for rank in range(3)
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            entry for entry in row.spans.split(",") if entry in expected
        ] == expected
    assert len(rows) == len(texts) and all(
        any(row[n] for row in rows) for n in (1, 2, 3)
    )


@pytest.mark.parametrize(
    ("kind", "make"),
    [
        ("assign", lambda n: f"acme.{token(n, 14, '01234')}"),
        ("badge", lambda n: f"BDG/{token(n, 13, 'XYZ789')}"),
        ("repository_token", lambda n: f"ghp_{token(n, 36)}"),
        (
            "web_token",
            lambda n: f"eyJ{token(n, 33)}.eyJ{token(n + 1, 90)}.{token(n + 2, 43)}",
        ),
        ("random_key", lambda n: token(n, 40)),
    ],
)
def test_detects_unseen_secrets_in_learned_format_without_keyword(
    spark, model, kind, make
):
    docs = documents(spark, [f"use {make(n)}." for n in range(1000, 1100)])
    spans = docs.select(
        F.length("text").alias("size"), inline(find_secret_spans("text", model))
    )
    rows = spans.collect()
    assert len(rows) >= 95
    assert {(r.kind, r.start, r.size - r.end) for r in rows} == {
        (f"{kind}_format", 4, 1)
    }


def test_redacts_secret_values_and_preserves_ordinary_tokens(spark, model):
    clean_text = " ".join(ORDINARY_TOKENS)
    cases = {
        clean_text: clean_text,
        f'🧾 token = "{"ab" * 20}"': '🧾 token = "[SECRET]"',
        f"\ufeffAKIA{'Z' * 16}\ufeff": "\ufeff[SECRET]\ufeff",
        f"ghp_{token(1, 36)}": "[SECRET]",
        "passwd=12345678 " * 30_000: "passwd=[SECRET] " * 30_000,
    }
    redacted = redact_secrets(documents(spark, cases), model)
    assert_same_rows(redacted.select("doc_id", "text"), enumerate(cases.values()))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert (
        redact_secrets(odd_docs, fit_secret_model(odd_docs)).collect()
        == odd_docs.collect()
    )
    assert redact_secrets(no_docs, fit_secret_model(no_docs)).collect() == []
