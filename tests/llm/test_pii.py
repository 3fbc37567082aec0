"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from evenkeel.llm.boosting import fit_trees, probability
from evenkeel.llm.pii import PiiModel, fit_pii_model, find_pii_spans, redact_pii
from evenkeel.llm.pii_examples import generate_synthetic_annotations
from evenkeel.llm.queries import personal_data_scan
from tests.inspection import get_physical_plan
from tests.llm.corpus import documents


def extract_digits(value):
    return list(map(int, re.findall("[0-9]", value)))


def is_card(value):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTIONS = {
    "🧾 ann@example.org, 10.0.0.255": "🧾 [EMAIL], [IP]",
    "Ask jo.doe [at] example [dot] org about it": "Ask [EMAIL] about it",
    "Our office, (415) 555-0134, is closed.": "Our office, [PHONE], is closed.",
    "Mobile: 4155550134": "Mobile: [PHONE]",
    "so +1 (314) 555-0132 4111111111111111 it": "so [PHONE] [CARD] it",
    "so +1 (843) 555-0172 170.106.47.218 it": "so [PHONE] [IP] it",
    "The form says 219-09-9999 twice": "The form says [NATIONAL_ID] twice",
    "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to [IBAN] now",
    "Seen at 2001:db8:85a3::8a2e:370:7334 today": "Seen at [IP] today",
    "They were born on 14/07/1985 nearby": "They were born on [BIRTH_DATE] nearby",
    "Deliver it to 221 Maple Street please": "Deliver it to [ADDRESS] please",
}

NON_PII_TEXTS = [
    "Order 4155550134 has shipped",
    "The treaty of 14/07/1985 still holds",
    "Version 10.300.4.1 runs at 12:30:45 and costs 1 299 000",
    "Read more at example.com, or ISBN 978-3-1614-8410-0",
    "In 1998 2004 2011 and from 1914-1918",
    "Tracking no. 4111111111111112",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_annotations(spark))


def redact_texts(spark, model, texts):
    return [
        row.text for row in sorted(redact_pii(documents(spark, texts), model).collect())
    ]


def test_boosted_trees_learn_feature_interaction_and_run_as_sql(spark):
    features = np.array([[0, 0], [0, 5], [3, 0], [3, 5]])
    trees = fit_trees(
        features, np.array([10, 90, 75, 0]), np.full(4, 100), n_trees=30, depth=2
    )
    df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    scores = [row[0] for row in df.select(probability(df.features, trees)).collect()]
    assert scores == pytest.approx([0.1, 0.9, 0.75, 0], abs=0.01)


def test_rule_spans_match_reference_regexes_without_python_udf_or_shuffle(
    spark, tmp_path
):
    fragments = "a@b.c _d @ . - + ( ) 0 7 255 256 0001 1.2.3.4 +49 4111111111111111 4242 é 🧾 ٣".split()
    fragments += [" ", " ", "\n", "555 0100"]
    texts = [
        None,
        *("".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(1200)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = personal_data_scan(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    rows = result.collect()
    for row in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        )
        expected = [span[2] for span in spans]
        assert row[1:5] == tuple(
            sum(span[1] == rank for span in spans) for rank in range(4)
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            entry for entry in row.spans.split(",") if entry in expected
        ] == expected
    assert len(rows) == len(texts) and all(
        any(row[n] for row in rows) for n in (1, 2, 3, 4)
    )


def test_model_uses_format_and_context_to_classify_pii(spark, model):
    assert redact_texts(spark, model, [*REDACTIONS, *NON_PII_TEXTS]) == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_held_out_precision_and_recall(spark, model):
    held_out = generate_synthetic_annotations(spark, 10_000).subtract(
        generate_synthetic_annotations(spark)
    )
    rows = held_out.select("spans", find_pii_spans(col("text"), model)).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row[0]}
    predicted = {(n, *span[:3]) for n, row in enumerate(rows) for span in row[1]}
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted)) > 800


def test_thresholds_filter_model_spans_but_not_rule_spans(spark, model):
    strict = PiiModel(model.trees, dict.fromkeys(model.thresholds, 2.0))
    assert redact_texts(spark, strict, ["a@b.cd or (415) 555-0134"]) == [
        "[EMAIL] or (415) 555-0134"
    ]


def test_handles_long_repetitive_input_and_many_spans(spark, model):
    long_runs = ["7" * 300_000, "1-" * 100_000, "+1" + " " * 300_000, "a." * 100_000]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é a@b.cd" * 30_000]
    assert redact_texts(spark, model, texts) == [
        *long_runs,
        "[EMAIL]",
        "é [EMAIL]" * 30_000,
    ]


def test_handles_edge_cases_and_empty_input(model, odd_docs, no_docs):
    assert redact_pii(odd_docs, model).collect() == odd_docs.collect()
    assert redact_pii(no_docs, model).collect() == []
