"""Tests for column expressions: fingerprints, strict parsing and seeded random values."""

import hashlib
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from evenkeel.functions.draws import random_fraction, random_int
from evenkeel.functions.fingerprint import bill_fingerprint, register_functions
from evenkeel.functions.measures import stable_sum
from evenkeel.functions.parsing import parse_text
from evenkeel.sources.schemas import PRICE
from tests.inspection import session_settings


def compute_fingerprints(spark, bills):
    """Return each bill's fingerprint from both the column expression and the SQL function."""
    register_functions(spark)
    df = spark.createDataFrame(bills, "id bigint, text string").select(
        bill_fingerprint(col("id"), col("text")), expr("bill_fingerprint(id, text)")
    )
    return [tuple(row) for row in df.collect()]


def test_known_fingerprints(spark):
    expected = {
        (2, "nbAAnllA"): "cc824dc2e60b3a8cd8c6e0a4df296c0a",
        (
            1,
            "nbAAnllA",
        ): "8cc87de0a5ebe8c6711e816887b1b2787098ad3b54b9db29180f40800a4da126",
        (4, "plain"): "plain",
        (-6, "A"): "7fc56270e7a70fa81a5935b72eacbe29",
        (8, ""): "",
        (-3, "A"): "559aead08264d5795d3909718cdd05abd49572e84fe55590eef31a88a08fdffd",
        (10, "éA"): "0a0648083c87cda629125f8d4c6531af",
        (12, None): None,
        (None, "A"): None,
    }
    assert compute_fingerprints(spark, list(expected)) == [
        (value, value) for value in expected.values()
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1), st.text("AAAa ÀΑА🧾\n", max_size=60)
        ),
        min_size=20,
    )
)
def test_fingerprints_match_hashlib(spark, bills):
    def md5_chain(text, rounds):
        return (
            md5_chain(hashlib.md5(text.encode()).hexdigest(), rounds - 1)
            if rounds
            else text
        )

    expected = [
        (
            hashlib.sha256(text.encode()).hexdigest()
            if key & 1
            else md5_chain(text, text.count("A"))
        )
        for key, text in bills
    ]
    assert compute_fingerprints(spark, bills) == list(zip(expected, expected))


def test_sql_function_works_in_a_grouped_query(spark):
    register_functions(spark)
    counts = spark.sql("""
        SELECT bill_fingerprint(id, text) AS hashed, count(*)
        FROM VALUES (2, 'x'), (4, 'x') AS bills(id, text)
        GROUP BY hashed
    """)
    assert counts.collect() == [("x", 2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "valid", "junk"),
    [
        (
            LongType(),
            {" 7 ": 7, "+4": 4, "007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1e3"],
        ),
        (
            IntegerType(),
            {"-0": 0},
            [str(2**31), "3.5", "１２", "\t7", "7\n", "", " ", "1 2"],
        ),
        (
            DoubleType(),
            {"-2.50": -2.5, "1" + "0" * 30: 1e30},
            ["NaN", "1.", ".5", "1,5", "1d"],
        ),
        (PRICE, {"22": Decimal("22.00")}, ["1" + "0" * 10, "$9"]),
        (
            DateType(),
            {" 2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-3-5", "0000-01-01"],
        ),
    ],
)
def test_strict_parsing_returns_null_for_invalid_input(
    spark, ansi, data_type, valid, junk
):
    expected = valid | dict.fromkeys([*junk, None])
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(df.select("text", parse_text(df.text, data_type)).collect())
            == expected
        )


def test_random_values_are_uniform_and_independent(spark):
    df = spark.range(36_000).select(
        random_int(1, 6, 0, "first", "id"),
        random_int(1, 6, 0, "second", "id"),
        random_fraction(0, "third", "id"),
    )
    rows = df.collect()
    pair_counts = Counter(row[:2] for row in rows)
    assert set(pair_counts) == {(a, b) for a in range(1, 7) for b in range(1, 7)}
    assert all(850 < count < 1150 for count in pair_counts.values())
    bin_counts = Counter(int(row[2] * 10) for row in rows)
    assert set(bin_counts) == set(range(10))
    assert all(3300 < count < 3900 for count in bin_counts.values())


def test_random_int_rejects_empty_range(spark):
    with pytest.raises(ValueError, match="empty range"):
        random_int(1, 0, 0, "seller_id", "id")


def test_stable_sum_ignores_row_order(spark):
    def compute_sum(values):
        return spark.tvf.explode(lit(values)).agg(stable_sum(col("col"))).first()[0]

    assert compute_sum([0.1, 0.2, 0.3]) == compute_sum([0.3, 0.2, 0.1]) == 0.6
