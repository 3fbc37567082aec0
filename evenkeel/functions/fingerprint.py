"""The bill fingerprint, as a column expression and as a SQL function. Both run in the JVM."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    lit,
    md5,
    octet_length,
    pmod,
    replace,
    sha2,
    unhex,
    when,
)

FINGERPRINT_FUNCTION = "bill_fingerprint"

_CREATE_FINGERPRINT_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {FINGERPRINT_FUNCTION}(order_id BIGINT, bill STRING)
RETURNS STRING DETERMINISTIC
RETURN CASE pmod(order_id, 2)
    WHEN 1 THEN sha2(bill, 256)
    WHEN 0 THEN aggregate(
        array_repeat(TRUE, octet_length(bill) - octet_length(replace(bill, 'A'))),
        bill,
        (digest, step) -> md5(digest))
END
"""


def is_odd(number: Column) -> Column:
    """Return whether an integer of either sign is odd, or null for null input."""
    return pmod(number, lit(2)) == 1


def count_capital_a(text: Column) -> Column:
    """Count occurrences of "A" (U+0041), using byte lengths to avoid decoding the text."""
    return octet_length(text) - octet_length(replace(text, lit("A")))


def iterated_md5(text: Column, rounds: Column) -> Column:
    """Apply MD5 ``rounds`` times, chaining the hex digests. Zero rounds return the text as is."""
    return aggregate(
        array_repeat(lit(True), rounds), text, lambda digest, _: md5(digest)
    )


def bill_fingerprint(order_id: Column, bill: Column) -> Column:
    """Hash the bill: SHA-256 for an odd order id, one MD5 round per capital A for an even one.

    This does not anonymise: an even order whose bill has no capital A keeps its raw text.
    Returns null if the id or bill is null.
    """
    is_odd_id = is_odd(order_id)
    return when(is_odd_id, sha2(bill, 256)).when(
        ~is_odd_id, iterated_md5(bill, count_capital_a(bill))
    )


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, to shuffle instead of the text for equality checks."""
    return unhex(sha2(text, 256))


def register_functions(spark: SparkSession) -> None:
    """Register ``bill_fingerprint(order_id, bill)`` as a SQL function in this session."""
    spark.sql(_CREATE_FINGERPRINT_FUNCTION)
