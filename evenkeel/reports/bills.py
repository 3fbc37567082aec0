"""Bill fingerprints and duplicate detection. Matching is exact, and empty strings are valid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    when,
)

from evenkeel.functions.fingerprint import (
    FINGERPRINT_FUNCTION,
    bill_fingerprint,
    count_capital_a,
    is_odd,
    register_functions,
    text_digest,
)
from evenkeel.functions.measures import safe_divide, sum_or_zero
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.bloom import bloom_prefilter
from evenkeel.plans.lineage import materialize
from evenkeel.sources.tables import read_orders


def with_hashed_bill(orders: DataFrame) -> DataFrame:
    """Add each order's fingerprint as ``hashed_bill``."""
    fingerprint = bill_fingerprint(col("order_id"), col("bill_raw_text"))
    return orders.withColumn("hashed_bill", fingerprint)


def duplicate_fingerprints(orders: DataFrame) -> DataFrame:
    """Return duplicate fingerprints with their row count as ``cnt``.

    A fingerprint can be the full bill text, so rows are counted by digest and fingerprints are
    looked up only for the duplicates.
    """
    return resolve_fingerprints(materialize(duplicate_digests(orders)), orders)


def duplicate_digests(orders: DataFrame) -> DataFrame:
    """Return ``digest``, ``cnt`` and the maximum ``order_id`` per duplicate fingerprint.

    Also accepts a streaming DataFrame.
    """
    return (
        with_hashed_bill(orders.filter(all_not_null("order_id", "bill_raw_text")))
        .groupBy(text_digest(col("hashed_bill")).alias("digest"))
        .agg(count("*").alias("cnt"), F.max("order_id").alias("order_id"))
        .filter(col("cnt") > 1)
    )


def resolve_fingerprints(digests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``hashed_bill`` and ``cnt`` for the materialized output of ``duplicate_digests``."""
    candidates = with_hashed_bill(bloom_prefilter(orders, digests, "order_id"))
    return _with_text(digests, candidates, "hashed_bill").select("hashed_bill", "cnt")


def hashed_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's bill fingerprint and register the ``bill_fingerprint`` SQL function.

    Odd order ids use the SHA-256 of the bill. Even ids apply MD5 once per capital A in the
    bill, so a bill with no capital A remains in plaintext.
    """
    register_functions(spark)
    return with_hashed_bill(read_orders(spark, data_dir)).select(
        "order_id", "hashed_bill"
    )


def hashed_bills_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's bill fingerprint using the SQL function."""
    register_functions(spark)
    return read_orders(spark, data_dir).selectExpr(
        "order_id", f"{FINGERPRINT_FUNCTION}(order_id, bill_raw_text) AS hashed_bill"
    )


def duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate bill fingerprints with their row counts.

    Identical bills have different fingerprints under odd and even order ids; use
    ``reused_bill_texts`` to detect those as well.
    """
    return duplicate_fingerprints(read_orders(spark, data_dir))


def reused_bill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bill texts shared by multiple order ids.

    ``mixed_parity`` flags texts with both odd and even ids. Their fingerprints differ, so
    ``duplicate_bills`` misses the reuse.
    """
    is_odd_id = is_odd(col("order_id"))
    orders = read_orders(spark, data_dir).filter(all_not_null("bill_raw_text"))
    reused = materialize(
        orders.groupBy(text_digest(col("bill_raw_text")).alias("digest"))
        .agg(
            count_distinct("order_id").alias("n_orders"),
            F.min("order_id").alias("order_id"),
            (bool_or(is_odd_id) & bool_or(~is_odd_id)).alias("mixed_parity"),
        )
        .filter(col("n_orders") > 1)
    )
    return _with_text(
        reused, bloom_prefilter(orders, reused, "order_id"), "bill_raw_text"
    ).select(
        "bill_raw_text",
        "n_orders",
        col("order_id").alias("first_order_id"),
        "mixed_parity",
    )


def bill_hash_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each seller's bills hashed with SHA-256, hashed with MD5 or left in plaintext."""
    md5_steps = when(~is_odd(col("order_id")), count_capital_a(col("bill_raw_text")))
    n_plain = count_if(col("md5_steps") == 0)
    return (
        read_orders(spark, data_dir)
        .filter(all_not_null("order_id", "bill_raw_text"))
        .select("seller_id", md5_steps.alias("md5_steps"))
        .groupBy("seller_id")
        .agg(
            count_if(isnull("md5_steps")).alias("n_sha256"),
            count_if(col("md5_steps") > 0).alias("n_md5"),
            n_plain.alias("n_plain"),
            sum_or_zero("md5_steps").alias("md5_rounds"),
            safe_divide(n_plain, count("*")).alias("plain_share"),
        )
    )


def _with_text(digests: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Add each digest's source text from ``column`` in ``df``, a small set of candidate orders."""
    texts = df.select(text_digest(col(column)).alias("digest"), column).dropDuplicates(
        ["digest"]
    )
    return texts.join(digests, "digest")
