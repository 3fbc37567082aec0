"""Hot product reports, and the fact and dimension sides of the salted product join."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from evenkeel.functions.measures import safe_divide, sum_or_zero
from evenkeel.functions.predicates import all_not_null
from evenkeel.operators.ranking import top_per_group
from evenkeel.operators.skew import (
    HOT_KEY_COUNT,
    IS_HOT,
    SALT,
    SALT_COUNT,
    SaltingPlan,
    most_frequent_keys,
    salted_join,
)
from evenkeel.sources.tables import read_orders, read_products


def hot_keys(
    spark: SparkSession, data_dir: str, top_k: int = HOT_KEY_COUNT
) -> DataFrame:
    """Return the most ordered products, which cause join skew, with their rank as ``place``."""
    top_keys = most_frequent_keys(read_orders(spark, data_dir), "product_id", top_k)
    # The unpartitioned window only processes top_k rows.
    rank_window = Window.orderBy(desc("cnt"), asc_nulls_last("product_id"))
    return top_keys.withColumn("place", row_number().over(rank_window))


def salted_sales(
    spark: SparkSession,
    data_dir: str,
    top_k: int = HOT_KEY_COUNT,
    n_salts: int = SALT_COUNT,
) -> DataFrame:
    """Return the fact side of a salted join: orders, with hot products split into salt buckets."""
    orders = read_orders(spark, data_dir, tagged=True)
    salted = SaltingPlan.fixed(orders, "product_id", top_k, n_salts).salt(orders)
    return salted.select(
        "order_id", "product_id", col(IS_HOT).alias("is_hot"), col(SALT).alias("salt")
    )


def replicated_products(
    spark: SparkSession,
    data_dir: str,
    top_k: int = HOT_KEY_COUNT,
    n_salts: int = SALT_COUNT,
) -> DataFrame:
    """Return the dimension side of a salted join, with hot products replicated per salt."""
    plan = SaltingPlan.fixed(read_orders(spark, data_dir), "product_id", top_k, n_salts)
    replicated = plan.replicate(read_products(spark, data_dir))
    return replicated.select(
        "product_id", col(SALT).alias("salt"), "product_name", "price"
    )


def skewed_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with product name and price from a catalog too large to broadcast.

    Performs an inner join with ``salted_join``, which accepts any two tables and a join key.
    """
    orders = read_orders(spark, data_dir, tagged=True)
    joined = salted_join(orders, read_products(spark, data_dir), "product_id")
    return joined.select(
        "order_id", "product_id", "num_pieces_sold", "product_name", "price"
    )


def hot_key_turnover(
    spark: SparkSession, data_dir: str, top_k: int = HOT_KEY_COUNT
) -> DataFrame:
    """Report daily counts of new hot keys and the order share of current and prior-day hot keys.

    If ``previous_hot_share`` stays close to ``hot_share``, a hot key list can be reused for a day.
    """
    counts = (
        read_orders(spark, data_dir)
        .filter(all_not_null("sale_date", "product_id"))
        .groupBy("sale_date", "product_id")
        .agg(count("*").alias("cnt"))
    )
    # Flag each hot product on the day it is hot (age 0) and on the following day (age 1).
    hot_flags = (
        top_per_group(counts, "sale_date", [desc("cnt"), "product_id"], top_k)
        .withColumn("age", explode(lit([0, 1])))
        .groupBy(date_add("sale_date", "age").alias("sale_date"), "product_id")
        .agg((F.min("age") == 0).alias("is_hot"), (F.max("age") == 1).alias("was_hot"))
    )
    is_hot = col("is_hot")
    was_hot = col("was_hot")
    cnt = col("cnt")
    return (
        counts.join(hot_flags, ["sale_date", "product_id"], "left")
        .groupBy("sale_date")
        .agg(
            count_if(is_hot & ~was_hot).cast("int").alias("n_new"),
            safe_divide(sum_or_zero(when(is_hot, cnt)), F.sum(cnt)).alias("hot_share"),
            safe_divide(sum_or_zero(when(was_hot, cnt)), F.sum(cnt)).alias(
                "previous_hot_share"
            ),
        )
    )
