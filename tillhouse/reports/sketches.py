"""Reports based on data sketches, whose size is bounded regardless of the number of rows or customers."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillhouse.functions.dates import date_literals, week_start
from tillhouse.functions.orders import is_shipped
from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import MART, TableSpec
from tillhouse.sources.warehouse import collect_distinct_days

# Log2 of the sketch sizes. Both give a standard error below 1% and are exact for small groups.
HLL_PRECISION = 14
THETA_PRECISION = 14
MERGE_FAN_IN = 256
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_SHARE = Fraction(1, 1_000)
BUCKETS_PER_HEAVY_KEY = 16

BUYER_SKETCHES = TableSpec(
    MART, "s_buyers", {"week_start": "date", "item_id": "bigint", "sketch": "binary"}
)
VISITOR_SKETCHES = TableSpec(
    MART, "s_visitors", {"week_start": "date", "sketch": "binary"}
)


def build_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per week and item. Sketches from later loads can be appended."""
    return (
        orders.dropna(subset=["customer_id", "item_id", "date_time"])
        .groupBy(week_start().alias("week_start"), "item_id")
        .agg(hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"))
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by week and item, by week, by item and overall, using only the sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate")
    grouping_sets = [["week_start", "item_id"], ["week_start"], ["item_id"]]
    return union_by_name(
        [
            sketches.groupingSets(grouping_sets, "week_start", "item_id").agg(estimate),
            sketches.agg(estimate),
        ]
    )


def build_visitor_sketches(activity: DataFrame) -> DataFrame:
    """Build a theta sketch of visitors per week. Unlike HyperLogLog, theta sketches support intersection.

    They are also larger, so each week's partial sketches are merged in two stages rather than in a single task.
    """
    return (
        activity.dropna(subset=["customer_id", "date_time"])
        .groupBy(
            week_start().alias("week_start"),
            pmod(spark_partition_id(), lit(MERGE_FAN_IN)),
        )
        .agg(theta_sketch_agg("customer_id", THETA_PRECISION).alias("sketch"))
        .groupBy("week_start")
        .agg(theta_union_agg("sketch", THETA_PRECISION).alias("sketch"))
    )


def estimate_week_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the visitor overlap of each pair of weeks. Sketches are replicated only for weeks present in the data."""
    weeks = array(*date_literals(collect_distinct_days(sketches, "week_start"))).cast(
        "array<date>"
    )
    later_week = explode(F.filter(weeks, lambda week: week > col("week_a")))
    earlier_sketches = sketches.toDF("week_a", "sketch_a").withColumn(
        "week_b", later_week
    )
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    sketch_pairs = earlier_sketches.join(sketches.toDF("week_b", "sketch_b"), "week_b")
    return sketch_pairs.select("week_a", "week_b", overlap.alias("shared_estimate"))


def estimate_payment_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of shipped payments per city and overall. The overall row has a null ``city_id``."""
    estimates = percentile_approx(
        "payment_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.filter(is_shipped())
        .dropna(subset=["city_id", "payment_amount"])
        .rollup("city_id")
        .agg(
            count("*").alias("payment_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    orders: DataFrame, min_share: Fraction = HEAVY_SHARE
) -> DataFrame:
    """Find the customers, items and customer-item pairs that account for at least ``min_share`` of the rows.

    The first pass counts rows in a fixed number of hash buckets, like a single row of a count-min sketch. A key can
    only reach the threshold if its bucket does, and each key type has at most 1 / ``min_share`` such buckets, so they
    can be broadcast. The second pass counts only the keys in those buckets, giving exact counts without shuffling the
    long tail.
    """
    min_count = math.ceil(min_share * orders.count())
    customer_id = col("customer_id")
    item_id = col("item_id")
    null_id = lit(None).cast("bigint")
    key_structs = [
        when(
            has_key,
            struct(
                lit(key_kind).alias("key_kind"),
                customer_col.alias("customer_id"),
                item_col.alias("item_id"),
            ),
        )
        for key_kind, has_key, customer_col, item_col in (
            ("customer", customer_id.isNotNull(), customer_id, null_id),
            ("item", item_id.isNotNull(), null_id, item_id),
            (
                "pair",
                customer_id.isNotNull() & item_id.isNotNull(),
                customer_id,
                item_id,
            ),
        )
    ]
    bucket = pmod(
        xxhash64(customer_id, item_id),
        lit(math.ceil(BUCKETS_PER_HEAVY_KEY / min_share)),
    )
    keys = (
        orders.select(inline(array(*key_structs)))
        .filter(isnotnull("key_kind"))
        .withColumn("bucket", bucket)
    )

    heavy_buckets = (
        keys.groupBy("key_kind", "bucket").count().filter(col("count") >= min_count)
    )
    return (
        keys.join(broadcast(heavy_buckets), ["key_kind", "bucket"], "left_semi")
        .groupBy("key_kind", "customer_id", "item_id")
        .agg(count("*").alias("row_estimate"))
        .filter(col("row_estimate") >= min_count)
    )
