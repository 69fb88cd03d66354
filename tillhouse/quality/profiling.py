"""Feed profiling: column statistics, duplicate keys, name conflicts, orphan keys and late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    min_by,
    replace,
    struct,
    trim,
    when,
)

from tillhouse.functions.aggregates import (
    sum_counts,
    max_by_weight,
    only_if,
    safe_divide,
)
from tillhouse.functions.dates import as_date
from tillhouse.operators.joins import union_by_name
from tillhouse.session import create_single_row_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts per column, plus blank count and maximum length for strings.

    The input is unpivoted to one row per cell with one value column per data type, and equal values are counted
    map-side. This takes one scan and one shuffle regardless of the number of columns.
    """
    dtypes = list(dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)]))
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}
    cell_structs = [
        struct(
            lit(position).alias("position"),
            isnull(name).alias("is_null"),
            *(
                (col(name) if dtype == source_dtype else lit(None).cast(dtype)).alias(
                    alias
                )
                for dtype, alias in value_cols.items()
            ),
        )
        for position, (name, source_dtype) in enumerate(df.dtypes)
    ]
    value_counts = (
        df.select(inline(array(*cell_structs)))
        .groupBy("position", "is_null", *value_cols.values())
        .count()
    )
    positions_df = create_single_row_df(df.sparkSession).select(
        explode(lit(list(range(len(cell_structs))))).alias("position")
    )

    string_value = col(value_cols["string"])
    is_string = lit([dtype == "string" for _, dtype in df.dtypes])[col("position")]
    return (
        union_by_name([value_counts, positions_df])
        .groupBy("position")
        .agg(
            lit(df.columns)[col("position")].alias("column_name"),
            sum_counts("count").alias("row_count"),
            sum_counts(only_if(col("is_null"), "count")).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            when(
                is_string, sum_counts(only_if(trim(string_value) == "", "count"))
            ).alias("blank_count"),
            F.max(length(string_value)).cast("bigint").alias("max_length"),
        )
        .drop("position")
    )


def profile_duplicate_keys(orders: DataFrame) -> DataFrame:
    """Return duplicate order keys with their row count, number of distinct variants, and first and last amount."""
    content_cols = [name for name in orders.columns if name != "id"]
    variants = (
        orders.filter(isnotnull("uniq_id"))
        .groupBy(*content_cols)
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("lowest"),
            F.max("id").alias("highest"),
        )
    )
    return (
        variants.groupBy("uniq_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variant_count"),
            F.min("lowest").alias("kept_id"),
            F.max("highest").alias("last_id"),
            min_by("payment_amount", "lowest").alias("kept_amount"),
            max_by("payment_amount", "highest").alias("last_amount"),
        )
        .filter(col("row_count") > 1)
    )


def find_name_conflicts(orders: DataFrame) -> DataFrame:
    """Find city, item and customer IDs with multiple names, flagged ``cosmetic`` if only case and spaces differ."""
    name_cols = {
        "city": col("city_name"),
        "item": col("item_name"),
        "customer": concat("first_name", lit(" "), "last_name"),
    }
    name_structs = [
        struct(
            lit(dimension).alias("dimension"),
            col(f"{dimension}_id").alias("key_id"),
            name.alias("name"),
        )
        for dimension, name in name_cols.items()
    ]
    name_counts = (
        orders.select(inline(array(*name_structs)))
        .dropna()
        .groupBy("dimension", "key_id", "name")
        .count()
    )
    normalized_name = lower(replace("name", lit(" ")))
    return (
        name_counts.groupBy("dimension", "key_id")
        .agg(
            count("*").alias("name_count"),
            max_by_weight("name", "count").alias("usual_name"),
            (F.min(normalized_name) == F.max(normalized_name)).alias("cosmetic"),
        )
        .filter(col("name_count") > 1)
    )


def orphan_keys(orders: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys in orders with no dimension row. ``dimensions`` maps names to key-only DataFrames."""
    key_structs = [
        struct(lit(name).alias("dimension"), col(keys.columns[0]).alias("key_id"))
        for name, keys in dimensions.items()
    ]
    foreign_keys = (
        orders.select("date_time", inline(array(*key_structs)))
        .dropna(subset=["key_id"])
        .groupBy("dimension", "key_id")
        .agg(count("*").alias("order_count"), F.min("date_time").alias("first_seen"))
    )
    dimension_keys = union_by_name(
        keys.toDF("key_id").withColumn("dimension", lit(name))
        for name, keys in dimensions.items()
    )
    return foreign_keys.join(dimension_keys, ["dimension", "key_id"], "left_anti")


def profile_arrival_lags(batches: DataFrame, table_name: str) -> DataFrame:
    """Compute the distribution of arrival lag in days per ``business_date``. Undated rows have a null lag."""
    lag_counts = batches.groupBy(
        "business_date", date_diff("business_date", as_date()).alias("lag_days")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customer_count"),
    )
    share = safe_divide(
        col("row_count"), F.sum("row_count").over(Window.partitionBy("business_date"))
    )
    return lag_counts.select(
        lit(table_name).alias("table_name"), "*", share.alias("batch_share")
    )
