"""Status and amount expressions for order lines. Status comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

SHIPPED = "shipped"
REFUNDED = "refunded"


def is_shipped() -> Column:
    return col("status").eqNullSafe(SHIPPED)


def is_refund() -> Column:
    return col("status").eqNullSafe(REFUNDED)


def is_purchase() -> Column:
    """Check whether an order line is shipped and has a non-null customer ID and timestamp."""
    return is_shipped() & col("customer_id").isNotNull() & col("date_time").isNotNull()


def signed_amount() -> Column:
    """Return the order line's revenue contribution: the payment amount, negated for refunds."""
    return when(is_refund(), -col("payment_amount")).otherwise(col("payment_amount"))


def relabel_status() -> Column:
    """Map ``refunded`` to ``shipped`` for the sales fact table, where only the amount's sign indicates a refund."""
    return when(is_refund(), SHIPPED).otherwise(col("status"))
