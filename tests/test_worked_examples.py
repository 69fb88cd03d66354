"""Test report and audit queries against hand-calculated results on small synthetic datasets.

Tables are pipe-delimited, with one row per line and ``-`` for null. The header of an input table lists the relevant
columns; orders and events use default values for the rest. 2024-12-02 is a Monday.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.builders import DEFAULT_EVENT, DEFAULT_ORDER
from tests.snapshots import write_snapshot
from tillhouse.catalog import all_queries
from tillhouse.sources.snapshot import TABLES


class Example(NamedTuple):
    """Input tables and the expected result rows after applying the ``shown`` filter."""

    tables: dict[str, str]
    expected: str
    shown: str = "true"


def make_example(
    expected: str,
    row_filter: str = "true",
    *,
    orders: str = "",
    events: str = "",
    **tables: str,
) -> Example:
    return Example(
        {"user_order_log": orders, "user_activity_log": events, **tables},
        expected,
        row_filter,
    )


BASKETS = "customer_id|item_id\n" + "\n".join(
    f"{customer}|{item}"
    for customer, items in enumerate(["1231", "123", "1234", "14", "5"])
    for item in items
)
PRICES = """item_id|price|date_time
    10|12|2024-12-02
    10|10|2024-12-02
    10|10|2024-12-03
    10|-|2024-12-04
    10|20|2024-12-05"""
WEEKS = """customer_id|date_time|payment_amount|status
    1|2024-12-02|1|shipped
    1|2024-12-08 23:59:59|2|shipped
    2|2024-12-03|-|shipped
    2|2024-12-09|4|shipped
    1|2024-12-10|50|refunded
    1|2024-12-16|8|shipped
    3|2024-12-16|16|shipped
    -|2024-12-16|32|shipped"""

EXAMPLES = {
    "sales_cube": make_example(
        """0|2024-12-02|1|10|2|1|6
        0|-|-|10|1|0|0
        3|2024-12-02|-|-|2|1|6
        3|-|-|-|1|0|0
        6|-|-|10|3|1|6
        7|-|-|-|3|1|6""",
        "rollup_level IN (0, 3, 6, 7)",
        orders="""date_time|city_id|customer_id|payment_amount|status
        2024-12-02|1|1|10|Refunded
        2024-12-08 23:59:59|1|1|4|refunded
        -|-|-|-|-""",
    ),
    "top_items_per_city": make_example(
        """2024-01-01|1|1|Z|6|tea|9
        2024-01-01|1|2|Z|1|-|5
        2024-01-01|1|3|Z|2|-|5
        2024-01-01|1|4|Z|3|-|5
        2024-01-01|1|5|Z|4|-|5""",
        orders="item_id|payment_amount\n5|5\n4|5\n3|5\n2|5\n1|5\n6|9\n7|-\n-|99",
        d_city="city_id|city_name\n1|a\n1|Z\n1|-",
        d_item="item_id|item_name\n6|tea",
    ),
    "item_revenue_trend": make_example(
        """10|2024-10-13|0|5|5|-
        10|2024-10-14|-2|-2|3|-7
        10|2024-10-15|0|-2|3|0""",
        "sale_date BETWEEN '2024-10-13' AND '2024-10-15'",
        orders="date_time|payment_amount|status\n2024-10-06|99|shipped\n2024-10-07|5|shipped\n2024-10-14|2|refunded",
    ),
    "item_refund_rates": make_example(
        "10|2024-11-01|1|2|10|-3|1|2\n10|2024-12-01|0|1|0|4|0|-",
        orders="""date_time|customer_id|payment_amount|status
        2024-11-01|1|10|shipped
        2024-11-02|1|-3|refunded
        2024-11-30 23:59:59|1|-|refunded
        2024-12-01|-|4|refunded
        2024-12-01|1|8|Shipped""",
    ),
    "research_vs_sales": make_example(
        "1|40|10|0.25|B\n2|-1|0|-|a\n3|0|10|-|-",
        orders="city_id\n1\n3\n-",
        customer_research="city_id|segment|amount\n1|a|10\n1|B|5\n1|B|5\n1|-|20\n1|c|-\n2|a|-1",
    ),
    "approx_heavy_hitters": make_example(
        "customer|1|-|2996\ncustomer|2|-|3\nitem|-|10|2996\npair|1|10|2996",
        orders="uniq_id|customer_id|item_id\n"
        + "k|1|10\n" * 2996
        + "k|2|-\n" * 3
        + "k|3|11",
    ),
    "items_bought_together": make_example(
        "1|2|3|0.75|1|1.25\n1|3|3|0.75|1|1.25\n2|3|3|1|1|1.667\n1|4|2|0.5|1|1.25",
        orders=BASKETS,
    ),
    "frequent_item_sets": make_example(
        "[1, 2]|2|3|0.6\n[1, 3]|2|3|0.6\n[2, 3]|2|3|0.6\n[1, 2, 3]|3|3|0.6",
        orders=BASKETS,
    ),
    "payment_price_audit": make_example(
        "k1|10|2024-12-01|-|-|no_price\nk3|10|2024-12-04|10|0.01|overpaid\nk4|10|2024-12-05|20|-10|underpaid",
        orders="""date_time|quantity|payment_amount
        2024-12-01|1|10
        2024-12-02|2|20
        2024-12-04|1|10.01
        2024-12-05|1|10
        2024-12-05|-|10""",
        price_log=PRICES,
    ),
    "price_period_sales": make_example(
        "10|2024-12-02|2024-12-05|10|2|3|20\n10|2024-12-05|-|20|1|0|10",
        orders="date_time|quantity\n2024-12-01|9\n2024-12-02|1\n2024-12-04 23:59:59|2\n2024-12-05|-",
        price_log=PRICES,
    ),
    "price_elasticity": make_example(
        "10|30|-2|5.991",
        orders="date_time|quantity\n"
        + "2024-12-02|4\n2024-12-05|1\n" * 15
        + "2024-12-05|0\n2024-12-01|7",
        price_log=PRICES,
    ),
    "cohort_retention": make_example(
        "2024-12-02|0|2|2|1|3|3\n2024-12-02|1|2|1|0.5|4|7\n2024-12-02|2|2|1|0.5|8|15\n2024-12-16|0|1|1|1|16|16",
        orders=WEEKS,
    ),
    "weekly_customer_flow": make_example(
        "2024-12-02|2|0|0|0\n2024-12-09|0|1|0|1\n2024-12-16|1|0|1|1\n2024-12-23|0|0|0|2",
        orders=WEEKS,
    ),
    "repurchase_intervals": make_example("10|2|3|6.667|6|7.6", orders=WEEKS),
    "second_purchase_survival": make_example(
        "0|4|0|1|1\n6|3|2|0|0.333\n41|1|0|1|0.333",
        orders=f"{WEEKS}\n4|2025-01-26|1|shipped\n4|2025-01-27|1|shipped",
    ),
    "customer_rfm": make_example(
        "1|42|3|11|2|4|2\n2|49|2|4|1|2|1\n3|42|1|16|2|1|4", orders=WEEKS
    ),
    "revenue_concentration": make_example(
        "2|40|1|0.4|A\n3|40|2|0.8|A\n1|15|3|0.95|B\n4|5|4|1|C",
        orders="customer_id|payment_amount\n3|40\n2|40\n1|15\n4|5\n5|0\n6|-\n-|70",
    ),
    "customer_overview": make_example(
        "1|False|3|1|10|0|0|2024-12-03|-|7\n2|False|0|0|0|3|1|-|2024-12-02 09:00:00|-\n3|True|0|0|0|0|0|-|-|-",
        orders="item_id|status|date_time\n8|shipped|2024-12-02\n7|shipped|-\n8|refunded|2024-12-03",
        events="customer_id|date_time\n2|2024-12-02\n2|2024-12-02 09:00\n2|-\n-|2024-12-02",
        d_customer="customer_id|first_name\n3|a\n3|b\n-|c",
    ),
    "customer_identity_groups": make_example(
        "1|1|3\n2|1|3\n3|1|3\n4|4|1\n5|5|1\n6|6|1",
        orders="customer_id|first_name|city_id\n3|Bo|1\n2|BO|1\n2|Cy|2\n4|Bo|3\n5|-|1\n6|-|1",
        d_customer="customer_id|first_name|last_name|city_id\n1| cy |ames|2",
    ),
    "session_conversion": make_example(
        "1|2024-12-02 10:00:00|2024-12-02 10:30:00|2|2|6\n1|2024-12-02 11:00:01|2024-12-02 11:00:01|1|0|0",
        orders="date_time|payment_amount\n2024-12-02 09:59:59|1\n2024-12-02 10:00|2\n2024-12-02 11:00|4\n-|8",
        events="date_time\n2024-12-02 10:00\n2024-12-02 10:30\n2024-12-02 11:00:01\n-",
    ),
    "view_cart_order_funnel": make_example(
        "10|3|2|1|0.333",
        orders="customer_id|date_time\n1|2024-12-02 10:00\n2|2024-12-02 12:00\n3|2024-12-03",
        events="""customer_id|action_name|date_time
        1|view|2024-12-02 10:00
        1|cart|2024-12-02 10:00
        2|cart|2024-12-02 09:00
        2|view|2024-12-02 10:00
        3|view|2024-12-02 10:00
        3|cart|2024-12-02 23:59
        4|View|2024-12-02 10:00""",
    ),
    "rolling_active_customers": make_example(
        "2024-10-07|1|2|2|0.5\n2024-10-08|0|1|2|0\n2024-11-03|0|0|1|0\n2024-11-04|0|0|0|-",
        "string(activity_date) IN ('2024-10-07', '2024-10-08', '2024-11-03', '2024-11-04')",
        orders="customer_id|date_time\n1|2024-10-01\n2|2024-10-07",
        events="customer_id|date_time\n2|2024-10-07\n-|2024-10-08",
    ),
    "check_feeds_present": make_example(
        """a|2025-01-27|user_order_log|file_sensor|2|0
        a|2025-01-27|user_activity_log|file_sensor|1|1
        a|2025-01-27|customer_research|file_sensor|0|1""",
        "business_date = '2025-01-27'",
        landing_lines="""delivery_id|file_path|line_no|line_text
        1|a/2025-01-27user_order_log.csv|1|
        2|a/2025-01-27user_order_log.csv|1|id
        3|a/2025-01-27user_activity_log.csv|1|
        4|a/old/2025-01-27customer_research.csv|1|id
        5|2025-01-27customer_research.csv|1|id""",
    ),
    "daily_customer_count_check": make_example(
        "user_order_log|2024-10-14|11|10|0\nuser_order_log|2024-10-15|0|0|0\nuser_order_log|2024-10-21|9|11|1",
        "table_name = 'user_order_log' AND string(business_date) IN ('2024-10-14', '2024-10-15', '2024-10-21')",
        orders="date_time|customer_id\n2024-10-14|-\n"
        + "\n".join(
            f"2024-10-{day}|{customer}"
            for day, count in (("07", 10), (14, 11), (21, 9))
            for customer in range(count)
        ),
    ),
    "orphan_keys": make_example(
        "d_city|2|2|2024-12-02\nd_item|11|1|-",
        orders="city_id|item_id|date_time\n2|10|2024-12-02\n2|11|-\n-|10|2024-12-01\n1|-|2024-12-01",
        d_city="city_id|city_name\n1|a\n1|b\n-|c",
        d_item="item_id\n10",
        d_customer="customer_id\n1",
    ),
    "order_log_profile": make_example(
        "first_name|5|1|4|2|2\nlast_name|5|5|0|0|-\nquantity|5|0|2|-|-",
        "column_name IN ('first_name', 'last_name', 'quantity')",
        orders="quantity|first_name|last_name\n1|a|-\n1|A\U0001d400|-\n1|  |-\n1||-\n2|-|-",
    ),
    "duplicate_key_conflicts": make_example(
        "a|3|2|1|5|-|7\nb|2|1|2|3|1|1",
        orders="id|uniq_id|payment_amount\n5|a|7\n1|a|-\n1|a|-\n2|b|1\n3|b|1\n4|A|1\n6|-|1\n7|-|2",
    ),
    "dimension_name_conflicts": make_example(
        "city|1|2|New Ash|True\nitem|10|2|tea|False",
        orders="city_name|item_name|first_name\nnewash|tea|Ana\nNew Ash|tea|-\n-|chai|Ana",
    ),
    "late_arrivals": make_example(
        "\n".join(
            f"user_order_log_inc|2025-01-28|{suffix}"
            for suffix in ("1|2|1|0.5", "-1|1|1|0.25", "-|1|0|0.25")
        ),
        user_order_log_inc="""business_date|uniq_id|date_time|customer_id
        2025-01-28|a|2025-01-27 23:59:59|1
        2025-01-28|b|2025-01-27|1
        2025-01-28|a|2025-01-28|1
        2025-01-28|-|2025-01-29|1
        2025-01-28|c|-|-""",
    ),
    "increment_day_diff": make_example(
        "b|changed|10|-10\nc|removed|10|-\nd|added|-|10",
        orders="uniq_id|date_time\na|2025-01-27\nb|2025-01-27\nc|2025-01-27\nd|2025-01-26\nd|2025-01-27\n-|2025-01-27",
        user_order_log_inc="""business_date|uniq_id|date_time|status
        2025-01-27|a|2025-01-27|shipped
        2025-01-27|b|2025-01-27|refunded
        2025-01-28|c|2025-01-27|shipped
        2025-01-27|d|2025-01-27|shipped""",
    ),
    "daily_reconciliation": make_example(
        "2024-12-02|2|2|0|1|10|3|7|True\n2024-12-03|1|0|1|0|0|0|0|False\n-|1|1|0|0|0|0|0|False",
        orders="""uniq_id|date_time|customer_id|payment_amount|status
        a|2024-12-02|1|10|-
        b|2024-12-02|-|3|refunded
        a|2024-12-03|1|99|shipped
        c|-|1|-|shipped""",
        d_calendar="date_id|date_actual\n1|2024-12-02\n2|2024-12-02",
    ),
}


def parse_table_rows(table: str, text: str) -> list[dict]:
    columns, *rows = (line.lstrip().split("|") for line in text.split("\n"))
    defaults = {
        "user_order_log": DEFAULT_ORDER,
        "user_activity_log": DEFAULT_EVENT,
    }.get(table.removesuffix("_inc"), {})

    def parse_value(name, cell):
        return (
            None
            if cell == "-"
            else int(cell) if TABLES[table][name] == "bigint" else cell
        )

    return [
        {
            "id": row_id,
            "uniq_id": f"k{row_id}",
            **defaults,
            **{name: parse_value(name, cell) for name, cell in zip(columns, row)},
        }
        for row_id, row in enumerate(rows, 1)
    ]


def written(value) -> str:
    if isinstance(value, (float, Decimal)):
        return f"{round(float(value), 3):g}"
    if isinstance(value, datetime):
        return str(value).removesuffix(" 00:00:00")
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        tables = {
            table: parse_table_rows(table, text)
            for table, text in EXAMPLES[name].tables.items()
        }
        result_df = all_queries()[name](
            spark.newSession(), write_snapshot(base_dir / name, tables)
        )
        return result_df.filter(EXAMPLES[name].shown).collect()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_example, name) for name in names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    actual = ["|".join(map(written, row)) for row in results[name].result()]
    assert sorted(actual) == sorted(
        line.strip() for line in EXAMPLES[name].expected.split("\n")
    )
