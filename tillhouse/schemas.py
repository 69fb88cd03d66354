"""Schema definitions for the feeds and core warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]

AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"

STAGING = "staging"
MART = "mart"


def to_ddl(columns: Columns) -> str:
    """Convert column names and types to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition: layer, schema, date partition column and inclusive range constraints."""

    layer: str
    name: str
    columns: Columns
    partition: str | None = None
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)


# Lineage metadata stored alongside the feed's columns in staging; null where not applicable.
LINEAGE_COLUMNS = {
    "extras": "map<string,string>",  # columns outside the feed schema, as strings
    "loaded_on": "date",  # business date of the source increment
    "versions": "bigint",  # number of deliveries containing the key, set on upsert
    "file_path": "string",  # source shop file
    "line_no": "bigint",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A CSV feed definition. ``defaults`` applies to columns missing from a file, never to individual empty cells."""

    name: str
    columns: Columns
    defaults: Mapping[str, str] = field(default_factory=dict)
    daily: bool = True

    @property
    def is_log(self) -> bool:
        """Whether the feed is a log. Logs have the business key ``uniq_id`` and are staged by event date."""
        return "uniq_id" in self.columns

    @property
    def delivered_columns(self) -> Columns:
        """The schema of a complete delivery: the source row id (increasing in file order), then the feed's columns."""
        return {"id": "bigint", **self.columns}

    @property
    def increment_name(self) -> str:
        return f"{self.name}_inc"

    @property
    def increment_columns(self) -> Columns:
        """The schema of combined increments, including the business date of each row's source file."""
        return {**self.delivered_columns, "business_date": "date"}

    @property
    def staging(self) -> TableSpec:
        """The feed's staging table, partitioned by business date if the feed has daily increments."""
        if not self.daily:
            return TableSpec(STAGING, self.name, {**self.columns, **LINEAGE_COLUMNS})
        return TableSpec(
            STAGING,
            self.name,
            {**self.columns, **LINEAGE_COLUMNS, "business_date": "date"},
            "business_date",
        )


ORDERS = Feed(
    "user_order_log",
    {
        "uniq_id": "string",
        "date_time": "timestamp_ntz",
        "city_id": "bigint",
        "city_name": "string",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "item_id": "bigint",
        "item_name": "string",
        "quantity": "bigint",
        "payment_amount": AMOUNT_TYPE,
        "status": "string",
    },
    defaults={"status": "shipped"},
)
ACTIVITY = Feed(
    "user_activity_log",
    {
        "uniq_id": "string",
        "date_time": "timestamp_ntz",
        "customer_id": "bigint",
        "action_name": "string",
        "item_id": "bigint",
        "search_text": "string",
    },
)
RESEARCH = Feed(
    "customer_research",
    {"segment": "string", "city_id": "bigint", "amount": AMOUNT_TYPE},
)
PRICES = Feed(
    "price_log",
    {
        "item_id": "bigint",
        "item_name": "string",
        "price": AMOUNT_TYPE,
        "date_time": "timestamp_ntz",
    },
    daily=False,
)

LOGS = (ORDERS, ACTIVITY)
DAILY_FEEDS = (*LOGS, RESEARCH)
FEEDS = (*DAILY_FEEDS, PRICES)

# Schema of raw input files, one row per line.
LINE_COLUMNS = {
    "delivery_id": "bigint",
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
}

# In a dimension, ``added_on`` is the business date of the run that inserted the member; null for imported members.
CALENDAR = TableSpec(
    MART, "d_calendar", {"date_id": "bigint", "date_actual": "date", "added_on": "date"}
)
CITIES = TableSpec(
    MART, "d_city", {"city_id": "bigint", "city_name": "string", "added_on": "date"}
)
ITEMS = TableSpec(
    MART, "d_item", {"item_id": "bigint", "item_name": "string", "added_on": "date"}
)
CUSTOMERS = TableSpec(
    MART,
    "d_customer",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "city_id": "bigint",
        "added_on": "date",
    },
)
DIMENSIONS = (CALENDAR, CITIES, ITEMS, CUSTOMERS)

SALES = TableSpec(
    MART,
    "f_sales",
    {
        "date_id": "bigint",
        "item_id": "bigint",
        "customer_id": "bigint",
        "city_id": "bigint",
        "quantity": "bigint",
        "payment_amount": AMOUNT_TYPE,
        "status": "string",
    },
)
RETENTION = TableSpec(
    MART,
    "f_customer_retention",
    {
        "new_customers_count": "bigint",
        "returning_customers_count": "bigint",
        "refunded_customer_count": "bigint",
        "period_name": "varchar(10)",
        "period_id": "int",
        "item_id": "bigint",
        "new_customers_revenue": AMOUNT_TYPE,
        "returning_customers_revenue": AMOUNT_TYPE,
        "customers_refunded": AMOUNT_TYPE,
    },
)
AUDIT = TableSpec(
    STAGING,
    "dq_checks_results",
    {
        "table_name": "varchar(255)",
        "dq_check_name": "varchar(255)",
        "datetime": "timestamp_ntz",
        "dq_check_result": "decimal(8,2)",
    },
    ranges={"dq_check_result": (0, 1)},
)
