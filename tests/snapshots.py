"""Generate a small snapshot with a high rate of edge cases.

All data is synthetic, including the deliberately malformed CSV lines. Values are drawn from small pools, so
ties, duplicate keys, nulls and boundary timestamps occur frequently.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table
from tillhouse.functions.dates import days_between
from tillhouse.schemas import ACTIVITY, FEEDS, ORDERS
from tillhouse.sources.snapshot import (
    FIRST_INCREMENT_DAY,
    LAST_FULL_INCREMENT_DAY,
    TABLES,
)

INCREMENT_DAYS = days_between(FIRST_INCREMENT_DAY, LAST_FULL_INCREMENT_DAY)
EXPORT_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2021-01-03 2024-10-06 2024-10-07 2024-11-20 2024-12-05 2024-12-24 2024-12-29 2024-12-30 2024-12-31 "
        "2025-01-13 2025-01-19 2025-01-26 2025-01-26 2025-01-26"
    ).split()
]
TIMES = [
    time.fromisoformat(time_str)
    for time_str in "00:00 01:50 02:15 10:00 10:30 11:00 11:00:00.000001 11:29:59 12:00 13:00 23:59:59.999999".split()
]
NAMES = [
    "Ana",
    "ana ",
    " ANA",
    "",
    " ",
    "NA",
    "Zoe\u0308",
    "Zoë",
    'a "b", c\\',
    "two\r\nlines\n",
    "\U0001d400",
]
VALUE_POOLS = {
    "city_id": [1, 2, 3, 4, 5, None],
    "customer_id": [*[5_000_000_000] * 14, *range(-1, 28), None, None],
    "item_id": [1, 1, 1, *range(1, 12), 3_000_000_000, None],
    "quantity": [1, 1, 2, 3, 0, -1, None],
    "status": [*["shipped"] * 12, *["refunded"] * 3, "Refunded", "refunded ", "", None],
    "action_name": ["view", "view", "view", "cart", "cart", "visit", "View", None],
    "segment": ["young", "old", "Old", "", None],
    "table_name": ["orders", "orders", "t" * 255 + "  ", "t" * 256, None],
    "dq_check_name": ["nulls", "nulls", "count", "\U0001d400" * 255, None],
    "dq_check_result": [0, 0, 1, 1, 1, 0.5, 1.01, -0.01, None],
    **dict.fromkeys(
        ["payment_amount", "amount", "price"], [5, 5, 10, 15, 0.01, 0, -5, None]
    ),
    **dict.fromkeys(
        ["city_name", "item_name", "first_name", "last_name", "search_text"],
        [*NAMES, None],
    ),
}
VALID_CELLS = {
    "bigint": ["1", "2", "+3", "-4", "007", "3.0", '"5"', "9223372036854775807"],
    "decimal(14,2)": ["1", "2.50", "1.005", "-1.005", "999999999999.994", '"7.10"'],
    "timestamp_ntz": [
        "2025-02-02 10:00:00",
        "2025-01-31 23:59:59",
        '"2024-02-29 00:00:00"',
    ],
    "string": [
        "a",
        "b",
        "c",
        "d",
        " a",
        '"x,y"',
        '"say ""hi"""',
        "shipped",
        "refunded",
        "back\\slash",
    ],
}
NULL_CELLS = ["", "NA", "N/A", "NaN", "NULL", "null", '""', '"NA"']
INVALID_CELLS = [
    "two",
    " 1",
    "1.5",
    "1e3",
    "9223372036854775808",
    "999999999999.995",
    "2025-02-30 00:00:00",
    "2025-01-31",
    "2025-01-31 24:00:00",
    '"open',
    'in"side',
    '"closed"early',
    "one,more",
]


def write_snapshot(output_dir: Path, tables: dict[str, list]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    calendar_days = rng.sample(sorted({*EXPORT_DAYS, *INCREMENT_DAYS}), 15)
    tables = {
        "customer_research": [
            {
                **_generate_row(rng),
                "id": 1,
                "business_date": rng.choice([None, None, *INCREMENT_DAYS[:3]]),
            }
            for _ in range(40)
        ],
        "price_log": [
            row
            for _ in range(50)
            if (row := _generate_timestamped_row(rng, EXPORT_DAYS))["item_id"]
            not in (4, 5)
        ],
        "landing_lines": _generate_shop_lines(rng),
        "d_calendar": list(enumerate([*calendar_days, calendar_days[0]])),
        "d_city": [
            (1, "Ana"),
            (1, "ana"),
            (2, None),
            (rng.choice([9, 9, None]), "Nowhere"),
        ],
        "d_item": rng.choice([[(1, "tea"), (4, None), (99, "retired")]] * 3 + [[]]),
        "d_customer": [
            (1, "Ana", "Ana", 1),
            (1, "ana", None, 2),
            (rng.choice([77, 77, None]), "NA", "NA", 3),
        ],
        "dq_checks_results": [
            {
                **(row := _generate_timestamped_row(rng, EXPORT_DAYS)),
                "datetime": row["date_time"],
            }
            for _ in range(150)
        ],
    }
    for feed in (ORDERS, ACTIVITY):
        export_rows = _generate_log_rows(
            rng,
            700,
            "k",
            [
                *EXPORT_DAYS * 12,
                FIRST_INCREMENT_DAY,
                FIRST_INCREMENT_DAY,
                INCREMENT_DAYS[2],
            ],
        )
        export_rows += [
            {
                **_generate_timestamped_row(rng, EXPORT_DAYS),
                "id": row_id,
                "uniq_id": key,
            }
            for row_id, key in ((-1, ""), (-2, "NA"))
        ]
        tables[feed.name] = export_rows
        future_row = {
            **export_rows[0],
            "uniq_id": "far off",
            "business_date": date(2025, 6, 1),
        }
        tables[f"{feed.name}_inc"] = [*_increments(rng, export_rows), future_row]
    return tables


def _generate_row(rng: random.Random) -> dict:
    return {name: rng.choice(pool) for name, pool in VALUE_POOLS.items()}


def _generate_timestamped_row(rng: random.Random, days: list[date]) -> dict:
    timestamp = datetime.combine(rng.choice(days), rng.choice(TIMES))
    return {
        **_generate_row(rng),
        "date_time": timestamp if rng.random() > 0.04 else None,
    }


def _generate_log_rows(
    rng: random.Random, count: int, key_prefix: str, days: list[date]
) -> list[dict]:
    """Generate shuffled rows with exact duplicates, duplicate keys with conflicting values, and multi-line orders."""
    rows = []
    for i in range(count):
        key = rng.choice(
            [
                *[f"{key_prefix}{i}"] * 12,
                f"{key_prefix}{i // 2}",
                f"{key_prefix}{i - 1} ",
                None,
            ]
        )
        row = {**_generate_timestamped_row(rng, days), "id": i * 3, "uniq_id": key}
        if rows and rng.random() < 0.5:
            row |= {
                name: rows[-1][name]
                for name in (
                    "customer_id",
                    "date_time",
                    "first_name",
                    "last_name",
                    "city_id",
                )
            }
        rows += [row] * rng.choice([1] * 9 + [2])
    rng.shuffle(rows)
    return rows


def _increments(rng: random.Random, export_rows: list[dict]) -> list[dict]:
    """Generate daily batches with late- and early-arriving rows. Some batches are missing; some reuse an earlier key."""
    rows = []
    for day in INCREMENT_DAYS:
        event_dates = [day + timedelta(offset) for offset in (*[0] * 8, -1, -3, 1)]
        batch = _generate_log_rows(
            rng, rng.choice([0, *[25] * 6]), f"{day}-", event_dates
        )
        if batch and rng.random() < 0.4:
            batch.append(
                {
                    **batch[0],
                    "id": 1,
                    "uniq_id": rng.choice(rows[-30:] or export_rows)["uniq_id"],
                }
            )
        same_day_rows = [
            row
            for row in export_rows
            if row["date_time"] and row["date_time"].date() == day
        ]
        for i, row in enumerate(same_day_rows[:4] if batch else []):
            batch.append(
                {**row, "id": 1000 + i, "quantity": rng.choice([row["quantity"], 50])}
            )
        rows += [{**row, "business_date": day} for row in batch]
    return rows


def _generate_shop_lines(rng: random.Random) -> list[tuple]:
    paths = [
        (f"{shop}{day}{feed.name}.csv", feed)
        for shop in ("north/", "south/", "south/old/", "")
        for day in INCREMENT_DAYS[4:]
        for feed in FEEDS
    ]
    rows = []
    for delivery_id, (path, feed) in enumerate(rng.choices(paths, k=70)):
        lines = rng.choice(
            [
                [""],
                ["", "a,b"],
                *[_generate_csv_lines(rng, {"id": "bigint", **feed.columns})] * 10,
            ]
        )
        start = rng.choice([1, 1, 5])
        rows += [
            (delivery_id, path, line_no, text)
            for line_no, text in enumerate(lines, start)
        ]
    return rows


def _generate_csv_lines(rng: random.Random, columns: dict[str, str]) -> list[str]:
    header = [name for name in columns if rng.random() > 0.1] + rng.choice(
        [[], ["promo_code"], ["Status", "id"]]
    )
    if rng.random() < 0.5:
        rng.shuffle(header)

    def generate_record() -> str:
        pools = (
            [VALID_CELLS[columns.get(name, "string")], NULL_CELLS, INVALID_CELLS]
            for name in header
        )
        cells = [rng.choice(rng.choices(pool, [88, 10, 2])[0]) for pool in pools]
        return ",".join(cells[: rng.choice([None] * 8 + [2, 0])])

    header_line = ",".join(rng.choice([name, f'"{name}"']) for name in header)
    return [
        header_line,
        *(generate_record() for _ in range(rng.choice([0, 8, 8, 20]))),
        *rng.choice([[], [], [], [header_line]]),
    ]
