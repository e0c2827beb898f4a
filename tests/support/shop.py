"""Small shop datasets for tests. All IDs, comments and malformed values are synthetic."""

import csv
import json
import random
from datetime import datetime, timedelta
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.domain import ORDER_STATUSES, PAYMENT_TYPES
from ordermill.frames import create_local_dataframe
from ordermill.sources.raw import RawSource
from ordermill.sources.schemas import RAW_COLUMNS, raw_schema

type Shop = dict[str, list[tuple]]

CLEAN_DAYS = ("2017-01-05", "2017-01-06", "2017-01-07")

# Dates on both sides of each calendar boundary and cutoff, plus one DST transition.
EDGE_DAYS = (
    "1969-12-31 2015-12-31 2016-01-01 2016-09-01 2016-12-31 2017-01-01 2017-01-07 2017-03-31 "
    "2017-04-01 2017-06-30 2017-07-01 2017-11-23 2017-11-24 2017-11-25 2017-12-31 2018-01-01 "
    "2018-06-30 2018-07-01 2018-11-04 2018-12-31 2019-01-01"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "null",
    "NA",
    'a "b", c',
    "two\r\nlines\n",
    "back\\",
    "s\N{LATIN SMALL LETTER A WITH TILDE}o",
    "sa\N{COMBINING TILDE}o",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{GRINNING FACE}",
)


def hex_id(name: str) -> str:
    """Return a well-formed ID derived from the MD5 hash of `name`."""
    return md5(name.encode()).hexdigest()


def row(table: str, **values: object) -> tuple:
    """Return a raw row with the given values and nulls in all other columns."""
    assert set(values) <= set(RAW_COLUMNS[table])
    return tuple(values.get(column) for column in RAW_COLUMNS[table])


def day_response(
    fetch_id: int, requested_date: str, rate_date: str, rate: float | None
) -> tuple:
    """Return a single-day FX response row whose fetch timestamp increases with `fetch_id`."""
    body = json.dumps({"base": "USD", "date": rate_date, "rates": {"BRL": rate}})
    return (
        fetch_id,
        "day",
        requested_date,
        requested_date,
        datetime(2019, 1, 1) + timedelta(fetch_id),
        body,
    )


def make_source(spark: SparkSession, shop: Shop) -> RawSource:
    """Return an in-memory source for the tables in `shop`, treating missing tables as empty."""
    return lambda table: create_local_dataframe(
        spark, shop.get(table, []), raw_schema(table)
    )


def write_rows(table: str, rows: list[tuple], path: Path) -> None:
    """Write raw rows as one Parquet file."""
    records = [dict(zip(RAW_COLUMNS[table], values, strict=True)) for values in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(raw_schema(table))), path
    )


def write_shop(shop: Shop, output_dir: Path) -> str:
    """Write all raw tables as Parquet and return the output directory."""
    for table in RAW_COLUMNS:
        write_rows(table, shop.get(table, []), output_dir / f"{table}.parquet")
    return str(output_dir)


def write_exports(shop: Shop, output_dir: Path) -> str:
    """Write `shop` as CSV exports and a JSON response log, and return the output directory."""
    output_dir.mkdir(exist_ok=True)
    for table, rows in shop.items():
        if table == "raw_fx_responses":
            records = (
                dict(zip(RAW_COLUMNS[table], values, strict=True)) for values in rows
            )
            lines = (
                json.dumps(record, default=datetime.isoformat) for record in records
            )
            (output_dir / f"{table}.json").write_text("\n".join(lines))
            continue
        with open(
            output_dir / f"{table}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file).writerows([RAW_COLUMNS[table], *rows])
    return str(output_dir)


def clean_shop() -> Shop:
    """Return a dataset that passes all quality checks, with two orders on each of `CLEAN_DAYS`."""
    product_id = hex_id("product")
    seller_id = hex_id("seller")
    shop: Shop = {table: [] for table in RAW_COLUMNS}
    for i, day in enumerate(CLEAN_DAYS * 2):
        order_id = hex_id(f"order {i}")
        customer_id = hex_id(f"account {i}")
        purchased_at = f"{day} 10:00:00"
        delivered_at = "2017-01-12 10:00:00"
        shop["raw_orders"].append(
            (
                order_id,
                customer_id,
                "delivered",
                purchased_at,
                purchased_at,
                purchased_at,
                delivered_at,
                "2017-01-20 00:00:00",
            )
        )
        shop["raw_customers"].append(
            (customer_id, hex_id(f"person {i % 4}"), "01000", "ba", "AA")
        )
        for item_id in ("1", "2"):
            shop["raw_order_items"].append(
                (
                    order_id,
                    item_id,
                    product_id,
                    seller_id,
                    purchased_at,
                    "10.00",
                    "2.00",
                )
            )
        shop["raw_order_payments"].append((order_id, "1", "boleto", "1", "24.00"))
        review_id = hex_id(f"review {i}")
        shop["raw_order_reviews"].append(
            (review_id, order_id, "4", "", "", delivered_at, delivered_at)
        )
    shop["raw_products"] = [(product_id, "livros", "1", "100", "10", "10", "10")]
    shop["raw_sellers"] = [(seller_id, "01000", "ba", "AA")]
    shop["raw_geolocation"] = [("01000", "-20.5", "-45.5", "ba", "AA")]
    shop["raw_category_translation"] = [("livros", "books")]
    shop["raw_fx_rates"] = [("2017-01-02", "USD", "BRL", "3.0", datetime(2017, 1, 3))]
    shop["raw_fx_responses"] = [
        day_response(3, "2017-01-05", "2017-01-05", 2.0),
        day_response(2, "2017-01-06", "2017-01-06", 3.0),
        day_response(1, "2017-01-07", "2017-01-06", 4.0),
    ]
    return shop


class _RandomDataGenerator(random.Random):
    def key(self, entity: str, cardinality: int) -> str | None:
        """Return a random ID: about a third are the hot key, some missing, malformed or orphaned."""
        valid_id = hex_id(
            f"{entity} {0 if self.random() < 1 / 3 else self.randrange(cardinality)}"
        )
        return self.mostly(
            valid_id, None, "", valid_id.upper(), f"{valid_id}\n", hex_id("stranger")
        )

    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def moment(self) -> datetime:
        time_of_day = self.choice(["00:00:00", "00:30:00", "12:00:00.25", "23:59:59"])
        return datetime.fromisoformat(f"{self.choice(EDGE_DAYS)} {time_of_day}")

    def time(self, timestamp: datetime) -> str | None:
        day = str(timestamp.date())
        malformed = (
            "n/a",
            "31/01/2018 14:05",
            "2018-02-30 10:00:00",
            f"{day} 25:61:00",
            "  ",
        )
        return self.mostly(
            str(timestamp), None, "", day, timestamp.isoformat(), f" {day} ", *malformed
        )

    def amount(self) -> str | None:
        edge_cases = (
            "0",
            "-1.005",
            "1.005",
            " 7.5 ",
            "7.50",
            "100000.00",
            "100000.005",
            "10000.01",
        )
        return self.mostly(
            f"{self.uniform(1, 300):.2f}", None, "", "12,50", "1" * 11, *edge_cases
        )

    def count(self, max_value: int) -> str | None:
        edge_cases = (None, "", " 2 ", "02", "0", "-1", "9", "2.5", "3x", "2147483648")
        return self.mostly(str(self.randint(1, max_value)), *edge_cases)

    def status(self) -> str | None:
        return self.mostly(
            self.choice(ORDER_STATUSES), None, "", "SHIPPED", "delivered "
        )

    def place(self) -> tuple:
        zip_prefix = self.mostly(f"{self.randrange(14):05d}", None, "", "7", "99999")
        return (
            zip_prefix,
            self.choice(EDGE_CASE_TEXTS),
            self.mostly(self.choice("ABCDEFGHIJKLMN"), None, "a"),
        )


def edge_case_shop(seed: int = 7, orders: int = 150) -> Shop:
    """Return a dataset with hot keys, duplicates, ties, boundary timestamps and malformed values."""
    rng = _RandomDataGenerator(seed)
    purchase_times = {hex_id(f"order {i}"): rng.moment() for i in range(orders)}

    def sample_event_time(order_id: str | None, *day_offsets: float) -> str | None:
        return rng.time(
            purchase_times.get(order_id, rng.moment())
            + timedelta(rng.choice(day_offsets))
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def sample_order_ids(count: int) -> list[str | None]:
        return [rng.key("order", orders) for _ in range(count)]

    categories = [f"kind {i}" for i in range(16)]
    return {
        "raw_orders": [
            (order_id, rng.key("account", orders), rng.status(), rng.time(purchased_at))
            + tuple(
                sample_event_time(order_id, -1, 0, 2, 2.5, 9, 365, 366)
                for _ in range(4)
            )
            for order_id, purchased_at in purchase_times.items()
        ],
        "raw_order_items": with_duplicates(
            [
                (order_id, rng.count(3), rng.key("product", 90), rng.key("seller", 9))
                + (sample_event_time(order_id, 0, 2, 9), rng.amount(), rng.amount())
                for order_id in sample_order_ids(orders * 2)
            ]
        ),
        "raw_order_payments": with_duplicates(
            [
                (
                    order_id,
                    rng.count(2),
                    rng.mostly(rng.choice(PAYMENT_TYPES), None, "", "Boleto"),
                )
                + (rng.count(10), rng.amount())
                for order_id in sample_order_ids(orders * 2)
            ]
        ),
        "raw_order_reviews": with_duplicates(
            [
                (
                    rng.key("review", orders),
                    order_id,
                    rng.count(5),
                    *rng.choices(EDGE_CASE_TEXTS, k=2),
                )
                + (
                    sample_event_time(order_id, 1),
                    sample_event_time(order_id, -1, 0, 1, 3, 60, 60.0001),
                )
                for order_id in sample_order_ids(orders * 2)
            ]
        ),
        "raw_customers": [
            (hex_id(f"account {i}"), rng.key("person", orders), *rng.place())
            for i in range(orders)
        ],
        "raw_products": [
            (
                hex_id(f"product {i}"),
                rng.mostly(rng.choice(categories), *EDGE_CASE_TEXTS),
            )
            + (rng.count(5), *(rng.amount() for _ in range(4)))
            for i in range(80)
        ],
        "raw_sellers": with_duplicates(
            [(hex_id(f"seller {i % 8}"), *rng.place()) for i in range(12)]
        ),
        "raw_geolocation": with_duplicates(
            [_random_geolocation(rng) for _ in range(orders * 2)]
        ),
        "raw_category_translation": [
            (name, rng.mostly(name.upper(), None, "", "shared"))
            for name in categories[:-2]
        ],
        "raw_fx_rates": [
            (day, "USD", "BRL", rate, datetime(2020, 1, 1))
            for day, rate in [
                ("2015-12-30", "3.9"),
                ("2016-12-31", "0"),
                (" 2017-01-06 ", "3.2000005"),
                ("2017-02-30", "3.3"),
                ("2017-06-30", "n/a"),
                ("2017-11-24", "10.0000004"),
                ("2018-06-30", "10.5"),
                ("2019-01-01", "4"),
            ]
        ],
        "raw_fx_responses": [_random_response(rng, fetch_id) for fetch_id in range(80)],
        "raw_order_extracts": with_duplicates(
            [_random_extract(rng, purchase_times) for _ in range(orders * 5)]
        ),
    }


def _random_geolocation(rng: _RandomDataGenerator) -> tuple:
    zip_prefix, city, state = rng.place()
    latitude, longitude = (f"{rng.uniform(-60, 0):.15f}" for _ in range(2))
    return (
        zip_prefix,
        rng.mostly(latitude, None, "-21,5"),
        rng.mostly(longitude, ""),
        city,
        state,
    )


def _random_extract(
    rng: _RandomDataGenerator, purchase_times: dict[str, datetime]
) -> tuple:
    order_id = hex_id(
        f"order {0 if rng.random() < 1 / 3 else rng.randrange(len(purchase_times))}"
    )
    midnight = purchase_times[order_id].replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    extracted_at = midnight + timedelta(rng.choice([0, 1, 2, 3, 200]))
    delay = timedelta(hours=rng.mostly(1, 0, 72, 72.001, 2_000, -50_000))
    purchased_at = purchase_times[order_id] + timedelta(rng.mostly(0, 184))
    return (
        order_id,
        rng.status(),
        rng.time(purchased_at),
        extracted_at,
        extracted_at + delay,
    )


def _random_response(rng: _RandomDataGenerator, fetch_id: int) -> tuple:
    def sample_rates() -> object:
        edge_cases = (
            {},
            {"BRL": None},
            {"brl": 3},
            {"BRL": "n/a"},
            {"BRL": 1e7},
            {"EUR": 1, "BRL": 4},
            5,
        )
        return rng.mostly({"BRL": round(rng.uniform(2, 5), 7)}, *edge_cases)

    request_type = rng.mostly("day", "range", "range", "weekly")
    requested_date = rng.choice(EDGE_DAYS)
    if request_type == "range":
        body = {
            "rates": {
                day: sample_rates() for day in [*rng.sample(EDGE_DAYS, 8), "soon"]
            }
        }
    else:
        body = {
            "date": rng.mostly(requested_date, None, "2017-02-30", "2016-12-30"),
            "rates": sample_rates(),
        }
    text = json.dumps(body, indent=rng.choice([None, 1]))
    payload = rng.mostly(
        text, None, "", text[:-1], f"{text} more", "<html>", f"[{text}]"
    )
    return (
        fetch_id,
        request_type,
        requested_date,
        requested_date,
        datetime(2019, 1, rng.randint(1, 4)),
        payload,
    )
