"""Factories for synthetic test rows and tables."""

from __future__ import annotations

import os
import random
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.queries import REPORT_DATE
from larder.sources import folders
from larder.sources.schemas import CATEGORIES, DIETS, TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset: int) -> date:
    """Return the date `offset` days after the report date."""
    return REPORT_DATE + timedelta(offset)


def make_timestamp(offset: int, minute: int = 0) -> datetime:
    """Return a timestamp at `minute` past 23:00, `offset` days after the report date."""
    return datetime.combine(day(offset), time(23, minute))


def make_shopper(user_id: str, **overrides) -> dict:
    """Build a shopper row with no dietary restrictions by default."""
    defaults = {
        "age": 30,
        "gender": "other",
        "diet_type": "non-vegetarian",
        "location_lat": 1,
        "location_lon": 2,
    }
    return {"user_id": user_id, **defaults, **overrides}


def product(product_id: str, days_to_expiry: int = 10, **overrides) -> dict:
    """Build a product row whose defaults leave every business rule factor neutral."""
    defaults = {
        "name": "Plain Oats",
        "category": "Grains",
        "brand": "Mill",
        "diet_type": "vegan",
        "shelf_life_days": 100,
        "packaging_date": day(days_to_expiry - 100),
        "expiry_date": day(days_to_expiry),
        "weight_grams": 500,
        "price_mrp": 200,
        "cost_price": 10,
        "current_discount_percent": 0,
        "inventory_quantity": 100,
        "initial_inventory_quantity": 100,
        "total_cost": 1000,
        "revenue_generated": 0,
        "store_location_lat": 1,
        "store_location_lon": 2,
    }
    return {"product_id": product_id, **defaults, **overrides}


def purchase(
    transaction_id: int,
    user_id: str,
    product_id: str,
    days_ago: int = 1,
    quantity: int = 1,
    **overrides,
) -> dict:
    """Build a purchase row with a default unit price of 2.50."""
    return {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "product_id": product_id,
        "purchase_date": day(-days_ago),
        "quantity": quantity,
        "price_paid_per_unit": 2.5,
        "total_price_paid": 2.5 * quantity,
        "product_diet_type": "vegan",
        "user_diet_type": "vegan",
        "days_to_expiry_at_purchase": 5,
        **overrides,
    }


def add_file(data_dir: Path, table: str, rows: list[dict], age_days: int = 0) -> None:
    """Append rows to a table as a Parquet file, by default with the latest mtime. Missing columns are null."""

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type in _ARROW_TYPES:
            return pa.array(values, _ARROW_TYPES[data_type])
        decimal_args = map(
            int, data_type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        return pa.array(
            [None if value is None else Decimal(str(value)) for value in values],
            pa.decimal128(*decimal_args),
        )

    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(
        pa.table(
            {
                name: build_column(name, data_type)
                for name, data_type in TABLES[table].items()
            }
        ),
        path,
    )
    os.utime(
        path,
        (0, path.stat().st_mtime + file_index - timedelta(age_days).total_seconds()),
    )


def write_store(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables, create all other input tables empty, and return the directory path."""
    for name in TABLES.keys() - {"products_enriched"} | tables.keys():
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


@contextmanager
def stopped_before_commit(path_part: str) -> Iterator[None]:
    """Simulate a cluster failure just before a matching output is committed, and expect the block to raise."""
    create_marker = folders.create_marker

    def create_marker_or_fail(spark, path: str) -> None:
        if path_part in path:
            raise ConnectionError("stopped by the test")
        create_marker(spark, path)

    with mock.patch.object(folders, "create_marker", create_marker_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with nulls, unnormalized lists, duplicates, ties and boundary values.

    The data is skewed: one product accounts for about a third of the sales and one shopper for about a fifth.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def random_list(entries: list) -> list | None:
        return pick(
            [
                None,
                [],
                rng.sample(entries, 1),
                rng.choices(entries, k=2),
                rng.choices(entries, k=5),
            ]
        )

    allergens = [
        "nuts",
        " Nuts ",
        "DAIRY",
        "dairy",
        "soy",
        "gluten",
        "",
        None,
        "only when, say, raw",
    ]
    words = [
        "Crème",
        "brûlée",
        "OATS",
        "oats",
        "the",
        "Rye,",
        '"Best"',
        "x",
        "100%",
        "日本茶",
        "snack_pack",
        "Fig",
    ]
    expiry_days = [
        -400,
        -56,
        -42,
        -28,
        -27,
        -7,
        -6,
        -1,
        0,
        1,
        3,
        3,
        4,
        7,
        8,
        9,
        13,
        14,
        15,
        20,
        21,
        29,
        30,
        31,
        60,
        63,
    ]
    shoppers = [
        make_shopper(
            f"U{i}",
            diet_type=pick(DIETS),
            allergies=random_list([*allergens, f"note {i}"]),
            prefers_discount=pick([None, True, False]),
            preferred_categories=random_list(
                [*CATEGORIES[:7], "dairy", " Meat", "", None]
            ),
        )
        for i in range(70)
    ]
    products = [
        product(
            f"P{i}",
            pick(expiry_days),
            name=pick([" ", "  "]).join(rng.choices(words, k=pick([1, 2, 4]))),
            category=pick(CATEGORIES[:8]),
            brand=pick(["Mill", "Foods, Ltd", "Ø"]),
            diet_type=pick(DIETS),
            allergens=random_list(allergens),
            shelf_life_days=pick([1, 2, 5, 7, 30, 100, 365, 730]),
            weight_grams=pick([100, 500, 2000]),
            price_mrp=pick([49.99, 50, 99.99, 100, 200, 300, 350, 400, 400.01]),
            cost_price=pick([0.01, 12.35]),
            current_discount_percent=pick(
                [None, 0, 0, 0.01, 12.5, 22.5, 30, 37.5, 50, 62.5, 99.99]
            ),
            inventory_quantity=pick([None, 0, 7, 50, 100, 101, 900]),
            initial_inventory_quantity=pick([1, 20, 120, 1000]),
            revenue_generated=pick([None, 0, 0.08, 1600, 1234.56]),
        )
        for i in range(110)
    ]
    products[0] |= {
        "expiry_date": day(3),
        "packaging_date": day(-300),
        "inventory_quantity": 150,
        "diet_type": "vegan",
    }
    products[1] |= {"expiry_date": day(25), "packaging_date": day(2)}
    products += [products[1] | {"product_id": f"Copy{i}"} for i in range(14)]

    def random_user_id() -> str:
        return "U0" if rng.random() < 0.2 else pick(shoppers[:60])["user_id"]

    def random_product_id() -> str:
        return "P0" if rng.random() < 1 / 3 else f"P{int(100 * rng.random() ** 2)}"

    def maybe_corrupt_id(valid_id: str) -> str | None:
        return pick([valid_id] * 12 + [None, valid_id.lower(), f"{valid_id} "])

    purchases = [
        purchase(
            3 * i,
            random_user_id(),
            product_id := random_product_id(),
            days_ago=rng.randint(-2, [0, 9, 45, 380][int(product_id[1:]) % 4]),
            quantity=pick([1, 1, 1, 2, 3, 5, 40]),
            discount_percent=pick([None, 0, 12.5, 33.33]),
            user_engaged_with_deal=pick([None, 0, 1]),
            product_diet_type=pick([*DIETS, "Vegan "]),
            user_diet_type=pick([*DIETS, "VEGAN"]),
        )
        for i in range(600)
    ]
    requests = [
        {
            "request_id": 2 * i,
            "requested_at": make_timestamp(pick([0, 0, 0, -3])),
            "user_id": maybe_corrupt_id(random_user_id()),
            "product_id": maybe_corrupt_id(
                pick([random_product_id(), f"P{rng.randrange(95, 110)}"])
            ),
            "quantity": pick([1, 1, 1, 2, 2, 3, 9, 30, 2**31 - 1, 0, -1, None]),
            "use_dynamic_pricing": pick([None, True, False]),
        }
        for i in range(500)
    ]
    events = [
        {
            "event_id": i,
            "event_time": make_timestamp(-rng.randrange(4), rng.randrange(2)),
            "user_id": maybe_corrupt_id(random_user_id()),
            "product_id": maybe_corrupt_id(random_product_id()),
            "feedback_type": pick(
                ["view", "view", "view", "click", "purchase", "VIEW", "", None]
            ),
            "rating": pick([None, 0.0, 4.5]),
        }
        for i in range(500)
    ]
    return {
        "shoppers": shoppers,
        "products": products,
        "purchases": purchases,
        "purchase_requests": requests + rng.sample(requests, 40),
        "feedback_events": events + rng.sample(events, 40),
        "stop_words": [{"word": "the"}, {"word": "when"}],
    }
