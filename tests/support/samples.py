"""Small synthetic order DataFrames for tests."""

import datetime
import random
from decimal import Decimal

from tallymill.plans.tables import ORDER_SCHEMA
from tallymill.sources.literal import create_literal_table


def make_orders(spark, rows):
    """Build orders from (id, customer, region, category, sales, profit, day of January 2024)."""

    def to_decimal(amount):
        return None if amount is None else Decimal(str(amount))

    typed_rows = [
        (
            *leading_fields,
            to_decimal(sales),
            to_decimal(profit),
            day and datetime.date(2024, 1, day),
        )
        for *leading_fields, sales, profit, day in rows
    ]
    return create_literal_table(spark, typed_rows, ORDER_SCHEMA)


def make_sample_orders(spark):
    return make_orders(
        spark,
        [
            (1, "Ash", "North", "Tools", 300, 30, 1),
            (2, "Ash", "North", "Seeds", 300, 90, 2),
            (3, "Birch", "North", "Tools", 450, None, 1),
            (4, "Birch", "South", "Seeds", 100, 30, 1),
            (5, "Cedar", "South", "Seeds", 100, -10, 3),
            (6, "Ash", None, "Tools", 750, 75, 3),
            (7, "Cedar", "", "Tools", 0, 5, 4),
        ],
    )


def make_skewed_rows(spark, row_count=600, seed=1):
    """Build an ``(id, key, value)`` DataFrame with two hot keys and many tied and null values."""
    rng = random.Random(seed)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"key {rng.randint(0, 20)}"]),
            rng.choice([None, 5, 5, rng.randint(-9, 9), rng.randint(-500, 500)]),
        )
        for row_id in rng.sample(range(10 * row_count), row_count)
    ]
    return create_literal_table(spark, rows, "id bigint, key string, value bigint")
