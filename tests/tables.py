"""Helpers for generating and writing synthetic source tables."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matinee.sources.schemas import TIMESTAMP, PRICE, TABLES_BY_NAME, SourceTable

# Boundaries of the jobs' date ranges, plus one timestamp that does not exist in the tests' time zone.
BOUNDARY_DATES = [
    datetime.fromisoformat(text)
    for text in (
        "2005-01-01",
        "2005-10-16",
        "2005-12-31",
        "2006-01-01",
        "2006-06-30",
        "2006-07-01",
        "2006-09-01",
        "2006-09-30",
    )
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file. Timestamps and prices may be passed as strings."""
    table = TABLES_BY_NAME[name]
    parsers = {TIMESTAMP: datetime.fromisoformat, PRICE: Decimal}
    records = [
        {
            column: (
                parsers[data_type](value)
                if isinstance(value, str) and data_type in parsers
                else value
            )
            for (column, data_type), value in zip(
                table.columns.items(), row, strict=True
            )
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name in TABLES_BY_NAME:
        write_table(output_dir / f"{name}.parquet", name, rows_by_table.pop(name, []))
    assert not rows_by_table, f"Unknown tables: {list(rows_by_table)}"
    return str(output_dir)


def nullify_optional_columns(dataset: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return a copy of the tables with every nullable source column set to null."""

    def nullify_row(table: SourceTable, row: tuple) -> tuple:
        return tuple(
            value if column in table.filled else None
            for column, value in zip(table.columns, row)
        )

    return {
        name: [nullify_row(TABLES_BY_NAME[name], row) for row in rows]
        for name, rows in dataset.items()
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate a small dataset that covers edge cases in the source tables.

    IDs include negative, zero and 64-bit values. Foreign keys may be null or orphaned. Dates and amounts
    include ties and the jobs' boundary values. The data is skewed: one customer has a third of the rentals,
    one actor and one category cover a third of the films, and a third of the films have near-duplicate
    descriptions. Some other descriptions end in one or both of two boilerplate suffixes.
    """
    rng = random.Random(seed)

    def generate_ids(count: int) -> list[int]:
        return [0, -7, 2**40 + 1, *rng.sample(range(1, 10 * count), count - 3)]

    def sample_fk(parent_ids: list[int], hot_key_share: float = 0.0) -> int | None:
        weights = [0.03, 0.03, hot_key_share, 0.94 - hot_key_share]
        return rng.choices([None, -99, parent_ids[0], rng.choice(parent_ids)], weights)[
            0
        ]

    def sample_timestamp() -> datetime:
        offsets = [
            timedelta(),
            timedelta(seconds=1),
            timedelta(days=30),
            timedelta(days=30, seconds=1),
            -timedelta(days=30),
        ]
        return rng.choice(BOUNDARY_DATES) + rng.choice(
            [*offsets, timedelta(hours=rng.randrange(-2000, 20))]
        )

    def generate_description(index: int) -> str | None:
        if index % 3 == 0:
            return (
                f"Part{index} of the saga: one Ring, two towers and three weary HOBBITS"
            )
        vocabulary = [
            "The",
            "who",
            "",
            "ÉTÉ",
            "été",
            "cat,",
            "tab\tbed",
            *(f"word{n}" for n in range(28)),
        ]
        text = " ".join(rng.choices(vocabulary, k=rng.randrange(5, 18)))
        suffixes = {
            4: " Now showing at your local word3 store",
            5: " Your word7 night needs these restored classics",
        }
        text += "".join(
            suffix for interval, suffix in suffixes.items() if index % interval == 0
        )
        return rng.choices([None, "", " ", text], [1, 1, 1, 20])[0]

    customer_ids = generate_ids(60)
    film_ids = generate_ids(90)
    inventory_ids = generate_ids(200)
    rental_ids = generate_ids(600)
    rentals = []
    for rental_id in rental_ids:
        rented_at = min(sample_timestamp(), datetime(2006, 9, 30, 12))
        loaded_at = rented_at + timedelta(hours=rng.choice([0, 0, 1, 1, 2, 900]))
        rental_date = None if rng.random() < 0.02 else rented_at
        rentals.append(
            (
                rental_id,
                sample_fk(customer_ids[:-4], hot_key_share=0.33),
                sample_fk(inventory_ids, hot_key_share=0.1),
                rental_date,
                loaded_at,
            )
        )

    payments = [
        (sample_fk(rental_ids), sample_fk(customer_ids), "1.00", sample_timestamp())
        for _ in range(40)
    ]
    for rental_id, renter_id, _, _, loaded_at in rentals:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            payer_id = renter_id if rng.random() < 0.9 else sample_fk(customer_ids)
            amount = rng.choice([None, "0.00", "-3.25", "0.99", "3.25", "3.25", "9.75"])
            delay = timedelta(hours=rng.choice([0, 0, 0, -24, -25, 168, 169]))
            payments += [(rental_id, payer_id, amount, loaded_at + delay)] * rng.choice(
                [1] * 9 + [2]
            )

    feed = []
    for change_id in range(80):
        change = {
            "rental_id": rng.choice([*rental_ids[:25], 7001, 7002, 7003]),
            "customer_id": sample_fk(customer_ids),
            "inventory_id": sample_fk(inventory_ids),
            "rental_date": str(sample_timestamp()),
        }
        body = json.dumps(change)
        corrupt_bodies = [
            None,
            body[:20],
            body.replace("rental_id", "Rental_Id"),
            body.replace("-", "/"),
        ]
        body = rng.choices([body, *corrupt_bodies], [16, 1, 1, 1, 1])[0]
        exported_at = datetime(2006, 10, 1) + timedelta(hours=rng.randrange(48))
        feed += [(change_id, exported_at, body)] * rng.choice([1, 1, 2])
    rng.shuffle(feed)

    return {
        "store_customer": [
            (customer_id, rng.choice([None, 0, 1, 1, 2]))
            for customer_id in customer_ids
        ],
        "rental": rentals,
        "payment": payments,
        "inventory": [
            (inventory_id, sample_fk(film_ids)) for inventory_id in inventory_ids
        ],
        "film": [
            (
                film_id,
                rng.choice([None, "", *[f' Film "{film_id}" '] * 8]),
                generate_description(index),
            )
            for index, film_id in enumerate(film_ids[:-3])
        ],
        "film_category": sorted(
            {
                (film_id, rng.choice([0, 0, 1, 2, 3, -4]))
                for film_id in film_ids
                for _ in range(rng.choice([0, *[1] * 8, 2, 2, 3]))
            }
        ),
        "film_actor": sorted(
            {
                (film_id, rng.choice([0, 0, *range(-2, 12)]))
                for film_id in film_ids
                for _ in range(rng.choice([0, *[1, 3, 4] * 4]))
            }
        ),
        "rental_feed": feed,
    }
