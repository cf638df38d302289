"""Raw table schemas and the constraints guaranteed by the source system.

Columns not listed in ``filled`` are nullable, foreign keys are not enforced, and tables without
a primary key may contain duplicate rows.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)


@dataclass(frozen=True)
class SourceTable:
    name: str
    columns: dict[str, DataType]
    filled: tuple[str, ...]
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def first_column(self) -> str:
        return next(iter(self.columns))


STORE_CUSTOMER = SourceTable(
    "store_customer",
    {"customer_id": ID, "store_id": ID},
    filled=("customer_id",),
    key=("customer_id",),
)
RENTAL = SourceTable(
    "rental",
    {
        "rental_id": ID,
        "customer_id": ID,
        "inventory_id": ID,
        "rental_date": TIMESTAMP,
        "loaded_at": TIMESTAMP,
    },
    filled=("rental_id", "loaded_at"),
    key=("rental_id",),
)
PAYMENT = SourceTable(
    "payment",
    {"rental_id": ID, "customer_id": ID, "amount": PRICE, "loaded_at": TIMESTAMP},
    filled=("loaded_at",),
)
INVENTORY = SourceTable(
    "inventory",
    {"inventory_id": ID, "film_id": ID},
    filled=("inventory_id",),
    key=("inventory_id",),
)
FILM = SourceTable(
    "film",
    {"film_id": ID, "title": TEXT, "description": TEXT},
    filled=("film_id",),
    key=("film_id",),
)
FILM_CATEGORY = SourceTable(
    "film_category",
    {"film_id": ID, "category_id": ID},
    filled=("film_id", "category_id"),
)
FILM_ACTOR = SourceTable(
    "film_actor",
    {"film_id": ID, "actor_id": ID},
    filled=("film_id", "actor_id"),
)
RENTAL_FEED = SourceTable(
    "rental_feed",
    {"change_id": ID, "exported_at": TIMESTAMP, "body": TEXT},
    filled=("change_id", "exported_at"),
)

OPERATIONAL_TABLES = (
    STORE_CUSTOMER,
    RENTAL,
    PAYMENT,
    INVENTORY,
    FILM,
    FILM_CATEGORY,
    FILM_ACTOR,
)
TABLES_BY_NAME = {table.name: table for table in (*OPERATIONAL_TABLES, RENTAL_FEED)}
