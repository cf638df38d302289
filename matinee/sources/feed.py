"""Strictly parse the hourly rental change feed and merge it into the rental table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.skew import salted_join
from matinee.session import run_concurrently
from matinee.sources.layout import MERGE_COLUMN, partition_by_month, partition_columns
from matinee.sources.schemas import RENTAL
from matinee.sources.tables import Sources
from matinee.storage.scratch import in_scratch_scope, materialize
from matinee.storage.table import StoredTable, TableSpec
from matinee.storage.warehouse import Warehouse

ID_FIELDS = ("rental_id", "customer_id", "inventory_id")
FIELDS = (*ID_FIELDS, "rental_date")
ACCEPTED = "accepted"

# By default, Spark's JSON reader accepts single quotes and NaN/Infinity, and silently skips corrupt values.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

RENTAL_CHANGES = TableSpec(
    "rental_changes",
    "The accepted changes from the hourly exports, typed.",
    key=("change_id",),
)
RENTAL_QUARANTINE = TableSpec(
    "rental_quarantine",
    "The rejected changes from the hourly exports, with raw body and reason.",
    key=("change_id",),
)
MERGED_RENTALS = TableSpec(
    name="rental",
    description="The rentals, each with the last change that was applied to it.",
    key=RENTAL.key,
    partition_by=partition_columns(RENTAL),
)


def deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate changes and count their ``deliveries``, so that each body is parsed only once."""
    return feed.groupBy("change_id", "exported_at", "body").agg(
        F.count("*").alias("deliveries")
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add ``status`` and, for accepted changes, the typed fields of the JSON ``body``. Invalid bodies never raise.

    The status is the first match among ``malformed`` (not exactly one JSON object), ``bad_key``
    (rental ID missing or not a 64-bit integer), ``bad_value`` (another field is set but invalid) and ``accepted``.
    """
    typed_fields = {
        **{name: _parse_integer(name) for name in ID_FIELDS},
        "rental_date": _parse_timestamp("rental_date"),
    }
    has_invalid_value = reduce(
        or_,
        (F.col("_texts")[name].isNotNull() & F.col(name).isNull() for name in FIELDS),
    )
    status = (
        F.when(F.col("_texts").isNull(), "malformed")
        .when(F.col("rental_id").isNull(), "bad_key")
        .when(has_invalid_value, "bad_value")
        .otherwise(ACCEPTED)
    )
    with_status = (
        _with_parsed_body(changes)
        .withColumns(typed_fields)
        .withColumn("status", status)
    )
    accepted_fields = [
        F.when(F.col("status") == ACCEPTED, F.col(name)).alias(name) for name in FIELDS
    ]
    return with_status.select(*changes.columns, "status", *accepted_fields)


def _with_parsed_body(changes: DataFrame) -> DataFrame:
    """Add ``_texts`` (string fields, null unless the body is exactly one object) and ``_variants`` (typed IDs).

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is wrapped
    in an array and followed by a sentinel element. The sentinel holds the body's digest, so the body
    cannot forge it, and it is parsed as the second element only if there is no trailing content.

    The parser rejects numbers with a thousand digits, so long digit sequences are truncated first, which does
    not affect validation. It also rejects values nested a thousand levels deep; such bodies count as malformed.
    """
    digest = F.md5("body")
    json_text = F.regexp_replace("body", r"(\d{40})\d+", "$1")
    document = F.concat(
        F.lit('{"pair":['), json_text, F.lit(',{"digest":"'), digest, F.lit('"}]}')
    )
    fields_ddl = ", ".join(f"{name}: string" for name in (*FIELDS, "digest"))
    parsed = F.from_json(
        document,
        f"pair array<struct<{fields_ddl}>>, damage string",
        STRICT_JSON_OPTIONS,
    )

    body = F.get("_document.pair", 0)
    sentinel = F.get("_document.pair", 1)
    is_well_formed = F.col("_document.damage").isNull() & (sentinel["digest"] == digest)
    variants = F.from_json(
        json_text, ", ".join(f"{name} variant" for name in ID_FIELDS)
    )
    return changes.withColumn("_document", parsed).withColumns(
        {"_texts": F.when(is_well_formed, body), "_variants": variants}
    )


def _parse_integer(field: str) -> Column:
    return F.when(
        F.schema_of_variant(F.col("_variants")[field]) == "BIGINT",
        F.col("_texts")[field].try_cast("long"),
    )


def _parse_timestamp(field: str) -> Column:
    raw_value = F.col("_texts")[field]
    return F.when(
        raw_value.rlike(TIMESTAMP_PATTERN), raw_value.try_cast("timestamp_ntz")
    )


def select_accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("status") == ACCEPTED).select(
        "change_id", "exported_at", *FIELDS
    )


def select_rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("status") != ACCEPTED).select(
        "change_id", "exported_at", "status", "body"
    )


def ingest_changes(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate a feed, upsert accepted changes, quarantine rejected ones, and return all validation results."""
    validated = materialize(validate_changes(deduplicate_changes(feed)))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(RENTAL_CHANGES).upsert(select_accepted(validated)),
        lambda: warehouse.table(RENTAL_QUARANTINE).upsert(select_rejected(validated)),
    )
    return validated.drop("body")


def ingest_and_get_change_history(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ingest a feed and return all accepted changes for the affected rentals, including those from earlier feeds."""
    changed_ids = (
        select_accepted(ingest_changes(feed, warehouse)).select("rental_id").distinct()
    )
    return salted_join(
        warehouse.read(RENTAL_CHANGES.name),
        changed_ids,
        "rental_id",
        "left_semi",
        spread_by="change_id",
    )


def get_latest_changes(changes: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the accepted change with the highest ``change_id`` per rental, plus any ``extra_aggregates``."""
    latest_change = F.max(
        F.struct(
            "change_id", "exported_at", "customer_id", "inventory_id", "rental_date"
        )
    )
    rentals = changes.groupBy("rental_id").agg(
        latest_change.alias("newest"), *extra_aggregates
    )
    return rentals.select("rental_id", "newest.*", *rentals.columns[2:])


def to_rental_rows(changes: DataFrame) -> DataFrame:
    """Convert changes to rental rows, keeping ``change_id`` and using ``exported_at`` as ``loaded_at``."""
    return changes.select(*FIELDS, F.col("exported_at").alias("loaded_at"), "change_id")


def merge_changes(changes: DataFrame, rentals: StoredTable) -> DataFrame:
    """Upsert accepted ``changes`` into the rental table, ignoring any that are not newer than the existing row.

    Exports arrive out of order, so incremental refreshes find changed rows by merge number rather than load time.
    """
    merge_number = rentals.properties().get(MERGE_COLUMN, 0) + 1
    existing = rentals.rows_for(changes)
    if "change_id" not in existing.columns:
        existing = existing.withColumn("change_id", F.lit(None).cast("long"))
    applied = existing.select(
        "rental_id",
        F.col("change_id").alias("applied"),
        F.lit("updated").alias("action"),
    )
    latest = to_rental_rows(get_latest_changes(changes)).join(
        applied, "rental_id", "left"
    )
    pending = latest.where(
        F.col("applied").isNull() | (F.col("change_id") > F.col("applied"))
    ).drop("applied")
    upserts = pending.fillna({"action": "inserted"}).withColumn(
        MERGE_COLUMN, F.lit(merge_number)
    )
    merged = rentals.upsert(partition_by_month(upserts), {MERGE_COLUMN: merge_number})
    return merged.select(*pending.columns).fillna({"action": "kept"})


def merge_feed(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Ingest the feed and merge it into the warehouse rental table, initializing it from ``sources`` if missing."""
    rentals = warehouse.table(MERGED_RENTALS)

    def initialize_rentals() -> None:
        if not rentals.exists():
            rentals.replace(partition_by_month(sources.rental))

    _, validated = run_concurrently(
        sources.spark,
        initialize_rentals,
        lambda: ingest_changes(sources.rental_feed, warehouse),
    )
    return merge_changes(select_accepted(validated), rentals)


def rental_feed_validation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate the hourly feed, store valid changes and quarantine invalid ones with a reason."""
    return ingest_changes(
        Sources.read(spark, source_dir).rental_feed, Warehouse(spark, warehouse_dir)
    )


@in_scratch_scope
def rental_feed_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected rentals from the hourly feed into the rental table, initializing it if needed."""
    return merge_feed(Sources.read(spark, source_dir), Warehouse(spark, warehouse_dir))
