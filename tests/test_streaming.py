"""Test that streaming jobs match batch results, even after being interrupted during a micro-batch."""

import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matinee.sources.schemas import RENTAL
from matinee.sources.tables import Sources
from matinee.streaming import tastes
from matinee.streaming.job import (
    ROCKSDB_PROVIDER,
    STATE_STORE_PROVIDER_KEY,
    read_inbox_stream,
)
from matinee.streaming.run import STREAM_JOBS, stream
from matinee.streaming.spells import SessionizationStream
from tests.compare import (
    assert_matches_definition,
    assert_matches_sql,
    assert_same_rows,
    run_sql_definition,
    rows,
)
from tests.stops import stop_before_commit
from tests.tables import write_table


@pytest.fixture
def chain(spark, awkward_dir) -> Sources:
    return Sources.read(spark, awkward_dir)


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Provide a helper that writes rows to new inbox files, runs a job to process them all, and returns its table."""

    def write_and_process(name: str, source_dir: str, **rows_by_table: list[tuple]):
        for table in STREAM_JOBS[name].inputs:
            write_table(
                tmp_path / "inbox" / table.name / f"{time.time_ns()}.parquet",
                table.name,
                rows_by_table.get(table.name, []),
            )
        return stream(spark, name, source_dir, str(tmp_path / "inbox"), warehouse.path)

    return write_and_process


@pytest.fixture
def interrupted(deliver, chain, awkward_dir):
    """Provide a helper that streams the edge-case tables in three batches, failing just before the second commit."""

    def run_job(name: str, in_load_order: bool = False):
        def make_batch(index: int) -> dict[str, list[tuple]]:
            rows_by_table = {}
            for table in STREAM_JOBS[name].inputs:
                sorted_rows = sorted(
                    rows(chain.table(table.name)),
                    key=lambda row: row[-1] if in_load_order else 0,
                )
                contiguous_rows = sorted_rows[
                    len(sorted_rows) * index // 3 : len(sorted_rows) * (index + 1) // 3
                ]
                rows_by_table[table.name] = (
                    contiguous_rows if in_load_order else sorted_rows[index::3]
                )
            return rows_by_table

        deliver(name, awkward_dir, **make_batch(0))
        with stop_before_commit(STREAM_JOBS[name].spec.name), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            deliver(name, awkward_dir, **make_batch(1))
        return deliver(name, awkward_dir, **make_batch(2))

    return run_job


def test_rental_feed_keeps_latest_state_and_quarantines_exactly_once(
    interrupted, awkward_dir, warehouse
):
    assert_matches_definition(
        interrupted("rental_feed"), "newest_rental_changes", awkward_dir
    )
    results = [
        (row["change_id"], row["status"])
        for row in run_sql_definition("rental_feed_validation", awkward_dir)
    ]
    quarantined = rows(warehouse.read("live_rental_quarantine"), "change_id", "status")
    assert quarantined == sorted(
        result for result in results if result[1] != "accepted"
    )


def test_category_top_films(interrupted, awkward_dir):
    expected_sql = """
        SELECT
            category_id,
            film_id,
            count(*) AS rentals,
            row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, film_id) AS ranked
        FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
        GROUP BY category_id, film_id
        QUALIFY ranked <= 10
    """
    assert (
        assert_matches_sql(interrupted("category_top_films"), expected_sql, awkward_dir)
        > 0
    )


@pytest.mark.usefixtures("as_if_large")
def test_hourly_rentals(interrupted, chain):
    store_by_customer = dict(rows(chain.store_customer))
    load_times = defaultdict(list)
    for _, customer_id, _, rental_date, loaded_at in rows(chain.dated().rental):
        load_times[
            store_by_customer.get(customer_id), rental_date.replace(minute=0, second=0)
        ].append(loaded_at)
    expected = [
        (
            store,
            hour,
            len(timestamps),
            sum(ts > hour + timedelta(hours=1) for ts in timestamps),
            max(timestamps),
        )
        for (store, hour), timestamps in load_times.items()
    ]
    assert_same_rows(rows(interrupted("store_hourly_rentals")), expected)


def test_monthly_value(interrupted, awkward_dir):
    expected_sql = """
        SELECT
            store_id,
            date_trunc('month', rental_date)::TIMESTAMP AS rental_month,
            sum(payment.amount)::DECIMAL(22, 2) AS amount,
            count(DISTINCT rental.customer_id) FILTER (payment.amount IS NOT NULL) AS customers,
            sum(payment.amount) / customers AS average_amount
        FROM rental JOIN store_customer USING (customer_id) JOIN payment USING (rental_id)
        WHERE rental_date IS NOT NULL
        GROUP BY store_id, rental_month
    """
    assert (
        assert_matches_sql(
            interrupted("store_monthly_value"), expected_sql, awkward_dir
        )
        > 0
    )


def test_sessionization(interrupted, chain):
    sessions = []
    for customer_id, rental_date in rows(
        chain.rental.select("customer_id", "rental_date").dropna()
    ):
        if (
            sessions
            and sessions[-1][0] == customer_id
            and rental_date - sessions[-1][2] <= timedelta(hours=720)
        ):
            sessions[-1] = (
                customer_id,
                sessions[-1][1],
                rental_date,
                sessions[-1][3] + 1,
            )
        else:
            sessions.append((customer_id, rental_date, rental_date, 1))
    assert rows(interrupted("customer_spells")) == sessions


def test_rental_payments(interrupted, chain, warehouse):
    payments, expected = rows(chain.payment), []
    for rental_id, customer_id, _, _, loaded_at in rows(chain.rental):
        amounts = [
            amount
            for payment_rental_id, _, amount, paid_at in payments
            if payment_rental_id == rental_id
            and timedelta(hours=-24) <= paid_at - loaded_at <= timedelta(hours=168)
        ]
        non_null = [amount for amount in amounts if amount is not None]
        expected.append(
            (
                rental_id,
                customer_id,
                len(amounts),
                sum(non_null) if non_null else None,
                not amounts,
            )
        )
    assert rows(interrupted("rental_payments", in_load_order=True)) == expected
    pending_counts = Counter(
        origin
        for (origin,) in rows(warehouse.read("live_rental_payments_open"), "origin")
    )
    cutoff = max(paid_at for *_, paid_at in payments) - timedelta(hours=168)
    assert pending_counts["rental"] == sum(
        loaded_at >= cutoff for *_, loaded_at in rows(chain.rental)
    )
    assert pending_counts["payment"] < len(payments) / 10


def test_rental_payments_join_tolerates_lag_in_either_stream(deliver, tables):
    source_dir = tables()
    deliver(
        "rental_payments",
        source_dir,
        payment=[(1, 1, "1.00", "2006-01-01"), (9, 1, "9.00", "2006-03-01")],
    )
    rentals = [
        (1, 5, None, None, "2006-01-02"),
        (2, 5, None, None, "2006-04-01"),
        (3, 5, None, None, "2006-08-01"),
    ]
    deliver(
        "rental_payments",
        source_dir,
        rental=rentals,
        payment=[(2, 1, "2.00", "2006-04-08")],
    )
    result_df = deliver(
        "rental_payments", source_dir, payment=[(2, 1, "2.00", "2006-04-08")]
    )
    assert rows(result_df) == [
        (1, 5, 1, Decimal(1), False),
        (2, 5, 2, Decimal(4), False),
        (3, 5, 0, None, True),
    ]


def test_late_rental_merges_sessions_and_batch_replay_is_idempotent(sources, warehouse):
    job = SessionizationStream(sources(), warehouse)

    def make_batch(*days):
        return job.transform(
            sources(rental=[(0, 5, None, day, day) for day in days]).rental
        )

    job.handle_batch(make_batch("2006-01-01", "2006-03-02"), 0)
    assert job.result().count() == 2
    for _ in range(2):
        job.handle_batch(make_batch("2006-01-31"), 1)
    assert rows(job.result()) == [(5, datetime(2006, 1, 1), datetime(2006, 3, 2), 3)]


def test_job_with_trigger_interval_stays_active(spark, sources, tmp_path, warehouse):
    job = SessionizationStream(sources(), warehouse)
    (tmp_path / "rental").mkdir()
    query = job.start(read_inbox_stream(spark, str(tmp_path), RENTAL), every="1 second")
    try:
        write_table(
            tmp_path / "ready.parquet",
            "rental",
            [(1, 5, None, "2006-01-01", "2006-01-01")],
        )
        (tmp_path / "rental" / "first.parquet").hardlink_to(tmp_path / "ready.parquet")
        while not job.table.exists():
            query.processAllAvailable()
        assert query.isActive and job.result().count() == 1
    finally:
        query.stop()


@pytest.mark.parametrize("name", ["rental_payments", "store_hourly_rentals"])
def test_empty_inbox_creates_empty_table_and_next_run_populates_it(
    spark, deliver, tables, tmp_path, warehouse, name
):
    source_dir = tables()
    for table in STREAM_JOBS[name].inputs:
        (tmp_path / "inbox" / table.name).mkdir(parents=True)
    assert (
        rows(stream(spark, name, source_dir, str(tmp_path / "inbox"), warehouse.path))
        == []
    )
    assert (
        deliver(
            name, source_dir, rental=[(1, 5, None, "2006-01-01", "2006-01-01")]
        ).count()
        == 1
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    assert (
        ROCKSDB_PROVIDER
        in Path(
            warehouse.checkpoint(STREAM_JOBS[name].spec), "offsets", "0"
        ).read_text()
    )
