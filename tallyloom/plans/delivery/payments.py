"""Payment ingestion and booking. A payment with a null id is a pending booking request."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import timestamp_literal
from tallyloom.operators.checks import require_no_violations
from tallyloom.operators.joins import join_aggregate
from tallyloom.plans.delivery.tables import (
    PAID_STATUS,
    PAID_STATUS_NAME,
    PAYMENT_LEDGER,
    PAYMENTS,
    STATUSES,
)
from tallyloom.sources.loading import (
    advance_sequence,
    insert,
    insert_in_order,
    get_next_key,
)
from tallyloom.sources.scratch import snapshot
from tallyloom.sources.warehouse import Transaction, Version


def explode_payments(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per payment, with its 1-based position in ``payment_no``."""
    exploded = orders.selectExpr(
        "order_id", "posexplode(payments) AS (position, payment)"
    )
    return exploded.selectExpr(
        "order_id",
        "position + 1 AS payment_no",
        "payment.payment_id",
        "payment.payment_sum",
    )


def get_pending_payments(orders: DataFrame) -> DataFrame:
    """Return the payments that have been received but not booked."""
    return explode_payments(orders).filter("payment_id IS NULL")


def settle_payments(
    change: Transaction, orders: DataFrame, booked_at: datetime
) -> DataFrame:
    """Insert the booked payments in ``orders``, then book the pending ones. Payments already stored are skipped."""
    insert_booked_payments(change, orders)
    return book_payments(
        change, _unseen(change, orders).filter("payment_id IS NULL"), booked_at
    )


def insert_booked_payments(change: Transaction, orders: DataFrame) -> None:
    """Insert the new payments in ``orders`` that are already booked, preserving their source ids.

    An id that collides with a stored payment raises ``IntegrityError`` and aborts the transaction.
    Use :func:`ingest_payments` to assign a new id instead.
    """
    existing = change.read_or_empty(PAYMENTS)
    next_key = get_next_key(change, PAYMENTS)
    inserted = change.append(
        PAYMENTS, _unseen(change, orders).filter("payment_id IS NOT NULL")
    )
    require_no_violations(
        existing.join(inserted, "payment_id", "left_semi"),
        "booked payments arrived under ids that are taken",
    )
    advance_sequence(change, PAYMENTS, inserted, next_key)


def ingest_payments(
    change: Transaction, orders: DataFrame, batch_id: int, run_time: datetime
) -> None:
    """Insert each new payment in ``orders`` with a unique id, and record in the ledger how the id was assigned.

    An unused source id is ``kept`` by the first payment that has it, ordered by ``order_id`` and ``payment_no``. The
    rest get consecutive new ids in the same order: they are ``renumbered`` if their id collided, or ``booked``, with a
    paid status at ``run_time``, if it was null. No payment is rejected, and existing payments are never updated.
    """
    key_cols = PAYMENTS.match_key
    next_key = get_next_key(change, PAYMENTS)
    new_payments = snapshot(_unseen(change, orders), "new-payments")
    first_per_id = new_payments.groupBy("payment_id").agg(
        F.min(F.struct(*key_cols, "payment_sum")).alias("first")
    )
    available = first_per_id.filter("payment_id IS NOT NULL").join(
        change.read_or_empty(PAYMENTS), "payment_id", "left_anti"
    )
    with_source_ids = change.append(PAYMENTS, available.select("payment_id", "first.*"))
    advance_sequence(change, PAYMENTS, with_source_ids, next_key)
    with_new_ids = insert_in_order(
        change,
        PAYMENTS,
        new_payments.join(with_source_ids, key_cols, "left_anti"),
        key_cols,
    )

    outcome_expr = "CASE WHEN issued IS NULL THEN 'kept' WHEN payment_id IS NULL THEN 'booked' ELSE 'renumbered' END"
    entries = new_payments.join(
        with_new_ids.selectExpr(*key_cols, "true AS issued"), key_cols, "left"
    ).selectExpr(
        *key_cols,
        f"{batch_id} AS delivery",
        "payment_id AS source_payment_id",
        f"{outcome_expr} AS outcome",
    )
    _mark_paid(
        change,
        change.append(PAYMENT_LEDGER, entries).filter("outcome = 'booked'"),
        run_time,
    )


def read_ingested_payments(version: Version) -> DataFrame:
    """Return each ingested payment with its source id, its stored id and its order's ``paid_rows``."""
    joined = version.read_or_empty(PAYMENT_LEDGER).join(
        version.read_or_empty(PAYMENTS), PAYMENTS.match_key
    )
    payments = joined.select(
        *PAYMENTS.match_key,
        "delivery",
        "source_payment_id",
        "payment_id",
        "payment_sum",
        "outcome",
    )
    return with_paid_status_count(payments, version.read_or_empty(STATUSES))


def book_payments(
    change: Transaction, requests: DataFrame, booked_at: datetime | None = None
) -> DataFrame:
    """Append a payment with a new id and a paid status for each request, and return the payments with their status.

    The status timestamp is ``booked_at``, which defaults to the current time.
    """
    return _mark_paid(
        change, insert(change, PAYMENTS, requests), booked_at or datetime.now()
    )


def with_paid_status_count(payments: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``paid_rows``, the number of paid statuses of each payment's order."""
    paid_counts = (
        statuses.filter(f"status_id = {PAID_STATUS}")
        .groupBy("order_id")
        .agg(F.expr("count(*) AS paid_rows"))
    )
    return join_aggregate(payments, paid_counts, ["order_id"], "left").fillna(
        {"paid_rows": 0}
    )


def _unseen(version: Version, orders: DataFrame) -> DataFrame:
    return explode_payments(orders).join(
        version.read_or_empty(PAYMENTS), PAYMENTS.match_key, "left_anti"
    )


def _mark_paid(
    change: Transaction, booked: DataFrame, booked_at: datetime
) -> DataFrame:
    with_status = booked.withColumns(
        {"status_id": F.lit(PAID_STATUS), "status_dt": timestamp_literal(booked_at)}
    )
    change.append(
        STATUSES, with_status.withColumn("status_name", F.lit(PAID_STATUS_NAME))
    )
    return with_status
