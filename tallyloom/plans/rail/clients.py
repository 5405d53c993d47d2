"""Load and summarize clients, discounts (at most one per client), delivery speeds and waybills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_aggregate, flag_known_keys
from tallyloom.operators.ranking import latest_per_key
from tallyloom.plans.rail.tables import CLIENTS, DISCOUNTS, SPEED_ROWS, SPEEDS, WAYBILLS
from tallyloom.schema import Table
from tallyloom.session import run_concurrently
from tallyloom.sources.inputs import read_inputs
from tallyloom.sources.literals import from_rows
from tallyloom.sources.loading import rebuild_with_rejects
from tallyloom.sources.warehouse import Transaction, Version

REJECTED_DISCOUNTS = Table(
    "rejected_discounts", {**DISCOUNTS.columns, "reason": "string"}
)
REJECTED_WAYBILLS = Table("rejected_waybills", {**WAYBILLS.columns, "reason": "string"})

_DISCOUNT_RULES = {
    "unknown_client": "known_client_id",
    "second_discount": "discount_id = first_id",
}
_WAYBILL_RULES = {
    "unknown_sender": "known_sender_id",
    "unknown_receiver": "known_receiver_id",
    "unknown_speed": f"speed_id IN {tuple(speed_id for speed_id, _, _ in SPEED_ROWS)}",
}


def rebuild_clients(
    txn: Transaction, data_dir: str, shipment_ids_df: DataFrame | None = None
) -> None:
    """Fully reload clients, speeds, discounts and waybills, quarantining rows that violate a key constraint.

    Keeps the first discount per client and the latest waybill per shipment. Null foreign keys are allowed. If
    ``shipment_ids_df`` (the distinct IDs of existing shipments) is given, other waybills are quarantined too.
    """
    raw_clients_df, discounts_df, waybills_df = read_inputs(
        txn.spark, data_dir, "rail_clients", "rail_discounts", "rail_waybills"
    )
    txn.replace_all(
        {
            CLIENTS.name: CLIENTS.conform(raw_clients_df),
            SPEEDS.name: from_rows(txn.spark, SPEED_ROWS, SPEEDS.columns),
        }
    )
    client_ids_df = txn.read(CLIENTS.name).select("client_id")

    discounts_df = flag_known_keys(discounts_df.distinct(), "client_id", client_ids_df)
    by_client = discounts_df.filter(
        "client_id IS NOT NULL AND known_client_id"
    ).groupBy("client_id")
    discounts_df = join_aggregate(
        discounts_df,
        by_client.agg(F.min("discount_id").alias("first_id")),
        ["client_id"],
        "left",
    )

    non_null_df = waybills_df.filter("shipment_id IS NOT NULL")
    value_cols = ["waybill_id", "sender_id", "receiver_id", "speed_id"]
    latest_df = latest_per_key(non_null_df, ["shipment_id"], "waybill_id", value_cols)
    latest_df, rules = (
        flag_known_keys(
            flag_known_keys(latest_df, "sender_id", client_ids_df),
            "receiver_id",
            client_ids_df,
        ),
        _WAYBILL_RULES,
    )
    if shipment_ids_df is not None:
        latest_df = flag_known_keys(latest_df, "shipment_id", shipment_ids_df)
        rules = {**rules, "unknown_shipment": "known_shipment_id"}
    run_concurrently(
        txn.spark,
        lambda: rebuild_with_rejects(
            txn, DISCOUNTS, REJECTED_DISCOUNTS, discounts_df, _DISCOUNT_RULES
        ),
        lambda: rebuild_with_rejects(
            txn, WAYBILLS, REJECTED_WAYBILLS, latest_df, rules
        ),
    )


def summarize_clients(version: Version) -> DataFrame:
    """Return each client's discount, ``sent`` and ``received`` counts, and total coefficient of sent shipments."""
    waybills_df = version.read(WAYBILLS.name)
    sent = waybills_df.join(version.read(SPEEDS.name), "speed_id", "left").groupBy(
        F.col("sender_id").alias("client_id")
    )
    sent = sent.agg(
        F.expr("count(*) AS sent"),
        F.expr("sum(CAST(coeff AS decimal(8,1))) AS coeff_total"),
    )
    received = waybills_df.groupBy(F.col("receiver_id").alias("client_id")).agg(
        F.expr("count(*) AS received")
    )
    summary_df = version.read(CLIENTS.name)
    for details_df in (version.read(DISCOUNTS.name), sent, received):
        summary_df = summary_df.join(details_df, "client_id", "left")
    return summary_df.fillna(0, ["sent", "received"]).select(
        *CLIENTS.columns, "discount_id", "discount", "sent", "received", "coeff_total"
    )
