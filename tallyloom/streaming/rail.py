"""Micro-batch processing for the rail message feed."""

from pyspark.sql import DataFrame

from tallyloom.plans.rail import feed as messages
from tallyloom.plans.rail.rolling_stock import REJECTED_MESSAGES
from tallyloom.schema import Table
from tallyloom.session import run_concurrently
from tallyloom.sources.inputs import INPUT_COLUMNS
from tallyloom.sources.loading import insert_unseen
from tallyloom.sources.warehouse import Transaction
from tallyloom.streaming.running_table import IncrementalTable

_VALUES = ["feed_id", *messages.COUPLING_VALUES]
_LATEST_VALUES = [f"max_by({name}, feed_id) AS {name}" for name in _VALUES]

CURRENT_COUPLINGS = IncrementalTable(
    Table(
        "current_couplings",
        {
            name: INPUT_COLUMNS["rail_feed"][name]
            for name in messages.COUPLING_KEY + _VALUES
        },
    ),
    f"SELECT {', '.join(messages.COUPLING_KEY + _LATEST_VALUES)} FROM {{rows}} GROUP BY ALL",
)


def track_couplings(change: Transaction, feed: DataFrame) -> None:
    """Upsert valid messages and quarantine invalid ones. A late-arriving message never overwrites a newer one."""
    run_concurrently(
        change.spark,
        lambda: CURRENT_COUPLINGS.upsert(change, messages.get_valid_messages(feed)),
        lambda: insert_unseen(
            change, REJECTED_MESSAGES, messages.get_invalid_messages(feed)
        ),
    )
