"""A keyed merge-on-read table that supports streaming upserts without a full rewrite per micro-batch."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyloom.schema import Table
from tallyloom.sources.entries import View
from tallyloom.sources.warehouse import Transaction


@dataclass(frozen=True)
class IncrementalTable:
    """A table whose rows are merged per key by a commutative, associative aggregation, such as sum or latest value.

    ``merge_sql`` aggregates ``{rows}`` into the table's columns. The merge is order-independent, so late-arriving rows
    are always accepted and no watermark or unbounded streaming state is needed.

    Each batch is appended to the existing data, and the table is exposed as a view that merges on read. The data is
    compacted once the pending batches exceed ``merge_share`` of the base data's size or their count reaches
    ``max_waiting``, which keeps the rewrite cost proportional to the volume ingested.
    """

    table: Table
    merge_sql: str
    merge_share: float = 0.2
    max_waiting: int = 50

    def upsert(
        self, transaction: Transaction, df: DataFrame, premerged: bool = False
    ) -> None:
        """Merge ``df`` into the table. Set ``premerged`` if ``df`` is already aggregated by key."""
        batch_table = replace(self.table, name=f"{self.table.name}_batches")
        transaction.append(batch_table, df if premerged else self._merged(df))
        base_part, *pending_parts = transaction.tables[batch_table.name].parts
        pending_bytes = sum(map(transaction.root.size, pending_parts))
        if len(
            pending_parts
        ) >= self.max_waiting or pending_bytes > self.merge_share * transaction.root.size(
            base_part
        ):
            transaction.replace(
                batch_table.name,
                batch_table.conform(self._merged(transaction.read(batch_table.name))),
            )
            pending_parts = []
        query = self.merge_sql if pending_parts else "SELECT * FROM {rows}"
        transaction.define_view(
            self.table.name,
            View(query.format(rows=f"{{{batch_table.name}}}"), [batch_table.name]),
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(self.merge_sql, rows=df)
