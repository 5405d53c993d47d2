"""A directory of Parquet tables with atomic multi-table commits.

Parquet has no transactions, and Spark cannot overwrite a path that it is reading. Every write therefore goes to a new
subdirectory (a part), and a versioned JSON manifest lists the parts of each table. Writing the next manifest commits
the transaction; a job that fails before then has no visible effect. Files are never deleted or overwritten.
A warehouse supports one writer at a time.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.schema import Table, to_ddl
from tallyloom.session import run_concurrently
from tallyloom.sources.buckets import Buckets
from tallyloom.sources.catalog import sync_catalog
from tallyloom.sources.entries import StoredTable, View
from tallyloom.sources.files import Folder
from tallyloom.sources.literals import empty_table_sql, from_rows
from tallyloom.sources.scratch import new_scratch_path

# Every append adds a part to its table; above this threshold, small parts are worth compacting.
MAX_PARTS = 100


@dataclass
class Version:
    """A point-in-time snapshot of a warehouse's tables, views and markers.

    ``marks`` holds named integers committed with the tables: next sequence values and job or stream progress.
    """

    spark: SparkSession
    root: Folder
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    views: dict[str, View] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        if view := self.views.get(name):
            return self.spark.sql(
                view.sql, **{source: self.read(source) for source in view.built_from}
            )
        return self._scan(self.tables[name])

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it does not exist."""
        exists = table.name in self.tables or table.name in self.views
        return (
            self.read(table.name) if exists else self._scan(StoredTable(table.columns))
        )

    def buckets_of(self, name: str) -> Buckets | None:
        """Return a table's bucket spec, or ``None`` if the table is missing or not bucketed."""
        return self.tables[name].buckets if name in self.tables else None

    def row_counts(self, labels: Mapping[str, str]) -> DataFrame:
        """Return a row count for each entry of ``labels``, which maps display names to table names."""
        counts = run_concurrently(
            self.spark, *(partial(self._count, name) for name in labels.values())
        )
        return from_rows(
            self.spark,
            list(zip(labels, counts)),
            {"table_name": "string", "row_count": "bigint"},
        )

    def _count(self, name: str) -> int:
        return self.read(name).count()

    def _scan(self, table: StoredTable) -> DataFrame:
        def read_parquet(paths: Iterable[str]) -> DataFrame:
            return self.spark.read.schema(to_ddl(table.columns)).parquet(*paths)

        if not table.parts:
            df = self.spark.sql(empty_table_sql(table.columns))
        elif table.buckets and not table.buckets.lopsided:
            df = table.buckets.read(
                self.spark, table.columns, self.root.path, table.parts
            )
        else:
            df = read_parquet(f"{self.root.path}/{part}" for part in table.parts)
        return (
            read_parquet(table.adopted_paths).filter(table.adopted_rows).union(df)
            if table.adopted_paths
            else df
        )


class Transaction(Version):
    """The next, uncommitted version. It reads its own writes, which are invisible to other readers until commit.

    Different tables may be written from different threads.
    """

    def adopt(self, table: Table, *paths: str, where: str = "true") -> None:
        """Register external Parquet files in ``table``. ``where`` filters all its external files, old and new.

        The files are referenced in place, so appending to a large table writes only the new rows. They must not be
        modified. Only a bucketed table copies their rows, to preserve its bucketing.
        """
        entry = self._entry(table)
        if not entry.buckets:
            self.tables[table.name] = replace(
                entry, adopted_paths=[*entry.adopted_paths, *paths], adopted_rows=where
            )
        elif paths:
            self.append(
                table,
                self._scan(
                    StoredTable(table.columns, adopted_paths=paths, adopted_rows=where)
                ),
            )

    def arrange(self, table: Table, buckets: Buckets) -> None:
        """Bucket ``table`` by ``buckets`` until it is overwritten. Data with a different layout is rewritten."""
        entry = self._entry(table)
        if not entry.buckets or replace(entry.buckets, lopsided=False) != buckets:
            self.tables[table.name] = replace(
                entry, parts=[], adopted_paths=[], buckets=buckets
            )
            if entry.parts or entry.adopted_paths:
                self._add_rows(table.name, self._scan(entry))

    def replace(
        self, name: str, df: DataFrame, built_from: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from storage.

        A table ``built_from`` others is a materialized view: it goes stale when they change and is dropped with them.
        """
        part = _new_part_path(name)
        df.write.parquet(f"{self.root.path}/{part}")
        self.tables[name] = StoredTable(dict(df.dtypes), [part], list(built_from))
        return self.read(name)

    def replace_all(
        self, tables: Mapping[str, DataFrame], built_from: Sequence[str] = ()
    ) -> None:
        """Overwrite several tables concurrently with :meth:`replace`."""
        run_concurrently(
            self.spark,
            *(
                partial(self.replace, name, df, built_from)
                for name, df in tables.items()
            ),
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` by column name without rewriting existing files, and return the new rows from storage."""
        self.tables[table.name] = self._entry(table)
        return self._add_rows(table.name, table.conform(df))

    def route(
        self, df: DataFrame, destination: Column, tables: Sequence[Table]
    ) -> list[DataFrame]:
        """Append each row to ``tables[destination]`` in a single pass, and return the rows written to each table."""
        columns = {
            name: sql_type
            for table in tables
            for name, sql_type in table.columns.items()
        }
        routed_df = Table("routed", {**columns, "destination": "int"}).conform(
            df.withColumn("destination", destination)
        )
        base_dir = _new_part_path(tables[0].name)
        routed_df.write.partitionBy("destination").parquet(
            f"{self.root.path}/{base_dir}"
        )
        parts = [f"{base_dir}/destination={i}" for i in range(len(tables))]
        return [
            self._add_parts(table, [part] if self.root.holds(part) else [])
            for table, part in zip(tables, parts)
        ]

    def narrow(self, table: Table) -> None:
        """Drop the stored columns that ``table`` does not declare. This is a metadata-only operation."""
        self.tables[table.name] = replace(
            self.tables[table.name], columns=dict(table.columns)
        )

    def compact(self, name: str) -> None:
        """Merge a table's newest parts, starting from the oldest that is no larger than all later parts combined.

        Large old parts are skipped, which limits write amplification over many appends.
        """
        table = self.tables[name]
        sizes = [self.root.size(part) for part in table.parts]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            None,
        )
        if start_index is not None:
            self.tables[name] = replace(table, parts=table.parts[:start_index])
            self._add_rows(
                name, self._scan(StoredTable(table.columns, table.parts[start_index:]))
            )

    def compact_fragmented(self, max_parts: int = MAX_PARTS) -> None:
        """Run :meth:`compact` on every table with more than ``max_parts`` parts."""
        for name in [
            name for name, table in self.tables.items() if len(table.parts) > max_parts
        ]:
            self.compact(name)

    def withdraw(self, name: str, where: str) -> DataFrame:
        """Detach the parts of a table that contain a row matching ``where``, and return all their rows.

        Modify and re-append the rows for a copy-on-write update of only those parts. External files count as one part.
        """
        table = self.tables[name]
        splits = [
            replace(table, parts=[]),
            *(replace(table, parts=[part], adopted_paths=[]) for part in table.parts),
        ]
        keep_external, *keep_flags = run_concurrently(
            self.spark, *(self._scan(split).filter(where).isEmpty for split in splits)
        )

        def select_parts(retained: bool) -> StoredTable:
            parts = [
                part for part, keep in zip(table.parts, keep_flags) if keep == retained
            ]
            return replace(
                table,
                parts=parts,
                adopted_paths=table.adopted_paths if keep_external == retained else [],
            )

        self.tables[name] = select_parts(retained=True)
        return self._scan(select_parts(retained=False))

    def next_number(self, sequence_name: str) -> int:
        """Increment a named sequence, such as delivery numbers, and return the new value. Sequences start at 1."""
        next_value = self.marks[f"last {sequence_name}"] = (
            self.marks.get(f"last {sequence_name}", 0) + 1
        )
        return next_value

    def define_view(self, name: str, view: View) -> None:
        """Create or replace a view, which is evaluated against the current tables on every read."""
        self.views[name] = view

    def drop(self, *names: str) -> None:
        """Drop tables or views if they exist, cascading to their dependents. Data files are not deleted."""
        for name in names:
            self.tables.pop(name, None)
            self.views.pop(name, None)
            self.drop_dependents(name)

    def drop_dependents(self, name: str) -> None:
        """Drop the views and materialized views that depend on ``name``."""
        self.drop(
            *(
                other
                for other, entry in {**self.tables, **self.views}.items()
                if name in entry.built_from
            )
        )

    def _entry(self, table: Table) -> StoredTable:
        return self.tables.get(table.name, StoredTable(dict(table.columns)))

    def _add_rows(self, name: str, df: DataFrame) -> DataFrame:
        part = _new_part_path(name)
        buckets = self.tables[name].buckets
        if buckets:
            buckets = buckets.write(df, f"{self.root.path}/{part}")
        else:
            df.write.parquet(f"{self.root.path}/{part}")
        self.tables[name] = replace(
            self.tables[name], parts=[*self.tables[name].parts, part], buckets=buckets
        )
        return self._scan(StoredTable(dict(df.dtypes), [part]))

    def _add_parts(self, table: Table, parts: Sequence[str]) -> DataFrame:
        entry = self._entry(table)
        df = self._scan(StoredTable(table.columns, parts))
        if entry.buckets:
            return self._add_rows(table.name, df)
        self.tables[table.name] = replace(entry, parts=[*entry.parts, *parts])
        return df


class Warehouse:
    """Versioned tables under ``root``. If ``database`` is set, each commit is synced to the Spark SQL catalog."""

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.database = database

    def current(self) -> Version:
        """Return the latest committed version, a consistent snapshot across all tables."""
        return self.version(self._latest_number())

    def version(self, number: int) -> Version:
        """Return the warehouse state as of commit ``number``."""
        if number == 0:
            return Version(self.spark, self.root)
        manifest = json.loads(self.root.read_text(_version_file_path(number)))
        tables = {
            name: StoredTable.from_listing(entry)
            for name, entry in manifest["tables"].items()
        }
        views = {name: View(**entry) for name, entry in manifest["views"].items()}
        return Version(self.spark, self.root, number, tables, views, manifest["marks"])

    def read(self, name: str) -> DataFrame:
        """Read a table or view at the latest committed version."""
        return self.current().read(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits, or aborts if the block raises."""
        base = self.current()
        txn = Transaction(
            self.spark,
            self.root,
            base.number + 1,
            dict(base.tables),
            dict(base.views),
            dict(base.marks),
        )
        yield txn
        manifest = {
            "tables": {name: asdict(table) for name, table in txn.tables.items()},
            "views": {name: asdict(view) for name, view in txn.views.items()},
            "marks": txn.marks,
        }
        self.root.create_text(
            _version_file_path(txn.number),
            json.dumps(manifest, indent=1, ensure_ascii=False),
        )
        if self.database:
            dropped = {*base.tables, *base.views} - {*txn.tables, *txn.views}
            self.expose(self.database, sorted(dropped))

    def expose(self, database: str, dropped: Sequence[str] = ()) -> None:
        """Register the current tables and views in the Spark SQL catalog as ``database.name``."""
        version = self.current()
        sync_catalog(
            self.spark, database, self.root.path, version.tables, version.views, dropped
        )

    def unused_folders(self, kept_versions: int = 1) -> list[str]:
        """List data directories that no retained version references. They are safe to delete while no job runs."""
        latest = self._latest_number()
        versions = map(
            self.version, range(max(latest - kept_versions, 0) + 1, latest + 1)
        )
        referenced = {
            part.split("/")[1]
            for v in versions
            for table in v.tables.values()
            for part in table.parts
        }
        return [
            f"{self.root.path}/data/{name}"
            for name in self.root.names_in("data")
            if name not in referenced
        ]

    def _latest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so a binary search avoids listing all manifests."""
        low, high = 0, 1
        while self.root.holds(_version_file_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self.root.holds(_version_file_path(mid)) else (low, mid)
            )
        return low


def open_warehouse(
    spark: SparkSession, output_dir: str | None, database: str | None = None
) -> Warehouse:
    """Open the warehouse at ``output_dir``, or a temporary, application-scoped warehouse if it is ``None``.

    A temporary warehouse's database name gets a random suffix to avoid colliding with a persistent warehouse's.
    """
    if output_dir is None:
        return Warehouse(
            spark,
            new_scratch_path(spark, "warehouse"),
            database and f"{database}_{uuid4().hex[:8]}",
        )
    return Warehouse(spark, output_dir, database)


def existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root``. Raise if it has no commits, so a mistyped path cannot create an empty one."""
    warehouse = Warehouse(spark, root)
    if not warehouse.root.holds(_version_file_path(1)):
        raise FileNotFoundError(f"no job has published tables in {root}")
    return warehouse


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


def _new_part_path(table_name: str) -> str:
    return f"data/{table_name}-{uuid4().hex}"
