"""Corpus table schemas and helpers for checkpointing results and joining them back to their documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.expressions import uniform
from tallyloom.operators.joins import prefilter
from tallyloom.schema import Columns, to_ddl, quoted
from tallyloom.sources.inputs import input_path
from tallyloom.sources.scratch import snapshot, snapshot_result

CORPUS_COLUMNS: dict[str, Columns] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(to_ddl(CORPUS_COLUMNS[table_name])).parquet(
        input_path(data_dir, table_name)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(rows: DataFrame, label: str, dictionaries: bool = True) -> DataFrame:
    """Materialise ``rows`` in the shared checkpoint directory so they survive shuffle cleanup and executor loss."""
    with releasing_shuffles(rows.sparkSession):
        return snapshot(rows, label, dictionaries)


def store_result(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Checkpoint the result of ``build`` like :func:`store`, then delete the intermediate checkpoints it created."""
    with releasing_shuffles(SparkSession.active()):
        return snapshot_result(build, label)


def row_key(docs: DataFrame) -> Column:
    """Build the join column ``key`` from ``doc_id`` and a row hash, which disambiguates null or duplicate ids."""
    metadata = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    key = F.struct("doc_id", F.xxhash64("text", F.to_json(metadata)))
    # Checkpointed keys are read back with nullable fields. Match that type, or joins would cast and reshuffle the text.
    return key.cast(
        f"struct<doc_id: {dict(docs.dtypes)['doc_id']}, digest: bigint>"
    ).alias("key")


def join_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results`` to ``docs`` on ``key``, adding each document as the struct column ``doc``.

    Nesting the document prevents name collisions between its columns and the result columns.
    """
    return (
        docs.select(row_key(docs), F.struct("*").alias("doc"))
        .dropDuplicates(["key"])
        .join(results, "key")
    )


def prefilter_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Drop most ``docs`` with no matching ``key`` in the checkpointed ``results``, so a join shuffles less text."""
    return prefilter(docs, "doc_id", results.select("key.doc_id"))


def unpack_documents(joined: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct from ``join_documents``, adding or replacing ``columns``.

    Replacing ``text`` also recomputes ``n_chars``, if present.
    """
    doc = F.col("doc")
    for name, value in columns.items():
        doc = doc.withField(name, value)
    docs = joined.select(doc.alias("doc")).select("doc.*")
    if "text" in columns and "n_chars" in docs.columns:
        return docs.withColumn("n_chars", F.length("text").cast("bigint"))
    return docs


def gathered(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` and sort within partitions so a task can process each group sequentially.

    This work is expensive relative to its data size, so an explicit partition count prevents AQE from coalescing.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *key).sortWithinPartitions(*key)


def bounded_sample(rows: DataFrame, max_rows: int, hash_col: str) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows for model fitting, based on the hash of ``hash_col``."""
    # Downsample first so that each of many tasks does not send its own ``max_rows`` rows to the global limit.
    fraction = 2 * max_rows / max(rows.count(), 1)
    return (
        rows.filter(uniform(hash_col) <= fraction)
        .orderBy(uniform(hash_col))
        .limit(max_rows)
    )
