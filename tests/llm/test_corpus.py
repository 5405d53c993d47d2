"""Test single-shuffle document joins, offset assignment for skewed groups, and bounded sampling."""

from itertools import accumulate

from pyspark.sql import functions as F

from tallyloom.llm.corpus import (
    bounded_sample,
    join_documents,
    row_key,
    store,
    unpack_documents,
)
from tallyloom.llm.offsets import assign_shuffled_offsets
from tests.llm.support import documents
from tests.support import get_physical_plan, collect_sorted_rows


def test_join_documents_shuffles_each_side_once(spark, as_if_large):
    docs_df = store(
        documents(spark, [(None, "a", "x"), (None, "a", "y"), (1, None), (1, None)]),
        "docs",
    )
    joined_df = unpack_documents(
        join_documents(docs_df, store(docs_df.select(row_key(docs_df)), "keys"))
    )
    assert get_physical_plan(joined_df).count("Exchange") == 2
    assert collect_sorted_rows(
        joined_df, "doc_id", "text", "source"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "source")


def test_skewed_group_gets_contiguous_offsets_across_partitions(spark, as_if_large):
    df = spark.range(2000).selectExpr(
        "id", "string(NULL) AS source", "1 + id % 7 AS size"
    )
    offsets_df = assign_shuffled_offsets(
        df, "source", "size", ["id"], seed=1
    ).withColumn("task", F.spark_partition_id())
    starts, sizes, ids, partition_ids = zip(
        *collect_sorted_rows(offsets_df, "start", "size", "id", "task")
    )
    assert list(starts) == list(accumulate(sizes[:-1], initial=0))
    assert (
        list(ids) != sorted(ids) == list(range(2000))
        and max(map(partition_ids.count, set(partition_ids))) < 700
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(
            bounded_sample(spark.range(0, 5000, 1, num_partitions), 50, "id")
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
