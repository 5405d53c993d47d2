"""Edge-case tests for key generation, joins, constraint checks, mutations and ordered state updates."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate
from uuid import UUID

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyloom.functions.text import as_integer
from tallyloom.operators import checks, history, joins, keys, mutations, ranking
from tallyloom.operators.components import connected_components
from tallyloom.schema import ForeignKey, Table
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows, table

PARENTS = Table(
    "parents",
    {"id": "int", "code": "string"},
    primary_key=("id",),
    natural_key=("code",),
)


def make_child_table(on_delete):
    foreign_key = ForeignKey("parent_id", "parents", "id", on_delete)
    return Table(
        "children",
        {"id": "int", "parent_id": "int"},
        foreign_keys=(foreign_key,),
        rules={"negative_id": "id >= 0"},
    )


def test_surrogate_keys_are_unique_across_partitions_and_blocks(spark):
    generated_keys = [
        key
        for (key,) in spark.range(1000, numPartitions=7)
        .select(keys.generate_surrogate_keys(50, keys_per_block=16))
        .collect()
    ]
    assert len(set(generated_keys)) == 1000
    assert min(generated_keys) == 50


def test_uuid_keys_do_not_collide_for_values_with_same_concatenation(spark):
    key_parts = [("ab", "c"), ("a", "bc"), ("abc", None), (None, "abc"), ("abc", "")]
    generated_keys = [
        key
        for (key,) in table(spark, "a string, b string", key_parts)
        .select(keys.uuid_key("a", "b"))
        .collect()
    ]
    assert len(set(generated_keys)) == len(key_parts)
    assert all(
        str(UUID(key)) == key and UUID(key).version == 3 for key in generated_keys
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    values = [None] * 3 + [7] * 200 + list(range(100))
    df = table(spark, "value int", [(value,) for value in values]).repartition(
        partitions
    )
    numbered_rows = collect_sorted_rows(
        keys.add_row_numbers(df, [F.desc_nulls_first("value")], "number", start=10),
        "number",
        "value",
    )
    assert numbered_rows == list(
        enumerate([None] * 3 + sorted(values[3:], reverse=True), start=10)
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert (
        keys.add_row_numbers(
            spark.range(5).filter("id > 9"), ["id"], "number"
        ).collect()
        == []
    )


def test_group_row_numbers_match_window_function_for_large_groups(spark, as_if_large):
    df = spark.range(900, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 50 END AS visitor",
        "id % 17 AS at",
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY visitor ORDER BY at)"
    )
    assert collect_sorted_rows(
        keys.add_group_row_numbers(df, ["visitor"], ["at"], "step", max_window_rows=100)
    ) == collect_sorted_rows(expected_df)


def test_join_aggregate_supports_aqe_skew_optimization(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(150_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    joined_df = joins.join_aggregate(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    totals_df = joined_df.groupBy("key").agg(F.expr("sum(id - first)"))
    assert len(totals_df.collect()) == 1000
    assert "skew=true" in get_physical_plan(totals_df)


def test_salted_join_distributes_fan_out_across_partitions(spark):
    left_df = spark.range(60, numPartitions=1).selectExpr(
        "nullif(id % 4, 3) AS key", "id AS row"
    )
    right_df = spark.range(400, numPartitions=1).selectExpr(
        "IF(id < 6, nullif(id, 2), 0) AS key", "id AS partner"
    )
    joined_df = joins.salted_join(left_df, right_df, "key", share_size=5)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    rows_per_partition = Counter(collect_sorted_rows(joined_df, F.spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_lookup_returns_null_for_no_match_and_raises_on_multiple_matches(spark):
    names_df = table(
        spark,
        "id int, name string",
        [(1, "one"), (2, "two"), (2, "deux"), (None, "nobody")],
    )
    ids_df = table(spark, "id int", [(1,), (3,), (None,)])
    assert collect_sorted_rows(joins.lookup(ids_df, names_df, ["id"], "name")) == [
        (None, None),
        (1, "one"),
        (3, None),
    ]
    assert collect_sorted_rows(
        joins.lookup_first(
            names_df.select("id").distinct(), names_df, ["id"], "name", "name"
        )
    )[-1] == (2, "deux")
    with pytest.raises(SparkRuntimeException, match="more than one name"):
        joins.lookup(table(spark, "id int", [(2,)]), names_df, ["id"], "name").collect()


def test_as_of_join_supports_inclusive_and_open_ended_periods(spark):
    jan_1, jan_2, jan_3, jan_4 = (date(2024, 1, day) for day in (1, 2, 3, 4))
    periods = [
        (1, "closed", jan_2, jan_3),
        (1, "open", jan_3, None),
        (1, "never", None, None),
    ]
    versions_df = table(
        spark, "item int, name string, valid_from date, valid_to date", periods
    )
    days_df = table(
        spark,
        "item int, day date",
        [(1, day) for day in (jan_1, jan_2, jan_3, jan_4, None)],
    )
    joined_rows = collect_sorted_rows(
        joins.join_as_of(days_df, versions_df, "item", "day"), "day", "name"
    )
    assert joined_rows == [
        (jan_2, "closed"),
        (jan_3, "closed"),
        (jan_3, "open"),
        (jan_4, "open"),
    ]


@pytest.mark.parametrize(
    ("totals", "above"),
    [
        ([1, 2, 3], [3]),
        ([1, 2, None], [2]),
        ([-1, -2], [-1]),
        ([2**62, 2**62, 2**62 + 1], [2**62 + 1]),
        ([], []),
    ],
)
def test_filter_above_mean_is_exact(spark, totals, above):
    result_df = ranking.filter_above_mean(
        table(spark, "total bigint", [(total,) for total in totals]), "total"
    )
    assert [total for (total,) in collect_sorted_rows(result_df)] == above


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    plan = get_physical_plan(
        ranking.top_n_per_group(
            spark.range(100).selectExpr("id", "id % 3 AS key"), ["key"], ["id"], 2
        )
    )
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_nulls_violate_primary_key_but_not_unique_constraint(spark):
    df = table(
        spark, "a int, b int", [(1, 1), (1, 1), (1, None), (1, None), (None, 2), (2, 2)]
    )
    assert collect_sorted_rows(checks.find_duplicate_keys(df, ["a", "b"])) == [
        (1, 1, 2, "duplicate")
    ]
    expected_violations = [
        (None, 2, 1, "null_key"),
        (1, None, 2, "null_key"),
        (1, 1, 2, "duplicate"),
    ]
    assert (
        collect_sorted_rows(checks.find_duplicate_keys(df, ["a", "b"], primary=True))
        == expected_violations
    )


def test_validation_rules_treat_null_as_valid(spark):
    df = table(spark, "n int", [(None,), (2,), (3,), (-1,)])
    rules = {"negative": "n >= 0", "odd": "n % 2 = 0"}
    assert collect_sorted_rows(checks.filter_valid_rows(df, rules)) == [(None,), (2,)]
    assert collect_sorted_rows(checks.filter_invalid_rows(df, rules)) == [
        (-1, "negative,odd"),
        (3, "odd"),
    ]
    assert collect_sorted_rows(checks.find_rule_violations(df, rules)) == [
        (-1, "negative"),
        (-1, "odd"),
        (3, "odd"),
    ]


def test_find_constraint_violations_reports_all_violation_types(spark):
    dfs_by_table = {
        "parents": table(
            spark,
            "id int, code string",
            [(1, "a"), (1, "b"), (2, "b"), (None, None), (3, None)],
        ),
        "children": table(
            spark, "id int, parent_id int", [(1, 2), (2, 2), (3, None), (-4, 9)]
        ),
    }
    assert collect_sorted_rows(
        checks.find_constraint_violations(
            dfs_by_table, [PARENTS, make_child_table("restrict")]
        )
    ) == [
        ("children: negative_id", None, "broken_rule"),
        ("parents(code)", "b", "duplicate"),
        ("parents(id)", "1", "duplicate"),
        ("parents(id)", "9", "missing_parent"),
        ("parents: null_primary_key", None, "broken_rule"),
    ]


def test_update_reads_original_values_and_skips_rows_with_null_condition(spark):
    df = table(spark, "a int, b int", [(1, 2), (4, 3), (None, 5)])
    swapped_df = mutations.update(
        df, F.expr("a < b"), {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted_rows(swapped_df) == [(None, 5), (2, 1), (4, 3)]


def test_upsert_overwrites_with_null_and_keeps_other_columns(spark):
    target_df = table(
        spark,
        "key int, value string, note string",
        [(1, "a", "x"), (2, "b", None), (3, None, "z")],
    )
    source_df = table(spark, "key int, value string", [(2, None), (3, None), (4, "d")])
    merged_df = mutations.upsert(target_df, source_df, ["key"], {"note": "'new'"})
    expected = [
        (1, "a", "x", "kept"),
        (2, None, None, "updated"),
        (3, None, "z", "unchanged"),
        (4, "d", "new", "inserted"),
    ]
    assert collect_sorted_rows(merged_df) == expected
    assert collect_sorted_rows(
        mutations.upsert(merged_df.drop("action"), source_df, ["key"]).drop("action")
    ) == [row[:3] for row in expected]


@pytest.fixture
def family(spark):
    return {
        "parents": table(spark, "id int, code string", [(1, "a"), (2, "b"), (3, None)]),
        "children": table(
            spark, "id int, parent_id int", [(10, 2), (11, 3), (12, None), (13, 9)]
        ),
        "toys": table(spark, "child_id int", [(10,), (10,), (11,), (99,)]),
    }


def test_cascade_delete_is_recursive_and_preserves_orphan_rows(family):
    toys_table = Table(
        "toys",
        {"child_id": "int"},
        foreign_keys=(ForeignKey("child_id", "children", "id", "cascade"),),
    )
    remaining_dfs = mutations.delete(
        family,
        [PARENTS, make_child_table("cascade"), toys_table],
        "parents",
        F.col("code") == "b",
    )
    assert {
        name: [row[0] for row in collect_sorted_rows(df)]
        for name, df in remaining_dfs.items()
    } == {
        "parents": [1, 3],
        "children": [11, 12, 13],
        "toys": [11, 99],
    }


def test_restricted_delete_fails_if_any_deleted_row_is_referenced(family):
    tables = [PARENTS, make_child_table("restrict")]
    with pytest.raises(checks.IntegrityError, match="children still refers"):
        mutations.delete(family, tables, "parents", F.col("id") <= 2)
    assert collect_sorted_rows(
        mutations.delete(family, tables, "parents", F.col("id") == 1)["parents"], "id"
    ) == [(2,), (3,)]


def test_cast_columns_preserves_raw_text_of_failed_casts(spark):
    cast_df = mutations.cast_columns(
        table(spark, "n string", [(" 4 ",), (" x ",), ("",), (None,)]),
        {"n": as_integer},
    )
    assert collect_sorted_rows(cast_df, "n", "failures.raw_text") == [
        (None, []),
        (None, [""]),
        (None, [" x "]),
        (4, []),
    ]


def test_snapshot_diff_treats_missing_previous_value_as_null(spark):
    before_df = table(
        spark, "id int, rate int", [(1, 5), (2, 5), (3, None), (4, 5), (7, 5)]
    )
    after_df = table(
        spark,
        "id int, rate int",
        [(1, 5), (2, 6), (3, None), (4, None), (5, 5), (6, None)],
    )
    expected_changes = [
        (2, 5, 6, "update"),
        (4, 5, None, "update"),
        (5, None, 5, "insert"),
    ]
    assert (
        collect_sorted_rows(
            history.find_changed_values(before_df, after_df, "id", "rate")
        )
        == expected_changes
    )


@pytest.mark.parametrize("steps_per_pass", [100, 1000])
def test_steps_apply_in_order_regardless_of_pass_count(spark, steps_per_pass):
    rng = random.Random(3)
    initial_states = {"long": 1, "exact": 2, "short": 3, "idle": 4}
    operands_by_key = {
        key: [rng.randrange(5) for _ in range(n)]
        for key, n in [("long", 250), ("exact", 100), ("short", 1), ("unknown", 300)]
    }
    steps = [
        (key, position, operand)
        for key, operands in operands_by_key.items()
        for position, operand in enumerate(operands)
    ]
    rng.shuffle(steps)
    result_df = history.apply_in_order(
        table(spark, "key string, state bigint", initial_states.items()),
        table(spark, "key string, at int, operand int", steps),
        "key",
        ["at"],
        lambda state, operand: f"({state} * 3 + {operand}) % 7",
        steps_per_pass,
    )
    expected = []
    for key in initial_states.keys() & operands_by_key.keys():
        states = list(
            accumulate(
                operands_by_key[key],
                lambda state, operand: (state * 3 + operand) % 7,
                initial=initial_states[key],
            )
        )
        change_counts = accumulate(int(a != b) for a, b in zip(states, states[1:]))
        expected += [
            (key, n + 1, states[n], states[n + 1], change_count)
            for n, change_count in enumerate(change_counts)
        ]
    assert collect_sorted_rows(
        result_df, "key", "step_no", "before", "after", "moves"
    ) == sort_rows(expected)


def test_connected_components_handles_chain_star_and_isolated_nodes(spark):
    chain = range(200)
    star = range(200, 300)
    isolated_nodes = [300, 301]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (301, 301),
        (5, 4),
        (4, 5),
    ]
    components_df = connected_components(
        spark.range(302).toDF("node"), table(spark, "a bigint, b bigint", edges)
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("members")
    )
    assert collect_sorted_rows(members_df, "members") == [
        (list(group),) for group in (chain, star, *([node] for node in isolated_nodes))
    ]


@pytest.mark.parametrize(("cells", "most"), [(joins.MAX_BITMAP_CELLS, 400), (4, 2500)])
def test_prefilter_has_no_false_negatives_regardless_of_bitmap_size(
    spark, monkeypatch, cells, most
):
    monkeypatch.setattr(joins, "MAX_BITMAP_CELLS", cells)
    df = spark.range(5000).selectExpr("nullif(id, 1) AS id")
    filter_keys = [(None,), *zip(range(0, 5000, 50))]
    filtered_rows = collect_sorted_rows(
        joins.prefilter(df, "id", table(spark, "wanted int", filter_keys))
    )
    assert set(filter_keys) <= set(filtered_rows) and len(filtered_rows) < most
    assert joins.prefilter(df, "id", table(spark, "wanted int", [])).isEmpty()
