"""Brute-force checks of operators on small random inputs with nulls, duplicates and hot keys."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import assert_rows_equal, get_executed_plan, create_df
from wellspark.operators import joins, ranking
from wellspark.operators.asof import asof_join
from wellspark.operators.changes import apply_changes, find_changes
from wellspark.operators.columns import (
    SchemaError,
    check_schema,
    conform_to_schema,
    union_batches,
)
from wellspark.operators.components import with_connected_components
from wellspark.operators.joins import (
    prefilter_by_keys,
    prefix_join,
    skew_join,
    with_group_aggregates,
)
from wellspark.operators.quantiles import exact_quantiles


@pytest.fixture
def chance():
    return random.Random(7)


def test_conform_to_schema_reorders_casts_and_drops_columns(spark):
    df = create_df(
        spark, "`b c` string, a string, extra int", [("1.5", "x", 1), ("word", "y", 2)]
    )
    schema = StructType.fromDDL("A string, `b c` double, basin string")
    with pytest.raises(SchemaError, match="basin"):
        conform_to_schema(df, schema)
    conformed_df = conform_to_schema(df, schema, missing="null")
    assert conformed_df.columns == schema.names
    assert_rows_equal(conformed_df, [("x", 1.5, None), ("y", None, None)])


def test_check_schema_reports_all_mismatches(spark):
    actual_schema, expected_schema = map(
        StructType.fromDDL, ("a long, c int", "a string, b int, c int")
    )
    with pytest.raises(
        SchemaError, match="a should be string but is bigint; b .* missing$"
    ):
        check_schema("table", actual_schema, expected_schema)


def test_union_matches_columns_by_name(spark):
    batches = [
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "b int", [(3,), (3,)]),
    ]
    assert_rows_equal(union_batches(batches), [(1, 2), (None, 3), (None, 3)])


def test_skew_join_matches_null_keys_only_when_enabled(spark):
    left_df = create_df(spark, "k string", [("a",), ("",), (None,)])
    right_df = create_df(spark, "k string, v int", [("a", 1), (None, 2), (None, 3)])
    assert_rows_equal(
        skew_join(left_df, right_df, ["k"], "left"),
        [("a", 1), ("", None), (None, None)],
    )
    assert_rows_equal(
        skew_join(left_df, right_df, ["k"], match_nulls=True),
        [("a", 1), (None, 2), (None, 3)],
    )
    assert_rows_equal(
        skew_join(left_df, right_df, ["k"], "left_anti"), [("",), (None,)]
    )


def test_skewed_partition_is_split_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("k")
    )
    df = spark.range(0, 90_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("v")
    )
    result_df = (
        with_group_aggregates(df, ["k"], size=F.count("*"))
        .groupBy("k", "size")
        .agg(F.max("v"))
    )
    assert "skew=true" in get_executed_plan(result_df)
    assert result_df.filter("k = -1").first()["size"] == 30_000


def test_prefix_join_matches_literal_prefixes(spark):
    df = create_df(
        spark, "key string", [("abc",), ("ab",), ("a_",), ("ABC",), ("",), (None,)]
    )
    prefixes_df = create_df(
        spark, "code string", [("ab",), ("abc",), ("a_",), ("%",), ("",), (None,)]
    )
    joined_df = prefix_join(df, "key", prefixes_df, "code").select("code", "key")
    assert_rows_equal(
        joined_df, [("ab", "abc"), ("abc", "abc"), ("ab", "ab"), ("a_", "a_")]
    )
    assert prefix_join(df, "key", prefixes_df.limit(0), "code").isEmpty()


def test_first_per_key_limits_before_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 2).alias("k"), "id")
    result_df = ranking.first_per_key(df, ["k"], [F.desc("id")])
    assert "Partial" in get_executed_plan(result_df)
    assert_rows_equal(result_df, [(0, 98), (1, 99)])


@pytest.mark.parametrize("slots", [3, 1 << 20])
def test_prefilter_retains_all_matching_rows_without_shuffle(
    spark, monkeypatch, configure, slots
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "PREFILTER_SLOTS", slots)
    rows = [(k, v) for k in range(50) for v in range(10)]
    lower_bounds = {k: k % 10 for k in range(0, 50, 7)}
    input_dfs = (
        create_df(spark, "k int, v int", values)
        for values in (rows, lower_bounds.items())
    )
    filtered_df = prefilter_by_keys(*input_dfs, ["k"], at_least="v")
    exact_matches = {(k, v) for k, v in rows if v >= lower_bounds.get(k, 10)}
    actual = set(filtered_df.collect())
    assert exact_matches < actual if slots == 3 else exact_matches == actual
    assert "SortMergeJoin" not in get_executed_plan(filtered_df)


def test_max_per_key_with_ties(spark):
    rows = [
        ("a", 2),
        ("a", 2),
        ("a", 1),
        ("a", None),
        ("b", None),
        ("b", None),
        (None, 0),
    ]
    result_df = ranking.max_per_key_with_ties(
        create_df(spark, "k string, v int", rows), ["k"], "v"
    )
    assert_rows_equal(
        result_df,
        [("a", 2, 2), ("a", 2, 2), ("b", None, 2), ("b", None, 2), (None, 0, 1)],
    )


def test_row_number_and_next_value_across_block_boundaries(spark, chance):
    groups = {
        key: sorted(chance.sample(range(-500, 500), n))
        for key, n in [("a", 300), (None, 5)]
    }
    df = create_df(
        spark, "k string, v long", [(k, v) for k in groups for v in groups[k]]
    )
    block = F.shiftright("v", 4)
    numbered_df = ranking.with_row_number(df.repartition(3), ["k"], ["v"], block, "n")
    assert_rows_equal(
        numbered_df, [(k, v, n) for k in groups for n, v in enumerate(groups[k], 1)]
    )
    expected = [
        (k, *pair) for k, vs in groups.items() for pair in zip(vs, [*vs[1:], None])
    ]
    assert_rows_equal(ranking.with_next_value(df, ["k"], "v", block, "next"), expected)


def test_global_row_number_is_consecutive_across_partitions_and_duplicates(
    spark, chance, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [chance.choice([50, chance.randrange(100)]) for _ in range(600)]
    df = create_df(spark, "v int", [(v,) for v in [*values, None]]).repartition(3)
    assert_rows_equal(
        ranking.with_global_row_number(df, ["v"], "n"),
        enumerate([None, *sorted(values)], 1),
    )


def test_render_in_order_splits_hot_keys_and_returns_one_row_per_key(
    spark, chance, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {
        "small": [3, 1, 3],
        "hot": chance.choices(range(40), k=400),
        None: [7] * 200,
    }
    df = create_df(
        spark, "k string, v int", [(k, v) for k in groups for v in groups[k]]
    )

    def render(items):
        return F.struct(F.array_join(items["v"], " ").alias("text"))

    rendered_df = ranking.render_in_order(df, ["k"], render).select(
        "k", F.array_join("pieces.text", " "), F.size("pieces") > 2
    )
    expected = [
        (k, " ".join(map(str, sorted(vs))), k != "small") for k, vs in groups.items()
    ]
    assert_rows_equal(rendered_df, expected)
    monkeypatch.setattr(ranking, "LARGEST_TEXT_BYTES", 500)
    with pytest.raises(Exception, match="the text of hot needs"):
        ranking.render_in_order(df, ["k"], render).collect()


@pytest.mark.parametrize("fan_out", [256, 6])
def test_asof_join(spark, chance, fan_out):
    start_times = {
        "hot": [*chance.sample(range(-100, 100), 60), 5000],
        "one": [3],
        None: [0],
    }
    versions = [
        (key, start, f"{key}{start}")
        for key in start_times
        for start in [*start_times[key], None]
    ]
    event_times = [*range(-110, 110, 3), 4999, 5000, None]
    rows = [
        (key, event_time)
        for key in ("hot", "one", "none", None)
        for event_time in event_times
    ] * 2

    def get_effective_version(key, event_time):
        prior_starts = [
            t
            for t in start_times.get(key, [])
            if key and event_time is not None and t <= event_time
        ]
        return (
            (max(prior_starts), f"{key}{max(prior_starts)}")
            if prior_starts
            else (None, None)
        )

    joined_df = asof_join(
        create_df(spark, "k string, t int", rows),
        create_df(spark, "k string, since int, label string", versions),
        ["k"],
        "t",
        "since",
        fan_out=fan_out,
    )
    assert_rows_equal(joined_df, [(*row, *get_effective_version(*row)) for row in rows])


@pytest.mark.parametrize("accuracy", [10_000, 100])
def test_exact_quantiles(spark, chance, accuracy):
    groups = {
        size: [chance.lognormvariate(0, 2) for _ in range(size)]
        for size in range(1, 40)
    }
    groups[None] = [chance.gauss(0, 1) for _ in range(20_000)]
    groups[0] = [float(chance.choice([1, 1, 1, 2, 9])) for _ in range(3000)]
    df = create_df(
        spark, "k int, v double", [(k, v) for k in groups for v in [*groups[k], None]]
    )
    quantiles = {
        "least": 0.0,
        "low": 0.1,
        "mid": 0.5,
        "near": 0.51,
        "high": 0.9,
        "most": 1.0,
    }
    actual = exact_quantiles(
        df.repartition(5), ["k"], "v", quantiles, accuracy
    ).collect()
    assert {row.k: row.value_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        expected = np.quantile(groups[row.k], list(quantiles.values()))
        assert [row[name] for name in quantiles] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("edges_per_batch", ["3", "10000"])
def test_connected_components_on_path_star_and_random_graphs(
    spark, chance, configure, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    path_nodes = chance.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        *((chance.randrange(200, 300), chance.randrange(200, 300)) for _ in range(60)),
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in range(310):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    edges_df = create_df(
        spark, "a long, b long", [*edges, *edges[:5], (305, None), (306, 306)]
    )
    assert_rows_equal(
        with_connected_components(spark.range(310), "id", edges_df, "least"),
        component_ids.items(),
    )


def test_find_and_apply_changes_round_trip(spark):
    old_rows = [(1, None, "a"), (2, None, "a"), (3, "x", "x")]
    new_rows = [(1, None, "a"), (2, "", "b"), (4, None, None)]
    old_df, new_df = (
        create_df(spark, "k int, z string, b string", rows)
        for rows in (old_rows, new_rows)
    )
    changes_df = find_changes(old_df, new_df, "k")
    expected = [(2, "updated", "b,z"), (3, "deleted", None), (4, "inserted", None)]
    assert_rows_equal(changes_df, expected, "k", "change_kind", "changed_columns")
    assert_rows_equal(apply_changes(old_df, changes_df, "k"), new_rows)
