"""Tests comparing the operators with brute-force implementations on skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import edit_distance
from tests.builders import at_minute, make_df
from tests.compare import get_query_plan, collect_sorted_rows
from weirhouse.operators import ordered
from weirhouse.operators.as_of import with_max_as_of, with_next_event_time
from weirhouse.operators.graphs import connected_components, find_reachable_nodes
from weirhouse.operators.joins import join_one_to_many, join_dimension
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import conform_to_schema, split_into_batches
from weirhouse.operators.similar import find_similar_texts
from weirhouse.session import materialize

KEYS = ["hot"] * 6 + [None] * 3 + list("abc")


@pytest.fixture
def skewed(splitting):
    rng = Random(1)
    rows = [
        (
            rng.choice(KEYS),
            at_minute(rng.randrange(4) / 7),
            row_id,
            rng.choice([None, 1, 2, row_id]),
        )
        for row_id in rng.sample(range(400), 400)
    ]
    return make_df(splitting, "key string, time timestamp, id int, value int", rows)


def test_latest_deduplicates_each_partition_before_the_shuffle(skewed):
    latest_df = latest(skewed, ["key"], ["value", "id"])
    assert "row_number(), 1, Partial" in get_query_plan(latest_df)
    expected_df = skewed.groupBy("key").agg(F.max(F.struct("value", "id"))["id"])
    assert collect_sorted_rows(latest_df, "key", "id") == collect_sorted_rows(
        expected_df
    )


def test_sliced_scans_match_native_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "position": (ordered.row_position(), F.row_number().over(window)),
        "size": (ordered.group_size(), F.count("*").over(full_window)),
        "top": (
            ordered.group_aggregate(F.max, "value"),
            F.max("value").over(full_window),
        ),
        "high": (ordered.running_max("value"), F.max("value").over(window)),
        "low": (ordered.running_min("value"), F.min("value").over(window)),
        "ahead": (ordered.max_before("value"), F.max("value").over(preceding_window)),
        "before": (ordered.lag_value("id"), F.lag("id").over(window)),
        "after": (ordered.lead_value("id"), F.lead("id").over(window)),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    sliced_df = ordered.scan(skewed, ["key"], ["time", "id"], **measures)
    assert "BroadcastExchange" in get_query_plan(sliced_df)
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
        skewed.withColumns({name: expr for name, (_, expr) in cases.items()})
    )


def test_hot_key_is_split_even_when_all_timestamps_are_equal(splitting):
    df = splitting.range(5000).selectExpr(
        "'hot' AS key", "timestamp_micros(1001) AS time", "id"
    )
    slice_size = ordered.WindowMeasure(
        local=ordered.group_size().local,
        summary=lambda _: F.count("*"),
        carry=lambda summary, _: summary,
        merge=lambda local, _: local,
    )
    sizes_df = ordered.scan(df, ["key"], ["time", "id"], size=slice_size)
    assert sizes_df.agg(F.max("size")).first()[0] < 5000 / 8


def test_small_groups_use_a_native_window(spark):
    df = spark.range(1000).selectExpr("id % 100 AS key", "id")
    assert "Join" not in get_query_plan(
        ordered.scan(df, ["key"], ["id"], n=ordered.row_position())
    )


def test_episodes_and_medians_match_brute_force(skewed):
    groups = defaultdict(list)
    for key, time, row_id, value in collect_sorted_rows(skewed):
        groups[key].append((value, row_id, time))

    expected = []
    for key, rows in groups.items():
        episodes = [
            list(episode) for _, episode in groupby(rows, key=lambda row: row[0])
        ]
        for episode_no, (episode, next_episode) in enumerate(
            pairwise([*episodes, None]), 1
        ):
            expected.append(
                (
                    key,
                    episode_no,
                    episode[0][1],
                    len(episode),
                    next_episode and next_episode[0][2],
                )
            )
    episodes_df = ordered.collapse_episodes(
        skewed, ["key"], ["time", "id"], ["value"], "time"
    )
    assert (
        collect_sorted_rows(
            episodes_df, "key", "episode", "id", "episode_rows", "ended_at"
        )
        == expected
    )

    medians_df = ordered.compute_exact_medians(
        skewed.dropna(subset="value"), ["key"], "value", "id"
    )
    values_by_key = {
        key: [row[0] for row in rows if row[0] is not None]
        for key, rows in groups.items()
    }
    assert dict(collect_sorted_rows(medians_df)) == {
        key: median(values) for key, values in values_by_key.items()
    }


def test_as_of_joins_are_inclusive_backward_and_exclusive_forward(splitting):
    rng = Random(2)
    rows = [(rng.choice("aaab"), at_minute(rng.randrange(20)), i) for i in range(200)]
    events = [
        (rng.choice("aaac"), at_minute(rng.randrange(3, 17)), i) for i in range(30)
    ]
    input_dfs = (
        make_df(splitting, "key string, time timestamp, id int", rows),
        make_df(splitting, "key string, time timestamp, value int", events),
    )
    expected_max_values = [
        max((v for k, t, v in events if k == key and t <= row_time), default=None)
        for key, row_time, _ in rows
    ]
    expected_next_times = [
        min((t for k, t, _ in events if k == key and t > row_time), default=None)
        for key, row_time, _ in rows
    ]
    max_as_of_df = with_max_as_of(*input_dfs, ["key"], "time", "id", "value")
    assert collect_sorted_rows(max_as_of_df, "id", "value") == list(
        enumerate(expected_max_values)
    )
    next_event_df = with_next_event_time(*input_dfs, ["key"], "time", "id", "next")
    assert collect_sorted_rows(next_event_df, "id", "next") == list(
        enumerate(expected_next_times)
    )


def test_join_one_to_many_matches_left_join(splitting, skewed):
    parents_df = make_df(
        splitting,
        "key string, parent int",
        [(k, n) for n, k in enumerate([*KEYS, "z"])],
    )
    joined_df = join_one_to_many(parents_df, skewed, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        parents_df.join(skewed, "key", "left")
    )


def test_join_key_with_few_rows_but_high_fan_out_is_spread_across_partitions(spark):
    input_dfs = (
        spark.range(3000, numPartitions=1).selectExpr("1 AS key", f"id AS {n}")
        for n in "ab"
    )
    partition_counts_df = (
        join_one_to_many(*input_dfs, ["key"], "inner")
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for (size,) in collect_sorted_rows(partition_counts_df, "count")]
    assert sum(sizes) == 9_000_000 and max(sizes) < 1_000_000


def test_join_dimension_matches_keys_of_different_integer_widths(spark):
    df = make_df(spark, "key int", [[1], [2], [None]])
    joined_df = join_dimension(
        df,
        make_df(spark, "key bigint, name string", [(1, "one"), (None, "x")]),
        ["key"],
    )
    assert collect_sorted_rows(joined_df) == [(None, None), (1, "one"), (2, None)]


def test_join_dimension_uses_skew_join_on_a_deduplicated_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 1) AS key", "id"
    )
    versions_df = session.range(2000).selectExpr("id DIV 2 AS key", "id AS version")
    joined_df = join_dimension(
        fact_df, latest(versions_df, ["key"], ["version"]), ["key"]
    )
    assert len(joined_df.toArrow()) == 100_000
    assert "skew=true" in get_query_plan(joined_df)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = [f"n{i}" for i in Random(3).sample(range(1000), 900)]
    chain = nodes[:600]
    star = nodes[600:890]
    cycle = nodes[890:]
    edges = [
        *pairwise(chain),
        *((star[0], neighbor) for neighbor in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edge_rows = [("t1", *edge) for edge in edges * 2] + [
        ("t2", chain[0], star[0]),
        ("t2", "x", "x"),
    ]
    labels_df = connected_components(
        make_df(spark, "t string, node string, other string", edge_rows), ["t"]
    )
    clusters = defaultdict(set)
    for tenant, node, component in collect_sorted_rows(labels_df):
        clusters[tenant, component].add(node)
    assert all(component in members for (_, component), members in clusters.items())
    assert sorted(clusters.values(), key=len) == [
        {chain[0], star[0]},
        *map(set, (cycle, star, chain)),
    ]


def test_find_reachable_nodes_handles_long_paths_cycles_and_unreachable_predecessors(
    spark,
):
    paths = {
        "long": range(301),
        "loop": [0, 1, 2, 3, 4, 2],
        "self": [0, 0],
        "unstarted": [0, 1],
    }
    edges = [(name, *edge) for name, path in paths.items() for edge in pairwise(path)]
    edges += [("long", 900, 7), ("loop", 8, 9), ("loop", 9, 8)]
    start_nodes_df = make_df(
        spark,
        "name string, node int",
        [("long", 0), ("loop", 0), ("self", 0), ("alone", 0)],
    )
    reachable_df = find_reachable_nodes(
        start_nodes_df,
        make_df(spark, "name string, node int, successor int", edges),
        ["name"],
    )
    node_counts = Counter(name for name, _ in collect_sorted_rows(reachable_df))
    assert node_counts == {"long": 301, "loop": 5, "self": 1, "alone": 1}


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_find_similar_texts_returns_all_pairs_within_edit_distance_at_any_length(
    spark, limit
):
    rng, alphabet = Random(4), "abé😀 "

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 3, *range(6, 13), *range(45, 53), 120)
    ]
    left, right = ({add_typos(text) for text in originals * 6} for _ in range(2))
    candidate_pairs = (
        (a, b) for a in left for b in right if abs(len(a) - len(b)) <= limit
    )
    distances = [(*pair, edit_distance(*pair)) for pair in candidate_pairs]
    input_dfs = (
        make_df(spark, "key int, text string", [(1, t) for t in texts] * 2)
        for texts in (left, right)
    )
    matches_df = find_similar_texts(*input_dfs, ["key"], limit)
    assert collect_sorted_rows(matches_df.drop("key")) == sorted(
        pair for pair in distances if pair[2] <= limit
    )


def test_find_similar_texts_matches_brute_force_for_long_common_suffixes(spark):
    def make_names_df(ids_df, suffix):
        return ids_df.selectExpr(
            "1 AS key", f"substr(md5(string(id)), 1, 5) || '{suffix}' AS text"
        )

    suffix = " International Holdings and Trading Partnership"
    left_df = make_names_df(spark.range(20), suffix).union(
        make_names_df(spark.range(20), suffix[:-1])
    )
    right_df = make_names_df(spark.range(800), suffix)
    pairs_df = left_df.selectExpr("key", "text AS left_text").join(right_df, "key")
    expected_df = pairs_df.withColumn("distance", F.levenshtein("left_text", "text"))
    assert collect_sorted_rows(
        find_similar_texts(left_df, right_df, ["key"], 2)
    ) == collect_sorted_rows(expected_df.filter("distance <= 2"))


def test_conform_to_schema_drops_adds_and_casts_columns(spark):
    df = conform_to_schema(
        make_df(spark, "a int, extra int", [(1, 2)]), {"b": "string", "a": "double"}
    )
    assert df.dtypes == [("b", "string"), ("a", "double")] and collect_sorted_rows(
        df
    ) == [(None, 1.0)]


def test_batches_are_contiguous_and_cover_all_rows(spark):
    df = spark.range(101).selectExpr("id", "id DIV 10 AS tens")
    batches = [
        collect_sorted_rows(batch_df, "id")
        for batch_df in split_into_batches(df, "tens")
    ]
    assert len(batches) == 2 and all(batches)
    assert [row_id for batch in batches for (row_id,) in batch] == list(range(101))


def test_batch_time_range_filter_is_pushed_down_to_the_scan(spark):
    timestamps_df = materialize(
        spark.range(90).selectExpr("timestamp_seconds(id) AS time")
    )
    _, middle_df, _ = split_into_batches(timestamps_df, "time", at_least=3)
    assert middle_df.count() == 30
    assert "GreaterThan(time," in get_query_plan(
        middle_df
    ) and "LessThanOrEqual(time," in get_query_plan(middle_df)
