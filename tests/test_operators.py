"""Tests for the generic operators against brute-force results, with and without key skew."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from haulbook.limits import has_small_input
from haulbook.operators import joins
from haulbook.operators.components import with_component
from haulbook.operators.numbering import top_n, with_position
from haulbook.operators.ordered import (
    GROUP,
    SLICE,
    OrderedGroups,
    next_non_null,
    last_non_null,
    previous_non_null,
    running_row_number,
    total,
)
from haulbook.operators.scratch import materialize, scratch_scope, get_scratch_root
from haulbook.operators.threads import run_concurrently
from tests.support.results import (
    force_large_data_paths,
    assert_same_rows,
    settings,
    values,
)

RESOURCES = ["a", "b", "c"]


def test_positions_are_contiguous_across_partitions(spark):
    numbers = random.Random(1).sample(range(10_000), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_position(
            spark.createDataFrame(zip(numbers), "n long"), [desc("n")]
        )
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df.select("position", "n").collect(),
        enumerate(sorted(numbers, reverse=True), start=1),
    )


def test_only_known_small_inputs_skip_range_sort(spark):
    small_df = materialize(spark.range(100))
    unknown_size_df = spark.createDataFrame([(100,)], "id long")
    assert has_small_input(small_df)
    assert not has_small_input(small_df.union(unknown_size_df))
    assert not has_small_input(small_df.join(spark.range(10**9), "id"))
    with force_large_data_paths(spark):
        range_sorted_df = with_position(small_df, [desc("id")])
    assert_same_rows(
        with_position(small_df, [desc("id")]).collect(), range_sorted_df.collect()
    )


def test_top_n(spark):
    assert values(top_n(spark.range(100), [desc("id")], 2), "id", "position") == [
        (98, 2),
        (99, 1),
    ]
    with pytest.raises(ValueError):
        top_n(spark.range(100), ["id"], 0)


@pytest.mark.parametrize("limit", [5, 1000])
def test_running_aggregates_match_brute_force(spark, limit):
    choice = random.Random(2).choice
    rows = [
        (choice([1, 1, 1, None, 2, seq]), seq, choice([None, None, None, -2, 5]))
        for seq in range(300)
    ]
    rows += [(1, seq, None) for seq in range(300, 320)]

    groups = OrderedGroups.of(
        spark.createDataFrame(rows, "key int, turn int, value int"),
        ["key"],
        ["turn"],
        limit,
    )
    scanned = groups.scan(
        n=running_row_number(), sum=total("value"), last=last_non_null("value")
    )
    scanned = scanned.scan(
        before=previous_non_null("value"), after=next_non_null("value")
    )

    expected = []
    for key, seq, value in rows:
        group_rows = [row for row in rows if row[0] == key]
        preceding = [
            row[2] for row in group_rows if row[1] < seq and row[2] is not None
        ]
        following = [
            row[2] for row in group_rows if row[1] > seq and row[2] is not None
        ]
        window_values = preceding if value is None else [*preceding, value]
        row_number = sum(row[1] <= seq for row in group_rows)
        nearest_non_null = (
            [None, *window_values][-1],
            [None, *preceding][-1],
            [*following, None][0],
        )
        expected.append(
            (
                key,
                seq,
                value,
                row_number,
                sum(window_values) if window_values else None,
                *nearest_non_null,
            )
        )
    assert_same_rows(scanned.rows.collect(), expected)


def test_skewed_group_slices_do_not_exceed_row_limit(spark):
    df = spark.range(3000).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    groups = OrderedGroups.of(df, ["key"], ["id"], limit=50)
    assert groups.whole.count() == 2000
    assert max(values(groups.sliced.groupBy(GROUP, SLICE).count(), "count")) == 50


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    nodes = random.Random(4).sample(range(1000), 400)
    chain = nodes[:200]
    clique = nodes[200:390]
    isolated = nodes[390:]
    links = [
        (node, f"chain {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(node, "crowd") for node in clique] + [(isolated[0], "alone")]

    nodes_df = spark.createDataFrame(zip(nodes), "id long")
    components_df = with_component(
        nodes_df, "id", spark.createDataFrame(links, "node long, link string"), "root"
    )

    expected = [
        (node, min(component))
        for component in (chain, clique, *zip(isolated))
        for node in component
    ]
    assert_same_rows(components_df.collect(), expected)


def random_claims():
    randrange = random.Random(5).randrange
    return [
        (seq, randrange(60), max(randrange(90), 30), randrange(60))
        for seq in range(200)
    ]


def chained_claims():
    """Return two long chains of claims, where each claim conflicts with its predecessor and successor."""
    return [
        (
            2 * n + chain_id,
            n // 2 + 100 * chain_id,
            (n + 1) // 2 + 100 * chain_id,
            2 * n + chain_id,
        )
        for n in range(30)
        for chain_id in (0, 1)
    ]


def large_component_claims():
    """Return a chain of 2,000 conflicting claims in random time order, with additional random conflicts."""
    rng = random.Random(7)
    links = rng.sample(range(2000), 2000)
    return [
        (seq, link // 2, (link + 1) // 2, rng.randrange(1500))
        for seq, link in enumerate(links)
    ]


def test_lookup_join_to_own_aggregate_uses_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(200_000).select(
        "id", when(col("id") % 3 > 0, 0).otherwise(col("id") % 999).alias("key")
    )
    with settings(spark, skew_join_conf):
        joined_df = joins.lookup_join(df, df.groupBy("key").count(), "key").agg(
            count("count"), F.max("id")
        )
        assert joined_df.collect() == [(200_000, 199_999)]
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_fits_broadcast_enforces_row_limit(spark):
    small_df = spark.range(joins.MAX_BROADCAST_ROWS)
    large_df = spark.range(joins.MAX_BROADCAST_ROWS + 1)
    assert joins.fits_broadcast(small_df)
    assert not joins.fits_broadcast(large_df)


@pytest.mark.parametrize(
    "wanted, kept",
    [([], []), ([None], []), ([-2, 1, 1], [-2, -1, 0, 1]), ([8, 2**63 - 1], [8, 9])],
)
def test_range_filter_keeps_rows_between_min_and_max_key(spark, wanted, kept):
    in_range = joins.in_key_range(spark.createDataFrame(zip(wanted), "id long"), "id")
    assert values(spark.range(-10, 10).where(in_range), "id") == kept


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, [lambda: materialize(spark.range(3))]),
        ]
        files = [Path(urlparse(df.inputFiles()[0]).path) for df in scoped_dfs]
        assert all(
            file.is_relative_to(urlparse(get_scratch_root(spark)).path)
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
