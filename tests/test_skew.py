"""Test that skew-resistant operators return correct results and spread hot keys over partitions."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from session_signals.operators import skew
from session_signals.operators.components import connected_components
from session_signals.operators.ingest import find_already_stored_ids
from session_signals.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    join_by_id,
    join_lookup,
    with_running_totals,
)
from session_signals.schemas import LONG, STRING, schema
from session_signals.sources.lookups import create_local_df
from tests.helpers import collect_rows, settings


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_join_lookup_preserves_all_rows_and_distributes_hot_key(spark, as_if_large):
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 100)
    skewed_df = spark.range(4000, numPartitions=8).withColumn("key", join_key)
    lookup_df = (
        skewed_df.where("key < 90")
        .groupBy("key")
        .agg(count("*").alias("n"), (-col("key")).alias("value"))
    )
    joined_df = join_lookup(skewed_df, lookup_df, "key", weight="n", hot_keys=3)
    assert sorted(collect_rows(joined_df, "id", "value")) == [
        (n, 0 if n % 2 == 0 else -(n % 100) if n % 100 < 90 else None)
        for n in range(4000)
    ]
    assert largest_partition_share(joined_df) < 0.25


def test_running_totals_match_python_cumulative_sum(spark, as_if_large):
    rng = random.Random(0)
    values_by_key = {
        key: [rng.randint(-5, 9) for _ in range(size)]
        for key, size in enumerate([3, 900, 1, 40, 300])
    }
    rows = [
        (key, step, value)
        for key, values in values_by_key.items()
        for step, value in enumerate(values)
    ]
    rng.shuffle(rows)
    df = create_local_df(spark, rows, schema(key=LONG, step=LONG, value=LONG))
    totals_df = with_running_totals(df, "key", "step", ["value"])
    assert sorted(
        collect_rows(totals_df, "key", "step", "running_value", "total_value")
    ) == [
        (key, step, running_total, sum(values))
        for key, values in values_by_key.items()
        for step, running_total in enumerate(accumulate(values))
    ]


@pytest.mark.parametrize("batch_size", [1, 10_000])
def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, as_if_large, capsys, batch_size
):
    nodes = [f"n{number:03d}" for number in range(150)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:70]
    star = nodes[70:140]
    cycle = nodes[140:]
    node_pairs = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges = [(max(pair), min(pair)) for pair in node_pairs * 2]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        components_df = connected_components(
            create_local_df(spark, edges, schema(child=STRING, parent=STRING))
        )
    # The size estimate must stay realistic; if it compounded across iterations, long chains would hang.
    components_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B", capsys.readouterr().out)
    assert sorted(collect_rows(components_df)) == sorted(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )


@pytest.mark.parametrize(
    ("limit", "rows_shuffled"), [(1_000, 200), (100, 640), (0, 10_000)]
)
def test_id_bitmap_prefilters_wide_side_of_join(spark, limit, rows_shuffled):
    wide_df = spark.range(-5_000, 5_000).toDF("raw_id")
    ids_df = spark.range(-300, 300, 3).toDF("raw_id")
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        assert skew._prefilter_by_id_bitmap(wide_df, ids_df).count() == rows_shuffled
        assert sorted(collect_rows(join_by_id(wide_df, ids_df))) == collect_rows(ids_df)


@pytest.mark.parametrize("limit", [0, 2**20])
def test_short_hash_collisions_are_not_treated_as_duplicates(spark, limit):
    ddl_schema = "raw_id long, date_utc string, text string, extra_fields string"
    # The short hash ignores nulls, so articles 1 and 11 collide.
    stored = [(1, None, "a", "b"), (2, "d", None, None), (3, "d", "other", None)]
    incoming = [(11, "a", "b", None), (12, "d", "", None), (13, "d", "", None)]
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        duplicate_ids_df = find_already_stored_ids(
            *(spark.createDataFrame(rows, ddl_schema) for rows in (incoming, stored))
        )
        assert collect_rows(duplicate_ids_df) == [(12,)]
