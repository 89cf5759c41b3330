"""Skew-resistant joins and running totals for data where one key holds a large share of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    getbit,
    lit,
    octet_length,
    shiftright,
    spark_partition_id,
    to_json,
)

from session_signals.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.sessionSignals.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
MAX_HOT_KEYS = 10_000

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 24
_WORD_BITS = 6


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size is within the broadcast limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    # Estimate the size of a nested value from its JSON representation.
    var_length_cols += [
        to_json(name) for name, dtype in df.dtypes if dtype.endswith(">")
    ]
    row_bytes = sum(
        (coalesce(octet_length(column), lit(0)) for column in var_length_cols),
        lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)),
    )
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits the broadcast limit.

    Adaptive query execution would only choose a broadcast join after it has started shuffling the
    other, wide side of the join.
    """
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    weight: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join to a lookup table that has one row per key and may be too large to broadcast.

    The lookup must include all frequent keys, with each key's row count in the ``weight`` column.
    A lookup within the broadcast limit is broadcast in full. Otherwise only the ``hot_keys`` most
    frequent keys are broadcast, and the remaining rows use a shuffle join in which no key holds
    more than 1 / ``hot_keys`` of the rows.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, "left").drop(weight)
    hot_lookup_df = materialize(lookup_df.orderBy(desc(weight), key).limit(hot_keys))
    hot_df = df.join(broadcast(hot_lookup_df), key)
    other_df = df.join(broadcast(hot_lookup_df), key, "left_anti").join(
        lookup_df, key, "left"
    )
    return hot_df.unionByName(other_df).drop(weight)


def join_by_id(
    wide_df: DataFrame, narrow_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Inner-join a wide DataFrame to a materialized narrow one that is unique on ``raw_id``.

    If the narrow side is too large to broadcast, the wide side is first prefiltered with a bitmap
    of the narrow side's ids. The remaining rows are shuffled once and never sorted. If
    ``num_partitions`` is set, the same shuffle spreads the result evenly over that many partitions.
    """

    def repartition_by_id(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "raw_id") if num_partitions else df

    if fits_broadcast(narrow_df):
        return repartition_by_id(wide_df.join(broadcast(narrow_df), "raw_id"))
    return repartition_by_id(_prefilter_by_id_bitmap(wide_df, narrow_df)).join(
        repartition_by_id(narrow_df).hint("shuffle_hash"), "raw_id"
    )


def _prefilter_by_id_bitmap(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter rows using the finest-grained bitmap of ``ids_df`` that fits the broadcast limit.

    Each bit represents one id at the first level, and 64 times as many at each subsequent level.
    """

    def bit_position(value: Column) -> Column:
        return value.bitwiseAND(2**_WORD_BITS - 1).cast("int")

    bitmap_df = ids_df.select(col("raw_id").alias("word"))
    for shift in range(0, 64 - _WORD_BITS, _WORD_BITS):
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), bit_position(col("word"))
        )
        word_index = shiftright("word", _WORD_BITS).alias("word")
        bitmap_df = materialize(
            bitmap_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
        )
        if fits_broadcast(bitmap_df):
            id_bucket = shiftright("raw_id", shift)
            is_set = getbit(bitmap_df["bits"], bit_position(id_bucket)) == 1
            join_condition = (
                shiftright(id_bucket, _WORD_BITS) == bitmap_df["word"]
            ) & is_set
            return df.join(broadcast(bitmap_df), join_condition, "left_semi")
        if bitmap_df.count() <= 1:
            break
    return df


def with_running_totals(
    df: DataFrame, key: str, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<value>`` and ``total_<value>`` columns per key.

    Rows must be unique on ``key`` and ``order_col``. A plain window would sort all of a key's rows
    in one task. Instead, the rows are range-partitioned evenly, each partition is summed on its
    own, and keys that span partitions are adjusted by their sums in the other partitions. Only a
    partition's first and last key can span partitions, which bounds the size of the broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(key, order_col).withColumn("range", spark_partition_id())
    )

    all_ranges = Window.partitionBy(key)
    preceding_ranges = all_ranges.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spanning_keys_df = (
        partitioned_df.groupBy(key, "range")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            key,
            "range",
            count("*").over(all_ranges).alias("ranges"),
            *[
                F.sum(name).over(preceding_ranges).alias(f"earlier_{name}")
                for name in value_cols
            ],
            *[F.sum(name).over(all_ranges).alias(f"all_{name}") for name in value_cols],
        )
        .where(col("ranges") > 1)
    )

    range_window = Window.partitionBy(key, "range").orderBy(order_col)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = []
    for name in value_cols:
        offset = coalesce(f"earlier_{name}", lit(0))
        total_cols.append(
            (offset + F.sum(name).over(running_window)).alias(f"running_{name}")
        )
        total_cols.append(
            coalesce(f"all_{name}", F.sum(name).over(total_window)).alias(
                f"total_{name}"
            )
        )
    return partitioned_df.join(
        broadcast(spanning_keys_df), [key, "range"], "left"
    ).select(*df.columns, *total_cols)
