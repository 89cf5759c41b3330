"""Entity resolution for publishers: group the names and domains that refer to the same one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    explode,
    struct,
)

from session_signals.config import PUBLISHER_KEYS, STUDY_WINDOW, StudyWindow
from session_signals.functions import metadata
from session_signals.functions.calendar import TradingCalendar
from session_signals.operators.components import connected_components
from session_signals.operators.features import features_from_cells, session_cells
from session_signals.operators.normalization import merge_cells
from session_signals.operators.skew import join_lookup
from session_signals.sources.scratch import materialize


def build_alias_groups(raw: DataFrame) -> DataFrame:
    """Return each publisher name with its article count, canonical name and alias group size.

    Two names are linked if they co-occur in an article's metadata. Groups are the connected
    components of that graph, and a group's most frequent name is canonical. An edge from each of an
    article's names to the lexicographically smallest one is enough to connect them all.
    """
    names = array_distinct(array_compact(metadata.extract_names(PUBLISHER_KEYS)))
    name_sets = materialize(
        metadata.with_metadata(raw, PUBLISHER_KEYS)
        .groupBy(names.alias("names"))
        .count()
    )
    edges = name_sets.select(
        explode("names").alias("child"), array_min("names").alias("parent"), "count"
    )
    roots = connected_components(
        edges.where(col("child") != col("parent")).drop("count")
    )

    members = materialize(
        edges.groupBy("child")
        .agg(F.sum("count").alias("row_count"))
        .join(roots, "child", "left")
        .withColumn("root", coalesce("parent", "child"))
        .select(col("child").alias("name"), "row_count", "root")
    )
    most_frequent_first = struct(-col("row_count"), "name")
    groups = members.groupBy("root").agg(
        F.min(most_frequent_first)["name"].alias("canonical"),
        count("*").alias("group_size"),
        count("*").alias("members"),
    )
    return join_lookup(members, groups, "root", weight="members").drop("root")


def canonical_features(
    scores: DataFrame,
    aliases: DataFrame,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute daily features with one baseline per ``build_alias_groups`` group, not per name."""
    canonical_names = aliases.select(col("name").alias("source"), "canonical")
    cells = (
        session_cells(scores, calendar)
        .join(canonical_names, "source", "left")
        .withColumn("source", coalesce("canonical", "source"))
    )
    return features_from_cells(merge_cells(cells, "session"), window)
