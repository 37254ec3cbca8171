"""Pairwise member overlap between the outreach lists of different configurations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import sum_where
from staymark.operators.frames import small_table
from staymark.operators.metrics import is_flagged

MAX_COMPARED_LISTS = 1000

_OVERLAP_SCHEMA = "config_a long, config_b long, size_a long, size_b long, shared long, jaccard double"


def list_overlap(sweep_scores: DataFrame, thresholds: Mapping[int, float]) -> DataFrame:
    """Compute list sizes, intersection size and Jaccard index for each pair of configurations.

    To avoid a self-join, members are counted by the set of lists they appear on. Those counts are
    then summed into one row per configuration, with one intersection count for each other list.
    """
    spark = sweep_scores.sparkSession
    if not thresholds:
        return small_table(spark, [], _OVERLAP_SCHEMA)
    cutoffs = F.broadcast(
        small_table(spark, thresholds.items(), "config_id long, cutoff double")
    )
    flagged = sweep_scores.join(cutoffs, "config_id").filter(
        is_flagged(F.col("cutoff"))
    )
    memberships = flagged.groupBy("member_id").agg(
        F.sort_array(F.collect_set("config_id")).alias("on")
    )
    membership_counts = memberships.groupBy("on").count()

    overlaps = (
        membership_counts.withColumn("config_a", F.explode("on"))
        .groupBy("config_a")
        .agg(
            F.sum("count").alias("size_a"),
            F.array(
                *[
                    sum_where(F.array_contains("on", config_id), "count")
                    for config_id in thresholds
                ]
            ).alias("shared"),
        )
    )
    shared_by_config = F.map_from_arrays(
        F.lit(list(thresholds)).cast("array<long>"), "shared"
    )
    pairs = overlaps.select(
        "config_a", "size_a", F.explode(shared_by_config).alias("config_b", "shared")
    )
    # A list's largest intersection is with itself, so the maximum equals its size.
    size_b = F.max("shared").over(Window.partitionBy("config_b"))
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        pairs.withColumn("size_b", size_b)
        .filter(F.col("config_a") < F.col("config_b"))
        .select("config_a", "config_b", "size_a", "size_b", "shared")
        .withColumn("jaccard", F.col("shared") / union_size)
    )
