"""Frequent itemset mining over members' diagnosis codes."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.functions.numbers import zero_if_null
from staymark.operators.frames import lookup_join
from staymark.sources.workspace import materialize


def frequent_code_sets(
    claims: DataFrame, labels: DataFrame, min_members: int
) -> DataFrame:
    """Return ``(codes, members, churners)`` for code sets shared by at least ``min_members``.

    Itemsets are mined with FP-growth, which avoids enumerating the subsets of a member's codes.
    """
    member_codes = (
        claims.select("member_id", "icd_code")
        .dropna()
        .distinct()
        .join(labels, "member_id")
    )
    frequent_codes = (
        member_codes.groupBy("icd_code").count().filter(F.col("count") >= min_members)
    )
    baskets = materialize(
        lookup_join(member_codes, frequent_codes, ["icd_code"], spread_by="member_id")
        .groupBy("member_id", "churn")
        .agg(F.collect_list("icd_code").alias("held"))
    )
    # Subtract 0.5 so that FPGrowth rounds the minimum count up to exactly min_members.
    min_support = (min_members - 0.5) / max(baskets.count(), min_members)
    mined = FPGrowth(itemsCol="held", minSupport=min_support).fit(baskets).freqItemsets
    itemsets = materialize(mined.select(F.sort_array("items").alias("codes"), "freq"))
    churner_counts = _count_support(itemsets, baskets.filter(F.col("churn") == 1))
    return itemsets.join(churner_counts, "codes", "left").select(
        "codes", F.col("freq").alias("members"), zero_if_null("count").alias("churners")
    )


def _count_support(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each itemset, checking only those with its rarest code."""
    singletons = itemsets.filter(F.size("codes") == 1).select(
        F.col("codes")[0].alias("code"), "freq"
    )
    rarest_codes = (
        itemsets.select("codes", F.explode("codes").alias("code"))
        .join(singletons, "code")
        .groupBy("codes")
        .agg(F.min_by("code", "freq").alias("code"))
    )
    basket_items = baskets.withColumn("code", F.explode("held"))
    candidates = lookup_join(
        basket_items, rarest_codes, ["code"], spread_by="member_id"
    )
    return (
        candidates.filter(F.size(F.array_except("codes", "held")) == 0)
        .groupBy("codes")
        .count()
    )
