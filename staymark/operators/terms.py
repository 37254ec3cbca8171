"""Member topics, chapters and codes in long format: ``(member_id, kind, term, mentions)``.

Before aggregation each row is a single mention; afterwards there is one row per member and term.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymark.functions.terms import claim_chapter, extract_visit_topic
from staymark.operators.activity import drop_null_members
from staymark.operators.frames import alias_columns, explode_rows

TOPIC = "topic"
CHAPTER = "chapter"
CODE = "code"


def topic_mentions(web_visits: DataFrame, topic: Column | None = None) -> DataFrame:
    """Return one topic mention per visit; ``topic`` overrides the URL-derived topic if given."""
    term = extract_visit_topic() if topic is None else topic
    return drop_null_members(web_visits).select(
        "member_id", *_mention_columns(TOPIC, term)
    )


def chapter_mentions(claims: DataFrame) -> DataFrame:
    """Return one chapter mention per claim with a non-null chapter."""
    mentions = drop_null_members(claims).select(
        "member_id", *_mention_columns(CHAPTER, claim_chapter())
    )
    return mentions.filter(F.col("term").isNotNull())


def code_mentions(claims: DataFrame) -> DataFrame:
    """Return one code mention per claim. Null codes are kept because they count toward totals."""
    return drop_null_members(claims).select(
        "member_id", *_mention_columns(CODE, F.col("icd_code"))
    )


def term_mentions(web_visits: DataFrame, claims: DataFrame) -> DataFrame:
    """Union the topic, chapter and code mentions, scanning each log once."""
    diagnoses = explode_rows(
        [
            _mention_columns(CHAPTER, claim_chapter()),
            _mention_columns(CODE, F.col("icd_code")),
        ]
    )
    return topic_mentions(web_visits).union(
        drop_null_members(claims).select("member_id", diagnoses)
    )


def count_terms(mentions: DataFrame) -> DataFrame:
    """Sum mentions per member, kind and term."""
    return mentions.groupBy("member_id", "kind", "term").agg(
        F.sum("mentions").alias("mentions")
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add the ``total`` per member and kind and each term's ``ratio``, then drop null terms.

    Each window partition holds one row per distinct term rather than one per log row.
    """
    total = F.sum("mentions").over(Window.partitionBy("member_id", "kind"))
    with_totals = counts.withColumn("total", total).filter(F.col("term").isNotNull())
    return with_totals.withColumn("ratio", F.col("mentions") / F.col("total"))


def main_interests(topic_counts: DataFrame) -> DataFrame:
    """Return each member's most visited topic and its share of their visits.

    Ties go to the first topic in code point order.
    """
    return topic_counts.groupBy("member_id").agg(
        F.sum("mentions").alias("visits"),
        F.count("*").alias("topics"),
        F.min_by("term", F.struct(-F.col("mentions"), "term")).alias("main_interest"),
        (F.max("mentions") / F.sum("mentions")).alias("interest_ratio"),
    )


def _mention_columns(kind: str, term: Column) -> list[Column]:
    return alias_columns(kind=F.lit(kind), term=term, mentions=F.lit(1))
