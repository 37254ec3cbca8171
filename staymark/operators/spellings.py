"""Standardize diagnosis codes with inconsistent case, whitespace or punctuation.

A code's normalized *form* consists of its uppercased ASCII letters and its digits. Codes with the
same form are mapped to that form's most frequent spelling in the training claims.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymark.operators.frames import lookup_join, alias_columns


def normalize_code(code: Column | str = "icd_code") -> Column:
    """Strip non-alphanumerics and uppercase, so ``e11.9`` and ``E11,9`` both become ``E119``."""
    return F.upper(F.regexp_replace(code, "[^A-Za-z0-9]+", ""))


def standard_spellings(claims: DataFrame) -> DataFrame:
    """Return each ``form`` with its most frequent code as ``standard_code``, the lowest on ties."""
    counts = claims.groupBy("icd_code").count().withColumn("form", normalize_code())
    standard = F.min_by("icd_code", F.struct(-F.col("count"), "icd_code")).alias(
        "standard_code"
    )
    return counts.filter(F.col("form") != "").groupBy("form").agg(standard)


def with_repaired_codes(
    df: DataFrame, spellings: DataFrame, output_col: str = "icd_code"
) -> DataFrame:
    """Set ``output_col`` to the standard spelling of each row's ``icd_code``.

    Codes with no letters or digits become null. Codes with no match in ``spellings`` are unchanged.
    """
    lookup = spellings.select("form", "standard_code").toDF("_form", "_standard")
    joined = lookup_join(
        df.withColumn("_form", normalize_code()), lookup, ["_form"], "member_id", "left"
    )
    repaired_code = F.when(F.col("_form") != "", F.coalesce("_standard", "icd_code"))
    return joined.withColumn(output_col, repaired_code).drop("_form", "_standard")


def repair_report(claims: DataFrame, spellings: DataFrame) -> DataFrame:
    """Report each code's ``repaired_code``, claim count and count of members new to that spelling."""
    counts = claims.dropna(subset="icd_code").groupBy("member_id", "icd_code").count()
    is_standard = F.col("icd_code") == F.col("repaired_code")
    had_standard = F.bool_or(is_standard).over(
        Window.partitionBy("member_id", "repaired_code")
    )
    flagged = with_repaired_codes(counts, spellings, "repaired_code").withColumn(
        "is_gained", F.isnotnull("member_id") & ~had_standard
    )
    return flagged.groupBy("icd_code", "repaired_code").agg(
        *alias_columns(
            claim_count=F.sum("count"), members_gained=F.count_if("is_gained")
        )
    )
