"""Extract features from a column of JSON properties whose keys are not known in advance.

Strings are parsed as ``VARIANT``, which needs no schema, preserves each value's type, and rejects
both invalid JSON (per RFC 8259) and objects with duplicate keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.operators.frames import alias_columns, quoted_columns, explode_rows


def with_properties(
    df: DataFrame, json_col: str, output_col: str = "properties"
) -> DataFrame:
    """Parse ``json_col`` into a map of variants, or null unless it is exactly one JSON object.

    The parser stops after the first value and ignores trailing content. To detect this, the string
    is wrapped in an array followed by its own hash, which must parse as the second element.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    array = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]"))
    )
    # Use a generator so that downstream filters do not parse the JSON again.
    parsed = df.select("*", explode_rows([alias_columns(_parsed=array)]))
    is_single_value = F.try_variant_get("_parsed", "$[1]", "string") == sentinel
    properties = F.try_variant_get("_parsed", "$[0]", "map<string, variant>")
    return parsed.select(
        *quoted_columns(df), F.when(is_single_value, properties).alias(output_col)
    )


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; numeric strings and booleans become null."""
    number = value.try_cast("double")
    is_string_or_boolean = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(number.isNotNull() & ~is_string_or_boolean, number)


def property_features(df: DataFrame, json_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the row count and numeric count, mean and max per group and top-level ``property``.

    A group's malformed rows are counted under a null property.
    """
    parsed = with_properties(df.select(*by, json_col), json_col, "_properties")
    entries = parsed.select(
        *by,
        F.isnull("_properties").alias("_is_malformed"),
        F.explode_outer("_properties").alias("property", "_value"),
    )
    numeric_values = entries.filter(
        F.isnotnull("property") | F.col("_is_malformed")
    ).select(*by, "property", json_number(F.col("_value")).alias("_number"))
    return numeric_values.groupBy(*by, "property").agg(
        *alias_columns(
            event_count=F.count("*"),
            numeric_count=F.count("_number"),
            mean_value=F.avg("_number"),
            max_value=F.max("_number"),
        )
    )


def filter_malformed(df: DataFrame, json_col: str) -> DataFrame:
    """Return the original rows whose ``json_col`` is not exactly one JSON object."""
    parsed = with_properties(df, json_col, "_properties")
    return parsed.filter(F.isnull("_properties")).drop("_properties")
