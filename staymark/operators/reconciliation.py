"""Reconcile delivered records against a stored log using multiset semantics.

Records are compared on all columns with null-safe equality. A record stored s times and delivered
d times has min(s, d) matched copies; any remaining delivered copies are new.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staymark.functions.csv_fields import null_if_missing
from staymark.functions.times import event_date
from staymark.operators.frames import (
    alias_columns,
    prefilter_by_keys,
    quoted,
    quoted_columns,
    union_all,
)
from staymark.sources.workspace import materialize


class ReconciliationResult(NamedTuple):
    """Delivered records, split into those already in the stored log and those that are new."""

    matched: DataFrame
    new: DataFrame


def reconcile(stored: DataFrame, delivered: DataFrame) -> ReconciliationResult:
    """Split delivered records into matched and new, both with the stored log's columns.

    An export cannot distinguish nulls from missing-value markers, so stored markers are treated as
    null. The log is scanned once. For small deliveries, only stored rows whose hash matches a
    delivered record are shuffled. Duplicates are always counted map-side.
    """
    columns = quoted_columns(stored)
    string_cols = [
        field.name for field in stored.schema if field.dataType == StringType()
    ]
    normalized = stored.withColumns(
        {name: null_if_missing(F.col(quoted(name))) for name in string_cols}
    )
    delivered = materialize(delivered.select(columns))
    row_hash = F.xxhash64(*columns).alias("_hash")
    candidates = prefilter_by_keys(
        normalized.select("*", row_hash), delivered.select(row_hash)
    )
    matched = materialize(delivered.intersectAll(candidates.select(columns)))
    return ReconciliationResult(matched, delivered.exceptAll(matched))


def daily_reconciliation_counts(
    stored: DataFrame, reconciled: ReconciliationResult, time_col: str
) -> DataFrame:
    """Count stored, delivered, matched, new and stored-only rows per ``record_date``."""
    parts = {"stored": stored, **reconciled._asdict()}
    dates = union_all(
        df.select(*alias_columns(record_date=event_date(time_col), part=F.lit(name)))
        for name, df in parts.items()
    )
    stored_count, matched_count, new_count = (
        F.count_if(F.col("part") == name) for name in parts
    )
    return dates.groupBy("record_date").agg(
        *alias_columns(
            stored_rows=stored_count,
            delivered_rows=matched_count + new_count,
            matched_rows=matched_count,
            new_rows=new_count,
            stored_only_rows=stored_count - matched_count,
        )
    )
