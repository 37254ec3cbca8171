"""Jobs that clean duplicates, misspelled codes and malformed JSON before feature engineering."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.operators import deliveries, properties, spellings
from staymark.operators.frames import concurrently, prefilter_by_keys, union_all
from staymark.operators.reconciliation import (
    ReconciliationResult,
    daily_reconciliation_counts,
    reconcile,
)
from staymark.sources.schemas import LOG_TIME_COLUMNS, SPLITS, table_name
from staymark.sources.stored import StoredTable, result_path, store
from staymark.sources.tables import read_table
from staymark.sources.workspace import materialize, resolve_output_folder


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split delivered log records into new and already stored, and return daily counts of both.

    Writes ``new/<log>`` and ``matched/<log>`` under ``reconciliation/`` for each log.
    The new records can be appended to the log without double counting.
    """
    output_root = f"{resolve_output_folder(spark, output_dir)}/reconciliation"
    time_cols = {
        table_name(split, log): time_col
        for split in SPLITS
        for log, time_col in LOG_TIME_COLUMNS.items()
    }
    lines = read_table(spark, data_dir, "csv_lines").distinct()
    parsed = materialize(deliveries.parse_lines(lines, list(time_cols)))

    def reconcile_log(name: str) -> DataFrame:
        log = read_table(spark, data_dir, name)
        parts = reconcile(log, deliveries.accepted(parsed, name))._asdict()
        stored = {
            part: store(df, f"{output_root}/{part}/{name}")
            for part, df in parts.items()
        }
        counts = daily_reconciliation_counts(
            log, ReconciliationResult(**stored), time_cols[name]
        )
        return counts.select(F.lit(name).alias("log_name"), "*")

    return union_all(
        concurrently(spark, [partial(reconcile_log, name) for name in time_cols])
    )


def diagnosis_code_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spellings_dir: str | None = None,
) -> DataFrame:
    """Standardize misspelled diagnosis codes in both bundles and report the changes.

    Writes ``code_spellings``, plus ``claims`` and ``test_claims`` under ``repaired/``. Canonical
    spellings are read from a previous run's ``spellings_dir`` if given, and otherwise derived from
    the training claims.
    """
    output_root = resolve_output_folder(spark, output_dir)
    if spellings_dir is None:
        canonical_codes = spellings.standard_spellings(
            read_table(spark, data_dir, "claims")
        )
    else:
        canonical_codes = StoredTable(
            spark, result_path(spark, spellings_dir, "code_spellings")
        ).read()
    canonical_codes = store(canonical_codes, f"{output_root}/code_spellings")

    def repair_claims(name: str) -> DataFrame:
        claims = read_table(spark, data_dir, name)
        store(
            spellings.with_repaired_codes(claims, canonical_codes),
            f"{output_root}/repaired/{name}",
        )
        return spellings.repair_report(claims, canonical_codes).select(
            F.lit(name).alias("log_name"), "*"
        )

    repair_tasks = [
        partial(repair_claims, table_name(split, "claims")) for split in SPLITS
    ]
    return union_all(concurrently(spark, repair_tasks))


def event_property_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features per user and event type from JSON properties, and quarantine malformed rows.

    Writes ``event_features`` and ``event_quarantine``. Rejected rows are counted under a null
    property. Events with a null user or null properties are ignored.
    """
    output_root = resolve_output_folder(spark, output_dir)
    events = read_table(spark, data_dir, "events").dropna(subset=["user_id", "props"])
    features = properties.property_features(
        events, "props", by=["user_id", "event_type"]
    )
    features = store(features, f"{output_root}/event_features")

    candidates = prefilter_by_keys(
        events, features.filter(F.isnull("property")).select("user_id")
    )
    rejected = properties.filter_malformed(candidates.select(events.columns), "props")
    store(rejected, f"{output_root}/event_quarantine")
    return features
