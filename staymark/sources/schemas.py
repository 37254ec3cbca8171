"""Schemas and names of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BUNDLE_SCHEMAS = {
    "app_usage": _build_schema(
        member_id=LongType(), event_type=StringType(), event_ts=TimestampNTZType()
    ),
    "web_visits": _build_schema(
        member_id=LongType(),
        url=StringType(),
        title=StringType(),
        description=StringType(),
        event_ts=TimestampNTZType(),
    ),
    "claims": _build_schema(
        member_id=LongType(), icd_code=StringType(), diagnosis_date=DateType()
    ),
    "churn_labels": _build_schema(
        member_id=LongType(),
        signup_date=DateType(),
        churn=IntegerType(),
        outreach=IntegerType(),
    ),
}

LABEL_VALUES = ("signup_date", "churn", "outreach")
LOG_TIME_COLUMNS = {
    "app_usage": "event_ts",
    "web_visits": "event_ts",
    "claims": "diagnosis_date",
}


def table_name(split: str, table: str) -> str:
    """Return a split's table name, e.g. ``claims`` for training or ``test_claims`` for scoring."""
    return table if split == TRAIN else f"{split}_{table}"


def csv_name(split: str, table: str) -> str:
    """Return the relative path of a split's table within a CSV export."""
    return f"{split}/{table_name(split, table)}.csv"


CSV_NAMES = {
    table_name(split, table): csv_name(split, table)
    for split in SPLITS
    for table in BUNDLE_SCHEMAS
}

SCHEMAS = {
    **{
        table_name(split, table): schema
        for split in SPLITS
        for table, schema in BUNDLE_SCHEMAS.items()
    },
    "csv_lines": _build_schema(
        drop_id=LongType(),
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    ),
    "events": _build_schema(
        event_id=LongType(),
        ts=TimestampNTZType(),
        user_id=LongType(),
        event_type=StringType(),
        value=DoubleType(),
        props=StringType(),
    ),
    "member_scores": _build_schema(member_id=LongType(), score=DoubleType()),
    "sweep_scores": _build_schema(
        member_id=LongType(),
        config_id=LongType(),
        fold=IntegerType(),
        churn=IntegerType(),
        score=DoubleType(),
    ),
    "sweep_configs": _build_schema(
        config_id=LongType(),
        learning_rate=DoubleType(),
        max_depth=IntegerType(),
        min_child_weight=IntegerType(),
        subsample=DoubleType(),
        colsample_bytree=DoubleType(),
        reg_lambda=DoubleType(),
        reg_alpha=DoubleType(),
        gamma=DoubleType(),
    ),
}
