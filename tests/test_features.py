"""Test feature tables against hand-computed values and verify the feature jobs' stored output."""

import re
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staymark.functions.times import as_timestamp
from staymark.models.training import TrainingSet
from staymark.operators import frames
from staymark.operators.activity import activity_features
from staymark.operators.features import to_long
from staymark.operators.terms import topic_mentions
from staymark.operators.vocabulary import Vocabulary
from staymark.plans import diagnostics, features, features_sql
from staymark.sources.csv_files import read_csv
from staymark.sources.schemas import SCHEMAS
from staymark.sources.stored import StoredTable
from staymark.sources.tables import read_table, read_training_bundle
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_stored,
    run_sql,
    write_tables,
)

# Member 3 is treated but sets the window end, 4 is inactive and signs up late, 9 has no label.
EXPORT = {
    "churn_labels": """member_id,signup_date,churn,outreach
1,2024-01-01,0,0
2,2024-02-01,1,0
3,2024-03-01,1,1
4,2024-03-11,0,0
""",
    "app_usage": """member_id,event_type,timestamp
1,session,2024-03-01 23:00:00
1,session,2024-03-02 01:00:00
1,session,2024-03-02 01:00:00
2,session,2024-03-05 13:00:00
3,session,2024-03-10 12:00:00
9,session,2024-03-03 00:00:00
""",
    "web_visits": """member_id,url,title,description,timestamp
1,https://care.test/sleep/1,A,x,2024-03-03 10:00:00
1,https://care.test/sleep/1,A,x,2024-03-03 11:00:00
1,https://care.test/diet/2,B,"x, ""y"" z",2024-03-04 09:00:00
2,https://www.care.test/heart/1,NA,x,2024-03-08 08:00:00
2,https://care.test/diet/2,B,x,2024-03-09 18:00:00
""",
    "claims": """member_id,icd_code,diagnosis_date
1,E11.9,2024-03-01
1,E11.9,2024-03-02
1,I10,2024-03-04
2,E78.5,2024-03-06
2,,2024-03-07
""",
}

EXPECTED = {
    "member_id": (1, 2, 4),
    "signup_date": (date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 11)),
    "churn": (0, 1, 0),
    "outreach": (0, 0, 0),
    "session_count": (3, 1, None),
    "active_session_days": (2, 1, 0),
    "session_span_days": (1, 1, 0),
    "sessions_per_active_day": (1.5, 1, 0),
    "days_since_last_session": (8, 4, 0),
    "num_app_sessions": (3, 1, 0),
    "avg_daily_app_sessions": (1.5, 1, 0),
    "web_visit_count": (3, 2, 0),
    "unique_urls": (2, 2, 0),
    "unique_titles": (2, 1, 0),
    "web_active_days": (2, 2, 0),
    "days_since_last_web_visit": (6, 0, 0),
    "visits_per_web_day": (1.5, 1, 0),
    "topic_1_diet_count": (1, 1, 0),
    "topic_2_sleep_count": (2, 0, 0),
    "topic_3_unknown_count": (0, 1, 0),
    "topic_1_diet_ratio": (1 / 3, 1 / 2, 0),
    "topic_2_sleep_ratio": (2 / 3, 0, 0),
    "topic_3_unknown_ratio": (0, 1 / 2, 0),
    "claim_count": (3, 2, 0),
    "unique_icd_codes": (2, 1, 0),
    "days_since_last_claim": (6, 3, 0),
    "claim_chapter_1_E_count": (2, 1, 0),
    "claim_chapter_2_I_count": (1, 0, 0),
    "icd_1_E11_9_count": (2, 0, 0),
    "icd_2_E78_5_count": (0, 1, 0),
    "icd_3_I10_count": (1, 0, 0),
    "icd_1_E11_9_ratio": (2 / 3, 0, 0),
    "icd_2_E78_5_ratio": (0, 1 / 2, 0),
    "icd_3_I10_ratio": (1 / 3, 0, 0),
    "member_tenure_days": (69, 38, -1),
}


@pytest.fixture
def export_dir(tmp_path):
    for split in ("train", "test"):
        (tmp_path / split).mkdir()
    for table, csv_text in EXPORT.items():
        (tmp_path / "train" / f"{table}.csv").write_text(csv_text)
    return tmp_path


def read_non_zero_cells(table):
    """Unpivot a stored table to non-zero ``(member_id, feature, value)`` using its vocabulary."""
    wide_df = table.read()
    vocabulary = Vocabulary.load(wide_df.sparkSession, table.path)
    feature_defs = [
        f for f in vocabulary.feature_table().collect() if f.column in wide_df.columns
    ]
    rows = wide_df.collect()
    assert all(
        row[f.column] is not None
        for row in rows
        for f in feature_defs
        if ":" in f.feature
    )
    cells = [
        (row.member_id, f.feature, row[f.column]) for row in rows for f in feature_defs
    ]
    return [
        (member_id, name, float(value)) for member_id, name, value in cells if value
    ]


def test_builds_training_table_from_csv_export(spark, export_dir):
    features.training_feature_table(spark, export_dir, export_dir / "out")
    features_df = StoredTable(spark, export_dir / "out/training_features").read()
    assert features_df.columns == list(EXPECTED)
    assert list(zip(*sorted(features_df.collect()), strict=True)) == list(
        EXPECTED.values()
    )


def test_uses_explicit_window_end(spark, export_dir):
    window_end = as_timestamp(F.lit("2024-03-21"))
    df = activity_features(read_training_bundle(spark, export_dir), window_end)
    assert dict(df.select("member_id", "member_tenure_days").collect()) == {
        1: 80,
        2: 49,
        4: 10,
    }


def test_accepts_custom_topic_expression(spark, export_dir):
    mentions_df = topic_mentions(
        read_table(spark, export_dir, "web_visits"), F.col("title")
    )
    terms = Vocabulary.learn(mentions_df).terms.collect()
    assert sorted(terms) == [("topic", "A", 1), ("topic", "B", 2)]


def test_builds_features_for_all_150_000_topics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_TEXT_BYTES", 1_000)
    num_topics = 150_000
    labels = [(i, None, i % 2, 0) for i in range(1_000)]
    visits = [
        (i % 1_000, f"https://a.test/{i:06}", None, None, None)
        for i in range(num_topics)
    ]
    tables = {"web_visits": visits, "churn_labels": labels}
    tables |= {f"test_{name}": rows for name, rows in tables.items()}
    data_dir = write_tables(tmp_path / "in", **tables)

    vocabulary_df = features.feature_vocabulary(spark, data_dir, tmp_path)
    assert vocabulary_df.filter("term_no = int(term) + 1").count() == num_topics
    for result_df in (
        features.aligned_scoring_matrix(spark, data_dir, vocabulary_dir=tmp_path),
        diagnostics.feature_churn_auc(spark, data_dir),
    ):
        feature_names_df = (
            result_df.filter("feature LIKE 'topic%'").select("feature").distinct()
        )
        assert feature_names_df.count() == 2 * num_topics


def test_preserves_multiline_fields_and_extra_label_columns(spark, export_dir):
    visit = '4,https://care.test/diet/2,"Two\nlines","x,\n2025-01-01\n",2024-03-04 09:00:00\n'
    (export_dir / "train/web_visits.csv").write_text(EXPORT["web_visits"] + visit)
    extra_fields = [
        "age,b.m.i,plan",
        "40,21.5,basic",
        "NA,30,7",
        "55,,plus",
        "61,25.0,",
    ]
    lines = map(
        ",".join, zip(EXPORT["churn_labels"].split(), extra_fields, strict=True)
    )
    (export_dir / "train/churn_labels.csv").write_text("\n".join(lines))

    df = features.csv_folder_features(
        spark, export_dir, export_dir, label_inputs=["age"]
    )
    actual_df = df.select(
        "member_id", "age", "`b.m.i`", "plan", "web_visit_count", "line_breaks"
    )
    assert [dtype for _, dtype in actual_df.dtypes[1:4]] == [
        "bigint",
        "double",
        "string",
    ]
    expected = [
        (1, 40, 21.5, "basic", 3, 0),
        (2, None, 30.0, "7", 2, 0),
        (4, 61, 25.0, None, 1, 3),
    ]
    assert_same_rows(actual_df.collect(), expected)
    assert Vocabulary.load(spark, export_dir / "training_features").label_inputs == (
        "age",
    )
    with pytest.raises(ValueError, match="no numeric columns"):
        features.csv_folder_features(spark, export_dir, label_inputs=["plan"])


def add_label_columns(export_dir, columns):
    """Append columns to the labels CSV, repeating their values to fill every row."""
    header, *lines = EXPORT["churn_labels"].split()
    cells = zip(
        *[(values * len(lines))[: len(lines)] for values in columns.values()],
        strict=True,
    )
    rows = [
        (header, *columns),
        *[(line, *extra) for line, extra in zip(lines, cells, strict=True)],
    ]
    (export_dir / "train/churn_labels.csv").write_text("\n".join(map(",".join, rows)))


def test_preserves_extra_label_columns_with_conflicting_or_special_names(
    spark, export_dir
):
    column_names = [
        *[
            "window_end",
            "claim_count",
            "Unique_URLs",
            "features",
            "timed_sessions",
            "line_breaks",
        ],
        *[
            "icd_3_I10_count",
            "_counts",
            "_label_row",
            "fold",
            "visits",
            "odd`name",
            "a b",
        ],
    ]
    add_label_columns(export_dir, dict.fromkeys(column_names, ["77", "NA"]))
    features_df = features.csv_folder_features(spark, export_dir, export_dir / "out")
    stored_df = StoredTable(spark, export_dir / "out/training_features").read()
    for df in (features_df, stored_df):
        assert len({name.lower() for name in df.columns}) == len(df.columns)
        rows = sorted(df.collect())
        assert {tuple(row[name] for row in rows) for name in column_names} == {
            (77, None, None)
        }
        assert (
            tuple(row.member_tenure_days for row in rows)
            == EXPECTED["member_tenure_days"]
        )

    bundle = read_training_bundle(spark, export_dir, extra_labels=True)
    training_set = TrainingSet.of(
        bundle, folds=2, label_inputs=["claim_count", "features"]
    )
    long_df = to_long(training_set.vectors, training_set.vocabulary).filter(
        "feature_value = 77"
    )
    assert_same_rows(
        long_df.collect(), [(1, "claim_count", 77.0), (1, "features", 77.0)]
    )


def test_extra_columns_use_strict_numeric_type_inference(spark, export_dir):
    texts = {
        "a": ["12D", "3F"],
        "b": ["0x1p3", "1"],
        "c": ["Infinity", "2"],
        "d": ["9" * 25, "1"],
    }
    add_label_columns(export_dir, {**texts, "e": ["-5", "+7"], "f": ["1e-3", ".5"]})
    labels_df = read_table(spark, export_dir, "churn_labels", keep_extra=True)
    extra_columns = list(zip(*sorted(labels_df.collect())[:2], strict=True))[4:]
    assert extra_columns == [*map(tuple, texts.values()), (-5, 7), (0.001, 0.5)]


@pytest.mark.parametrize("multi_line", [True, False])
def test_rejects_files_with_inconsistent_header_order(spark, tmp_path, multi_line):
    for name, header in (("a", "url,title"), ("b", "title,url")):
        (tmp_path / name).write_text(
            f"member_id,{header},description,timestamp\n1,{header},,\n"
        )
    visits_df = read_csv(
        spark, str(tmp_path), SCHEMAS["web_visits"], multi_line=multi_line
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        visits_df.select("member_id").collect()


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    ("ending", "complaint"),
    [("noon", "not a valid timestamp"), ("NA,more", "MALFORMED")],
)
def test_malformed_record_raises_despite_column_pruning(
    spark, export_dir, multi_line, ending, complaint
):
    # Synthetic record, intentionally malformed.
    path = export_dir / "train/web_visits.csv"
    path.write_text(f"{EXPORT['web_visits']}2,url,title,x,{ending}\n")
    visits_df = read_csv(spark, str(path), SCHEMAS["web_visits"], multi_line=multi_line)
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        visits_df.filter("title = 'A'").select("url").collect()


def test_csv_read_raises_on_invalid_date(spark, export_dir):
    # Synthetic record with an intentionally invalid date.
    (export_dir / "train/claims.csv").write_text(
        EXPORT["claims"] + "1,I10,2024-02-30\n"
    )
    with pytest.raises(
        PySparkException, match="diagnosis_date is not a valid date: 2024-02-30"
    ):
        read_table(spark, export_dir, "claims").collect()


def test_churn_column_is_optional_only_for_scoring_labels(spark, export_dir):
    for name in ("train/churn_labels.csv", "test/test_churn_labels.csv"):
        (export_dir / name).write_text(
            "outreach,member_id,signup_date\n1,7,2024-01-01\n"
        )
    labels_df = read_table(spark, export_dir, "test_churn_labels")
    assert labels_df.collect() == [(7, date(2024, 1, 1), None, 1)]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_table(spark, export_dir, "churn_labels")


def test_training_and_scoring_tables_share_sanitized_schema(
    spark, awkward_dir, tmp_path
):
    features.training_feature_table(spark, awkward_dir, tmp_path)
    features.scoring_feature_table(spark, awkward_dir, tmp_path)
    training = StoredTable(spark, tmp_path / "training_features")
    scoring = StoredTable(spark, tmp_path / "scoring_features")

    columns = training.read().columns
    assert training.read().dtypes == scoring.read().dtypes
    assert len({name.lower() for name in columns}) == len(columns)
    assert all(re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name) for name in columns)

    _, matrix = run_sql(awkward_dir, features_sql.MODEL_MATRIX)
    assert_same_rows(read_non_zero_cells(training), [cell[:3] for cell in matrix])
    _, aligned = run_sql(awkward_dir, features_sql.ALIGNED_SCORING_MATRIX)
    assert_same_rows(
        [cell for cell in read_non_zero_cells(scoring) if ":" in cell[1]], aligned
    )


@pytest.mark.parametrize(
    ("job", "kind"),
    [(features.topic_matrix, "topic"), (features.icd_code_matrix, "code")],
)
def test_stored_wide_matrix_matches_long_format_result(
    spark, awkward_dir, tmp_path, job, kind
):
    expected = []
    for member_id, term, count, *_, ratio in job(
        spark, awkward_dir, tmp_path
    ).collect():
        expected.append((member_id, f"{kind}:{term}", float(count)))
        expected.append((member_id, f"{kind}_ratio:{term}", ratio))
    assert_same_rows(
        read_non_zero_cells(StoredTable(spark, tmp_path / job.__name__)), expected
    )


def test_snapshot_rerun_rewrites_only_its_partition(spark, awkward_dir, tmp_path):
    features.weekly_feature_snapshots(spark, awkward_dir, tmp_path)
    existing_files = set(tmp_path.glob("weekly_features/*/*.parquet"))
    rerun_df = features.weekly_feature_snapshots(
        spark, awkward_dir, tmp_path, [date(2025, 3, 10)]
    )

    new_files = set(tmp_path.glob("weekly_features/*/*.parquet")) - existing_files
    assert {file.parent.name for file in new_files} == {"snapshot_date=2025-03-10"}
    stored_df = read_stored(spark, tmp_path / "weekly_features").select(
        *rerun_df.columns
    )
    for df in (rerun_df, stored_df):
        assert_matches_sql(df, awkward_dir, features_sql.WEEKLY_FEATURE_SNAPSHOTS)
    with pytest.raises(ValueError, match="Mondays"):
        features.weekly_feature_snapshots(
            spark, awkward_dir, tmp_path, [date(2025, 3, 11)]
        )
