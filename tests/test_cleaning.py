"""Test reconciliation, ICD code repair and JSON property parsing against reference results."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import mean

import pytest

from staymark.operators import frames
from staymark.plans import cleaning
from staymark.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, read_rows, read_stored, write_tables

# Synthetic event properties. The MALFORMED payloads are intentionally corrupted.
WELL_FORMED = (
    "{}",
    ' {"a": 1, "A": -2.5, "": 0, "a.b": 1E2}\n',
    '{"a": "7", "b": true, "c": null, "d": [1], "e": {"a": 5}}',
    '{"\\u0061": 12345678901234567890123456789012345678901234567890, "é😀": 0.1}',
    '{"a": -0.0, "b": 9007199254740993, "q\\"": 1e-400, "e": [{"a": 1}, {"a": 1}]}',
)
MALFORMED = (
    *[
        "",
        " ",
        "null",
        "7",
        '"a"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
    ],
    *[
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1},5',
        '{"a": 1}]',
        '{"a": 1},5]',
        '﻿{"a": 1}',
    ],
    *[
        '{"a": 1, "a": 2}',
        '{"a": 1, "\\u0061": 2}',
        '{"e": [{"a": 1, "a": 1}]}',
        '{"a": "\t"}',
    ],
    *[
        '{"a": NaN}',
        '{"a": Infinity}',
        '{"a": 01}',
        '{"a": +1}',
        '{"a": 1.}',
        '{"a": 1 /* */}',
    ],
)


@pytest.mark.parametrize("broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_reconciliation_matches_multiset_operations(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)

    def make_rows(codes):
        column_values = [1, 2, None], codes, [date(2025, 1, 1), None]
        return [tuple(map(rng.choice, column_values)) for _ in range(50)]

    stored = make_rows(["I10", "i10", "NA", "", None])
    delivered = make_rows(["I10", "E11", None])
    csv_rows = [
        ",".join(str(value or "NULL") for value in record) for record in delivered
    ]
    lines = [
        (i % 3, "train/claims.csv", i + 2, text) for i, text in enumerate(csv_rows)
    ]
    data_dir = write_tables(tmp_path / "in", claims=stored, csv_lines=lines + lines[:9])
    cleaning.delivery_reconciliation(spark, data_dir, tmp_path)

    existing = Counter(
        (member, None if code in ("NA", "") else code, day)
        for member, code, day in stored
    )
    expected = {
        "new": Counter(delivered) - existing,
        "matched": Counter(delivered) & existing,
    }
    for status, row_counts in expected.items():
        output_df = read_stored(spark, tmp_path / "reconciliation" / status / "claims")
        assert output_df.schema == SCHEMAS["claims"]
        assert_same_rows(output_df.collect(), row_counts.elements())


def test_code_repair_uses_training_spellings_and_is_idempotent(spark, tmp_path):
    def make_claims(*codes):
        return [(i % 2, code, date(2025, 1, 1 + i)) for i, code in enumerate(codes)]

    data_dir = write_tables(
        tmp_path / "in",
        claims=make_claims("E11.9", " e119", "E11.9", "i10", "I10", "?", None),
        test_claims=make_claims("E119", "E119", "E119", "E11.90", "ı10"),
    )
    expected = {
        "claims": make_claims("E11.9", "E11.9", "E11.9", "I10", "I10", None, None),
        "test_claims": make_claims("E11.9", "E11.9", "E11.9", "E11.90", "ı10"),
    }
    report_df = cleaning.diagnosis_code_repair(spark, data_dir, tmp_path).filter(
        "members_gained > 0"
    )
    gains = report_df.select("icd_code", "members_gained").collect()
    assert dict(gains) == {" e119": 1, "i10": 1, "E119": 2}

    rerun_df = cleaning.diagnosis_code_repair(
        spark, tmp_path / "repaired", tmp_path / "again"
    )
    assert rerun_df.filter("icd_code <> repaired_code").isEmpty()
    scoring_only_dir = write_tables(
        tmp_path / "later", test_claims=make_claims("e11,9")
    )
    scoring_df = cleaning.diagnosis_code_repair(
        spark, scoring_only_dir, spellings_dir=tmp_path
    )
    assert scoring_df.first().repaired_code == "E11.9"
    for name, rows in expected.items():
        for output_dir in (tmp_path, tmp_path / "again"):
            assert_same_rows(
                read_stored(spark, output_dir / "repaired" / name).collect(), rows
            )


def parse_json_object(text):
    """Strictly parse a JSON object, returning None for any other input or for duplicate keys."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    try:
        value = json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_features(events):
    values_by_key = defaultdict(list)
    for _, _, user_id, event_type, _, payload in events:
        properties = parse_json_object(payload)
        for name, value in ({None: None} if properties is None else properties).items():
            values_by_key[user_id, event_type, name].append(value)
    for key, properties in values_by_key.items():
        numbers = [float(value) for value in properties if type(value) in (int, float)]
        stats = (mean(numbers), max(numbers)) if numbers else (None, None)
        yield *key, len(properties), len(numbers), *stats


def test_properties_match_strict_parser_and_rerun_overwrites_output(
    spark, sample_dir, tmp_path
):
    assert not any(parse_json_object(text) is not None for text in MALFORMED)
    payloads = [*WELL_FORMED * 3, *MALFORMED, None]
    edge_cases = [
        (1, datetime(2025, 1, 1), user_id, event_type, 0.5, text)
        for user_id, event_type in [(1, "view"), (1, None), (None, "view")]
        for text in payloads
    ]
    edge_cases += [
        (2, None, 100 + i, "View", None, text) for i, text in enumerate(payloads)
    ]
    folders = [
        write_tables(tmp_path / "odd", events=edge_cases),
        write_tables(tmp_path / "empty"),
    ]
    for data_dir in (sample_dir, *folders):
        events = [
            row for row in read_rows(data_dir, "events") if None not in (row[2], row[5])
        ]
        features_df = cleaning.event_property_features(spark, data_dir, tmp_path)
        assert_same_rows(features_df.collect(), reference_features(events))
        rejected = [row for row in events if parse_json_object(row[5]) is None]
        assert_same_rows(
            read_stored(spark, tmp_path / "event_quarantine").collect(), rejected
        )
