"""Tests for ML stages in Spark pipelines and tuners, and for hyperparameter search over them."""

import shutil
from dataclasses import replace

import numpy as np
import pytest
from staymark.sources.tables import Bundle, read_scoring_bundle


def test_bundle_round_trip_adds_no_file_scans(spark, tiny_dir, capsys):
    bundle = Bundle.from_records(read_scoring_bundle(spark, tiny_dir).to_records())
    bundle.web_visits.select("url").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<url:string>" in plan
