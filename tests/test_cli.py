"""Test that the CLI exposes every job and forwards its options."""

from datetime import date
from pathlib import Path

import pytest

from staymark import cli


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
