"""Test that large CSV files are read in parallel splits, even with quoted line breaks."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from staymark.sources import csv_pieces
from staymark.sources.tables import read_table
from tests.support import assert_same_rows, session_settings

HEADER = "member_id,url,title,description,timestamp"
# Synthetic page texts. The last one is longer than two blocks.
TEXTS = ["é", '"a,\n\nb ""c""\n"', '"\n7,url,A,x,\n"', '""""', ""] * 9
TEXTS += ['"' + "long\n" * 999 + '"']


def write_visits(path, texts, line_end="\n"):
    records = [
        f"{i},url,{text},{text},2024-03-01 08:00:00" for i, text in enumerate(texts)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "\n".join([HEADER, *records]).replace("\n", line_end).encode("utf-8-sig")
    )


@pytest.fixture
def read_large(spark, monkeypatch):
    def read_in_splits(data_dir):
        monkeypatch.setattr(csv_pieces, "MAX_FILE_BYTES", 4096)
        return read_table(spark, data_dir, "web_visits")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        yield read_in_splits


@pytest.mark.parametrize(("line_end", "name"), [("\n", ""), ("\r\n", "large one.csv")])
def test_split_read_matches_whole_file_read(
    spark, tmp_path, read_large, line_end, name
):
    write_visits(tmp_path / "train/web_visits.csv" / name, TEXTS * 3, line_end)
    if name:
        write_visits(tmp_path / "train/web_visits.csv/small.csv", TEXTS[:5])
    expected = read_table(spark, tmp_path, "web_visits").collect()
    split_df = read_large(tmp_path)
    assert split_df.rdd.getNumPartitions() > 4
    assert len(expected) == 3 * len(TEXTS) + 5 * bool(name)
    assert_same_rows(split_df.collect(), expected)


def test_unbalanced_quote_falls_back_to_whole_file_read(spark, tmp_path, read_large):
    path = tmp_path / "train/web_visits.csv"
    write_visits(path, TEXTS * 2)
    path.write_bytes(path.read_bytes().replace(b"\n0,url", b'\n0,5" url'))
    expected = read_table(spark, tmp_path, "web_visits").collect()
    assert_same_rows(read_large(tmp_path).collect(), expected)


def test_split_read_fails_on_record_with_too_many_fields(tmp_path, read_large):
    write_visits(tmp_path / "train/web_visits.csv", [*TEXTS, "one,more", *TEXTS])
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        read_large(tmp_path).select("url").collect()
