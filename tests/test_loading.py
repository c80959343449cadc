"""Test reading, landing and staging files on disk. The malformed records are synthetic."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from bankloom.entities import BRANCHES, DEVICES
from bankloom.operators.columns import SchemaError
from bankloom.plans.loading import staging
from bankloom.sources import delimited
from bankloom.sources.tables import Table
from tests.comparison import assert_same_rows

HEADER = b"device_id,fingerprint,os,model"


@pytest.fixture
def deliver(tmp_path):
    def write_inbox_file(name: str, *lines: bytes, day: int = 1) -> str:
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"\r\n".join(lines))
        os.utime(path, (day * 86400, day * 86400))
        return str(path)

    return write_inbox_file


def test_file_extension_determines_delimiter(spark, deliver):
    csv_path = deliver("a.CSV", b"zip,note", b'02134,"say ""hi"", then', b'leave"')
    note = delimited.read_delimited(spark, csv_path, multi_line=True).first().note
    assert note.splitlines() == ['say "hi", then', "leave"]
    tsv_path = deliver("a.txt", b"zip\tnote", b"02134\ta,b")
    assert delimited.read_delimited(spark, tsv_path).collect() == [("02134", "a,b")]
    assert delimited.read_delimited(spark, tsv_path, infer=True).collect() == [
        (2134, "a,b")
    ]


def test_drops_invalid_bytes_and_parses_null_tokens(spark, deliver):
    path = deliver("a.csv", b"a,b,c", b"x\xffy,NA, NA")
    assert delimited.read_delimited_with_null_tokens(spark, path).collect() == [
        ("xy", None, " NA")
    ]


def test_row_numbers_are_consecutive_across_file_splits(spark, deliver):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    path = deliver("a.csv", b"n", *[b"%d" % n for n in range(1, 3001)])
    df = session.read.csv(path, header=True)
    assert df.select(spark_partition_id()).distinct().count() > 5
    actual = delimited.add_lineage(df, datetime(2024, 1, 2)).collect()
    assert_same_rows(
        actual,
        [(datetime(2024, 1, 2), f"file:{path}", n, str(n)) for n in range(1, 3001)],
    )


def test_refresh_overwrites_schema_and_data(spark, warehouse, deliver):
    def refresh(*lines, day):
        staging.refresh_all(
            spark, {"alerts": deliver("alerts.csv", *lines, day=day)}, warehouse.root
        )
        return warehouse.staging("alerts").read()

    initial_df = refresh(b" a.b ,Name,name", b"01,x,y", b"01,x,y", day=1)
    assert initial_df.columns == ["a.b", "Name", "name_"]
    assert (
        staging.to_key_value_strings(initial_df).collect()
        == [(["Name=x", "a.b=01", "name=y"],)] * 2
    )
    assert refresh(b"a,,b", b"1,2,3", day=2).count() == 2
    empty_df = refresh(b"other", day=3)
    assert (empty_df.columns, empty_df.count()) == (["other"], 0)


def test_multi_file_export_loads_in_single_refresh(spark, warehouse, deliver, tmp_path):
    deliver("alerts/1.csv", b"alert_id", b"1", day=1)
    deliver("alerts/2.txt", b"case_id\talert_id", b"k\t2", day=2)
    staging.refresh_all(spark, {"alerts": f"{tmp_path}/inbox/alerts"}, warehouse.root)
    assert_same_rows(
        warehouse.staging("alerts").read().collect(), [("1", None), ("2", "k")]
    )


def test_records_with_extra_fields_raise_or_go_to_corrupt_column(spark, deliver):
    path = deliver("a.csv", b"a,b", b"1,2", b"1,2,3", b"4")
    with pytest.raises(
        delimited.MalformedRecordError, match="Line 3 of .*too_many_fields"
    ):
        delimited.read_delimited(spark, path)
    actual = delimited.read_delimited(spark, path, corrupt_column="bad").collect()
    assert_same_rows(
        actual, [("1", "2", None), (None, None, "1,2,3"), ("4", None, None)]
    )
    with pytest.raises(SchemaError, match="repeats"):
        delimited.read_delimited(spark, deliver("b.csv", b"a,a", b"1,2"))


def test_glob_resolves_delimiter_and_header_per_file(spark, deliver, tmp_path):
    deliver("1.csv", b"a,b", b"1,2")
    deliver("2.csv", b"b,a", b"4,3")
    deliver("3.txt", b"a\tb\tc", b"5,5\t6\t7")
    df = delimited.read_delimited(spark, f"{tmp_path}/inbox/*").select("a", "b", "c")
    assert_same_rows(
        df.collect(), [("1", "2", None), ("3", "4", None), ("5,5", "6", "7")]
    )


def test_add_lineage_avoids_column_name_collisions(spark, deliver):
    df = spark.read.csv(
        deliver("a.csv", b"modified_at,split_start,rows,last", b"a,b,c,d"), header=True
    )
    assert delimited.add_lineage(df).drop("ingest_ts", "source_file").collect() == [
        (1, "a", "b", "c", "d")
    ]
