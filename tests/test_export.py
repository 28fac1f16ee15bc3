"""Tests for reading, validating and publishing CSV exports. The malformed lines are synthetic."""

import csv
import io
import json
import zlib
from collections import defaultdict
from random import Random

import pytest

from cartlake.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, SELLERS
from cartlake.operators.cleaning import pending_rows
from cartlake.plans.export.publishing import (
    csv_read_customers,
    publish_csv_export,
    publish_export,
    publish_orders_in_time_order,
    republish,
    republish_lake_order_items,
)
from cartlake.plans.export.validation import csv_export_validation, validate_export
from cartlake.sources.csv_blocks import ExportError
from cartlake.sources.csv_export import CsvFile, read_lines_table, unpack_lines
from cartlake.sources.lake import Lake
from cartlake.sources.topics import FolderTopics
from tests.support import (
    append_rows,
    assert_same_rows,
    read_export_rows,
    rows_of,
    settings,
    sql,
)

ORDERS_HEADER = ",".join(ORDERS.columns)


def write_files(folder, **contents: str) -> str:
    folder.mkdir(exist_ok=True)
    for stem, text in contents.items():
        (folder / f"{stem}.csv").write_text(text, encoding="utf-8", newline="")
    return str(folder)


def make_line_rows(file_name: str, *lines: str) -> list[dict]:
    return [
        {"line_id": n, "file_name": file_name, "line_text": text}
        for n, text in enumerate(lines)
    ]


def parse_with_python_csv(text: str) -> list[tuple]:
    reader = csv.DictReader(io.StringIO(text, newline=""))
    return [tuple(row[name] for name in reader.fieldnames) for row in reader]


def generate_edge_case_csv(line_ending: str, *extra_records: str) -> str:
    records = [
        "1,,",
        "",
        '2,""',
        "   ",
        '""',
        ",",
        '3,"x\ny","q""r",z',
        '4,"gap\n\n\nhere"',
        '5,a\\,"b\\"',
    ]
    records += [
        '#6, x ," y "',
        '7,"' + "long\n" * 90 + '",é\U0001f600',
        '"a\n","b\n","c\n"',
        '8,"""",""""""',
    ]
    records += ['9,5" disk,e', '10,"x\r\ny",c', *extra_records]
    return line_ending.join(["a,b.c,d", *Random(5).choices(records, k=120)])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_file_matches_python_csv_reader(spark, tmp_path, ending):
    text = generate_edge_case_csv(ending)
    csv_file = CsvFile(spark, write_files(tmp_path, any="﻿" + text) + "/any.csv")
    assert csv_file.header == ["a", "b.c", "d"]
    assert rows_of(
        csv_file.rows().orderBy("line_id").drop("line_id")
    ) == parse_with_python_csv(text)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_large_file_with_block_boundaries_inside_quotes(spark, tmp_path, ending):
    text = generate_edge_case_csv(ending, '11,"never closed')
    csv_dir = write_files(
        tmp_path / "any.csv", **{"part 1+": text, "part 2": "a,b.c,d\nlast\n"}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        df = CsvFile(spark, csv_dir).rows()
    assert rows_of(df.orderBy("line_id").drop("line_id")) == [
        *parse_with_python_csv(text),
        ("last", None, None),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "a,b,c\r\n1,2,SP\n3,4,RJ\n5,6,MG\n",
        "a,b,c\n1,2,SP\r\n3,4,RJ\r\n",
        'a,b,c\n2,"p" ,q\n1,"x"y,z\n',
        "a,b,c",
        "",
    ],
    ids=["CRLF header", "CRLF records", "text after a quote", "no records", "no bytes"],
)
def test_publishing_and_validation_match_python_csv_reader(spark, tmp_path, text):
    export_dir = write_files(tmp_path / "export", sellers=text)
    topics = FolderTopics(spark, str(tmp_path))
    publish_export(export_dir, topics)
    published = topics.read(SELLERS).orderBy("msg_offset").collect()
    assert [
        tuple(json.loads(record.msg_value).values()) for record in published
    ] == parse_with_python_csv(text)
    assert sum(
        row.record_count for row in validate_export(spark, export_dir).collect()
    ) == len(published)


def test_part_files_must_have_same_header(spark, tmp_path):
    csv_dir = write_files(
        tmp_path / "any.csv", p1="a,b\n1,2\n", p2='\ufeff"a",b\r\n3,4\n'
    )
    assert CsvFile(spark, csv_dir).rows().count() == 2
    with pytest.raises(
        ExportError, match="any.csv: 1 of the parts have another header"
    ):
        CsvFile(spark, write_files(tmp_path / "any.csv", p3="b,a\n5,6\n")).rows()


@pytest.mark.parametrize("block_bytes", ["500", "1m"])
def test_unclosed_quote_exceeding_max_record_bytes_raises(spark, tmp_path, block_bytes):
    csv_dir = write_files(tmp_path, any='a,b\n1,"open\n' + "2,3\n" * 1000)
    conf = {"spark.sql.files.maxPartitionBytes": block_bytes}
    with settings(spark, conf), pytest.raises(ExportError, match="quote left open"):
        CsvFile(spark, f"{csv_dir}/any.csv", max_record_bytes=2000).rows()


def test_warning_counts_all_unexpected_files(spark, tmp_path, caplog):
    lines = [
        {"line_id": n, "file_name": f"stray{n}.csv", "line_text": "x"}
        for n in range(250)
    ]
    csv_export_validation(
        spark,
        append_rows(tmp_path, csv_lines=lines + make_line_rows("sellers.csv", "s")),
    )
    assert (
        "lacks 5 of its 6" in caplog.text and "has 250 unexpected files" in caplog.text
    )


def test_part_files_are_read_in_natural_sort_order(spark, tmp_path):
    csv_dir = write_files(
        tmp_path / "any.csv", p1="n\n1\n", p2="n\n2\n3\n4\n5\n", p3="", p10="n\n6\n7\n"
    )
    assert [n for _, n in sorted(rows_of(CsvFile(spark, csv_dir).rows()))] == list(
        "1234567"
    )


def test_reads_long_header_and_rejects_oversized_header(spark, tmp_path):
    column_names = [f"column_{n}" for n in range(100)]
    csv_dir = write_files(
        tmp_path, long=",".join(column_names) + "\n", endless="x" * 100_000
    )
    assert CsvFile(spark, f"{csv_dir}/long.csv").header == column_names
    with pytest.raises(ValueError, match="first line"):
        CsvFile(spark, f"{csv_dir}/endless.csv")


def test_unclosed_quote_does_not_affect_other_lines(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, csv_lines=make_line_rows("customers.csv", 'c1,"open', "c2,p2")
    )
    expected = [("c1", "open", None, None, None), ("c2", "p2", None, None, None)]
    assert_same_rows(csv_read_customers(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_published_records_match_csv_fields(spark, request, data):
    data_dir = request.getfixturevalue(data)
    published = rows_of(publish_csv_export(spark, data_dir))
    expected = [
        (
            entity.name,
            row.get(entity.record_key),
            tuple(row.items()),
            tuple(row.values()),
        )
        for entity in ENTITIES
        for row in read_export_rows(data_dir, entity)
    ]
    actual = [
        (topic, key, tuple(json.loads(value).items()), fields)
        for topic, key, value, fields in published
    ]
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_records_are_partitioned_by_key_in_publish_order(spark, awkward, tmp_path):
    publish_csv_export(spark, awkward, str(tmp_path))
    publish_times = {}
    for entity in ENTITIES:
        partitions = defaultdict(list)
        records = (
            FolderTopics(spark, str(tmp_path))
            .read(entity)
            .orderBy("msg_offset")
            .collect()
        )
        for record in records:
            partitions[record.msg_partition].append(json.loads(record.msg_value))
        publish_times[entity.file_name] = records[0].msg_time
        assert set(partitions) == set(range(entity.topic_partitions))
        assert len(
            {(record.msg_partition, record.msg_offset) for record in records}
        ) == len(records)
        if entity.record_key:
            rows = sorted(
                read_export_rows(awkward, entity),
                key=lambda row: row.get(entity.event_time, ""),
            )
            for partition_id, payloads in partitions.items():
                assert payloads == [
                    row
                    for row in rows
                    if zlib.crc32(row["order_id"].encode()) % 3 == partition_id
                ]
    assert sorted(publish_times, key=publish_times.get) == sorted(publish_times)


def test_publishing_again_appends_at_higher_offsets(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    for text in ("seller_id\ns1\ns2\n", "seller_state,seller_id,rating\nAA,s3,5\n"):
        publish_export(write_files(tmp_path / "export", sellers=text), topics)
    payloads = [
        json.loads(record.msg_value)
        for record in topics.read(SELLERS).orderBy("msg_offset").collect()
    ]
    assert payloads == [
        {"seller_id": "s1"},
        {"seller_id": "s2"},
        {"seller_state": "AA", "seller_id": "s3", "rating": "5"},
    ]


@pytest.mark.parametrize(
    "line",
    [
        "o2,c,shipped,2024-04-01T10:00:00",
        "o2,c,shipped,",
        "o2,c",
        "o2,c,x,2024-04-31 10:00:00",
    ],
)
def test_invalid_purchase_timestamp_aborts_publishing(spark, tmp_path, line):
    lines = make_line_rows("orders.csv", "o1,c,shipped,2024-04-01 10:00:00", line)
    lines.append({"line_id": 9, "file_name": "customers.csv", "line_text": "c"})
    data_dir = append_rows(tmp_path / "data", csv_lines=lines)
    for publish in (publish_csv_export, publish_orders_in_time_order):
        with pytest.raises(ExportError, match="1 of the order_purchase_timestamp"):
            publish(spark, data_dir, str(tmp_path / "topics"))
    assert not (tmp_path / "topics").exists()


def test_missing_record_key_column_raises(spark, tmp_path):
    with pytest.raises(ExportError, match="no column order_id"):
        publish_export(
            write_files(tmp_path, order_items="price\n1\n"),
            FolderTopics(spark, str(tmp_path / "topics")),
        )


def test_missing_folders_and_files_are_reported(spark, tmp_path, caplog):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    with pytest.raises(FileNotFoundError):
        publish_export(str(tmp_path / "nowhere"), topics)
    export_dir = write_files(
        tmp_path / "export", customers="customer_id\nc\n", notes="a\nb\n"
    )
    assert publish_export(export_dir, topics) == [CUSTOMERS]
    assert "lacks 5 of its 6 files" in caplog.text
    assert "skipped: notes.csv" in caplog.text


def test_folder_validation_matches_lines_table_validation(spark, awkward, tmp_path):
    unpack_lines(read_lines_table(spark, awkward), str(tmp_path))
    assert_same_rows(
        validate_export(spark, str(tmp_path)), csv_export_validation(spark, awkward)
    )


def test_validation_counts_each_error_type(spark, tmp_path):
    lines = [
        "o1,c,s,2024-04-01 10:00:00,,,,",
        "",
        ",c,s,2024-04-01,n/a,,,,surplus",
        "o3,c",
    ]
    report_df = validate_export(
        spark, write_files(tmp_path, orders="\n".join([ORDERS_HEADER, *lines]))
    )
    assert rows_of(report_df.filter("record_count > 0")) == [
        ("orders.csv", 3, 1, 1, 1, 1, 2, 2)
    ]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_republished_items_round_trip(spark, request, data):
    data_dir = request.getfixturevalue(data)
    records_df = republish_lake_order_items(spark, data_dir)
    assert_same_rows(
        records_df.drop("record_value"),
        sql(data_dir, "SELECT order_id AS key, * FROM lake_order_items"),
    )
    for (payload,) in rows_of(records_df.select("record_value")):
        field_types = [
            (name, type(value)) for name, value in json.loads(payload).items()
        ]
        assert field_types == [(name, str) for name in ORDER_ITEMS.columns]


def test_republished_orders_preserve_timestamps(spark, awkward, tmp_path):
    orders_df = Lake.open(spark, awkward).orders
    topics = FolderTopics(spark, str(tmp_path))
    republish(orders_df, ORDERS, topics)
    assert_same_rows(pending_rows(topics).orders, orders_df.fillna(""))
