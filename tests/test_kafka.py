"""Tests for the options and records passed to Spark's Kafka connector, and the handling of the rows it returns.

No broker is required: a Python data source with the connector's schema captures written records and replays them
as a stream.
"""

import json
import pickle
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from cartlake.entities import ORDERS, SELLERS
from cartlake.plans.export.publishing import publish_export
from cartlake.sources.topics import RECORD_SCHEMA, KafkaTopics, open_topics
from cartlake.streaming.ingestion import Ingestion
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    at,
    create_df,
    rows_of,
    settings,
)

SENT_AT = at("2024-01-01")
OUTGOING_SCHEMA = "publish_position long, record_key string, record_value string"


@pytest.fixture
def senders(tmp_path):
    """Return a function that loads the options and rows written by each task so far, in task start order."""
    return lambda: [
        pickle.loads(path.read_bytes()) for path in sorted(tmp_path.glob("task-*"))
    ]


@pytest.fixture
def topics(spark, tmp_path, senders, monkeypatch):
    class FakeKafkaReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            headers = next(
                (row.get("headers") for task in senders() for row in task["rows"]), None
            )
            yield b"key", json.dumps(self.options).encode(), self.options[
                "subscribe"
            ], 2, 40, SENT_AT, 0, headers

        def write(self, rows):
            task_output = {
                "options": self.options,
                "rows": [row.asDict(recursive=True) for row in rows],
            }
            Path(tmp_path, f"task-{TaskContext.get().taskAttemptId():09d}").write_bytes(
                pickle.dumps(task_output)
            )
            return WriterCommitMessage()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.topic = options["subscribe"]

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            sent_rows = [
                row
                for task in senders()
                if task["options"]["topic"] == self.topic
                for row in task["rows"]
            ]
            records = [
                (
                    None,
                    row["value"].encode(),
                    self.topic,
                    row["partition"],
                    offset,
                    SENT_AT,
                    0,
                    None,
                )
                for offset, row in enumerate(sent_rows)
            ]
            return iter(records[start["offset"] :]), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.read(start)[0])[: end["offset"] - start["offset"]])

    class Connector(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                "timestampType int, headers array<struct<key: string, value: binary>>"
            )

        def reader(self, schema):
            return FakeKafkaReaderWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaReaderWriter(self.options)

    spark.dataSource.register(Connector)
    monkeypatch.setattr(KafkaTopics, "connector", Connector.name())
    return open_topics(
        spark, "kafka://one.invalid:9092,two.invalid:9092", {"kafka.client.id": "test"}
    )


def test_reads_topic_from_earliest_offset(spark, topics):
    records_df = topics.read(SELLERS)
    assert records_df.dtypes == create_df(spark, [], RECORD_SCHEMA).dtypes
    ((*metadata, options),) = rows_of(records_df)
    assert metadata == [40, 2, SENT_AT, b"key"]
    assert json.loads(options) == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.client.id": "test",
        "subscribe": "sellers",
        "startingoffsets": "earliest",
        "includeheaders": "true",
        "maxrecordsperpartition": "1000000",
    }


def test_ingestion_resumes_from_last_offset(spark, topics, tmp_path):
    for seller_ids in (["s1", "s2"], ["s3"], []):
        records = [
            (n, None, json.dumps({"seller_id": seller_id}))
            for n, seller_id in enumerate(seller_ids)
        ]
        topics.write(SELLERS, create_df(spark, records, OUTGOING_SCHEMA))
        lake = Ingestion(topics, str(tmp_path / "lake")).catch_up([SELLERS])
    assert_same_rows(lake.sellers.select("seller_id"), [("s1",), ("s2",), ("s3",)])


def test_republished_record_keeps_original_timestamp(spark, topics):
    original_ts = at("2020-02-02 10:00:00.000001")
    topics.write(
        SELLERS,
        create_df(
            spark,
            [(0, None, "{}", original_ts)],
            f"{OUTGOING_SCHEMA}, msg_time timestamp",
        ),
    )
    assert rows_of(topics.read(SELLERS).select("msg_time")) == [(original_ts,)]


def test_each_partition_is_written_in_order_by_one_task_at_a_time(
    spark, topics, senders, tmp_path
):
    lines = [f"o{n},c,created,2024-04-{30 - n:02d} 00:00:00" for n in range(30)]
    (tmp_path / "orders.csv").write_text("\n".join([",".join(ORDERS.columns), *lines]))
    (tmp_path / "sellers.csv").write_text(
        "\n".join(["seller_id", *map(str, range(30))])
    )
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "3"}):
        publish_export(str(tmp_path), topics)

    order_batches, seller_batches = (
        [task["rows"] for task in senders() if task["options"]["topic"] == topic]
        for topic in ("orders", "sellers")
    )
    assert len(order_batches) > 3 and all(
        len({row["partition"] for row in rows}) <= 1 for rows in order_batches
    )
    for partition in range(3):
        expected = [
            key
            for key in (f"o{n}" for n in reversed(range(30)))
            if zlib.crc32(key.encode()) % 3 == partition
        ]
        assert [
            row["key"]
            for rows in order_batches
            for row in rows
            if row["partition"] == partition
        ] == expected
    assert [
        int(json.loads(row["value"])["seller_id"])
        for rows in seller_batches
        for row in rows
    ] == list(range(30))
