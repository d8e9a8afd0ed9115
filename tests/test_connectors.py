"""Tests for landing file formats, Kafka records and JDBC tables."""

from datetime import UTC, datetime
from decimal import Decimal
from unittest.mock import Mock, PropertyMock, patch

import pytest
from pyspark.sql.functions import lit, spark_partition_id, unix_millis

from tests.support import plain_market
from tests.support.data import assert_same_rows, create_df, read_folder, collect_rows
from tickerloom.cli import main
from tickerloom.jobs.cycle import Broker
from tickerloom.schemas import DAILY_BARS, FEED_FETCHES, MEASURES, QUOTE_MESSAGES
from tickerloom.session import (
    TUNING_SETTINGS,
    materialize,
    configure_session,
    get_shared_dir,
)
from tickerloom.sources.databases import DatabaseTable
from tickerloom.sources.topics import KafkaTopics, from_kafka_records, to_kafka_records


@pytest.fixture
def database(spark, tmp_path):
    """Yield the JDBC URL of an in-memory Derby database and a function that executes SQL on it."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    yield url, connection.createStatement().execute
    connection.close()


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_batch_and_streaming_text_reads_use_declared_schema(
    spark, warehouse, file_format
):
    fetch = {
        "fetch_id": 2**40,
        "feed_url": "007",
        "fetched_at": datetime(2025, 3, 30, 2, 30),
    }
    rows = [fetch | {"body": '<rss version="2.0">\n  <title>é, a</title>\n</rss>'}]
    path = warehouse.path(f"{FEED_FETCHES.name}.{file_format}")
    create_df(spark, FEED_FETCHES, rows).write.save(
        path, file_format, header=True, escape='"'
    )
    assert collect_rows(warehouse.read(FEED_FETCHES)) == rows
    writer = warehouse.stream(FEED_FETCHES).writeStream.trigger(availableNow=True)
    writer.start(format="memory", queryName=f"landed_{file_format}").awaitTermination()
    assert collect_rows(spark.table(f"landed_{file_format}")) == rows


def test_kafka_record_round_trip_preserves_bytes_and_timestamp(spark):
    logged_at = datetime(2025, 3, 30, 2, 30, 0, 125_000)
    message = {
        "topic": "t",
        "partition_id": 3,
        "msg_offset": 2**40,
        "logged_at": logged_at,
    }
    rows = [
        message | {"msg_key": key, "payload": text}
        for key, text in [("É", "{}"), (None, None)]
    ]
    records = to_kafka_records(create_df(spark, QUOTE_MESSAGES, rows))
    key, millis = records.select("key", unix_millis("timestamp")).dropna().first()
    assert (key, millis) == (
        "É".encode(),
        logged_at.replace(tzinfo=UTC).timestamp() * 1000,
    )
    delivered = records.withColumns({"partition": lit(3), "offset": lit(2**40)})
    assert_same_rows(collect_rows(from_kafka_records(delivered)), rows)


def test_kafka_topics_read_from_earliest_offset_and_use_bootstrap_servers(spark):
    # The broker address is fake; the connector's reader and writer are mocked.
    session = Mock(**{"sparkContext.defaultParallelism": 4})
    Broker.kafka("broker.test:9092").news.subscribe(session)
    session.readStream.format.assert_called_once_with("kafka")
    options = session.readStream.format().options.call_args.kwargs
    assert options["kafka.bootstrap.servers"] == "broker.test:9092"
    assert options["subscribe"] == "topic_actualites_finance,topic_evenements_mondiaux"
    assert options["startingOffsets"] == "earliest"

    messages = create_df(spark, QUOTE_MESSAGES, [])
    writer = Mock()
    with patch.object(type(messages), "write", PropertyMock(return_value=writer)):
        KafkaTopics("broker.test:9092", ["t"]).publish(messages)
    writer.format.assert_called_once_with("kafka")
    writer.format().option.assert_called_once_with(
        "kafka.bootstrap.servers", "broker.test:9092"
    )


def test_tuning_settings_are_not_applied_to_external_session(spark):
    session = configure_session(spark.newSession())
    assert all(session.conf.get(name, None) is None for name in TUNING_SETTINGS)


def test_arrow_batch_size_is_limited_for_wide_rows_in_external_session(spark):
    def get_first_ids(batches):
        return (batch.select(["id"]).slice(0, 1) for batch in batches)

    ids_df = configure_session(spark.newSession()).range(0, 3000, 1, 1)
    wide_df = ids_df.selectExpr("id", "repeat('x', 10000) AS body")
    starts = [row.id for row in wide_df.mapInArrow(get_first_ids, "id long").collect()]
    assert max(end - start for start, end in zip(starts, [*starts[1:], 3000])) <= 500


def test_jdbc_measures_rebuild_preserves_primary_key(spark, odd_dir, database):
    url, execute = database
    for dataset in (DAILY_BARS, MEASURES):
        columns = ", ".join(
            f'"{name.upper()}" {dtype}' for name, dtype in dataset.columns.items()
        )
        columns = columns.replace("string", "varchar(16)")
        execute(
            f"CREATE TABLE {dataset.name} ({columns}, PRIMARY KEY (symbol, trade_date))"
        )
    measures = DatabaseTable(url, MEASURES.name)
    assert measures.read(spark, MEASURES, "trade_date").isEmpty()
    bars = read_folder(odd_dir).daily_bars
    main(["export", DAILY_BARS.name, "--warehouse", odd_dir, "--jdbc-url", url])
    for _ in range(2):
        main(["rebuild-measures", "--warehouse", odd_dir, "--jdbc-url", url])
    stored_df = measures.read(spark, MEASURES, "trade_date", connections=4)
    assert stored_df.select(spark_partition_id()).distinct().count() == 4
    assert_same_rows(collect_rows(stored_df), plain_market.measures(bars))
    duplicate_df = create_df(
        spark, MEASURES, [bars[0] | {"sma_20": Decimal(1), "trend": ""}]
    )
    with pytest.raises(Exception, match="duplicate key"):
        duplicate_df.write.jdbc(url, MEASURES.name, mode="append")


def test_materialize_uses_configured_checkpoint_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    cluster = Mock(**{"conf.get.return_value": None})
    cluster.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster)
