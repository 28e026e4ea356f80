from unittest.mock import MagicMock

import pytest
from matinee.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.rows import NOW, values


def test_publish_is_idempotent_and_assigns_unique_partition_offsets(spark, topic):
    assert topic.read().isEmpty()
    messages_df = spark.range(0, 6, 1, 2).selectExpr(
        "CAST(CAST(id AS string) AS binary) AS value"
    )
    for name in ("first", "second", "first"):
        topic.publish(messages_df, name)
    partition_offsets = values(topic.read(), "topic_partition", "topic_offset")
    assert len(partition_offsets) == len(set(partition_offsets)) == 12


def test_open_topic_parses_kafka_urls_and_paths(spark, tmp_path):
    assert open_topic(spark, "kafka://a:1,b:2/events") == KafkaTopic(
        spark, "a:1,b:2", "events"
    )
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    with pytest.raises(ValueError, match="<servers>/<name>"):
        open_topic(spark, "kafka://a:1")


def test_kafka_subscribe_starts_at_latest_offsets_and_limits_batch_size():
    mock_spark = MagicMock()
    KafkaTopic(mock_spark, "broker:9092", "events", max_batch_messages=500).subscribe(
        progress=None
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_spark.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 500,
    }


def test_kafka_publish_writes_only_value_column():
    mock_df = MagicMock()
    KafkaTopic(None, "broker:9092", "events").publish(mock_df, "name")
    mock_df.select.assert_called_once_with("value")
    mock_df.select().write.format.assert_called_once_with("kafka")
    options = mock_df.select().write.format().options
    options.assert_called_once_with(
        topic="events", **{"kafka.bootstrap.servers": "broker:9092"}
    )
    options().save.assert_called_once_with()


def test_kafka_read_maps_records_to_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = spark.createDataFrame([(None, b"{}", 3, 17, NOW)], schema)
    mock_spark = MagicMock()
    options = mock_spark.read.format.return_value.options
    options.return_value.load.return_value = kafka_df
    assert values(KafkaTopic(mock_spark, "broker:9092", "events").read()) == [
        (17, 3, NOW, b"{}")
    ]
    mock_spark.read.format.assert_called_once_with("kafka")
    assert options.call_args.kwargs["subscribe"] == "events"
