"""Kafka connector options (no broker is reachable here, so only the options are checked)."""

import json

import pytest

from tidemark.sources import topics


def test_offsets_json_uses_partition_keys_as_text():
    assert json.loads(topics.offsets_json({"chat-en": {0: 23, 1: -2}})) == {"chat-en": {"0": 23, "1": -2}}


def test_subscription_options():
    opts = topics._kafka_options("b1:9092,b2:9092", topics=["chat-en", "chat-intl"])
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "chat-en,chat-intl"}
    assert topics._kafka_options("b:9092", pattern="chat-.*")["subscribePattern"] == "chat-.*"
    assigned = topics._kafka_options("b:9092", assign={"chat-en": [0, 2]})
    assert json.loads(assigned["assign"]) == {"chat-en": [0, 2]}
    with pytest.raises(ValueError):
        topics._kafka_options("b:9092", topics=["a"], pattern="a.*")
    with pytest.raises(ValueError):
        topics._kafka_options("b:9092")


def test_streaming_topic_writer_requires_a_checkpoint(spark):
    sdf = spark.readStream.format("rate").load()
    with pytest.raises(ValueError):
        topics.kafka_stream_writer(sdf, "b:9092", "", "copy")
