"""Serialise rows as keyed JSON messages and publish them to topics."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import strip_whitespace
from reelmart.functions.json_cells import json_value
from reelmart.sources.layouts import Layout


@dataclass(frozen=True)
class Topic:
    """A Spark sink for records with a binary ``key`` and ``value``."""

    sink: str
    options: Mapping[str, str]

    @classmethod
    def kafka(
        cls, servers: str, name: str, producer_config: Mapping[str, str] | None = None
    ) -> "Topic":
        """Return a Kafka topic with optional producer settings like ``linger.ms``. Requires Spark's Kafka connector."""
        settings = {
            "bootstrap.servers": servers,
            "acks": "all",
            **(producer_config or {}),
        }
        return cls(
            "kafka",
            {
                "topic": name,
                **{f"kafka.{key}": value for key, value in settings.items()},
            },
        )

    @classmethod
    def folder(cls, path: str) -> "Topic":
        """Return a topic backed by a Parquet folder. It also retains each record's lineage columns."""
        return cls("parquet", {"path": path})

    @classmethod
    def at(cls, address: str) -> "Topic":
        """Parse a ``kafka://host:port,host:port/name`` URL into a topic. Any other address is treated as a folder.

        Producer settings can be passed in the query string, e.g. ``?acks=1&linger.ms=50&compression.type=zstd``.
        """
        if not address.startswith("kafka://"):
            return cls.folder(address)
        location, _, query_string = address.removeprefix("kafka://").partition("?")
        servers, _, name = location.partition("/")
        if not servers or not name:
            raise ValueError(f"expected kafka://servers/topic, not {address!r}")
        return cls.kafka(
            servers, name, dict(parse_qsl(query_string, strict_parsing=True))
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish a batch of messages, blocking until all are written."""
        to_kafka_records(messages_df).write.format(self.sink).options(
            **self.options
        ).mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic."""
        reader = spark.read.format(self.sink).options(**self.options)
        if self.sink == "kafka":
            reader = reader.option("subscribe", self.options["topic"])
        decoded_cols = {
            "message_key": F.col("key").cast("string"),
            "message_value": F.col("value").cast("string"),
        }
        return reader.load().withColumns(decoded_cols).drop("key", "value")


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Encode message_key and message_value as UTF-8 binary ``key`` and ``value`` columns."""
    encoded_cols = {
        "key": F.col("message_key").cast("binary"),
        "value": F.col("message_value").cast("binary"),
    }
    return messages_df.withColumns(encoded_cols).drop("message_key", "message_value")


def with_row_json(raw_df: DataFrame, layout: Layout, name: str) -> DataFrame:
    """Convert each raw row's cells to a JSON object keyed by header name, inferring the type of each value."""
    passthrough_cols = [
        column for column in raw_df.columns if column not in layout.cells
    ]
    trimmed_df = raw_df.selectExpr(
        *passthrough_cols,
        *[f"{strip_whitespace(cell)} AS {cell}" for cell in layout.cells],
    )
    fields = [
        f"'{json.dumps(field)}:' || {json_value(cell)}"
        for field, cell in zip(layout.header, layout.cells, strict=True)
    ]
    return trimmed_df.selectExpr(
        *passthrough_cols,
        f"'{{' || concat_ws(',', {', '.join(fields)}) || '}}' AS {name}",
    )
