"""Resolve addresses to table sources and topics."""

from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.table_source import TableSource
from tallyhouse.sources.topics import FolderTopic, KafkaTopic, Topic

CATALOG_SCHEME = "catalog:"
KAFKA_SCHEME = "kafka://"


def open_data(spark: SparkSession, address: str) -> TableSource:
    """Open the table source at ``address``, either ``catalog:<namespace>`` or a data folder path."""
    if str(address).startswith(CATALOG_SCHEME):
        return Catalog(spark, address.removeprefix(CATALOG_SCHEME))
    return DataFolder(spark, address)


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic from either ``kafka://host:port[,host:port]/name[?option=value&...]`` or a directory path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address)
    location, _, query_string = address.removeprefix(KAFKA_SCHEME).partition("?")
    servers, _, topic_name = location.partition("/")
    if not servers or not topic_name:
        raise ValueError(
            f"a Kafka address has the form {KAFKA_SCHEME}host:port/topic, not {address}"
        )
    return KafkaTopic(spark, servers, topic_name, dict(parse_qsl(query_string)))
