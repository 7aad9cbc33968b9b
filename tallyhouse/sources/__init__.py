"""Data sources and sinks: data folders, stored tables, topics, databases and the Spark catalog."""

from tallyhouse.sources.addresses import open_data, open_topic
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.table_source import TableSource
from tallyhouse.sources.topics import ConsoleSink, FolderTopic, KafkaTopic, Sink, Topic

__all__ = [
    "Catalog",
    "ConsoleSink",
    "DataFolder",
    "FolderTopic",
    "KafkaTopic",
    "Sink",
    "StoredTable",
    "TableSource",
    "Topic",
    "open_data",
    "open_topic",
]
