"""Sources and sinks: the landed feed, tick text files, CSV reports, JSON documents."""

from tickstats.sources.dated_table import DatedTable
from tickstats.sources.feed import read_feed, read_feed_batches, read_table, table_path

__all__ = [
    "DatedTable",
    "read_feed",
    "read_feed_batches",
    "read_table",
    "table_path",
]
