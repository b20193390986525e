"""Batch and streaming analytics over stock-exchange tick feeds, built on Spark.

The library cleans and types a raw tick feed, keeps one row per event, and
derives hourly price statistics, daily movers, open-to-close quartiles per
exchange, dashboard tables, document exports and incremental or streaming
refreshes of those reports.  Every operator is a lazy ``DataFrame -> DataFrame``
function made of built-in Spark expressions, so Catalyst plans, prunes and
pushes it down like any other query.
"""

__version__ = "0.1.0"
