"""Feed rows with a fault that can be read in only one way.

An id may differ from a known one in case or outer spaces, a price may have a decimal
comma, and a date may be written year first.  Such rows would be rejected, or filed
under an instrument that doesn't exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.validation import date_is_valid, price_is_valid, reject_reason
from tickstats.operators.ingest import content_order, first_valid_ticks_sql, typed_ticks

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def repair_feed_rows(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """One typed tick per event that only a repair makes sound, with ``repairs``, the names of those it needed.

    A sound row is a valid tick of a known instrument; events that have one are left out.
    An id is only repaired if a single known id matches it.  Of several rows that can be
    repaired the first to arrive counts; rows that tie are ordered by content.  Besides ``repairs``
    the columns are those of the tick table.
    """
    def id_key(name: str):
        return F.lower(F.trim(name)).alias("id_key")

    known = instruments.groupBy(id_key("instrument_id")).agg(F.collect_set("instrument_id").alias("ids"))
    rows = feed.select("*", id_key("id")).join(known, "id_key").withColumn("known", F.expr("array_contains(ids, id)"))
    is_sound = F.col("known") & reject_reason().isNull()
    sound = rows.filter(is_sound).select("seq")

    date = F.col("trading_date")
    turned = F.concat_ws("-", F.substring(date, 9, 2), F.substring(date, 6, 2), F.substring(date, 1, 4))
    faults = F.array_compact(
        F.array(
            F.when(~F.col("known"), "id"), F.when(~price_is_valid("last"), "price"), F.when(~date_is_valid("trading_date"), "date")
        )
    )
    mended = rows.filter(~is_sound & (F.col("known") | (F.size("ids") == 1))).select(
        "seq", "received_at", "batch_id", "sec_type", "trading_time",
        F.when(F.col("known"), F.col("id")).otherwise(F.col("ids")[0]).alias("id"),
        F.when(price_is_valid("last"), F.col("last")).otherwise(F.translate("last", ",", ".")).alias("last"),
        F.when(date.rlike(ISO_DATE_PATTERN), turned).otherwise(date).alias("trading_date"),
        faults.alias("repairs"),
    ).filter(reject_reason().isNull())
    payload = F.struct("id", "sec_type", "last", "trading_time", "trading_date", "batch_id", "repairs").alias("row")
    first = F.min(F.struct("received_at", "batch_id", *content_order(), payload)).getField("row")
    return typed_ticks(mended.join(sound, "seq", "left_anti").groupBy("seq").agg(first.alias("row")).select("seq", "row.*"))


# DuckDB SQL over views ``tick_feed`` and ``instruments``: an event's first valid row after all
# repairs, sound ones first, so what remains with repairs had no sound row.
REPAIR_FEED_ROWS_SQL = first_valid_ticks_sql(
    r"""
  SELECT f.* REPLACE (
           coalesce(i.instrument_id, only_one.instrument_id) AS id, replace(last, ',', '.') AS last,
           CASE WHEN regexp_matches(trading_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\z')
                THEN trading_date[9:10] || '-' || trading_date[6:7] || '-' || trading_date[1:4] ELSE trading_date END AS trading_date),
         list_filter([CASE WHEN i.instrument_id IS NULL THEN 'id' END, CASE WHEN contains(last, ',') THEN 'price' END,
                      CASE WHEN regexp_matches(trading_date, '^[0-9]{4}-') THEN 'date' END], lambda x: x IS NOT NULL) AS repairs
  FROM tick_feed f
  LEFT JOIN (SELECT DISTINCT instrument_id FROM instruments) i ON f.id = i.instrument_id
  LEFT JOIN (SELECT lower(trim(instrument_id, ' ')) AS k, min(instrument_id) AS instrument_id
             FROM instruments GROUP BY 1 HAVING count(DISTINCT instrument_id) = 1) only_one ON lower(trim(f.id, ' ')) = k
  WHERE coalesce(i.instrument_id, only_one.instrument_id) IS NOT NULL""",
    "len(repairs) > 0, received_at, batch_id",
) + "SELECT seq, instrument_id, sec_type, price, ts, repairs FROM ticks WHERE len(repairs) > 0"
