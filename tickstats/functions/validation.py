"""Validation rules for raw feed fields, as Spark column expressions.

A feed row is a valid tick when its id has text on both sides of its last dot,
its price is a plain decimal number, its date is a real ``dd-MM-yyyy`` date and
its time is ``HH:mm:ss.SSS`` on a 24-hour clock.  Rejected rows carry the first
rule they break, in the order listed in :data:`REJECT_REASONS`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the accepted field forms.
ID_PATTERN = r"(?s)^(.+)[.]([^.]+)\z"
PRICE_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}\z"
DATE_FORMAT = "dd-MM-yyyy"
HEADER_ID = "ID"

# Reasons a row is rejected, in the order they are checked.
REJECT_REASONS = ("header", "bad_id", "no_payload", "bad_price", "bad_date", "bad_time")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_text(last: str | Column = "last") -> Column:
    """The price text with surrounding spaces removed."""
    return F.trim(_col(last))


def id_is_valid(id_: str | Column = "id") -> Column:
    return F.coalesce(_col(id_).rlike(ID_PATTERN), F.lit(False))


def price_is_valid(last: str | Column = "last") -> Column:
    text = price_text(last)
    return F.coalesce(
        text.rlike(PRICE_PATTERN) & text.try_cast("decimal(18,6)").isNotNull(), F.lit(False)
    )


def date_is_valid(trading_date: str | Column = "trading_date") -> Column:
    d = _col(trading_date)
    return F.coalesce(
        d.rlike(DATE_PATTERN) & F.try_to_date(d, DATE_FORMAT).isNotNull(), F.lit(False)
    )


def time_is_valid(trading_time: str | Column = "trading_time") -> Column:
    return F.coalesce(_col(trading_time).rlike(TIME_PATTERN), F.lit(False))


def reject_reason(
    id_: str | Column = "id",
    last: str | Column = "last",
    trading_time: str | Column = "trading_time",
    trading_date: str | Column = "trading_date",
) -> Column:
    """The first rule a raw row breaks, or null for a valid tick."""
    no_payload = _col(last).isNull() & _col(trading_time).isNull() & _col(trading_date).isNull()
    return (
        F.when(_col(id_) == F.lit(HEADER_ID), F.lit("header"))
        .when(~id_is_valid(id_), F.lit("bad_id"))
        .when(no_payload, F.lit("no_payload"))
        .when(~price_is_valid(last), F.lit("bad_price"))
        .when(~date_is_valid(trading_date), F.lit("bad_date"))
        .when(~time_is_valid(trading_time), F.lit("bad_time"))
    )
