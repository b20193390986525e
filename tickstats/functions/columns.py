"""Column expressions shared by the operators: typing, keys and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstats.functions.validation import DATE_FORMAT, ID_PATTERN, price_text
from tickstats.schema import PRICE_TYPE

# Ordering keys pack (ts, seq) into one exact number so that "latest tick by
# ts, then seq" is a plain max over a decimal, which hash aggregation handles.
_SEQ_SPAN = "100000000000000000000"  # 10^20 > every shifted seq
_SEQ_SHIFT = "9223372036854775808"  # 2^63 maps any long onto [0, 2^64)
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbol_of(id_: str | Column = "id") -> Column:
    """Text before the last dot of an instrument id."""
    return F.regexp_extract(_col(id_), ID_PATTERN, 1)


def exchange_of(id_: str | Column = "id") -> Column:
    """Text after the last dot of an instrument id."""
    return F.regexp_extract(_col(id_), ID_PATTERN, 2)


def price_of(last: str | Column = "last") -> Column:
    """The price text as an exact decimal."""
    return price_text(last).try_cast(PRICE_TYPE)


def tick_timestamp(
    trading_date: str | Column = "trading_date", trading_time: str | Column = "trading_time"
) -> Column:
    """Date and clock time joined into a timestamp without time zone."""
    d, t = _col(trading_date), _col(trading_time)
    return F.try_make_timestamp_ntz(
        F.substring(d, 7, 4).cast("int"),
        F.substring(d, 4, 2).cast("int"),
        F.substring(d, 1, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 6).cast("decimal(8,6)"),
    )


def trade_date_of(ts: str | Column = "ts") -> Column:
    return _col(ts).cast("date")


def hour_of(ts: str | Column = "ts") -> Column:
    return F.hour(_col(ts)).cast("int")


def parse_trade_date(text: str | Column) -> Column:
    """A ``dd-MM-yyyy`` date string as a date, null when it is not a real date."""
    return F.try_to_date(_col(text), DATE_FORMAT)


def hour_start(trade_date: str | Column = "trade_date", hour: str | Column = "hour") -> Column:
    """Midnight of the trade date plus ``hour`` hours, without time zone."""
    return F.timestamp_add("HOUR", _col(hour), _col(trade_date).cast("timestamp_ntz"))


def offset_in_hour(ts: str | Column = "ts") -> Column:
    """Minute, second and millisecond of a timestamp as ``mm:ss.SSS``."""
    return F.date_format(_col(ts), "mm:ss.SSS")


def order_key(ts: str | Column = "ts", seq: str | Column = "seq") -> Column:
    """An exact number ordered like ``(ts, seq)``.

    The key is the timestamp in microseconds times 10^20 plus the sequence
    number shifted to be non-negative; it fits a DECIMAL(38,0).
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {_sql(ts)})")
    return (
        micros.cast("decimal(38,0)") * F.expr(f"CAST('{_SEQ_SPAN}' AS DECIMAL(38,0))")
        + (_col(seq).cast("decimal(20,0)") + F.expr(f"CAST('{_SEQ_SHIFT}' AS DECIMAL(20,0))"))
    ).cast("decimal(38,0)")


def seq_of_key(key: str | Column) -> Column:
    """The sequence number packed into an :func:`order_key`."""
    span = F.expr(f"CAST('{_SEQ_SPAN}' AS DECIMAL(38,0))")
    shift = F.expr(f"CAST('{_SEQ_SHIFT}' AS DECIMAL(20,0))")
    return (F.pmod(_col(key), span) - shift).cast("bigint")


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("order_key takes column names")


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """An exact decimal sum divided by a count, as a double."""
    return _col(total).cast("double") / _col(count)


def document_id(*parts: Column) -> Column:
    """A composite document key: the parts joined with ':'."""
    return F.concat_ws(":", *parts)


def document_id_part(doc_id: str | Column, index: int) -> Column:
    """The ``index``-th (1-based) part of a ':'-joined document key, null when absent."""
    return F.split_part(_col(doc_id), F.lit(":"), F.lit(index))
