"""Column expressions: feed validation, typing, time buckets and ordering keys."""

from tickstats.functions.columns import (
    document_id,
    exact_mean,
    exchange_of,
    hour_of,
    hour_start,
    offset_in_hour,
    order_key,
    parse_trade_date,
    price_of,
    seq_of_key,
    symbol_of,
    tick_timestamp,
    trade_date_of,
)
from tickstats.functions.validation import (
    REJECT_REASONS,
    date_is_valid,
    id_is_valid,
    price_is_valid,
    reject_reason,
    time_is_valid,
)

__all__ = [
    "REJECT_REASONS",
    "date_is_valid",
    "document_id",
    "exact_mean",
    "exchange_of",
    "hour_of",
    "hour_start",
    "id_is_valid",
    "offset_in_hour",
    "order_key",
    "parse_trade_date",
    "price_is_valid",
    "price_of",
    "reject_reason",
    "seq_of_key",
    "symbol_of",
    "tick_timestamp",
    "time_is_valid",
    "trade_date_of",
]
