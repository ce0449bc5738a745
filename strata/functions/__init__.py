"""Column expressions: envelope decode and encode, money, time."""

from strata.functions.envelope import (
    ENVELOPE_HEADER,
    RAW_LOG_COLUMNS,
    RAW_LOG_SCHEMA,
    chosen_image,
    decoded_columns,
    encode_envelope,
    millis_to_timestamp,
    utc_date_of_millis,
)
from strata.functions.money import (
    MONEY,
    average_money,
    cents_to_money,
    ratio_half_up,
    share_pct,
    to_cents,
)

__all__ = [
    "ENVELOPE_HEADER", "RAW_LOG_COLUMNS", "RAW_LOG_SCHEMA", "chosen_image", "decoded_columns",
    "encode_envelope", "millis_to_timestamp", "utc_date_of_millis",
    "MONEY", "average_money", "cents_to_money", "ratio_half_up", "share_pct", "to_cents",
]
