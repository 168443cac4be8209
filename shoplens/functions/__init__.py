"""Column expressions shared by batch and streaming jobs (all JVM-side built-ins)."""

from shoplens.functions.calendar import (
    epoch_ms_to_timestamp, utc_date_of_ms, utc_hour_of_ms, utc_minute_text_of_ms,
)
from shoplens.functions.json_typing import (
    decode_object, is_json_object, json_kind, json_long, json_string,
)
from shoplens.functions.text import (
    is_plain_decimal, is_digits, parse_plain_decimal, is_exact_datetime_text,
)
