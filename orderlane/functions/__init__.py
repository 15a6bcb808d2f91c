"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from orderlane.functions.labels import display_average, display_count, display_label
from orderlane.functions.payload import (
    PAYLOAD_TEXT_SCHEMA,
    decoded_payload_columns,
    is_single_json_object,
    payload_struct,
    to_decimal2,
    to_whole_int,
)
from orderlane.functions.status import event_status, status_from_rank, status_rank
from orderlane.functions.times import is_valid_time_text, parse_time

__all__ = [
    "PAYLOAD_TEXT_SCHEMA",
    "decoded_payload_columns",
    "display_average",
    "display_count",
    "display_label",
    "event_status",
    "is_single_json_object",
    "is_valid_time_text",
    "parse_time",
    "payload_struct",
    "status_from_rank",
    "status_rank",
    "to_decimal2",
    "to_whole_int",
]
