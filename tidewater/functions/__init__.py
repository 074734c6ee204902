"""Column expressions: quality rules, calendar parts, text typing, signatures, size labels."""

from tidewater.functions.calendar import calendar_columns, event_timestamp
from tidewater.functions.sizes import human_size

__all__ = [
    "calendar_columns",
    "event_timestamp",
    "human_size",
]
