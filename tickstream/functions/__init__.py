"""Column expressions shared by the operators."""

from tickstream.functions.payload import json_profile, utf8_text
from tickstream.functions.timecols import (
    utc_date,
    utc_hour,
    utc_hour_of_day,
    utc_minute,
    seconds_between,
)

__all__ = [
    "json_profile",
    "utf8_text",
    "utc_date",
    "utc_hour",
    "utc_hour_of_day",
    "utc_minute",
    "seconds_between",
]
