"""Parsing and formatting of local timestamps with second precision, such as ``2025-03-09T14:05:00``."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate, when

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse a timestamp without time zone conversion; null unless it is valid and matches ``TIME_FORMAT`` exactly."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(time: Column) -> Column:
    """Format a ``timestamp_ntz`` column as a string, truncated to seconds.

    ``date_format`` would convert through the session time zone and shift timestamps in a daylight-saving gap.
    """
    return translate(substring_index(time.cast("string"), ".", 1), " ", "T")
