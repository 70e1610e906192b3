"""Column expressions for normalizing recorded search queries and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default date for searches that ran before timestamps were recorded.
DEFAULT_QUERY_DAY = "2022-10-10"

# Replacements applied to a request URL, in order, and the pagination parameter at which it is truncated.
QUERY_REWRITES = (("%22", '"'), ('"', ""), ("%3A", ":"))
PAGE_PARAMETER = "&page"

_ISO_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"


def normalize_query(url: Column) -> Column:
    """Normalize a search URL by removing quotes and pagination and decoding colons. Nothing else is decoded."""
    for old, new in QUERY_REWRITES:
        url = F.replace(url, F.lit(old), F.lit(new))
    return F.substring_index(url, PAGE_PARAMETER, 1)


def parse_timestamp(text: Column, default: str = DEFAULT_QUERY_DAY) -> Column:
    """Parse an ISO date or timestamp without a time zone. Null input uses ``default``; malformed input returns null."""
    text = F.coalesce(text, F.lit(default))
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
