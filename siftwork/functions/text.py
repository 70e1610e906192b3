"""Column expressions for cleaning text and normalizing missing values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel strings that represent a missing value.
BLANKS = ("", " ")
NULL_SENTINELS = ("", " ", "None")

# Role markers on a committee roster, in removal order.
ROLE_MARKERS = ("(ex officio)", "(Chair)", "ex officio)", "(Chair")

_SPACE = r"[\s\x1c-\x1f]"
_OUTER_SPACE = rf"(?U)\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z"
_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"
_XML_SPECIAL_CHARS = r'[\x00-\x1f&<>"\x{fffe}\x{ffff}]'
_XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including the non-breaking spaces that ``trim`` leaves."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def strip_markers(text: Column, markers: Sequence[str] = ROLE_MARKERS) -> Column:
    """Trim whitespace, then remove all occurrences of each marker in order."""
    text = trim_space(text)
    for marker in markers:
        text = F.replace(text, F.lit(marker))
    return text


def absolute_url(origin: Column, href: Column) -> Column:
    """Prepend the site's origin to a link, without further URL resolution."""
    return F.concat(origin, href)


def sentinels_to_null(
    text: Column, sentinels: Sequence[str] = NULL_SENTINELS
) -> Column:
    """Replace values that exactly match one of ``sentinels`` with null."""
    return F.when(~text.isin(list(sentinels)), text)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since ``max`` treats NaN as greater than any other number."""
    return F.when(~F.isnan(number), number)


def differs(left: Column, right: Column) -> Column:
    """Return whether two values differ. Null is treated as different from every value, including null."""
    return F.coalesce(left != right, F.lit(True))


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def words(text: Column) -> Column:
    """Tokenize text into distinct lowercase words, defined as runs of letters."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
    )


def xml_safe(text: Column) -> Column:
    """Remove characters that are invalid in XML 1.0."""
    return F.regexp_replace(text, _INVALID_XML_CHARS, "")


def xml_attribute(text: Column) -> Column:
    """Escape text for a double-quoted XML attribute so that parsing preserves it, including tabs and line breaks."""
    escaped = xml_safe(text)
    for character, escape in _XML_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return F.when(text.rlike(_XML_SPECIAL_CHARS), escaped).otherwise(text)
