"""Cleaning of text fields exported by the ordering and courier apps.

Three spellings mean "missing" in these exports: NULL, an empty string and the
word ``null``. Values are compared after trimming white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer list elements: optional sign, then digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Decimal numbers as couriers type them: "23", "23.4", "23.", ".4".
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# The one timestamp layout the courier app writes.
PICKUP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


# Characters trimmed as white space: space, tab, newline, carriage return, form
# feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_missing(c: Column) -> Column:
    """True for NULL, '' and 'null' after trimming."""
    s = strip_ws(c)
    return c.isNull() | s.isin("", "null")


def id_list_elements(c: Column) -> Column:
    """Split a comma separated list and trim every element."""
    return F.transform(F.split(c, ","), strip_ws)


# A list of short whole numbers (at most nine digits, so each fits an INT),
# separated by commas with optional white space around every element.
SHORT_ID_LIST = r"^\s*[+-]?[0-9]{1,9}\s*(,\s*[+-]?[0-9]{1,9}\s*)*$"


def id_list_readable(c: Column) -> Column:
    """True when the list is missing or every element is a whole number that fits an INT.

    Almost every list matches one regular expression; only the rest are split
    and checked element by element.
    """
    exact = F.forall(id_list_elements(c), lambda x: x.rlike(WHOLE_NUMBER) & x.try_cast("int").isNotNull())
    return is_missing(c) | F.when(c.rlike(SHORT_ID_LIST), F.lit(True)).otherwise(exact)


def id_list(c: Column) -> Column:
    """Parse a modifier or recipe list to ARRAY<INT>; missing lists become NULL.

    Written order and repeats are kept. Callers check ``id_list_readable`` first;
    an unreadable element becomes NULL inside the array.
    """
    return F.when(~is_missing(c), F.split(strip_ws(c), r"\s*,\s*").try_cast("array<int>"))


def distance_text(c: Column) -> Column:
    """Distance text with white space and a trailing 'km' removed."""
    return F.regexp_replace(F.regexp_replace(c, r"\s", ""), "km$", "")


def distance_readable(c: Column) -> Column:
    """True when the distance text reads as a decimal number."""
    return distance_text(c).rlike(DECIMAL_NUMBER)


def parse_distance(c: Column) -> Column:
    """'23.4km', '23.4 km', '23.4 ' -> 23.4; missing or unreadable -> NULL."""
    return F.when(~is_missing(c) & distance_readable(c), distance_text(c).try_cast("double"))


def duration_digits(c: Column) -> Column:
    """Every digit of the duration text, in order."""
    return F.regexp_replace(c, "[^0-9]", "")


def parse_duration(c: Column) -> Column:
    """Whole minutes from every digit of the text ('25mins' -> 25); no digit -> NULL."""
    digits = duration_digits(c)
    return F.when(~is_missing(c) & (digits != ""), digits.try_cast("int"))


def duration_readable(c: Column) -> Column:
    """True when the duration text holds a digit and fits an INT."""
    return parse_duration(c).isNotNull()


def parse_pickup(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' -> TIMESTAMP_NTZ; anything else -> NULL."""
    s = strip_ws(c)
    return F.when(~is_missing(c) & s.rlike(PICKUP_LAYOUT), s.try_cast("timestamp_ntz"))


def pickup_readable(c: Column) -> Column:
    """True when the pickup text is a valid 'YYYY-MM-DD HH:MM:SS' timestamp."""
    return parse_pickup(c).isNotNull()


def clean_text(c: Column) -> Column:
    """NULL when missing, else the text unchanged."""
    return F.when(~is_missing(c), c)
