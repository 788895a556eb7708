"""Column expressions that read fields out of raw access-log lines.

Only a line's first field (the client host), its last field (the response
size), the bracketed request time and the field before the size (the HTTP
status) are ever read. Nothing else about the line's layout is required, so
Common and Combined Log Format lines, and broken ones, all go through the
same expressions; each field is null when it cannot be read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import starts_with_letter

# A response size: '-' for none, else an optional sign and ASCII digits.
# '\z' is used instead of '$', which would accept a trailing CR or LF.
SIZE_DIGITS_PATTERN = r"^[+-]?[0-9]+\z"

# The text between the first '[' and the next ']'.
BRACKET_PATTERN = r"^[^\[]*\[([^\]]*)\]"

# Request time inside the brackets, e.g. 01/Nov/2026:10:00:40 +0000.
REQUEST_TIME_FORMAT = "d/MMM/yyyy:H:m:s Z"
REQUEST_TIME_PATTERN = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}(:[0-9]{2}){3} [+-][0-9]{4}$"

# The status field: exactly three ASCII digits between the second-to-last and
# the last space.
STATUS_PATTERN = r" ([0-9]{3}) [^ ]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_present(line: Column | str) -> Column:
    """The host check: the line has a space and does not start with one."""
    return F.coalesce(F.instr(_col(line), " ") > 1, F.lit(False))


def host(line: Column | str) -> Column:
    """Text before the first space; null without a space or with a leading one."""
    return F.when(host_present(line), F.substring_index(_col(line), " ", 1))


def domain(host_col: Column | str) -> Column:
    """Text after the host's second-to-last dot (the whole host with fewer
    than two dots); null unless the host starts with a letter."""
    h = _col(host_col)
    return F.when(starts_with_letter(h), F.substring_index(h, ".", -2))


def size_field(line: Column | str) -> Column:
    """Text after the last space, or the whole line when it has none."""
    return F.substring_index(_col(line), " ", -1)


def size_ok(line: Column | str) -> Column:
    """The size check: the last field is '-' or a signed ASCII integer of
    any length. False for a null line."""
    f = size_field(line)
    return F.coalesce((f == "-") | f.rlike(SIZE_DIGITS_PATTERN), F.lit(False))


def bytes_of(line: Column | str) -> Column:
    """Response size in bytes: 0 for '-', the integer otherwise; null when
    malformed."""
    f = size_field(line)
    return F.when(f == "-", F.lit(0).cast("bigint")).when(
        f.rlike(SIZE_DIGITS_PATTERN), f.try_cast("bigint")
    )


def request_time(line: Column | str) -> Column:
    """Request time as a timestamp (an instant), null when unreadable.

    The only form read is ``01/Nov/2026:00:30:00 +0100``: every field has all
    its digits and one space stands before the zone. The month abbreviation is
    English and case-insensitive.
    """
    text = F.regexp_extract(_col(line), BRACKET_PATTERN, 1)
    return F.when(text.rlike(REQUEST_TIME_PATTERN), F.try_to_timestamp(text, F.lit(REQUEST_TIME_FORMAT)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def status(line: Column | str) -> Column:
    """HTTP status as an integer, null unless exactly three digits."""
    s = F.regexp_extract(_col(line), STATUS_PATTERN, 1)
    return F.when(s != "", s.cast("int"))


def edge_node(file_col: Column | str) -> Column:
    """Folder holding a log file: its second-to-last '/'-segment, '' if none."""
    f = _col(file_col)
    return F.when(F.instr(f, "/") > 0, F.substring_index(F.substring_index(f, "/", -2), "/", 1)).otherwise(
        F.lit("")
    )
