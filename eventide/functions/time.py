"""Event-time column expressions.

Feeds carry time as epoch seconds, epoch milliseconds or ISO-8601 text.  These
helpers turn each form into epoch milliseconds (``BIGINT``) or a ``TIMESTAMP``
with built-in expressions only, so they stay inside whole-stage code generation.
All window arithmetic in the package is done on epoch milliseconds, floored, so
that windows are half-open ``[start, end)`` and aligned to the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant accepted by the feeds: date 'T' time, an optional fraction of
# one to three digits, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})\z"
# Spark datetime pattern that parses the same text once the shape is checked.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
EPOCH_DIGITS_PATTERN = r"^\d+\z"

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
# The last millisecond of year 9999, the latest time that a TIMESTAMP column shows.
LAST_TIMESTAMP_MS = 253402300799999


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_to_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP`` column (floored)."""
    return F.floor(F.unix_micros(col_of(ts)) / 1000).cast("bigint")


def seconds_to_ms(sec: Column | str) -> Column:
    """Epoch seconds to epoch milliseconds; overflow raises under ANSI mode."""
    return (col_of(sec).cast("bigint") * F.lit(1000))


def iso_instant_to_ms(text: Column | str) -> Column:
    """Epoch milliseconds of an ISO-8601 instant with offset; anything else is null.

    The text must match ``ISO_INSTANT_PATTERN`` exactly (no padding, 'T' between
    date and time); impossible dates such as month 13 give null.
    """
    t = col_of(text)
    parsed = F.try_to_timestamp(t, F.lit(ISO_INSTANT_FORMAT))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), timestamp_to_ms(parsed))


def epoch_digits_to_ms(text: Column | str) -> Column:
    """Text made only of digits, read as epoch milliseconds; otherwise null."""
    t = col_of(text)
    return F.when(t.rlike(EPOCH_DIGITS_PATTERN), t.try_cast("bigint"))


def event_time_ms(text: Column | str) -> Column:
    """One event-time column from whatever form a feed sent.

    ISO-8601 instants with 'Z' or an offset, or epoch-millisecond digits, give
    epoch milliseconds; every other text (spaces instead of 'T', junk, empty,
    impossible dates) and null give null.
    """
    return F.coalesce(iso_instant_to_ms(text), epoch_digits_to_ms(text))


def floor_to(ms: Column | str, width_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window of ``width_ms`` holding ``ms``."""
    m = col_of(ms)
    return m - F.pmod(m - F.lit(offset_ms), F.lit(width_ms))

