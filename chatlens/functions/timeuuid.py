"""Version-1 time UUIDs as message keys.

A message id such as ``adc29245-90db-11f1-ae79-0000000025c1`` carries its
insert time: the 60-bit count of 100-nanosecond steps since 1582-10-15 UTC,
spread over the id with the low bits first.  Text order of ids is therefore
not time order; ``message_order`` rebuilds the number so that rows can be
ordered and paged by time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100-nanosecond steps between 1582-10-15 00:00 UTC and 1970-01-01 00:00 UTC.
GREGORIAN_OFFSET = 122192928000000000

# Five hyphen-joined groups of 8-4-4-4-12 hex digits, any case, version digit 1,
# with nothing around the id.
TIMEUUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timeuuid(message_id) -> Column:
    """True for a valid version-1 id, false otherwise (NULL ids are false)."""
    c = _col(message_id)
    return F.coalesce(c.rlike(TIMEUUID_PATTERN), F.lit(False))


def message_order(message_id) -> Column:
    """The id's 60-bit time as a long; NULL for ids that carry no time."""
    c = _col(message_id)
    hex_time = F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))
    return F.when(is_timeuuid(c), F.conv(hex_time, 16, 10).cast("bigint"))


def order_to_timestamp(order) -> Column:
    """Instant of a 60-bit id time, rounded down to the microsecond."""
    steps = _col(order) - F.lit(GREGORIAN_OFFSET)
    # Whole-number division: a double cannot hold the microseconds of every instant times ten.
    return F.timestamp_micros(F.call_function("div", steps - F.pmod(steps, F.lit(10)), F.lit(10)))


def id_time(message_id) -> Column:
    """Insert instant encoded in a version-1 id; NULL for other ids."""
    return order_to_timestamp(message_order(message_id))


def timestamp_to_order(ts) -> Column:
    """60-bit id time of an instant: microseconds since 1970 times 10 plus the offset."""
    return F.unix_micros(_col(ts)) * F.lit(10) + F.lit(GREGORIAN_OFFSET)


def clock_sequence(message_id) -> Column:
    """The fourth group of an id as an integer (variant and clock sequence)."""
    return F.conv(F.substring(_col(message_id), 20, 4), 16, 10).cast("int")


def format_timeuuid(order, clock_seq, node) -> Column:
    """Lowercase version-1 id text from a 60-bit time, a 16-bit clock field and a 48-bit node."""
    t = _col(order)
    time_low = t.bitwiseAND(F.lit(0xFFFFFFFF))
    time_mid = F.shiftright(t, 32).bitwiseAND(F.lit(0xFFFF))
    time_hi = F.shiftright(t, 48).bitwiseAND(F.lit(0x0FFF))
    return F.format_string(
        "%08x-%04x-1%03x-%04x-%012x", time_low, time_mid, time_hi, _col(clock_seq).cast("bigint"),
        _col(node).cast("bigint"),
    )
