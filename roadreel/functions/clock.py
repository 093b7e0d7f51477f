"""Times as whole nanoseconds since 1970.

They stay 64-bit integers throughout: a timestamp holds only microseconds, and a double resolves
only 256 ns at today's dates. Text is always UTC, whatever the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MILLISECOND = 1_000_000
SECOND = 1_000_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Recorders count seconds in an unsigned 32-bit integer.
_MAX_SECONDS = 2**32


def to_nanos(seconds: str, nanos: str | None = None) -> Column:
    """Nanoseconds from a stamp's two integer parts, or truncated from fractional seconds.

    Fractional seconds that no recorder can produce, such as NaN, give null.
    """
    if nanos is not None:
        return expr(f"bigint({seconds}) * {SECOND} + ({nanos})")
    return expr(
        f"CASE WHEN ({seconds}) BETWEEN 0 AND {_MAX_SECONDS} THEN bigint(({seconds}) * 1e9) END"
    )


def format_nanos(nanos: str, separator: str = "T", digits: int = 6) -> Column:
    """``YYYY-MM-DD<separator>HH:MM:SS.<digits>``; the fraction is cut, not rounded."""
    of_day = f"pmod({nanos}, {DAY})"
    date = f"date_from_unix_date(int((({nanos}) - {of_day}) div {DAY}))"
    return expr(f"""concat(
        string({date}), '{separator}',
        lpad({of_day} div {HOUR}, 2, '0'), ':',
        lpad({of_day} div {MINUTE} % 60, 2, '0'), ':',
        lpad({of_day} div {SECOND} % 60, 2, '0'), '.',
        left(lpad({of_day} % {SECOND}, 9, '0'), {digits})
    )""")


def utc_day(timestamp: str) -> Column:
    """``YYYY-MM-DD`` of a timestamp."""
    micros = f"unix_micros({timestamp})"
    per_day = DAY // 1000
    days = f"({micros} - pmod({micros}, {per_day})) div {per_day}"
    return expr(f"string(date_from_unix_date(int({days})))")
