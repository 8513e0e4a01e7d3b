"""Calendar keys of sighting times (no time-zone conversion: values are wall-clock)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import as_column


def scrape_date(ts) -> Column:
    """Date part of a wall-clock timestamp."""
    return F.to_date(as_column(ts))


def week_num(ts) -> Column:
    """Two-digit Monday-based week of the year (``%W``): 00 before the first Monday.

    ``floor((day_of_year + 6 - weekday) / 7)`` with Monday as weekday 0.  It
    is not the ISO week and carries no year.
    """
    d = F.to_date(as_column(ts))
    n = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7))
    return F.lpad(n.cast("string"), 2, "0")


def week_start(ts) -> Column:
    """The Monday on or before the date of the timestamp."""
    d = F.to_date(as_column(ts))
    return F.date_sub(d, F.weekday(d))


def wall_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, as if no clock ever changed."""
    c = as_column(ts)
    days = F.date_diff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (days * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
