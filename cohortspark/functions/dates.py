"""Date and time expressions with the boundary-crossing semantics used in cohort definitions.

``years_crossed`` counts calendar-year boundaries (31 Dec to 1 Jan is one year), unlike
``timestampdiff`` which counts whole elapsed units. Times of day arrive as 'HH:MM' text and
are validated before they are combined with a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start, end) -> Column:
    """Signed days ``end - start`` on calendar dates."""
    return F.datediff(_c(end), _c(start))


def years_crossed(start, end) -> Column:
    return F.year(_c(end)) - F.year(_c(start))


def months_crossed(start, end) -> Column:
    s, e = _c(start), _c(end)
    return (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))


def fractional_years(start, end) -> Column:
    return F.datediff(_c(end), _c(start)) / F.lit(365.25)


def valid_hhmm(t) -> Column:
    """True when the text is 'HH:MM' with HH 00-23 and MM 00-59."""
    return _c(t).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")


def date_time(d, t) -> Column:
    """Zoneless timestamp from a date and an 'HH:MM' text; NULL if either is missing or invalid."""
    d, t = _c(d), _c(t)
    ok = d.isNotNull() & t.isNotNull() & valid_hhmm(t)
    hh = F.substring(t, 1, 2).cast("int")
    mm = F.substring(t, 4, 2).cast("int")
    ts = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hh, mm, F.lit(0))
    return F.when(ok, ts)


def hours_crossed(start_date, start_time, end_date, end_time) -> Column:
    """Clock-hour boundaries crossed between two date + 'HH:MM' stamps: 24·days + hour(b) − hour(a)."""
    ok = (_c(start_date).isNotNull() & _c(end_date).isNotNull() & valid_hhmm(start_time)
          & valid_hhmm(end_time))
    hours = (F.datediff(_c(end_date), _c(start_date)) * 24
             + F.substring(_c(end_time), 1, 2).cast("int") - F.substring(_c(start_time), 1, 2).cast("int"))
    return F.when(ok, hours.cast("long"))


def clamp_at_zero(x) -> Column:
    """max(x, 0) with NULL kept NULL."""
    x = _c(x)
    return F.when(x < 0, F.lit(0)).otherwise(x)
