"""Lenient readers for the times people type into forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignkit.functions.text import utrim

# y-M-d or y/M/d (one separator throughout), optionally a space or 'T' and H:mm[:ss].
FORM_TIME = (
    r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
)


def parse_form_time(col: Column | str) -> Column:
    """Form time text to ``timestamp_ntz``; a date alone is midnight; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    t = utrim(c)
    # The cast rejects impossible dates, hours, minutes and seconds.
    return F.when(t.rlike(FORM_TIME), F.translate(t, "/", "-").try_cast("timestamp_ntz"))


def parseable_form_time(col: Column | str) -> Column:
    """True when the text reads as a form time."""
    return parse_form_time(col).isNotNull()


def form_time_sql(col: str) -> str:
    """DuckDB expression with the same form-time rule."""
    from campaignkit.functions.text import WS_SQL

    t = f"trim({col}, {WS_SQL})"
    tail = "(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"
    ok = f"regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{tail}|[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}{tail}')"
    norm = f"replace(replace({t}, '/', '-'), 'T', ' ')"
    fmts = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']"
    return f"CASE WHEN {ok} THEN try_strptime({norm}, {fmts}) END"


def date_to_millis(col: Column | str, tz: str = "UTC") -> Column:
    """``yyyyMMdd`` text to epoch milliseconds at midnight in ``tz``; null if not a valid date."""
    c = F.col(col) if isinstance(col, str) else col
    day = F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
    # The wall-clock midnight of that day in ``tz``, whatever the session's own time zone.
    midnight = F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit(tz)
    )
    return F.when(day.isNotNull(), F.unix_millis(midnight))
