"""Days and seconds of time texts, which carry no time zone: every day has 24 hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def hour_text(time: str) -> Column:
    """Date and hour of a time column, as text: the first 13 characters."""
    return F.substring(time, 1, 13)


def iso_date(text: Column) -> Column:
    """The date a text of the form ``yyyy-MM-dd`` names; null for any other text or an impossible date."""
    return F.when(text.rlike(f"\\A{_DATE}\\z"), F.try_to_date(text, "yyyy-MM-dd"))


def second_number(text: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a time of the form ``yyyy-MM-dd HH:mm:ss``; null if it is no real time.

    Worked out from the digits, so the session's time zone plays no part."""

    def digits(at: int) -> Column:
        return F.substring(text, at, 2).try_cast("bigint")

    days = F.unix_date(F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")).cast("bigint")
    seconds = days * DAY_SECONDS + digits(12) * HOUR_SECONDS + digits(15) * 60 + digits(18)
    return F.when(text.rlike(f"\\A{_DATE} {_TIME}\\z"), seconds)


def time_text(second: Column) -> Column:
    """The time text of a second number: the inverse of :func:`second_number`."""
    day = F.floor(second / DAY_SECONDS)
    rest = F.pmod(second, F.lit(DAY_SECONDS))

    def two(number: Column) -> Column:
        return F.lpad(F.floor(number).cast("string"), 2, "0")

    clock = F.concat_ws(":", two(rest / HOUR_SECONDS), two(rest % HOUR_SECONDS / 60), two(rest % 60))
    return F.concat_ws(" ", F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"), clock)
