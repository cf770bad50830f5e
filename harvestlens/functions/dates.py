"""Strict calendar-date parsing for scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ymd(text: Column, pattern: str) -> Column:
    """Build a date from a regex whose groups 1-3 are year, month, day; NULL if unreal."""
    y = F.regexp_extract(text, pattern, 1)
    m = F.regexp_extract(text, pattern, 2)
    d = F.regexp_extract(text, pattern, 3)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


# Trade dates as year-month-day digits, one- or two-digit month and day.
YMD_DASH = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
YMD_CHINESE = "^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日$"
YMD_HMS = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def parse_ymd(text: Column) -> Column:
    """A real calendar date written year-month-day with dashes, else NULL."""
    return F.when(text.rlike(YMD_DASH), text.try_cast("date"))


def _valid_clock(text: Column) -> Column:
    h = F.regexp_extract(text, YMD_HMS, 4).cast("int")
    mi = F.regexp_extract(text, YMD_HMS, 5).cast("int")
    s = F.regexp_extract(text, YMD_HMS, 6).cast("int")
    return (h < 24) & (mi < 60) & (s < 60)


def parse_dump_date(text: Column) -> Column:
    """Date of a dump record: its first 19 characters in one of four layouts.

    The layouts are ``yyyy-M-d``, ``yyyy/M/d``, ``yyyy年M月d日`` and
    ``yyyy-M-d H:m:s``; each must match the whole prefix.  NULL otherwise.
    """
    head = F.substring(text, 1, 19)
    with_time = F.when(head.rlike(YMD_HMS) & _valid_clock(head), _ymd(head, YMD_HMS))
    return F.coalesce(
        parse_ymd(head), _ymd(head, YMD_SLASH), _ymd(head, YMD_CHINESE), with_time
    )
