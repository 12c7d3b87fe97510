"""Reporting periods derived from an explicit run date (``as_of``).

A run never reads the clock: every period key is a function of ``as_of``, so
past periods can be rerun and a run that crosses midnight stays consistent.
Load keys are ``yyyyMMdd`` text, the format of the ``input_time`` column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_KEY_PATTERN = r"^[0-9]{8}$"


def key_of(day: dt.date) -> str:
    """``yyyyMMdd`` text of a date."""
    return day.strftime("%Y%m%d")


def parse_key(key: str) -> dt.date:
    return dt.datetime.strptime(key, "%Y%m%d").date()


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date, ``yyyy-MM-dd`` or ``yyyyMMdd`` text."""
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    if "-" in text:
        return dt.date.fromisoformat(text)
    return parse_key(text)


def _first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


@dataclass(frozen=True)
class Periods:
    """The period keys one run of the reports uses."""

    as_of: dt.date

    @classmethod
    def of(cls, as_of: dt.date | str) -> "Periods":
        return cls(as_date(as_of))

    @property
    def prev_day_date(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    @property
    def prev_month_start_date(self) -> dt.date:
        return _first_of_month(_first_of_month(self.as_of) - dt.timedelta(days=1))

    @property
    def prev_day(self) -> str:
        """Load of the day before ``as_of``: the daily reports' snapshot."""
        return key_of(self.prev_day_date)

    @property
    def two_days_ago(self) -> str:
        return key_of(self.as_of - dt.timedelta(days=2))

    @property
    def month_start(self) -> str:
        """First day of ``as_of``'s month: the open billing cycle."""
        return key_of(_first_of_month(self.as_of))

    @property
    def prev_month_start(self) -> str:
        """First day of the previous month: the closed cycle and monthly load."""
        return key_of(self.prev_month_start_date)

    @property
    def prev_month_end(self) -> str:
        """Last day of the previous month: the month-end infrastructure load."""
        return key_of(_first_of_month(self.as_of) - dt.timedelta(days=1))


def is_date_key(c: Column | str) -> Column:
    """True when the text is eight digits forming a real calendar date."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(DATE_KEY_PATTERN) & F.try_to_date(c, "yyyyMMdd").isNotNull()


def date_from_key(c: Column | str) -> Column:
    """Parse ``yyyyMMdd`` text to a date; anything else gives NULL.

    Exactly eight digits are required, so ``2024031`` or ``20240314 10:00``
    never parse, whatever the session's parser policy.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DATE_KEY_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def with_periods(df: DataFrame, date_col: str) -> DataFrame:
    """Add the five period keys of a run date held in ``date_col``."""
    d = F.col(date_col)
    month = F.trunc(d, "month")

    def fmt(c: Column) -> Column:
        return F.date_format(c, "yyyyMMdd")

    return df.withColumns(
        {
            "prev_day": fmt(F.date_sub(d, 1)),
            "two_days_ago": fmt(F.date_sub(d, 2)),
            "month_start": fmt(month),
            "prev_month_start": fmt(F.add_months(month, -1)),
            "prev_month_end": fmt(F.date_sub(month, 1)),
        }
    )
