"""The reporting clock and typed literals for zone-less timestamps.

All timestamps in the book are zone-less local wall-clock values
(``timestamp_ntz``), except the recommendation times, which are UTC. A job
never reads the machine clock: it takes a :class:`Clock` so that a rerun of
the same day gives the same answer.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_ZONE = "Australia/Sydney"


def ntz(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def day(value: date | str) -> Column:
    """A ``date`` literal."""
    if isinstance(value, date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def local_from_utc(utc_wall_clock: Column, zone: str = REPORTING_ZONE) -> Column:
    """A zone-less UTC wall-clock column as wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock)


def utc_from_local(local_wall_clock: Column, zone: str = REPORTING_ZONE) -> Column:
    """A zone-less wall-clock column of ``zone`` as UTC wall-clock time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local_wall_clock)


@dataclass(frozen=True)
class Clock:
    """The moment a job reports as of, in local wall-clock time."""

    now_local: datetime
    zone: str = REPORTING_ZONE

    @staticmethod
    def parse(text: str, zone: str = REPORTING_ZONE) -> "Clock":
        return Clock(datetime.fromisoformat(text), zone)

    @property
    def as_of(self) -> date:
        """Today, in the reporting zone."""
        return self.now_local.date()

    @property
    def yesterday(self) -> date:
        return self.as_of - timedelta(days=1)

    @property
    def now_utc(self) -> datetime:
        """The same moment as a zone-less UTC wall-clock value."""
        aware = self.now_local.replace(tzinfo=ZoneInfo(self.zone))
        return aware.astimezone(ZoneInfo("UTC")).replace(tzinfo=None)

    def days_back(self, n: int) -> date:
        return self.as_of - timedelta(days=n)

    @property
    def week_start(self) -> date:
        """Monday of the current Monday-to-Sunday week."""
        return self.as_of - timedelta(days=self.as_of.weekday())

    @property
    def last_week_start(self) -> date:
        return self.week_start - timedelta(days=7)

    @property
    def month_start(self) -> date:
        return self.as_of.replace(day=1)

    @property
    def last_month_start(self) -> date:
        return (self.month_start - timedelta(days=1)).replace(day=1)

    def load_window(self, days: int = 2) -> tuple[date, ...]:
        """The calendar days of an incremental load, oldest first, ending today."""
        return tuple(self.as_of - timedelta(days=i) for i in range(days - 1, -1, -1))
