"""Run parameters shared by the feed, matching and planning steps."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta


def _ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@dataclass(frozen=True)
class PlanParams:
    """Parameters of one run.

    as_of          the run's single "now", a UTC wall-clock timestamp
    horizon_hours  look-ahead window; events starting in [as_of, as_of + horizon]
    zone           time zone of the timetable's wall-clock times
    trim_minutes   recordings end this much before the class, leaving a gap
                   between back-to-back recordings
    domain         identity provider prefix for capture-service user keys
    since          checkpoint time (wall clock, like changed_on) for incremental runs
    top_k          size of top-k reports
    """

    as_of: str = "2025-02-04 08:00:00"
    horizon_hours: int = 24
    zone: str = "Europe/London"
    trim_minutes: int = 1
    domain: str = "uni.example"
    since: str = "2026-03-01 00:00:00"
    top_k: int = 100

    def with_(self, **changes) -> "PlanParams":
        return replace(self, **changes)

    @property
    def as_of_dt(self) -> datetime:
        return _ts(self.as_of)

    @property
    def window_end(self) -> str:
        return (self.as_of_dt + timedelta(hours=self.horizon_hours)).strftime("%Y-%m-%d %H:%M:%S")

    def local_date_bounds(self) -> tuple[str, str]:
        """Calendar dates that can hold a start inside the UTC window.

        A local start is a calendar date plus a time of day below 24 hours and
        every zone lies within -12h..+14h of UTC, so a start in the window
        must fall on a date from two days before as_of to one day after the
        window's end.  Used to cut the calendar before the weekly expansion.
        """
        lo = (self.as_of_dt - timedelta(days=2)).date()
        hi = (self.as_of_dt + timedelta(hours=self.horizon_hours) + timedelta(days=1)).date()
        return lo.isoformat(), hi.isoformat()


# Example parameters of the archived-export run.
EXPORT_PARAMS = PlanParams(as_of="2023-02-07 08:00:00")

# Twelve teaching weeks ahead.
TERM_HORIZON_HOURS = 2016
