"""Run parameters shared by the news jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

DEFAULT_AS_OF = datetime(2024, 4, 1)
DEFAULT_HOURS = 2160
PARTITION_SLACK_HOURS = 24


@dataclass(frozen=True)
class NewsWindow:
    """Look-back window of a run.

    Rows qualify when their compact time code is at or after ``as_of - hours``.
    The load partition bound (``ingest_date``) gets ``slack_hours`` of extra
    room, so partition pruning happens at the scan while the exact bound is
    applied on the time code.  There is no upper bound: rows added after
    ``as_of`` are kept.
    """

    as_of: datetime = DEFAULT_AS_OF
    hours: int = DEFAULT_HOURS
    slack_hours: int = PARTITION_SLACK_HOURS

    @property
    def start(self) -> datetime:
        return self.as_of - timedelta(hours=self.hours)

    @property
    def cutoff_code(self) -> int:
        """Lower bound as a ``yyyyMMddHHmmss`` integer."""
        return int(self.start.strftime("%Y%m%d%H%M%S"))

    @property
    def partition_floor(self) -> date:
        """Earliest ``ingest_date`` partition that can hold window rows."""
        return (self.start - timedelta(hours=self.slack_hours)).date()

    def key(self) -> str:
        """Stable text form, used in cache keys and output paths."""
        return f"asof={self.as_of:%Y%m%dT%H%M%S}_hours={self.hours}_slack={self.slack_hours}"
