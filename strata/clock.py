"""One clock value per run: the run date and the audit timestamp."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc


def run_date(as_of: dt.date | str | None = None) -> dt.date:
    """The run's date; today (UTC) when not given."""
    if as_of is None:
        return dt.datetime.now(UTC).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def run_time(now: dt.datetime | str | None = None) -> dt.datetime:
    """The run's audit time as an aware UTC datetime; the current time when not given."""
    if now is None:
        return dt.datetime.now(UTC).replace(microsecond=0)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=UTC)
    return now.astimezone(UTC)
