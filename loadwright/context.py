"""Run context and control-column names shared by every load.

A load never reads the wall clock on its own: the business date, the
load time and the invocation id are fixed once per run in a
:class:`RunContext` and injected into plans as literals, so every action
of one run sees the same values.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ControlColumns:
    """Names of the columns a load maintains itself (never tracked)."""

    surrogate_key: str = "account_sk"
    hash_key: str = "hash_key"
    active: str = "active_ind"
    valid_from: str = "valid_from_ts"
    valid_to: str = "valid_to_ts"
    recorded_ts: str = "etl_recorded_ts"
    effective_date: str = "update_date"
    # columns that a Type 6 table derives from its versions
    derived: tuple[str, ...] = ()

    def scd2(self) -> list[str]:
        return [self.surrogate_key, self.hash_key, self.active, self.valid_from,
                self.valid_to, self.recorded_ts, *self.derived]

    def all(self) -> set[str]:
        return {*self.scd2(), self.effective_date}


@dataclass(frozen=True)
class RunContext:
    """Frozen facts of one run.

    ``odate`` is the business date, ``as_of`` the load time written into
    validity ranges and load stamps, ``zone`` the project time zone used
    for wall-clock conversions, and ``started_at``/``ended_at`` the run's
    own times recorded in the audit log (UTC, plain timestamps).
    """

    odate: dt.date
    as_of: dt.datetime
    invocation_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    zone: str = "UTC"
    started_at: dt.datetime | None = None

    @staticmethod
    def for_date(odate: str | dt.date, invocation_id: str | None = None,
                 zone: str = "UTC", as_of: dt.datetime | None = None) -> "RunContext":
        if isinstance(odate, str):
            try:
                odate = dt.date.fromisoformat(odate)
            except ValueError as exc:
                raise ValueError(f"odate must be an ISO date, got {odate!r}") from exc
        as_of = as_of or dt.datetime(odate.year, odate.month, odate.day)
        return RunContext(odate=odate, as_of=as_of,
                          invocation_id=invocation_id or str(uuid.uuid4()),
                          zone=zone, started_at=utc_now())

    def start_time(self) -> dt.datetime:
        return self.started_at or utc_now()


def timestamp_literal(value: dt.datetime | str | None):
    """A plain-timestamp literal with exactly this wall-clock time.

    Built from text, so neither the driver's nor the session's time zone
    can move it.
    """
    from pyspark.sql import functions as F

    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def utc_now() -> dt.datetime:
    """Current UTC time as a naive datetime (plain timestamp)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
