"""Run parameters shared by every stage: the as-of date and the run timestamp.

The pipeline never reads the wall clock. ``as_of`` replaces ``current_date()``
in rules and reports, and ``run_ts`` stamps every load column, so a rerun of the
same day gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def _default_as_of() -> dt.date:
    return dt.date(2026, 1, 7)


def _default_run_ts() -> dt.datetime:
    return dt.datetime(2026, 1, 7, 6, 0, 0, tzinfo=UTC)


@dataclass(frozen=True)
class RunContext:
    """The injected clock of one pipeline run.

    ``as_of`` is the business date of the run; ``run_ts`` is the instant written
    into ``*_load_timestamp`` columns. A naive ``run_ts`` is taken as UTC.
    """

    as_of: dt.date = field(default_factory=_default_as_of)
    run_ts: dt.datetime = field(default_factory=_default_run_ts)

    def __post_init__(self) -> None:
        if self.run_ts.tzinfo is None:
            object.__setattr__(self, "run_ts", self.run_ts.replace(tzinfo=UTC))

    @property
    def as_of_col(self) -> Column:
        return F.lit(self.as_of)

    @property
    def run_ts_col(self) -> Column:
        """``run_ts`` as a timestamp literal, built from epoch micros so that it
        is the same instant whatever the session time zone."""
        micros = int(self.run_ts.timestamp()) * 1_000_000 + self.run_ts.microsecond
        return F.timestamp_micros(F.lit(micros))

    @property
    def as_of_sql(self) -> str:
        return f"DATE'{self.as_of.isoformat()}'"

    @property
    def run_ts_sql(self) -> str:
        micros = int(self.run_ts.timestamp()) * 1_000_000 + self.run_ts.microsecond
        return f"timestamp_micros({micros})"


DEFAULT_CONTEXT = RunContext()
