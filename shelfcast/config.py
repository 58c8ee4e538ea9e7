"""Run configuration shared by every operator.

Operators never read the clock: the run date ``T`` and all window lengths come
from a frozen :class:`RunConfig`, so dates become literals that Catalyst can fold
and push into the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

DEFAULT_RUN_DATE = dt.date(2024, 12, 16)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one forecasting run.

    run_date: first forecast day ``T``.
    horizon: number of forecast days ``H`` (1..14).
    history_days: how far back the panel reaches.
    train_days / valid_days: training and validation periods of the time split.
    workday_lags / weekend_lags: lag counts per segment.
    stores: optional store list; ``None`` keeps all stores.
    snapshot_lag: dimension snapshots are read at ``T - snapshot_lag``.
    """

    run_date: dt.date = DEFAULT_RUN_DATE
    horizon: int = 3
    history_days: int = 800
    train_days: int = 730
    valid_days: int = 80
    workday_lags: int = 7
    weekend_lags: int = 7
    stores: tuple[str, ...] | None = None
    snapshot_lag: int = 2
    price_window: int = 30
    past_gap_days: int = 3
    seed: int = 7
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def day(self, offset: int) -> dt.date:
        """``T + offset`` as a date."""
        return self.run_date + dt.timedelta(days=offset)

    @property
    def history_start(self) -> dt.date:
        return self.day(-self.history_days)

    @property
    def snapshot_date(self) -> dt.date:
        return self.day(-self.snapshot_lag)

    @property
    def forecast_dates(self) -> list[dt.date]:
        return [self.day(k) for k in range(self.horizon)]

    def with_(self, **kw) -> "RunConfig":
        return replace(self, **kw)
