"""Run configuration of the demand forecast.

One frozen object carries every constant a run depends on, so that all stages
agree on a single run date (day 0) and history start.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ForestParams:
    """Regression forest settings.

    The defaults describe the production model: 600 trees, each grown on an
    80% bootstrap sample, every feature considered at every split, no depth
    limit (a depth of 30) and seed 5. ``max_bins`` of ``None``
    means "enough bins for exact thresholds on every feature", but no more than
    ``most_bins``. Forests of more
    than ``batch_trees`` trees are grown and stored in batches of so many.
    """

    num_trees: int = 600
    subsampling_rate: float = 0.8
    max_depth: int = 30
    min_instances_per_node: int = 1
    seed: int = 5
    max_bins: int | None = None
    most_bins: int = 1024
    batch_trees: int = 20


@dataclass(frozen=True)
class ForecastConfig:
    """Dates and horizon of one forecast run.

    ``since`` is the first ready date that counts as history and ``as_of`` the
    run date, day 0 of the horizon. The horizon covers ``horizon_days`` days;
    the first ``hourly_days`` of them are published hourly and unadjusted, the
    rest daily and corrected by the weekly city trend. The trend is fitted on
    history plus the first ``trend_days`` predicted days.
    """

    since: dt.date
    as_of: dt.date
    horizon_days: int = 32
    trend_days: int = 7
    hourly_days: int = 11
    calendar_days: int = 40
    forest: ForestParams = field(default_factory=ForestParams)

    def __post_init__(self) -> None:
        if not 0 < self.trend_days <= self.horizon_days:
            raise ValueError("trend_days must lie within the horizon")
        if not 0 < self.hourly_days <= self.horizon_days:
            raise ValueError("hourly_days must lie within the horizon")
        if self.calendar_days < self.horizon_days:
            raise ValueError("calendar_days must cover the horizon")

    @property
    def yesterday(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    @property
    def horizon_end(self) -> dt.date:
        """Last day of the horizon."""
        return self.as_of + dt.timedelta(days=self.horizon_days - 1)

    def day(self, offset: int) -> dt.date:
        return self.as_of + dt.timedelta(days=offset)

    def with_forest(self, **changes) -> "ForecastConfig":
        return replace(self, forest=replace(self.forest, **changes))
