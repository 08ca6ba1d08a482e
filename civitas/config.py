"""City parameters shared by every pipeline.

Pipelines never read the wall clock: the build instant (`as_of`), the city
time zone, the metro filters and the year limits all come from here, so a
rebuild of the same inputs gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class CityConfig:
    # City clock used for every wall-clock timestamp.
    zone: str = "America/Los_Angeles"
    # The build instant; "future" rows are those after it on the city clock.
    as_of: dt.datetime = dt.datetime(2026, 10, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

    # Air monitors kept: one state, the metro counties, and the sample
    # durations that make a daily value for each pollutant code.
    air_state: str = "41"
    air_counties: tuple[str, ...] = ("051", "067", "005")
    air_durations: dict = field(default_factory=lambda: {
        "88101": ("24 HOUR", "24-HR BLK AVG"),
        "44201": ("8-HR RUN AVG BEGIN HOUR",),
    })
    # AQI above this is an unhealthy day.
    unhealthy_aqi: int = 100

    # Weather records before this date are not reliable.
    weather_start: dt.date = dt.date(1938, 4, 1)
    # A year needs more than this many observed days to be complete.
    weather_min_days: int = 350
    # Daily precipitation above this many inches makes a rainy day.
    rainy_day_in: float = 0.01

    # Plausible map positions for the city (inclusive box).
    lon_bounds: tuple[float, float] = (-124.0, -122.0)
    lat_bounds: tuple[float, float] = (45.0, 46.0)

    # Trailing tiles of the crime page: end date, months back, tile length.
    tile_end: dt.date = dt.date(2026, 9, 30)
    tile_months: int = 12
    tile_days: int = 7

    # Epoch times before this year are a "no date" sentinel.
    min_epoch_year: int = 1990

    # Largest candidate table (bytes) the point tagger will broadcast.
    broadcast_limit_bytes: int = 256 * 1024 * 1024

    def with_(self, **changes) -> "CityConfig":
        return replace(self, **changes)

    @property
    def as_of_utc(self) -> dt.datetime:
        return self.as_of.astimezone(dt.timezone.utc)

    @property
    def as_of_local(self) -> dt.datetime:
        """The build instant read on the city clock, as a naive datetime."""
        return self.as_of_utc.astimezone(ZoneInfo(self.zone)).replace(tzinfo=None)

    @property
    def as_of_utc_date(self) -> dt.date:
        return self.as_of_utc.date()


DEFAULT_CONFIG = CityConfig()
