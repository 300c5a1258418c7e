"""Configurable analysis settings, with defaults that match the workbooks."""

import tomllib
from dataclasses import dataclass, fields, replace
from decimal import Decimal
from pathlib import Path

from ledgerloom import vocabulary


@dataclass(frozen=True)
class Settings:
    """Settings shared by all ledgers in a run. Factors applied to money are exact decimals."""

    # Habitual spending and large events
    committed_categories: tuple[str, ...] = vocabulary.COMMITTED_CATEGORIES
    event_quantile: Decimal = Decimal("0.95")

    # Daily features
    payday: int = 5
    baseline_quantile: float = 0.25
    baseline_weeks: int = 12
    baseline_min_days: int = 4

    # Forecasting
    train_days: int = 90
    test_days: int = 30
    ewma_span: int = 7
    ridge_penalty: float = 1.0

    # Lagged correlations between categories
    min_category_count: int = 20
    link_lags: tuple[int, ...] = (1, 2, 3)
    min_overlap_days: int = 30
    significance: float = 0.05
    top_links: int = 10

    # Day-pattern clustering
    cluster_counts: tuple[int, ...] = (2, 3, 4, 5, 6)
    cluster_restarts: int = 10

    # Weight of the new value when exponentially smoothing a stored parameter
    smoothing: Decimal = Decimal("0.3")

    # Monthly close
    top_categories: int = 8
    concentrated_share: Decimal = Decimal("0.4")
    min_weekend_lead: Decimal = Decimal("1.5")
    goal_categories: tuple[str, ...] = vocabulary.GOAL_CATEGORIES
    goal_floor: Decimal = Decimal("1000")
    goal_factor: Decimal = Decimal("0.9")
    goals_displayed: int = 3

    # Random seed for cluster initialization and for sampling the displayed goals
    seed: int = 42

    def __post_init__(self) -> None:
        for name in (
            "event_quantile",
            "baseline_quantile",
            "significance",
            "smoothing",
        ):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie between 0 and 1")
        for name in (
            "train_days",
            "test_days",
            "ewma_span",
            "ridge_penalty",
            "cluster_restarts",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be above 0")
        if not 1 <= self.payday <= 31:
            raise ValueError("payday must be a day of the month")
        if not 1 <= self.baseline_min_days <= self.baseline_weeks:
            raise ValueError("baseline_min_days must lie between 1 and baseline_weeks")
        if min(self.link_lags, default=0) < 1 or self.min_overlap_days < 3:
            raise ValueError(
                "link_lags must be at least 1, and min_overlap_days at least 3"
            )
        if min(self.cluster_counts, default=0) < 2:
            raise ValueError("cluster_counts must be at least 2")


DEFAULTS = Settings()


def _coerce_setting(default: object, value: object, name: str) -> object:
    """Validate a value from a settings file and convert it to the type of its default."""
    if isinstance(default, tuple) and isinstance(value, list):
        return tuple(_coerce_setting(default[0], item, name) for item in value)
    accepted_types = (
        (int, Decimal) if isinstance(default, float | Decimal) else (type(default),)
    )
    if type(value) not in accepted_types:
        raise ValueError(f"{name} must be like its default, {getattr(DEFAULTS, name)}")
    return type(default)(value)


def load_settings(path: str) -> Settings:
    """Read a TOML file whose keys override the defaults, such as `payday = 10`."""
    raw_config = tomllib.loads(
        Path(path).read_text(encoding="utf-8"), parse_float=Decimal
    )
    unknown_keys = sorted(
        raw_config.keys() - {field.name for field in fields(Settings)}
    )
    if unknown_keys:
        raise ValueError(f"unknown settings in {path}: {', '.join(unknown_keys)}")
    overrides = {
        name: _coerce_setting(getattr(DEFAULTS, name), value, name)
        for name, value in raw_config.items()
    }
    return replace(DEFAULTS, **overrides)
