"""Hyperparameters for the demand and recommender models, with the nightly batch defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any

LAGS = (1, 3, 7, 14, 28)
ROLLING_WINDOWS = (7, 14, 28)
TEST_DAYS = 60
HORIZON_DAYS = 14
TOP_K = 5
RFM_QUANTILES = 4
SEED = 42


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        if getattr(settings, name) <= 0:
            raise ValueError(f"{name} must be positive, not {getattr(settings, name)}")


@dataclass(frozen=True)
class BoostingSettings:
    """Settings for gradient-boosted regression trees with squared loss.

    ``patience`` is the number of consecutive trees allowed without an improvement in validation
    error before early stopping. ``min_gain`` is the minimum variance reduction required to split
    a node, as a fraction of the target's variance.
    """

    max_trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 7
    min_leaf_rows: int = 20
    feature_share: float = 0.8
    patience: int = 50
    max_bins: int = 64
    min_gain: float = 0.002
    seed: int = SEED

    def __post_init__(self) -> None:
        _require_positive(self, "max_trees", "patience", "feature_share", "max_depth")


@dataclass(frozen=True)
class DemandSettings:
    """Settings for the demand forecast's features, time-based split and horizon."""

    lags: tuple[int, ...] = LAGS
    windows: tuple[int, ...] = ROLLING_WINDOWS
    test_days: int = TEST_DAYS
    validation_percent: int = 10
    horizon_days: int = HORIZON_DAYS
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        _require_positive(self, "horizon_days")
        if self.test_days < 0:
            raise ValueError("test_days must not be negative.")
        if not self.lags or min(self.lags + self.windows) < 1:
            raise ValueError(
                "There must be a lag, and features may only look at earlier days."
            )

    @property
    def warmup_days(self) -> int:
        """Number of initial days for which at least one lag feature is unavailable."""
        return max(self.lags)

    @property
    def lookback_days(self) -> int:
        """Number of days of history needed to compute one day's features."""
        return max(self.lags + self.windows)


@dataclass(frozen=True)
class RecommenderSettings:
    """Settings for matrix factorisation, holdout evaluation and top-k recommendations.

    With ``weighted_penalty``, each factor vector's regularisation ``penalty`` is scaled by its
    rating count (Zhou et al., 2008). This fits the training purchases less closely, but often
    ranks unseen ones better.
    """

    rank: int = 30
    epochs: int = 50
    penalty: float = 0.1
    start_deviation: float = 0.01
    holdout_percent: int = 20
    top_k: int = TOP_K
    seed: int = SEED
    weighted_penalty: bool = False

    def __post_init__(self) -> None:
        _require_positive(self, "rank", "epochs", "penalty", "top_k")


def parse_overrides(
    defaults: Mapping[str, Any], texts: Mapping[str, str]
) -> dict[str, Any]:
    """Parse overrides such as ``settings.lags=1,7``, casting each to the type of its default."""
    overrides: dict[str, Any] = {}
    for path, raw_value in texts.items():
        name, _, nested_path = path.partition(".")
        if name not in defaults:
            raise ValueError(
                f"Unknown setting {name!r}; choose from: {', '.join(defaults)}"
            )
        overrides[name] = _apply_override(
            overrides.get(name, defaults[name]), nested_path, raw_value
        )
    return overrides


def _apply_override(value: Any, path: str, raw_value: str) -> Any:
    if is_dataclass(value):
        field_values = {
            field.name: getattr(value, field.name) for field in fields(value)
        }
        raw_overrides = (
            {path: raw_value}
            if path
            else dict(part.split(":", 1) for part in raw_value.split("+"))
        )
        return replace(value, **parse_overrides(field_values, raw_overrides))
    if path:
        raise ValueError(f"There is no setting {path!r} inside a plain value.")
    if isinstance(value, tuple):
        return tuple(
            _apply_override(value[0], "", part) for part in raw_value.split(",")
        )
    if isinstance(value, bool):
        return bool(["false", "true"].index(raw_value.lower()))
    return raw_value if value is None else type(value)(raw_value)
