"""Tests that settings which would cause target leakage or a mid-job failure are rejected early."""

import pytest

from tillwise.settings import (
    BoostingSettings,
    DemandSettings,
    RecommenderSettings,
    parse_overrides,
)


@pytest.mark.parametrize(
    "kind, values",
    [
        (BoostingSettings, {"patience": 0}),
        (BoostingSettings, {"feature_share": 0}),
        (DemandSettings, {"lags": (0, 7)}),
        (DemandSettings, {"lags": ()}),
        (DemandSettings, {"horizon_days": 0}),
        (RecommenderSettings, {"epochs": 0}),
        (RecommenderSettings, {"penalty": 0}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError):
        kind(**values)


def test_parse_overrides_handles_nested_settings():
    overrides = {
        "demand.lags": "1,14",
        "demand.boosting.learning_rate": "0.1",
        "quantiles": "5",
    }
    expected_demand = DemandSettings(
        lags=(1, 14), boosting=BoostingSettings(learning_rate=0.1)
    )
    defaults = {"demand": DemandSettings(), "quantiles": 4, "untouched": True}
    assert parse_overrides(defaults, overrides) == {
        "demand": expected_demand,
        "quantiles": 5,
    }
    with pytest.raises(ValueError, match="Unknown setting 'lag'"):
        parse_overrides(defaults, {"demand.lag": "1"})
