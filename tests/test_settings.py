"""Tests for window and slide validation in MeterSettings and the site settings table."""

import pytest

from hitmeter import MeterSettings
from hitmeter.operators.sites import validate_settings
from hitmeter.sources.tables import SITE_SETTINGS

VALID_WINDOW_SETTINGS = [(10_000, 2_000), (2_000, 2_000), (7_500, 1_500), (1_000, 250)]
INVALID_WINDOW_SETTINGS = [
    (10_000, 0),
    (10_000, -2_000),
    (500, 250),
    (9_000, 2_000),
    (2_000, 4_000),
]


def test_default_window_is_five_slides_and_zero_tail_is_nine():
    settings = MeterSettings()
    assert settings.window_ms // settings.slide_ms == 5
    assert settings.zero_tail_ms // settings.slide_ms == 9


@pytest.mark.parametrize(("window_ms", "slide_ms"), INVALID_WINDOW_SETTINGS)
def test_rejects_invalid_settings(window_ms, slide_ms):
    with pytest.raises(ValueError):
        MeterSettings(window_ms, slide_ms)


def test_site_settings_validation_matches_meter_settings(spark):
    rows = [
        (str(config), *config, config[1])
        for config in VALID_WINDOW_SETTINGS + INVALID_WINDOW_SETTINGS
    ]
    validated_rows = validate_settings(
        spark.createDataFrame(rows, SITE_SETTINGS.schema)
    ).collect()
    valid_settings = {
        MeterSettings(row.window_ms, row.slide_ms)
        for row in validated_rows
        if not row.refusal
    }
    assert valid_settings == {
        MeterSettings(*config) for config in VALID_WINDOW_SETTINGS
    }
