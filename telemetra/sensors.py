"""Sensor types and the domains they belong to."""

from __future__ import annotations

# The eleven sensor types, grouped by the domain that consumes them.
HEALTH_SENSORS = ("GRF", "PLANTAR", "SCANNER")
POWER_SENSORS = ("VOLT", "AMP", "WATT", "KWH")
ENV_SENSORS = ("TEMP", "HUMID", "CO2", "PM25")

DOMAIN_SENSORS = {
    "health": HEALTH_SENSORS,
    "power": POWER_SENSORS,
    "env": ENV_SENSORS,
}

ALL_SENSORS = HEALTH_SENSORS + POWER_SENSORS + ENV_SENSORS

RAW_FRAME = "RawFrame"


def parse_sensor_list(text: str | None) -> list[str]:
    """Split a comma-separated allow-list, strip and upper-case each item, drop blanks."""
    if text is None:
        return []
    return [item.strip().upper() for item in text.split(",") if item.strip()]
