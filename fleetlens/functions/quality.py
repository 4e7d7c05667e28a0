"""Validity rules for raw GPS readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CLEAN_SPEED = 180.0  # km/h; faster readings are device errors

# Alert codes: harsh braking, harsh acceleration, rash turning.
ALERT_CODES = ("HB", "HA", "RT")
ALERT_NAMES = {"HB": "Harsh Braking", "HA": "Harsh Acceleration", "RT": "Rash Turning"}


def valid_coord(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates present and inside [-90, 90] x [-180, 180]; never null."""
    return F.coalesce(
        F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0), F.lit(False)
    )


def has_coord(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates present (range not checked)."""
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


def clean_speed(speed: str = "device_speed") -> Column:
    """Speed present and inside [0, 180] km/h; never null."""
    return F.coalesce(F.col(speed).between(0.0, MAX_CLEAN_SPEED), F.lit(False))


def overspeed(speed: str = "device_speed") -> Column:
    """Speed above 180 km/h (null when the speed is null)."""
    return F.col(speed) > MAX_CLEAN_SPEED


def known_alert(alert: str = "alert") -> Column:
    """Alert is exactly one of HB, HA, RT (case-sensitive)."""
    return F.col(alert).isin(*ALERT_CODES)


def alert_code(name: str) -> str:
    """Alert code of a code, a display name ('Harsh Braking' -> 'HB') or a name as in
    requests ('harsh_cornering' -> 'RT'); unknown names raise ValueError."""
    if name in ALERT_NAMES:
        return name
    plain = name.strip().lower().replace("_", " ")
    for code, full in ALERT_NAMES.items():
        if plain == full.lower() or plain == "harsh cornering" and code == "RT":
            return code
    raise ValueError(f"unknown alert type {name!r}")


def alert_name(alert: str = "alert") -> Column:
    """Display name of an alert code, null for anything else."""
    c = F.col(alert)
    return (
        F.when(c == "HB", ALERT_NAMES["HB"])
        .when(c == "HA", ALERT_NAMES["HA"])
        .when(c == "RT", ALERT_NAMES["RT"])
    )
