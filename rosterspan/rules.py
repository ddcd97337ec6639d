"""Site-specific scheduling rules: activity codes, time zones and thresholds."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import time, timedelta
from pathlib import Path

# LIKE patterns for the activity codes that count as rest. Asterisks are literals, not wildcards.
REST_PATTERNS = tuple("""
    ** %VAC% %IVD% XX %RST% %PD% %P/D% SICK 12N% _LOA SUP_ _SIK %NQ% __AS
    PB PBR OJI CADM CPR DIF DPMA DSCD FAAL FMLA FULL FURL FX HURR JURY LFLY MLOV MLOX NFL NFLY NHXX
    NMOV NOE NSIC PJRY PMOV RET SAQD SIL SUSN SUSP TERM TOFF ULOA PFTM FOSP BMTG PPLS CBPS PVPP PR PNTL
    """.split())

# The time zone of each crew base.
BASE_ZONES = {
    "ATL": "America/New_York",
    "NYC": "America/New_York",
    "DTW": "America/New_York",
    "BOS": "America/New_York",
    "MSP": "America/Chicago",
    "SLC": "America/Denver",
    "SEA": "America/Los_Angeles",
    "LAX": "America/Los_Angeles",
}


@dataclass(frozen=True)
class Rules:
    """Site-configurable settings for standby planning.

    Attributes:
        role: The crew role to plan for.
        reserve_code: Activity code for the on-call time from which standby is assigned.
        standby_code: Activity code for a short-notice standby.
        rest_patterns: LIKE patterns for the codes that count as rest.
        base_zones: IANA time zone of each base. Crew at other bases are excluded from the output.
        snapshot_time: Local time, in ``snapshot_zone``, at which a daily run reads its sources.
        notice: Minimum time between the snapshot and the start of a standby.
        buffer: Protected time after a schedule entry.
        short_buffer: Replaces ``buffer`` after a rest that lasts at least ``short_buffer_rest``
            and ends more than ``short_buffer_lead`` after the snapshot.
        required_rest: Continuous rest required within every ``rest_lookback`` window.
        shortest_window: Minimum length of free reserve time that can be used for a standby.
        status_margin_days: Days of activities to read beyond the nearby bid periods.
        trip_margin_days: Maximum days between the target day and a trip's bid period.
        slot_margin: Tolerance for matching a standby to a slot when it starts outside the slot.
        slot_horizon_days: Days of slots that a run lists, including the run date.
        default_standby_allowed: The allowance shown before the monthly quota is joined.
    """

    role: str = "P"
    reserve_code: str = "LC"
    standby_code: str = "SC"
    rest_patterns: tuple[str, ...] = REST_PATTERNS
    base_zones: Mapping[str, str] = field(default_factory=BASE_ZONES.copy)
    snapshot_zone: str = "America/New_York"
    snapshot_time: time = time(11)
    notice: timedelta = timedelta(hours=18)
    buffer: timedelta = timedelta(hours=18)
    short_buffer: timedelta = timedelta(hours=10)
    short_buffer_rest: timedelta = timedelta(seconds=86_399)
    short_buffer_lead: timedelta = timedelta(hours=12)
    required_rest: timedelta = timedelta(hours=30)
    rest_lookback: timedelta = timedelta(hours=168)
    shortest_window: timedelta = timedelta(seconds=64_799)
    status_margin_days: int = 30
    trip_margin_days: int = 45
    slot_margin: timedelta = timedelta(hours=2)
    slot_horizon_days: int = 4
    default_standby_allowed: int = 6


DEFAULT_RULES = Rules()


def load_rules(path: str) -> Rules:
    """Load the default rules with overrides from a TOML file. Durations are tables like ``{hours = 12}``."""
    overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown := overrides.keys() - vars(DEFAULT_RULES).keys():
        raise ValueError(f"unknown rules in {path}: {', '.join(sorted(unknown))}")
    converters = {timedelta: lambda parts: timedelta(**parts), tuple: tuple}
    for name, value in overrides.items():
        if convert := converters.get(type(getattr(DEFAULT_RULES, name))):
            overrides[name] = convert(value)
    return Rules(**overrides)
