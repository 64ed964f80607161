"""Column expressions: cleaning, parsing, rounding and racing-specific labels."""

from paddock.functions.cleaning import (
    MISSING_MARKER,
    full_name,
    is_missing,
    listed,
    nullif_marker,
    nullif_zero,
    parse_ymd_date,
    strict_double,
    strict_long,
)
from paddock.functions.numeric import rate_pct, round_half_away, safe_divide
from paddock.functions.racing import SEASON_ERAS, lap_time_ms, season_era

__all__ = [
    "MISSING_MARKER",
    "SEASON_ERAS",
    "full_name",
    "is_missing",
    "lap_time_ms",
    "listed",
    "nullif_marker",
    "nullif_zero",
    "parse_ymd_date",
    "rate_pct",
    "round_half_away",
    "safe_divide",
    "season_era",
    "strict_double",
    "strict_long",
]
