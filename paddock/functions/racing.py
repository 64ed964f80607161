"""Racing-specific expressions: era labels and lap-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season eras as (first season, last season or None for open-ended, label). The labels are output
# data and use an en dash (U+2013).
SEASON_ERAS: tuple[tuple[int, int | None, str], ...] = (
    (1950, 1966, "1950s–60s Pre-Wing Era"),
    (1967, 1979, "1967–79 Cosworth Era"),
    (1980, 1988, "1980s Turbo Era"),
    (1989, 1994, "1989–94 Active Car Era"),
    (1995, 2004, "1995–04 Schumacher Era"),
    (2005, 2013, "2005–13 Aero War Era"),
    (2014, 2021, "2014–21 Hybrid Era"),
    (2022, None, "2022+ Ground Effect Era"),
)

_LAP_TIME = r"^(\d+):(\d{2})\.(\d{3})\z"


def season_era(year: Column | str) -> Column:
    """Label a season by era; years before the first era, and NULL years, give NULL."""
    year = F.col(year) if isinstance(year, str) else year
    expr = None
    for first, last, label in SEASON_ERAS:
        cond = year >= first if last is None else year.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def lap_time_ms(text: Column | str) -> Column:
    """Milliseconds of a ``m:ss.mmm`` lap time; NULL for NULL, empty or any other text.

    Minutes may have any number of digits; a time beyond the range of bigint gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    ok = text.rlike(_LAP_TIME)
    minutes = F.regexp_extract(text, _LAP_TIME, 1).try_cast("bigint")
    rest = F.concat(F.regexp_extract(text, _LAP_TIME, 2), F.regexp_extract(text, _LAP_TIME, 3)).try_cast("bigint")
    return F.when(ok, F.try_add(F.try_multiply(minutes, F.lit(60000)), rest))
