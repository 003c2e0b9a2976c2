"""Column expressions that clean and parse raw sheet cells.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and the Parquet reader can still push filters and prune columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.model import DEFAULT_BOUNDS, NULL_TOKENS, Bounds

# \z anchors at the very end: "$" would also accept a trailing line break.
_INT_PATTERN = r"^ *(-?[0-9]+) *\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, tokens=NULL_TOKENS) -> Column:
    """True when a cell is NULL, a missing-value token, or 'null' in any case."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens)) | (F.lower(c) == F.lit("null"))


def clean(c, tokens=NULL_TOKENS) -> Column:
    """The cell text, or NULL when the cell is missing. Nothing is trimmed."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def parse_int(c) -> Column:
    """Parse an integer cell: optional minus and digits, surrounding spaces allowed.

    Leading zeros are ignored; values that do not fit 64 bits, decimals and
    stray characters give NULL. No missing-value token looks like an
    integer, so raw and cleaned cells parse alike.
    """
    return F.regexp_extract(_col(c), _INT_PATTERN, 1).try_cast("bigint")


def parse_date(c) -> Column:
    """Parse YYYY-MM-DD, optionally followed by ' HH:MM:SS', as a real calendar date.

    No missing-value token looks like a date, so raw and cleaned cells parse alike.
    """
    c = _col(c)
    return F.when(c.rlike(_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def int_invalid(c) -> Column:
    """True for a present (cleaned, non-NULL) cell that does not parse as an integer."""
    c = _col(c)
    return c.isNotNull() & parse_int(c).isNull()


def date_invalid(c) -> Column:
    c = _col(c)
    return c.isNotNull() & parse_date(c).isNull()


def participant_kind(pid, bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """Route a parsed participant id to 'team', 'athlete' or 'unknown'."""
    pid = _col(pid)
    return (
        F.when(pid < F.lit(bounds.team_below), F.lit("team"))
        .when(pid.between(bounds.route_athlete_lo, bounds.route_athlete_hi), F.lit("athlete"))
        .otherwise(F.lit("unknown"))
    )


def utc_date(timestamp) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(timestamp)) / F.lit(86_400_000_000)).cast("int"))


def age_days(birth_date, as_of) -> Column:
    """Whole days from a birth date to the reference date."""
    return F.datediff(F.lit(as_of), _col(birth_date))


def age_years(birth_date, as_of) -> Column:
    """Elapsed days / 365.25, truncated toward zero (not calendar age)."""
    return (age_days(birth_date, as_of) / F.lit(365.25)).cast("long")
