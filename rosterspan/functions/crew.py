"""Column expressions for crew scheduling: codes, categories, actions, requests and slot records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterspan.functions.columns import ColumnOrName, flag, map_values
from rosterspan.rules import Rules

CATEGORY = ("base", "fleet", "seat")


def canonical(code: ColumnOrName) -> Column:
    """Uppercase a code and trim trailing spaces to match how the scheduling system compares codes."""
    return F.upper(F.rtrim(code))


def rest_flag(code_col: str, patterns: Sequence[str]) -> Column:
    """Return 1 if the column ``code_col`` matches any of the LIKE patterns, otherwise 0."""
    if not patterns:
        return F.lit(0)
    quoted_patterns = (
        "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for pattern in patterns
    )
    return flag(F.expr(f"`{code_col}` LIKE ANY ({', '.join(quoted_patterns)})"))


def extract_base(category: ColumnOrName) -> Column:
    """Extract the crew base from the first three characters of a category."""
    return F.substring(category, 1, 3)


def split_category(category: ColumnOrName = "category") -> dict[str, Column]:
    """Split a fixed-width category into base, fleet and seat expressions for ``withColumns``."""
    return {
        "base": extract_base(category),
        "fleet": F.substring(category, 4, 3),
        "seat": F.substring(category, 7, 2),
    }


def get_base_timezone(base: ColumnOrName, rules: Rules) -> Column:
    """Return the time zone of a base, or null for an unknown base."""
    return map_values(base, rules.base_zones)


def is_in_force(
    day: date, first: str = "effective_date", last: str = "expiry_date"
) -> Column:
    """Check whether ``day`` falls within the row's effective date range, inclusive of both ends."""
    return (F.col(first) <= day) & (F.col(last) >= day)


def is_not_deleted() -> Column:
    """Check that a trip or leg is not deleted. A null action is treated as deleted."""
    return canonical("action") != "DELETE"


def is_operated() -> Column:
    """Check that a trip or leg is not deleted and is actually flown."""
    return ~canonical("action").isin("DELETE", "NOOP")


def is_active_slot() -> Column:
    """Check that a slot record has been neither superseded by an edit nor deleted."""
    return F.expr("history_type IS NULL OR history_type NOT IN ('E', 'D')")


def is_offer() -> Column:
    """Whether a request offers to take standby, as a wish (T) or only if needed (V)."""
    return F.expr("request_type IN ('T', 'V')")


def is_valid_offer() -> Column:
    """Check whether a request is an offer that begins before it ends. Never returns null."""
    return F.coalesce(is_offer() & F.expr("begin_local < end_local"), F.lit(False))


def preference_type() -> Column:
    """Map an offer's request type to its published name."""
    return F.expr("CASE request_type WHEN 'V' THEN 'if_needed' ELSE 'yellow_slip' END")
