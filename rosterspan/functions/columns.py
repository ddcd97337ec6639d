"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``. Nulls become ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def case_when(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    labels = (F.when(condition, label) for label, condition in cases.items())
    return F.coalesce(*labels, F.lit(otherwise))


def map_values(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a string in a literal map, returning null for missing keys."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map.cast("map<string, string>"), as_column(value))
