"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_hash() -> Column:
    """Return a 64-bit hash of the text. With the id, it forms a join key even when ids are null or duplicated."""
    return F.xxhash64(clean_text()).alias("text_hash")


def extract_words(text: Column) -> Column:
    """Return the words of ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Otherwise, an expression referenced inside a higher-order function's lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def collection_lit(value: list | dict, data_type: str) -> Column:
    """Create an array or map literal. Unlike ``lit``, this sends the value to the JVM in one call at any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_at_most(sorted_values: Column, length: int, key: Column) -> Column:
    """Count the elements ``<= key`` in an ascending array of size ``length``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(length.bit_length()))]).cast(
        "array<int>"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_values, acc + step - 1) <= key, step
        ).otherwise(0)
        + acc,
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a pseudorandom number in the open interval (0, 1), so that retries produce the same value."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)
