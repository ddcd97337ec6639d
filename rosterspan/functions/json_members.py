"""Strict parsing of JSON objects whose fields may be of any type.

With a string schema, Spark returns strings unquoted and other values as raw JSON, so ``"true"`` and ``true`` are
indistinguishable. Every string is therefore prefixed before parsing with a marker that no other value can start with.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterspan.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_MARKER = "~"


def parse_object(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse fields into a struct for the ``as_`` functions. Returns null unless ``text`` is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that content,
    the text is wrapped in an array whose second element holds the text's MD5 digest. The digest is
    only parsed at that position if the object is followed by nothing but whitespace.
    """
    digest = F.md5(text)
    marked_json = F.regexp_replace(text, _JSON_STRING_PATTERN, f'"{_MARKER}$1')
    envelope = F.concat(
        F.lit("["), marked_json, F.lit(',{"digest":"'), digest, F.lit('"}]')
    )
    fields_ddl = ", ".join(f"`{_MARKER}{name}` string" for name in field_names)
    parsed = F.from_json(
        envelope, f"array<struct<{fields_ddl}, digest string>>", _STRICT_JSON_OPTIONS
    )

    def extract_if_valid(elements: Column) -> Column:
        fields = F.struct(
            *(elements[0][_MARKER + name].alias(name) for name in field_names)
        )
        return F.when(
            (F.get(elements, 1)["digest"] == digest) & F.get(elements, 0).isNotNull(),
            fields,
        )

    # Bind the result to a lambda variable so that the JSON is parsed only once.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return F.when(value.startswith(_MARKER), F.substr(value, F.lit(2)))


def as_boolean(value: Column) -> Column:
    """Parse a JSON boolean, returning null for any other value."""
    return F.when(value.isin("true", "false"), value == "true")


def as_int(value: Column) -> Column:
    """Parse a JSON integer that fits in 32 bits, returning null for any other value."""
    return F.when(value.rlike("^-?[0-9]+$"), value.try_cast("int"))


def as_array(value: Column) -> Column:
    """Parse a JSON array into elements for the ``as_`` functions, returning null for any other value."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))
