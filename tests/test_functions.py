"""Edge-case tests for column expressions."""

from datetime import datetime

from rosterspan.functions import crew, times
from rosterspan.rules import REST_PATTERNS
from tests.builders import frame

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 1, 999_999)


def assert_expression_results(spark, data_type: str, expression, cases: dict) -> None:
    """Assert that an expression on column ``value`` maps each key in ``cases`` to its expected value."""
    results = (
        frame(spark, zip(cases), f"value {data_type}").select(expression).collect()
    )
    assert [row[0] for row in results] == list(cases.values())


def test_end_times_shift_by_one_minute_at_hour_boundaries(spark):
    last_minute, full_hour, half_past = (
        datetime(2024, 1, 1, *time) for time in ((10, 59), (11, 0), (10, 30))
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        times.to_exclusive_end("value"),
        {last_minute: full_hour, half_past: half_past},
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        times.to_display_end("value"),
        {full_hour: last_minute, half_past: half_past},
    )


def test_rest_patterns_match_whole_canonical_codes(spark):
    cases = {
        "avac ": 1,
        "MLOA": 1,
        "**": 1,
        "LOA": 0,
        "*": 0,
        " XX": 0,
        "LC": 0,
        None: 0,
    }
    codes_df = frame(spark, zip(cases), "value string").select(
        crew.canonical("value").alias("code")
    )
    assert [
        row[0]
        for row in codes_df.select(crew.rest_flag("code", REST_PATTERNS)).collect()
    ] == list(cases.values())
    assert_expression_results(
        spark,
        "string",
        crew.rest_flag("value", ["O'_", r"A\%"]),
        {"O'K": 1, "A%": 1, "AB": 0},
    )
