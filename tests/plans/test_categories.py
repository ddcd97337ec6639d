"""Tests for home categories with open-ended date ranges."""

from datetime import date

from rosterspan.operators import precedence
from rosterspan.operators.periods import cut
from rosterspan.plans.categories import (
    build_category_dimension,
    resolve_home_categories,
)
from tests.builders import RosterBuilder, to_multiset, make_source_df


def test_open_ended_category_resolves_with_bounded_segment_count(spark, monkeypatch):
    def cut_with_count_check(*args):
        segments_df = cut(*args)
        assert segments_df.count() < 200
        return segments_df

    monkeypatch.setattr(precedence, "cut", cut_with_count_check)
    roster = RosterBuilder()
    roster.add(
        "person_category",
        person_id="settled",
        category="NYCN10CA",
        expiry_date=date.max,
    )
    home_categories_df = resolve_home_categories(
        make_source_df(spark, "person_category", roster.rows["person_category"])
    )
    assert to_multiset(build_category_dimension(home_categories_df)) == to_multiset(
        [("settled", date(2020, 1, 1), date.max, "NYCN10CA")]
    )
