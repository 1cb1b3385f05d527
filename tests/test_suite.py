"""Check which data the data quality suite reads. All prices are synthetic."""

from dataclasses import replace

from matchlake.plans.quality.queries import quality_suite
from matchlake.plans.relations import RELATIONS
from tests.builders import event, market, price, row
from tests.comparison import collect_sorted_rows


def test_validates_all_markets_but_shuffles_full_rows_only_for_moneyline(
    spark, tables, monkeypatch
):
    def spy_build(quotes_df, names):
        shuffled_rows.update(collect_sorted_rows(quotes_df, "price_id", "odds_price"))
        return original_relation.build(quotes_df, names)

    shuffled_rows = set()
    original_relation = RELATIONS["stg_odds_market_lines"]
    monkeypatch.setitem(
        RELATIONS, "stg_odds_market_lines", replace(original_relation, build=spy_build)
    )
    odds_raw = [
        row(
            event(
                event_id,
                markets=[market(market_id, {"Ash": {"1": price(price_id, 150)}})],
            )
        )
        for event_id, market_id, price_id in [
            ("e", 1, "sound"),
            ("e", None, "no market"),
            (None, 2, "no event"),
        ]
    ]
    failed_checks_df = quality_suite(spark, tables(odds_raw=odds_raw)).where(
        "relation = 'stg_odds_market_lines' AND NOT passed"
    )
    assert collect_sorted_rows(failed_checks_df, "column_name", "failures") == [
        ("market_id", 1),
        ("odds_event_id", 1),
    ]
    assert shuffled_rows == {("sound", 150), ("no market", None), ("no event", None)}
