"""Silver staging: the overlapping polls reduced to one row per match, team, event and price.

Each reduction ignores the order and the repeats of its input and returns the columns that it was
given. So the same function builds a table in full and merges an increment into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.odds import MONEYLINE
from matchlake.operators.joins import lookup_join
from matchlake.operators.latest import latest_loaded


def current_matches(versions: DataFrame) -> DataFrame:
    """The latest loaded version of each match."""
    return latest_loaded(versions, ["match_id"])


def current_teams(versions: DataFrame) -> DataFrame:
    """The latest loaded version of each team in each competition."""
    return latest_loaded(versions, ["competition", "team_id"])


def current_prices(quotes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The latest loaded quote of each price; within one load, the one updated last.

    Quotes that are partitioned by the columns `within`, which must follow from the id, are not shuffled again.
    """
    return latest_loaded(quotes, [*within, "price_id"], then_by=["odds_updated_at"])


def detailed_on_moneyline(quotes: DataFrame) -> DataFrame:
    """All quotes, but those of other markets with nulls for whatever breaks ties after the market id.

    Those values are then neither typed nor shuffled. `current_prices` still finds the same event and market
    for every price, and the same whole quote for every price that ends up on the moneyline.
    """
    deciding = ("price_id", "loaded_at", "batch_id", "odds_updated_at")
    details = [
        name
        for name in quotes.columns[quotes.columns.index("market_id") + 1 :]
        if name not in deciding
    ]
    return quotes.withColumns(
        {name: F.when(F.col("market_id") == MONEYLINE, F.col(name)) for name in details}
    )


def greatest_event_values(snapshots: DataFrame) -> DataFrame:
    """One row per event, each attribute at the greatest value that it ever had.

    This is not the event's current state: SCHEDULED outlasts FINAL, and a score that was corrected
    downwards stays high. `current_events` gives the current state.
    """
    attributes = [name for name in snapshots.columns if name != "odds_event_id"]
    return snapshots.groupBy("odds_event_id").agg(
        *(F.max(name).alias(name) for name in attributes)
    )


def current_events(snapshots: DataFrame) -> DataFrame:
    """The latest loaded snapshot of each event that has an id; one without a load time is the oldest."""
    # Spelt like the filter that a join on the id implies, so that all readers of the events share one plan.
    identified = snapshots.where(F.col("odds_event_id").isNotNull())
    return latest_loaded(identified, ["odds_event_id"], unstamped_wins=False)


def market_lines(quotes: DataFrame, map_participants: DataFrame) -> DataFrame:
    """The current version of each price, with a clean participant name.

    Names are cleaned after the reduction, on fewer rows. The clean name follows from the raw one, so
    it could not have broken a tie.
    """
    return with_clean_participants(current_prices(quotes), map_participants)


def with_clean_participants(
    prices: DataFrame, map_participants: DataFrame
) -> DataFrame:
    """Set `participant_name` to the mapped name, else to the raw one unless that is empty."""
    raw = "participant_name_raw"
    columns = [name for name in prices.columns if name != "participant_name"]
    clean = F.coalesce("participant_name_clean", F.nullif(raw, F.lit(""))).alias(
        "participant_name"
    )
    place = columns.index(raw) + 1
    return lookup_join(prices, map_participants, [raw]).select(
        *columns[:place], clean, *columns[place:]
    )
