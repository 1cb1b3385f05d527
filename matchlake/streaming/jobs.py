"""Registry of the live tables that streaming jobs maintain from a lake's bronze layer."""

from __future__ import annotations

from matchlake.sources.feeds import MATCHES, ODDS, PARTICIPANT_MAP, TEAM_MAP
from matchlake.sources.lake import Lake
from matchlake.streaming.evaluation import LiveEvaluation
from matchlake.streaming.live import BronzeLoads, LiveJob
from matchlake.streaming.matches import (
    LiveDailyCompetition,
    LiveMatchFact,
    LiveTeamForm,
)
from matchlake.streaming.odds import (
    LiveMarketLines,
    LiveOddsEvents,
    LivePriceActivity,
    LivePriceAlerts,
)

LIVE = "live"

# Each table's job class, source feeds and required seed tables.
LIVE_TABLES = {
    "fct_matches": (LiveMatchFact, [MATCHES], []),
    "team_form": (LiveTeamForm, [MATCHES], []),
    "daily_competition": (LiveDailyCompetition, [MATCHES], []),
    "odds_events": (LiveOddsEvents, [ODDS], []),
    "market_lines": (LiveMarketLines, [ODDS], [PARTICIPANT_MAP]),
    "price_activity": (LivePriceActivity, [ODDS], []),
    "price_move_alerts": (LivePriceAlerts, [ODDS], []),
    "match_vs_odds": (LiveEvaluation, [MATCHES, ODDS], [TEAM_MAP, PARTICIPANT_MAP]),
}


def open_live_table(lake: Lake, name: str) -> tuple[LiveJob, BronzeLoads]:
    """Return the job that maintains a live table in `lake`, and its input stream of bronze loads."""
    job_class, feeds, seeds = LIVE_TABLES[name]
    seed_dfs = [lake.read_input(seed.table) for seed in seeds]
    return job_class(lake.spark, lake.path(LIVE, name), *seed_dfs), BronzeLoads(
        lake.bronze, feeds
    )
