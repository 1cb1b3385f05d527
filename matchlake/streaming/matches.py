"""Streaming tables built from the stream of match versions."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.clock import local_date
from matchlake.functions.football import FINISHED
from matchlake.operators.keyset import KeySet
from matchlake.operators.latest import latest_loaded
from matchlake.plans.warehouse import facts, payloads, staging
from matchlake.sources.tables import GroupedTable, MergedTable
from matchlake.streaming.live import LiveJob


def parse_matches_with_id(matches_raw: DataFrame) -> DataFrame:
    """Parse match versions and drop rows with a null `match_id`, the upsert key."""
    return payloads.match_versions(matches_raw).dropna(subset=["match_id"])


class LiveMatchFact(LiveJob):
    """Match fact table, upserted by match id using the same version precedence as staging."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.matches = MergedTable(
            spark, f"{self.folder}/matches", ["match_id"], staging.current_matches
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_matches_with_id(stream_df)

    def update(self, batch_df: DataFrame, batch_number: int) -> None:
        self.matches.upsert(
            facts.with_kickoff_and_result(staging.current_matches(batch_df))
        )
        self.matches.compact_if_due()

    def read(self) -> DataFrame:
        return self.matches.read().select(*facts.MATCH_FACT_COLUMNS)


class LiveMatchGroups(LiveJob):
    """Base class for tables computed per group of current matches. Only affected groups are recomputed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        group_keys: Sequence[str],
    ):
        super().__init__(spark, folder)
        self.members = self.state(
            "matches",
            keys,
            partial(latest_loaded, keys=keys),
            "match_at_utc",
            group_keys,
        )
        self.groups = GroupedTable(spark, f"{self.folder}/result", group_keys)

    @abstractmethod
    def compute(self, matches_df: DataFrame) -> DataFrame:
        """Compute the result rows. `matches_df` must contain complete groups."""

    def update(self, batch_df: DataFrame, batch_number: int) -> None:
        upserted_df = self.members.upsert(latest_loaded(batch_df, self.members.keys))
        # Include superseded versions: when a match changes group, its previous group must be recomputed too.
        versions_df = KeySet.of(upserted_df.select("match_id")).pick(
            self.members.versions()
        )
        affected_groups = KeySet.of(versions_df.select(*self.groups.keys))
        self.groups.replace_groups(
            affected_groups.keys,
            self.compute(self.members.read_matching(affected_groups)),
        )
        self.members.compact_if_due()
        self.groups.compact_if_due()

    def read(self) -> DataFrame:
        return self.groups.read()


class LiveTeamForm(LiveMatchGroups):
    """Rolling five-match form. A late or corrected result recomputes only the affected teams."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, ["match_id", "match_location"], facts.FORM_GROUP_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return facts.unpivot_sides(parse_matches_with_id(stream_df))

    def compute(self, matches_df: DataFrame) -> DataFrame:
        return facts.team_form(matches_df.where(F.col("match_status") == FINISHED))


class LiveDailyCompetition(LiveMatchGroups):
    """Match count and mean goals per local date and competition. Rescheduled matches move to their new date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["match_id"], facts.DAILY_GROUP_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_matches_with_id(stream_df).withColumn(
            "match_date_pl", local_date(F.col("match_at_utc"))
        )

    def compute(self, matches_df: DataFrame) -> DataFrame:
        return facts.daily_competition(matches_df)
