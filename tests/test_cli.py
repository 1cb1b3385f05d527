"""End-to-end CLI test covering a data lake's initial load and a subsequent incremental load."""

from matchlake.cli import main
from matchlake.sources.feeds import MATCHES, ODDS, TEAMS
from tests.builders import (
    batch_id,
    envelope,
    event,
    land_file,
    market,
    match,
    price,
    team,
)
from tests.comparison import collect_sorted_rows


def test_processes_landed_files_into_gold_layer(spark, tmp_path, capsys):
    def run_cli(*args):
        return main(
            ["--lake", str(tmp_path / "lake"), "--target", "prod", *map(str, args)]
        )

    landing_dir = tmp_path / "inbox"
    (tmp_path / "map_teams.csv").write_text(
        "football_api_name,odds_api_name\nAsh FC,Ash\n"
    )
    (tmp_path / "map_participants.csv").write_text(
        "participant_name_raw,participant_name_clean\nASH,Ash\n"
    )
    moneyline = market(
        1,
        {
            name: {"3": price(name, p)}
            for name, p in {"ASH": -150, "Birch": 300, "Draw": 250}.items()
        },
    )
    land_file(landing_dir, MATCHES, [envelope(MATCHES, match(1, "Ash FC"))])
    land_file(landing_dir, TEAMS, [envelope(TEAMS, team("Ash FC"))])
    land_file(landing_dir, ODDS, [envelope(ODDS, event("e", markets=[moneyline]))])
    evaluation_sql = "SELECT home_odds, market_correct, util.get_points(home_score, away_score) FROM gold.fct_match_vs_odds"

    assert run_cli("seed", tmp_path) == 0
    assert run_cli("refresh", landing_dir) == 0
    assert collect_sorted_rows(spark.sql(evaluation_sql)) == [(-150.0, True, 3)]
    assert spark.table("util.quality_report").count() == 39
    assert spark.table("gold.dim_date").count() == 1

    corrected = match(1, "Ash FC", score=(1, 1))
    without_id = match(None, "Elm", "Fir")
    land_file(
        landing_dir,
        MATCHES,
        [envelope(MATCHES, payload, poll=1) for payload in (corrected, without_id)],
        poll=1,
    )
    assert run_cli("watch", landing_dir) == 0
    assert run_cli("transform", "stg_matches") == 0
    assert run_cli("test") == 1
    assert run_cli("transform", "--quarantine", "--strict-types") == 0
    assert run_cli("test") == 0
    assert collect_sorted_rows(spark.sql(evaluation_sql)) == [(-150.0, False, 1)]

    assert run_cli("query", "head_to_head", "--output", tmp_path / "meetings") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "meetings")), "meetings", "draws"
    ) == [(1, 1)]
    assert run_cli("update") == 0
    capsys.readouterr()
    assert run_cli("stream", "daily_competition") == 0
    assert "2025-01-10" in capsys.readouterr().out

    spark.sql("DROP VIEW gold.dim_team")
    assert (
        run_cli(
            "sql",
            "SELECT data:area.name::string FROM teams_raw JOIN gold.dim_team ON team_id = data:id::long",
        )
        == 0
    )
    assert "Woodland" in capsys.readouterr().out

    assert run_cli("rollback", batch_id(1), batch_id(2)) == 0
    assert collect_sorted_rows(spark.sql(evaluation_sql)) == [(-150.0, True, 3)]
