import pytest
from py4j.protocol import Py4JJavaError

from matchlake.operators.checks import DataQualityError
from matchlake.sources.feeds import PARTICIPANT_MAP, TEAM_MAP
from matchlake.sources.seeds import load_seeds, read_seed, write_seed
from tests.comparison import collect_sorted_rows

HEADER = "football_api_name,odds_api_name"


def load(lake, folder, team_map_csv):
    (folder / "map_teams.csv").write_bytes(team_map_csv.encode())
    (folder / "map_participants.csv").write_text(
        "participant_name_raw,participant_name_clean\nASH,Ash\n"
    )
    return load_seeds(str(folder), lake)


def test_csv_round_trip_preserves_names(spark, tmp_path):
    names = [
        "",
        " Ash ",
        'Club "Elm", 1920',
        '"',
        "Łódź",
        "back\\slash",
        "#1",
        "null",
        "two\nlines",
        "\tTab",
    ]
    pairs = sorted(zip(names, reversed(names)))
    write_seed(
        spark.createDataFrame(pairs, TEAM_MAP.schema), TEAM_MAP, str(tmp_path / "seed")
    )
    assert (
        collect_sorted_rows(read_seed(spark, TEAM_MAP, str(tmp_path / "seed"))) == pairs
    )


def test_csv_with_bom_and_crlf_overwrites_stored_mapping(spark, lake, tmp_path):
    load(lake, tmp_path, f"{HEADER}\nElm FC,Elm\n")
    loaded_seeds = load(
        lake, tmp_path, f'\ufeff{HEADER}\r\nAsh FC,Ash\r\n"Birch, FC",Birch'
    )
    assert collect_sorted_rows(spark.table("dev_util.map_teams")) == [
        ("Ash FC", "Ash"),
        ("Birch, FC", "Birch"),
    ]
    assert collect_sorted_rows(loaded_seeds[PARTICIPANT_MAP]) == [("ASH", "Ash")]


@pytest.mark.parametrize(
    "text, error",
    [
        (f"{HEADER}\nAsh FC,Ash\nAsh FC,Elm\n", DataQualityError),
        (f"{HEADER}\nAsh FC,\n", DataQualityError),
        (f"{HEADER}\nAsh FC,Ash,Elm\n", Py4JJavaError),
        ("odds_api_name,football_api_name\nAsh,Ash FC\n", Py4JJavaError),
    ],
    ids=["repeated name", "null name", "extra field", "wrong header"],
)
def test_invalid_csv_leaves_stored_mapping_unchanged(lake, tmp_path, text, error):
    load(lake, tmp_path, f"{HEADER}\nElm FC,Elm\n")
    with pytest.raises(error):
        load(lake, tmp_path, text)
    assert collect_sorted_rows(lake.read_input("map_teams")) == [("Elm FC", "Elm")]
