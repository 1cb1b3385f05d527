"""Test how the live price table sorts and stores quotes. All prices are synthetic."""

import pyarrow.parquet as pq

from matchlake.plans.relations import Relations
from matchlake.streaming import odds
from tests.builders import event, market, price, row
from tests.comparison import assert_same_rows


def test_sort_task_count_scales_with_quote_count(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(odds, "SORTED_ROWS", 20)
    monkeypatch.setattr(odds, "SKEW_PROBE", 1.0)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    quotes = {
        "Ash": {str(book): price(f"{book}-0000", 150) for book in range(20 * num_tasks)}
    }
    relations = Relations(
        spark, tables(odds_raw=[row(event("e", markets=[market(1, quotes)]))])
    )
    job = odds.LiveMarketLines(spark, str(tmp_path), relations["map_participants"])
    job.update(relations["odds_raw"], 0)
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(codecs) >= num_tasks and set(codecs) == {"ZSTD"}

    job.update(relations["odds_raw"], 1)
    assert job.read().rdd.getNumPartitions() >= 2 * num_tasks
    assert_same_rows(job.read(), relations["stg_odds_market_lines"])
