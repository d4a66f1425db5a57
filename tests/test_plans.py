"""Physical plan checks: pushdown, pruning, and no single-task pass over big tables."""

import datetime as dt

from bolsaflow.plans import jobs
from bolsaflow.plans.jobs import Landed
from bolsaflow.sources.storage import read_snapshot_day


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_day_filter_reaches_the_scan(spark, small):
    src = Landed(spark, small)
    text = plan(read_snapshot_day(src.fund, dt.date(2025, 12, 24)))
    assert "PushedFilters: [IsNotNull(_extracted_date), GreaterThanOrEqual(_extracted_date" in text


def test_reports_read_only_the_columns_they_need(spark, small):
    text = plan(jobs.net_positions(spark, small))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "usuario_id" in read_schema and "data_movimentacao" not in read_schema


def test_trade_numbering_is_not_a_single_partition_window(spark, small):
    df = Landed(spark, small).trades_silver
    df.collect()
    text = plan(df)
    window_parts = [line for line in text.splitlines() if "Window [row_number()" in line]
    assert window_parts and all("usuario_id" in line for line in window_parts)


def test_screen_aggregates_combine_map_side(spark, small):
    text = plan(jobs.net_positions(spark, small))
    assert text.count("HashAggregate") >= 2


def test_trade_fact_numbers_trades_once_and_broadcasts_small_sides(spark, small):
    from bolsaflow.plans import gold
    src = Landed(spark, small)
    indicators = gold.fact_indicadores(src.indicators).checkpoint()
    fact = gold.fact_negociacoes(gold.priced_trades(src.trades_silver, indicators, src.feed_calendar),
                                 src.dim_tipo)
    fact.collect()
    text = plan(fact).split("== Initial Plan ==")[0]
    numbering = [line for line in text.splitlines()
                 if "Window [row_number()" in line and "usuario_id" in line]
    assert len(numbering) == 1
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortAggregate" not in text
