import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bolsaflow.operators.ids import number_in_blocks, number_sorted
from bolsaflow.plans.silver import conform_trades, number_by_day


def ids_in_order(rows, key):
    ordered = sorted(rows, key=key)
    return [r["id"] for r in ordered]


def test_number_in_blocks_is_gap_free_and_ordered(spark):
    # One user holds most rows, so its sheet is cut into several blocks.
    data = [("u1", i) for i in range(1, 500)] + [("u2", i) for i in range(1, 20)]
    df = spark.createDataFrame(data, "usuario_id string, _row long").withColumn(
        "_block", F.floor(F.col("_row") / F.lit(64)))
    rows = number_in_blocks(df, ["usuario_id", "_block"], ["_row"], start=10).collect()
    assert sorted(r["id"] for r in rows) == list(range(11, 11 + len(data)))
    assert ids_in_order(rows, lambda r: (r["usuario_id"], r["_row"])) == list(range(11, 11 + len(data)))


def test_number_in_blocks_does_not_depend_on_partitioning(spark):
    data = [(f"u{i % 7}", i) for i in range(300)]
    df = spark.createDataFrame(data, "usuario_id string, _row long").withColumn("_block", F.lit(0))
    a = {(r["usuario_id"], r["_row"]): r["id"] for r in
         number_in_blocks(df.repartition(1), ["usuario_id", "_block"], ["_row"]).collect()}
    b = {(r["usuario_id"], r["_row"]): r["id"] for r in
         number_in_blocks(df.repartition(13), ["usuario_id", "_block"], ["_row"]).collect()}
    assert a == b


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["b", "a", None, "c"]), st.integers(0, 3)), max_size=40))
def test_number_sorted_matches_a_sort(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int").distinct()
    got = number_sorted(df, [F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last()], start=5).collect()
    expect = sorted({(k, v) for k, v in rows}, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert [(r["k"], r["v"]) for r in sorted(got, key=lambda r: r["id"])] == expect
    assert sorted(r["id"] for r in got) == list(range(6, 6 + len(expect)))


def test_number_by_day_puts_later_days_above(spark):
    data = [(f"T{i}", d) for d in ("2025-01-03", "2025-01-02") for i in range(40)]
    df = spark.createDataFrame(data, "ticker string, d string").select(
        "ticker", F.to_date("d").alias("extracted_date"))
    rows = number_by_day(df, start=100).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["extracted_date"], []).append(r["id"])
    early, late = sorted(by_day)
    assert max(by_day[early]) < min(by_day[late])
    assert sorted(r["id"] for r in rows) == list(range(101, 181))


def test_conform_trades_ids_follow_text_order(spark):
    # user ids compare as text: '10' sorts before '9'
    data = [("9", 1), ("10", 2), ("10", 1), ("9", 2)]
    df = spark.createDataFrame(
        [(u, r, "acao", "T", None, 1, "ON", "compra", None) for u, r in data],
        "usuario_id string, _row long, tipo_ativo string, ticker string, data_movimentacao timestamp, "
        "quantidade int, tipo_acao string, tipo_negociacao string, _extracted_date timestamp")
    got = {(r["usuario_id"], r["id"]) for r in conform_trades(df).collect()}
    assert got == {(10, 1), (10, 2), (9, 3), (9, 4)}


def test_conform_trades_fails_on_non_numeric_user(spark):
    df = spark.createDataFrame(
        [("x1", 1, "acao", "T", None, 1, "ON", "compra", None)],
        "usuario_id string, _row long, tipo_ativo string, ticker string, data_movimentacao timestamp, "
        "quantidade int, tipo_acao string, tipo_negociacao string, _extracted_date timestamp")
    with pytest.raises(Exception, match="not a whole number"):
        conform_trades(df).collect()


def test_running_offsets_match_a_running_sum(spark):
    from bolsaflow.operators import ids
    counts = spark.createDataFrame([(f"u{i:03d}", i % 5 + 1) for i in range(200)], "k string, n long")
    single = {r["k"]: r["o"] for r in ids.running_offsets(counts, ["k"], "n", "o").collect()}
    spread = {r["k"]: r["o"] for r in ids.running_offsets(counts.repartition(7), ["k"], "n", "o").collect()}
    assert single == spread and single["u000"] == 0 and single["u001"] == 1
