"""Stored trades replaced by a later batch of sheets (made-up users and trades)."""

from pathlib import Path

from bolsaflow.plans.trade_store import TradeStore

TRADES = "usuario_id string, _row long, ticker string"


def test_only_changed_buckets_are_written(spark, scratch):
    store = TradeStore(spark, f"{scratch}/trades", 50)
    store.create(spark.createDataFrame([(str(u), r, "A") for u in range(1, 9) for r in (1, 2)], TRADES))
    before = set(Path(scratch).glob("trades/bucket=*/*.parquet"))
    # 1 is changed, 2 is emptied, 9 is new, 8 is no longer listed, the others are the same
    batch = [("1", 1, "B"), ("9", 1, "C"), *[(str(u), r, "A") for u in range(3, 8) for r in (1, 2)]]
    users = spark.createDataFrame([(u,) for u in (*range(1, 8), 9)], "id long")
    written = store.replace(spark.createDataFrame(batch, TRADES), users)
    assert sorted(tuple(r) for r in store.read().select("usuario_id", "_row", "ticker").collect()) == sorted(
        [*batch, ("8", 1, "A"), ("8", 2, "A")])
    after = set(Path(scratch).glob("trades/bucket=*/*.parquet"))
    assert 1 <= len(written) <= 3
    assert {int(f.parent.name[7:]) for f in before ^ after} == set(written)
    assert store.replace(spark.createDataFrame(batch, TRADES), users) == []
