"""Snapshots and histories when days are landed or loaded again."""

import datetime as dt
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from bolsaflow.operators.ids import number_sorted
from bolsaflow.operators.keys import KeyViolationError
from bolsaflow.plans.silver import number_by_day
from bolsaflow.session import together
from bolsaflow.sources import loads, storage

D1, D2, D3 = (dt.date(2025, 3, day) for day in (3, 4, 5))


def days(spark, *found):
    return spark.createDataFrame([(day,) for day in found], "snapshot_day date")


def test_an_empty_fetch_replaces_its_day_only(spark, scratch):
    rows = spark.createDataFrame([("A", D1), ("B", D2)], "papel string, _extracted_date date")
    storage.write_snapshot(rows, scratch + "/s", landed=days(spark, D1, D2))
    storage.write_snapshot(rows.limit(0), scratch + "/s", landed=days(spark, D1))
    assert [r.papel for r in spark.read.parquet(scratch + "/s").collect()] == ["B"]
    storage.write_snapshot(rows.limit(0), scratch + "/new", landed=days(spark, D1))
    assert spark.read.parquet(scratch + "/new").select("papel").count() == 0


def test_asking_for_a_day_that_was_never_landed_fails(spark):
    rows = spark.createDataFrame([("A", D1)], "papel string, _extracted_date date")
    assert storage.read_snapshot_day(rows, D1).count() == 1
    with pytest.raises(ValueError, match="2025-03-04"):
        storage.read_snapshot_day(rows, D2)


def test_a_rerun_keeps_stored_ids_and_an_unfinished_load_completes(spark, scratch):
    schema = spark.createDataFrame([], "id long, ticker string, extracted_date date").schema
    number = lambda frame, start: number_sorted(frame, ["ticker"], start)
    path = scratch + "/history"

    def load(day, *tickers):
        batch = spark.createDataFrame([(t, day) for t in tickers], "ticker string, extracted_date date")
        loads.append_history(spark, path, batch, schema, ["ticker", "extracted_date"], "feed", number)
        return {(r.ticker, r.extracted_date): r.id for r in loads.read_history(spark, path, schema).collect()}

    load(D1, "A", "B")
    before = load(D2, "A", "C")
    assert before == {("A", D1): 1, ("B", D1): 2, ("A", D2): 3, ("C", D2): 4}
    assert load(D1, "A", "B") == before
    assert load(D1, "A", "D") == before | {("D", D1): 5}  # landed again with another ticker
    # A load that stopped half-way leaves rows without a ledger row.
    spark.createDataFrame([(9, "A", "x")], "id long, ticker string, source string").write.parquet(
        f"{path}/load=run-00000004-stopped/extracted_date={D3}")
    assert load(D3, "A", "B") == before | {("D", D1): 5, ("A", D3): 6, ("B", D3): 7}
    ledger = {(r.source, r.day, r.landed, r.added, r.first_id, r.last_id) for r in loads.read_ledger(spark, path).collect()}
    assert ledger == {("feed", D1, 2, 2, 1, 2), ("feed", D2, 2, 2, 3, 4), ("feed", D1, 2, 1, 5, 5), ("feed", D3, 2, 2, 6, 7)}


def test_sources_of_a_day_follow_each_other_and_changed_days_can_be_refused(spark, scratch):
    schema = spark.createDataFrame([], "id long, ticker string, extracted_date date").schema
    rows = lambda *found: spark.createDataFrame(list(found), "ticker string, extracted_date date")
    path, keys = scratch + "/history", ["ticker", "extracted_date"]

    def load(snapshot, payload):
        loads.append_loads(spark, path, {"snapshot": snapshot, "payload": payload}, schema, keys, number_by_day,
                           refuse_changed=True)
        return sorted((r.id, r.ticker) for r in loads.read_history(spark, path, schema).collect())

    first = load(rows(("A", D1), ("A", D1), (None, D1)), rows(("A", D1), ("B", D1), (None, D1)))
    assert first[3:] == [(4, first[3][1]), (5, first[4][1])] and {first[3][1], first[4][1]} == {"B", None}
    later = load(rows(("A", D1), ("A", D1), (None, D1), ("C", D2)), rows())
    assert later == first + [(6, "C")] == load(rows(("C", D2)), rows())
    with pytest.raises(ValueError, match="snapshot 2025-03-04"):
        load(rows(("C", D2), ("E", D2)), rows())


def test_replaced_rows_leave_all_others_as_they_are(spark, scratch):
    schema = spark.createDataFrame([], "id long, ticker string, close int, extracted_date date").schema
    rows = lambda *found: spark.createDataFrame(list(found), "ticker string, close int, extracted_date date")
    path = scratch + "/history"
    loads.append_history(spark, path, rows(("A", 1, D1), (None, 1, D1), ("B", 1, D1), ("A", 1, D2), ("C", 1, D3)), schema,
                         ["ticker", "extracted_date"], "first", number_by_day)
    before = {(r.ticker, r.extracted_date): (r.id, r.close) for r in loads.read_history(spark, path, schema).collect()}
    replaced = rows(("A", 0, D1), (None, 0, D1), ("C", 0, D3)).select("ticker", "extracted_date")
    for _ in range(2):
        loads.replace_rows(spark, path, rows(("A", 2, D1), (None, 2, D1), ("B", 2, D1)), replaced, schema, "restated",
                           number_by_day)
        after = {(r.ticker, r.extracted_date): (r.id, r.close) for r in loads.read_history(spark, path, schema).collect()}
        assert {key: after[key] for key in (("B", D1), ("A", D2))} == {key: before[key] for key in (("B", D1), ("A", D2))}
        assert len(after) == 4 and sorted(after[key] for key in (("A", D1), (None, D1))) == [(6, 2), (7, 2)]


def test_a_failed_or_stopped_publication_leaves_the_live_tables(spark, scratch):
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "id long")
    live = lambda: [sorted(r.id for r in spark.read.parquet(f"{scratch}/gold/{name}").collect()) for name in "ab"]
    publish = lambda a, b: storage.publish_tables({"a": (a, ["id"], []), "b": (b, ["id"], [])}, scratch + "/gold")
    assert {tuple(r) for r in publish(ids(1, 2), ids(5)).collect()} == {("a", 2), ("b", 1)}
    with pytest.raises(KeyViolationError, match="b: id_repeated"):
        publish(ids(3), ids(6, 6))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(ids(3), ids(6).where(F.raise_error(F.lit("stopped on purpose")).cast("boolean")))
    assert live() == [[1, 2], [5]]
    publish(ids(3), ids())
    assert live() == [[3], []]


def test_snapshot_rows_are_computed_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def day(number):
        seen.add(1)
        return D1

    rows = spark.range(5).select("id", day("id").alias("_extracted_date"))
    storage.write_snapshot(rows, scratch + "/s", landed=days(spark, D1, D2))
    assert seen.value == 5
    assert spark.read.parquet(scratch + "/s").count() == 5


def test_published_table_can_read_the_ones_before_it(spark, scratch):
    report = storage.publish_tables({
        "a": (spark.range(4), ["id"], []),
        "b": (lambda written: written["a"].where("id > 1"), ["id"], []),
    }, scratch + "/gold")
    assert {row["table_name"]: row["rows"] for row in report.collect()} == {"a": 4, "b": 2}
    assert spark.read.parquet(scratch + "/gold/b").count() == 2


def test_steps_run_together_all_end_before_a_failure_is_raised(spark):
    both, ended = Barrier(2), []

    def fail():
        both.wait(timeout=30)
        raise ValueError("first step")

    def end():
        both.wait(timeout=30)
        ended.append(True)

    with pytest.raises(ValueError, match="first step"):
        together(spark, fail, end)
    assert ended == [True]
