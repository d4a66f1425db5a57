from bolsaflow.llm.exact_copies import copy_ledger, drop_copies

LONG = "word " * 30_000


def rows():
    many = [(i, "Hot Text", 1) for i in range(400)]
    return many + [(500, "hot text", 2), (501, "Élan", 2), (502, "élan", 2), (503, None, 3), (504, "", 3),
                   (505, LONG, 3), (506, LONG.upper(), 3), (None, LONG, 3), (507, "one", 3),
                   (507, "one", 3), (507, "other", 3), (None, "null id", 4), (None, "null id", 4)]


def test_ledger_and_survivors(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, digest int").repartition(5)
    ledger = copy_ledger(docs).collect()
    assert len(ledger) == len(rows())
    hot = [r for r in ledger if r.group_size == 401]
    assert len(hot) == 401 and {r.keep_id for r in hot} == {500} and sum(r.kept for r in hot) == 1
    kept = sorted(((r.id, r.keep_id) for r in ledger if r.kept), key=str)
    ids = [500, 501, 502, 504, 506, 507, 507, None]
    assert kept == sorted(((i, i) for i in ids), key=str)
    survivors = drop_copies(docs)
    assert survivors.columns == docs.columns
    assert sorted((r.doc_id for r in survivors.collect()), key=str) == sorted(ids, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert copy_ledger(docs).count() == 0 and drop_copies(docs).count() == 0
