import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bolsaflow.operators.relational import lookup_unique

keys = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "D"]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(0, 3)), max_size=30),
       st.dictionaries(st.sampled_from(["A", "B", "C"]), st.floats(-5, 5), max_size=3))
def test_lookup_keeps_every_left_row(spark, left_rows, right_map):
    left = spark.createDataFrame([(k, d, i) for i, (k, d) in enumerate(left_rows)], "k string, d int, i int")
    right = spark.createDataFrame([(k, d, v) for k, v in right_map.items() for d in range(4)],
                                  "k string, d int, v double")
    got = {r["i"]: (r["v"], r["hit"]) for r in
           lookup_unique(left, right, ["k", "d"], ["v"], "test", matched="hit").collect()}
    assert len(got) == len(left_rows)
    for i, (k, _) in enumerate(left_rows):
        want = right_map.get(k) if k is not None else None
        assert got[i][0] == want and got[i][1] == (k in right_map)


def test_lookup_fails_when_a_key_repeats(spark):
    left = spark.createDataFrame([("A", 1), ("B", 1)], "k string, d int")
    right = spark.createDataFrame([("A", 1, 1.0), ("A", 1, 2.0), ("B", 2, 3.0), ("B", 2, 3.0)],
                                  "k string, d int, v double")
    with pytest.raises(Exception, match="matches several rows for key A"):
        lookup_unique(left, right, ["k", "d"], ["v"], "test").collect()
    # a repeated right key that no left row matches does not fail
    ok = lookup_unique(left.where("k = 'B'"), right, ["k", "d"], ["v"], "test").collect()
    assert [r["v"] for r in ok] == [None]
