"""Values carried forward to later days, on small rows made up for the tests."""

import datetime as dt

from bolsaflow.operators.timelines import carried_forward
from bolsaflow.plans.linked import user_keys


def day(n):
    return dt.date(2025, 1, n)


def test_latest_row_up_to_the_day(spark):
    dated = spark.createDataFrame([("A", day(3), 1, None), ("A", day(5), 2, "x"), ("B", day(1), 3, "y")],
                                  "ticker string, day date, v int, w string")
    asked = spark.createDataFrame(
        [("A", day(2)), ("A", day(3)), ("A", day(4)), ("A", day(4)), ("A", day(9)), ("C", day(9)), (None, day(9)),
         ("B", None)], "ticker string, day date")
    got = sorted(map(tuple, carried_forward(asked, dated, ["v", "w"]).collect()))
    assert got == [("A", day(3), 1, None), ("A", day(4), 1, None), ("A", day(9), 2, "x")]
    assert carried_forward(asked.limit(0), dated, ["v"]).count() == 0
    assert carried_forward(asked, dated.limit(0), ["v"]).count() == 0


def test_user_keys_of_missing_emails_and_repeated_ids(spark):
    users = spark.createDataFrame([(1, "Ana", None), (2, "Bia", "b@x"), (2, "Ana", None)], "id long, nome string, email string")
    people = spark.createDataFrame([(1, "Ana", None), (2, "Bia", "b@x")], "id long, nome string, email string")
    assert sorted(map(tuple, user_keys(users, people).collect())) == [(1, 1), (2, 1)]
