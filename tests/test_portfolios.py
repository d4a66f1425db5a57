"""Portfolio jobs on small rows made up for the tests."""

import datetime as dt
import random

import pytest

from bolsaflow.operators.relational import lookup_unique

PRICED = ("usuario_id long, ticker string, data_movimentacao date, id long, quantidade_original int, "
          "cotacao double, valor_total double, tipo_negociacao string")


def trades(*rows):
    """(ticker, day of January, quantity, price, side) of user 1, with ids in the given order."""
    return [(1, ticker, dt.date(2025, 1, day), i, quantity, price,
             None if price is None else price * quantity, side)
            for i, (ticker, day, quantity, price, side) in enumerate(rows)]


def costed(rows):
    """Cost basis of each pair by one pass over its trades."""
    found = {}
    for user, ticker, _, _, quantity, price, value, side in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        pair = found.setdefault((user, ticker), dict.fromkeys(
            ("bought", "paid", "sold", "uncovered", "result", "held", "cost"), 0))
        if side == "compra":
            for name, more in (("bought", quantity), ("held", quantity), ("paid", value), ("cost", value)):
                pair[name] += more
            continue
        covered = min(quantity, pair["held"])
        pair["uncovered"] += quantity - covered
        if covered:
            average = pair["cost"] / pair["held"]
            pair["sold"] += covered
            pair["result"] += covered * (price - average)
            pair["held"] -= covered
            pair["cost"] = pair["held"] * average
    return found


def test_lookup_counts_equal_rows_once_if_asked(spark):
    left = spark.createDataFrame([("A",), ("B",)], "k string")
    right = spark.createDataFrame([("A", 1.0, None), ("A", 1.0, None), ("B", 1.0, None), ("B", 1.0, 2.0)],
                                  "k string, v double, w double")
    def found(rows):
        return lookup_unique(rows, right, ["k"], ["v", "w"], "test", equal_rows_are_one=True).collect()
    assert [tuple(r) for r in found(left.where("k = 'A'"))] == [("A", 1.0, None)]
    with pytest.raises(Exception, match="matches several rows for key B"):
        found(left)
