"""Approximate reports checked against exact brute-force answers."""

import math
from collections import defaultdict

import pyarrow.parquet as pq

from bolsaflow.plans import jobs


def test_quantiles_hit_an_allowed_rank(spark, medium):
    got = jobs.approx_indicator_quantiles(spark, medium).collect()
    table = pq.read_table(f"{medium}/fund_snapshots.parquet").to_pylist()
    values = defaultdict(list)
    for r in table:
        day = r["_extracted_date"].date()
        for ind in ("p_l", "p_vp", "ev_ebit"):
            if r[ind] is not None:
                values[(day, ind)].append(r[ind])
        if r["roic"] is not None:
            values[(day, "roic")].append(float(r["roic"].replace(".", "").replace(",", ".").replace("%", "")) / 100)
    assert len(got) == 3 * len(values)
    for row in got:
        ordered = sorted(values[(row["day"], row["indicator"])])
        n = len(ordered)
        assert row["n"] == n
        target = math.ceil(row["q"] * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if math.isclose(v, row["value"], rel_tol=1e-12, abs_tol=1e-12)]
        assert any(abs(r - target) <= 0.01 * n for r in ranks), (row, target, ranks[:3])


def test_distinct_traders_within_error(spark, medium):
    got = {r["ticker"]: (r["traders"], r["trades"]) for r in jobs.approx_distinct_traders_per_ticker(spark, medium).collect()}
    exact_users, exact_rows = defaultdict(set), defaultdict(int)
    for r in pq.read_table(f"{medium}/sheet_trades.parquet", columns=["ticker", "usuario_id"]).to_pylist():
        if r["ticker"] is not None:
            exact_users[r["ticker"]].add(r["usuario_id"])
            exact_rows[r["ticker"]] += 1
    assert set(got) == set(exact_users)
    errors = [abs(got[t][0] - len(u)) / len(u) for t, u in exact_users.items()]
    assert all(got[t][1] == exact_rows[t] for t in got)
    assert max(errors) <= 0.15
    assert sorted(errors)[int(0.99 * len(errors)) - 1] <= 0.05
