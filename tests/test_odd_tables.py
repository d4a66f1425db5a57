"""Tables with NULLs, repeated rows and repeated keys: violations are reported,
and the loads they would break fail instead of writing wrong rows."""

import pytest

from bolsaflow.operators.keys import KeyViolationError
from bolsaflow.plans import jobs


def test_key_violations_are_reported(spark, odd):
    checks = {r["check_name"] for r in jobs.key_violations(spark, odd).collect()}
    assert {"users_id_null", "users_id_repeated", "users_email_repeated",
            "indicator_fanout", "trade_fanout"} <= checks


def test_users_load_fails(spark, odd):
    with pytest.raises(KeyViolationError):
        jobs.conform_users(spark, odd)


def test_indicator_fact_fails_on_quote_fanout(spark, odd):
    with pytest.raises(Exception, match="matches several rows"):
        jobs.fact_indicadores(spark, odd)


def test_reports_without_fact_lookups_still_run(spark, odd):
    assert jobs.duplicate_feed_rows(spark, odd).where("identical = false").count() >= 0
    assert jobs.net_positions(spark, odd).count() > 0
    assert jobs.orphan_trades(spark, odd).count() >= 0
