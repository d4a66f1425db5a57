import datetime as dt

import pytest
from pyspark.sql import functions as F

from bolsaflow.functions.dates import date_parts, format_date, semester, utc_date
from bolsaflow.functions.text import normalize_header, parse_number, parse_percent
from bolsaflow.functions.trades import passes_screen, price_fallback, signed_quantity, trade_value
from bolsaflow.plans import calendar as cal


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_percent(spark):
    got = one_col(spark, ["12,50%", "-1.234,56%", "0,00%", None, "12.5%"], parse_percent)
    assert got[3] is None
    assert got[:3] + got[4:] == pytest.approx([0.125, -12.3456, 0.0, 1.25])


@pytest.mark.parametrize("bad", ["-", "", "abc%"])
def test_parse_percent_fails_on_bad_text(spark, bad):
    with pytest.raises(Exception, match="unparsable percent"):
        one_col(spark, [bad], parse_percent)


def test_parse_number(spark):
    got = one_col(spark, ["1.234.567,89", "-0,45", "", None], parse_number)
    assert got[:2] == pytest.approx([1234567.89, -0.45]) and got[2:] == [None, None]


def test_parse_number_fails_on_bad_text(spark):
    with pytest.raises(Exception, match="unparsable number"):
        one_col(spark, ["12,3x"], parse_number)


RAW_HEADERS = ["Papel", "Cotação", "P/L", "P/VP", "PSR", "Div.Yield", "P/Ativo", "P/Cap.Giro",
               "P/EBIT", "P/Ativ Circ.Liq", "EV/EBIT", "EV/EBITDA", "Mrg Ebit", "Mrg. Líq.",
               "Liq. Corr.", "ROIC", "ROE", "Liq.2meses", "Patrim. Líq", "Dív.Brut/ Patrim.",
               "Cresc. Rec.5a"]
BRONZE = ["papel", "cotacao", "p_l", "p_vp", "psr", "divyield", "p_ativo", "p_capgiro", "p_ebit",
          "p_ativ_circliq", "ev_ebit", "ev_ebitda", "mrg_ebit", "mrg_liq", "liq_corr", "roic", "roe",
          "liq2meses", "patrim_liq", "divbrut_patrim", "cresc_rec5a"]


def test_normalize_headers(spark):
    assert one_col(spark, RAW_HEADERS, normalize_header) == BRONZE


def test_normalize_header_decomposed_accents(spark):
    decomposed = "Cotação"  # the same header in decomposed Unicode form
    assert one_col(spark, [decomposed], normalize_header) == ["cotacao"]


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2010, 1, 1),), (dt.date(2024, 12, 30),),
                                (dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),)], "d date")
    parts = date_parts("d")
    rows = df.select(*[parts[k] for k in ("ano", "semana", "trimestre")], semester("d"),
                     format_date("d")).collect()
    assert [tuple(r) for r in rows] == [
        (2010, 53, 1, 1, "2010-01-01"), (2024, 1, 4, 2, "2024-12-30"),
        (2024, 26, 2, 1, "2024-06-30"), (2024, 27, 3, 2, "2024-07-01")]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2025-03-01 23:30:00 UTC' AS ts")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_price_fallback(spark):
    df = spark.createDataFrame([(None, 9.5), (0.0, 9.5), (None, None)], "p double, c double")
    assert [r[0] for r in df.select(price_fallback("p", "c")).collect()] == [9.5, 0.0, None]


def test_signed_quantity_and_value(spark):
    df = spark.createDataFrame([("venda", 10), ("Venda", 10), (None, 10), (" venda", 10)],
                               "s string, q int")
    rows = df.select(signed_quantity("s", "q"), trade_value(F.lit(2.5), F.col("q"))).collect()
    assert [tuple(r) for r in rows] == [(-10, 25.0), (10, 25.0), (10, 25.0), (10, 25.0)]


def test_screen_thresholds_are_strict_and_null_fails(spark):
    base = dict(liquidez_2_meses=200000.0, cotacao=10.0, ev_ebit=5.0, p_vp=0.5, roic=0.2, p_l=3.0,
                cres_rec_5a=0.1)
    cases = [base, {**base, "roic": 0.1}, {**base, "p_vp": 1.0}, {**base, "p_vp": -2.0},
             {**base, "liquidez_2_meses": 100000.0}, {**base, "cotacao": None}, {**base, "p_l": 0.0}]
    cols = list(base)
    df = spark.createDataFrame([tuple(c[k] for k in cols) for c in cases],
                               ", ".join(f"{k} double" for k in cols))
    assert [r[0] for r in df.select(passes_screen()).collect()] == [
        True, False, False, True, False, False, False]


def test_calendar_spine_rows(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 3),)], "day date")
    rows = cal.build_calendar(spark, days).collect()
    assert len(rows) == 5116 and rows[0]["id"] == 1
    full = cal.spine(spark, dt.date(2024, 1, 6)).agg(F.count("*"), F.min("id"), F.max("id")).first()
    assert tuple(full) == (5119, 1, 5119)


def test_calendar_never_fills_skipped_days(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (3, 5, 6)], "day date")
    calendar = {r["data"]: r["id"] for r in cal.build_calendar(spark, days).collect()}
    spine_end = calendar[dt.date(2024, 1, 3)]
    assert dt.date(2024, 1, 4) not in calendar
    assert calendar[dt.date(2024, 1, 5)] == spine_end + 1
    assert calendar[dt.date(2024, 1, 6)] == spine_end + 2


def test_cast_to_schema_rounds_and_fails_on_bad_text(spark):
    from bolsaflow.operators.casts import cast_to_schema
    from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType
    schema = StructType([StructField("id", LongType()), StructField("q", IntegerType()),
                         StructField("d", DateType())])
    df = spark.sql("SELECT '12' AS id, 2.6D AS q, TIMESTAMP '2025-01-02 23:00:00 UTC' AS d, 'x' AS extra")
    assert tuple(cast_to_schema(df, schema).first()) == (12, 3, dt.date(2025, 1, 2))
    bad = spark.sql("SELECT 'x1' AS id, 1.0D AS q, TIMESTAMP '2025-01-02 00:00:00 UTC' AS d")
    with pytest.raises(Exception, match="cannot read id"):
        cast_to_schema(bad, schema).collect()


def test_primary_keys_of_several_tables_in_one_pass(spark):
    from bolsaflow.operators.keys import KeyViolationError, require_primary_keys
    good = spark.createDataFrame([(1,), (2,)], "id long")
    require_primary_keys({"a": (good, ["id"]), "b": (good, ["id"])})
    bad = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    with pytest.raises(KeyViolationError, match="b: id_"):
        require_primary_keys({"a": (good, ["id"]), "b": (bad, ["id"])})


def test_primary_keys_repeated_anywhere_are_found(spark):
    from bolsaflow.operators.keys import KeyViolationError, require_primary_keys
    numbers = [-(1 << 63), -65, -64, -1, 0, 1, 63, 64, 127, (1 << 63) - 1]
    good = spark.createDataFrame([(n,) for n in numbers], "id long")
    require_primary_keys({"a": (good, ["id"]), "b": (good, ["id"]), "none": (good.limit(0), ["id"])})
    for wrong in (-(1 << 63), 64, None):
        bad = good.unionByName(spark.createDataFrame([(wrong,)], "id long"))
        with pytest.raises(KeyViolationError, match="b: id_null" if wrong is None else rf"b: id_repeated\({wrong}\) x2"):
            require_primary_keys({"a": (good, ["id"]), "b": (bad, ["id"])})


def test_load_digest_ignores_order_and_sees_changes(spark):
    from bolsaflow.sources.loads import fingerprint
    rows = [("A", 1.0), ("B", None), ("A", 1.0)]
    a = spark.createDataFrame(rows, "t string, c double")
    b = spark.createDataFrame(list(reversed(rows)), "t string, c double").repartition(3)
    changed = spark.createDataFrame([("A", 1.01), ("B", None), ("A", 1.0)], "t string, c double")
    assert fingerprint(a) == fingerprint(b)
    assert fingerprint(a) != fingerprint(changed)


def test_calendar_extension_is_idempotent(spark):
    stored = cal.spine(spark, dt.date(2024, 1, 3))
    day5 = spark.createDataFrame([(dt.date(2024, 1, 5),)], "day date")
    added = cal.extension(stored, day5).collect()
    assert [(r["id"], r["data"]) for r in added] == [(5117, dt.date(2024, 1, 5))]
    grown = stored.unionByName(spark.createDataFrame(added, stored.schema))
    again = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 1, 2),)], "day date")
    assert cal.extension(grown, again).count() == 0
