"""The Spark page and document parsers against single-machine parsers."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from bolsaflow.schemas import BRONZE_FUNDAMENTALS, BRONZE_QUOTES, names
from bolsaflow.sources.html_pages import parse_screen_pages
from bolsaflow.sources.quote_docs import parse_quote_docs

DAY = dt.date(2025, 12, 25)
AT = dt.datetime(2025, 12, 25, 20, 0)


def pages_df(spark, pages):
    return spark.createDataFrame(
        [(i, f"https://x.test/p{i}", DAY, AT, html) for i, html in enumerate(pages)],
        "page_id long, url string, snapshot_day date, fetched_at timestamp, html string")


def test_pages_match_brute_force(spark, small):
    rows = pq.read_table(f"{small}/screen_pages.parquet").to_pylist()
    want = Counter(tuple(r.get(n) for n in names(BRONZE_FUNDAMENTALS))
                   for p in brute.latest(rows, "page_id") for r in brute.parse_page(p["html"], p["snapshot_day"]))
    got = Counter(tuple(r) for r in parse_screen_pages(spark.read.parquet(f"{small}/screen_pages.parquet")).collect())
    assert got == want


def test_docs_match_brute_force(spark, small):
    rows = pq.read_table(f"{small}/quote_docs.parquet").to_pylist()
    want = Counter(tuple(r.get(n) for n in names(BRONZE_QUOTES))
                   for d in brute.latest(rows, "doc_id") for r in brute.parse_doc(d["body"], d["snapshot_day"]))
    got = Counter(tuple(r) for r in parse_quote_docs(spark.read.parquet(f"{small}/quote_docs.parquet")).collect())
    assert got == want


HEAD = ("<tr><th>Papel</th><th>Cota&#231;&#227;o</th><th>Div.Yield</th><th>Mrg. L&iacute;q.</th>"
        "<th>Liq.2meses</th></tr>")


def test_odd_markup(spark):
    page = ("<html><script>var t = '<table><tr><td>x</td></tr></table>';</script>"
            "<table class='t'>" + HEAD +
            "<tr><td><a href='/e/ABCD3'> ABCD3 </a></td><td>1.234,56</td><td>12,50%</td><td></td>"
            "<td>\n 128.328,00 </td></tr>"
            "<tr><td>ABCD3</td><td></td><td>0,00%</td><td>-1,5%</td><td>0</td></tr>"
            "<tr><td>ABCD3</td><td></td><td>0,00%</td><td>-1,5%</td><td>0</td></tr>"
            "</table></html>")
    rows = [r.asDict() for r in parse_screen_pages(pages_df(spark, [page])).collect()]
    assert len(rows) == 3
    first = [r for r in rows if r["cotacao"] is not None][0]
    assert (first["papel"], first["cotacao"], first["divyield"], first["mrg_liq"], first["liq2meses"]) == (
        "ABCD3", 1234.56, "12,50%", None, 128328.0)
    assert first["p_l"] is None and first["_extracted_date"] == DAY


def test_page_without_table_fails(spark):
    page = "<html><script>document.write('<table></table>')</script><p>fora do ar</p></html>"
    with pytest.raises(Exception, match="without a table"):
        parse_screen_pages(pages_df(spark, [page])).collect()


def test_bad_number_cell_fails(spark):
    page = "<table>" + HEAD + "<tr><td>A</td><td>12,3x</td><td>1%</td><td>1%</td><td>1</td></tr></table>"
    with pytest.raises(Exception, match="unparsable number"):
        parse_screen_pages(pages_df(spark, [page])).collect()


def test_later_fetch_wins(spark):
    page = "<table>" + HEAD + "<tr><td>A</td><td>{}</td><td>1%</td><td>1%</td><td>1</td></tr></table>"
    df = spark.createDataFrame(
        [(1, "u", DAY, AT, page.format("1,00")), (2, "u", DAY, AT + dt.timedelta(hours=1), page.format("2,00")),
         (0, "u", DAY, AT + dt.timedelta(hours=1), page.format("3,00"))],
        "page_id long, url string, snapshot_day date, fetched_at timestamp, html string")
    assert [r["cotacao"] for r in parse_screen_pages(df).collect()] == [2.0]


def docs_df(spark, bodies):
    return spark.createDataFrame(
        [(i, f"https://x.test/d{i}", DAY, AT, b) for i, b in enumerate(bodies)],
        "doc_id long, url string, snapshot_day date, fetched_at timestamp, body string")


def test_odd_json(spark):
    body = ('{"page": 1, "stocks": [{"stock": "AB\\u00c7D3", "volume": 1234.0, "close": 7, '
            '"extra": 1, "name": "S\\u00e3o Paulo "}, {"stock": null, "sector": null}]}')
    rows = [r.asDict() for r in parse_quote_docs(docs_df(spark, [body])).collect()]
    assert rows[0]["stock"] == "ABÇD3" and rows[0]["volume"] == 1234 and rows[0]["close"] == 7.0
    assert rows[0]["name"] == "São Paulo " and rows[0]["market_cap"] is None
    assert rows[1]["stock"] is None and len(rows) == 2


@pytest.mark.parametrize("body", ['{"page": 1}', "not json", '{"stocks": null}'])
def test_bad_documents_fail(spark, body):
    with pytest.raises(Exception):
        parse_quote_docs(docs_df(spark, [body])).collect()


def test_empty_stocks_array_gives_no_rows(spark):
    assert parse_quote_docs(docs_df(spark, ['{"stocks": []}'])).count() == 0


def _all_tables(small):
    rows = pq.read_table(f"{small}/screen_pages.parquet").to_pylist()
    out = []
    for p in rows:
        t = brute.FirstTable()
        t.feed(p["html"])
        out.append((p["page_id"], t.rows))
    return out


def test_normalize_headers_matches_brute_force(spark, small):
    from bolsaflow.plans import jobs
    pages = Counter()
    for _, rows in _all_tables(small):
        for h in set(rows[0]):
            pages[h] += 1
    got = {r["raw_header"]: (r["bronze_name"], r["pages"]) for r in jobs.normalize_headers(spark, small).collect()}
    assert got == {h: (brute.bronze_name(h), n) for h, n in pages.items()}


def test_number_parse_audit_matches_brute_force(spark, small):
    from bolsaflow.plans import jobs
    cells = Counter()
    for _, rows in _all_tables(small):
        names = [brute.bronze_name(h) for h in rows[0]]
        for r in rows[1:]:
            for n, c in zip(names, r):
                if n != "papel" and n not in brute.PERCENT and c != "":
                    cells[c] += 1
    got = {r["text"]: (r["value"], r["cells"]) for r in jobs.number_parse_audit(spark, small).collect()}
    assert got == {t: (brute.br_number(t), n) for t, n in cells.items()}


def test_table_without_rows_gives_no_rows(spark):
    assert parse_screen_pages(pages_df(spark, ["<table></table>"])).count() == 0


@pytest.mark.parametrize("rows", [
    "<tr><td>A<td>1,00<td>1%<td>2%<td>3<tr><td>B<td>2,00<td>1%<td>2%<td>3",
    "<tr><td>A<td>1,00<td>1%<td>2%<td>3</tr><tr><td>B<td>2,00<td>1%<td>2%<td>3</tr>",
    "<tr><td><table><tr><td>A</td></tr></table></td><td>1,00</td><td>1%</td><td>2%</td><td>3</td></tr>"
    "<tr><td>B</td><td>2,00</td><td>1%</td><td>2%</td><td>3</td></tr>",
    "<tr><td><a title='x > y'>A</a></td><td>1,00</td><td>1%</td><td>2%</td><td>3</td></tr>"
    "<tr><td>B</td><td>2,00</td><td>1%</td><td>2%</td><td>3</td></tr>"])
def test_loose_markup_keeps_every_row(spark, rows):
    found = parse_screen_pages(pages_df(spark, ["<table>" + HEAD + rows + "</table><table><tr><td>C</table>"])).collect()
    assert sorted((r["papel"], r["cotacao"], r["mrg_liq"]) for r in found) == [("A", 1.0, "2%"), ("B", 2.0, "2%")]


@pytest.mark.parametrize("body", ['{"stocks": []} junk', '{"stocks": []}, {"stocks": []}',
                                  '{"stocks": [{"volume": "abc"}]}', '{"stocks": [{"volume": 12.7}]}'])
def test_text_after_documents_and_bad_volumes_fail(spark, body):
    with pytest.raises(Exception):
        parse_quote_docs(docs_df(spark, [body])).collect()


@pytest.mark.parametrize("text", ["12d%", "NaN", "1 2%", "0x1%"])
def test_texts_that_only_casts_accept_fail(spark, text):
    from bolsaflow.functions.text import parse_number, parse_percent
    frame = spark.createDataFrame([(text,)], "t string")
    for parse in (parse_number, parse_percent):
        with pytest.raises(Exception, match="unparsable"):
            frame.select(parse("t")).collect()


def test_payloads_of_one_file_are_read_by_several_tasks(spark):
    # Made up for the test: pages with one row, documents with one stock.
    html = "<table><tr><th>Papel</th></tr><tr><td>AAAA3</td></tr></table>"
    body = '{"stocks": [{"stock": "AAAA3"}]}'
    landed = spark.range(40).coalesce(1).select(
        F.col("id").alias("page_id"), F.col("id").alias("doc_id"), F.col("id").cast("string").alias("url"),
        F.lit("2025-01-02").cast("date").alias("snapshot_day"), F.lit("2025-01-02").cast("timestamp").alias("fetched_at"),
        F.lit(html).alias("html"), F.lit(body).alias("body"))
    for rows in (parse_screen_pages(landed), parse_quote_docs(landed)):
        tasks = [task for task, in rows.select(F.spark_partition_id()).collect()]
        assert len(tasks) == 40 and len(set(tasks)) > 1
