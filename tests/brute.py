"""Independent, single-machine parsers used only to check the Spark parsers."""

from __future__ import annotations

import json
import unicodedata
from html.parser import HTMLParser

PERCENT = {"divyield", "mrg_ebit", "mrg_liq", "roic", "roe", "cresc_rec5a"}


def bronze_name(header: str) -> str:
    s = header.lower().replace(" ", "_").replace("/", "_").replace(".", "")
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    while "__" in s:
        s = s.replace("__", "_")
    return s


class FirstTable(HTMLParser):
    """Rows of cell texts of the first <table>, ignoring script and style text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.depth, self.done, self.skip = [], 0, False, 0
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        if self.done or self.skip:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.rows.append([])
        elif self.depth and tag in ("td", "th"):
            self.cell = []

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.done or self.skip:
            return
        if tag == "table" and self.depth:
            self.depth -= 1
            self.done = self.depth == 0
        elif tag in ("td", "th") and self.cell is not None:
            self.rows[-1].append("".join(self.cell).strip())
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None and not self.skip:
            self.cell.append(data)


def br_number(text):
    if text is None or text == "":
        return None
    return float(text.replace(".", "").replace(",", "."))


def parse_page(html: str, day) -> list[dict]:
    p = FirstTable()
    p.feed(html)
    if not p.rows:
        raise ValueError("no table")
    names = [bronze_name(h) for h in p.rows[0]]
    out = []
    for cells in p.rows[1:]:
        row = {}
        for n, c in zip(names, cells):
            if n == "papel" or n in PERCENT:
                row[n] = c if c != "" else None
            else:
                row[n] = br_number(c)
        row["_extracted_date"] = day
        out.append(row)
    return out


def latest(rows, id_key):
    best = {}
    for r in rows:
        k = (r["url"], r["snapshot_day"])
        if k not in best or (r["fetched_at"], r[id_key]) > (best[k]["fetched_at"], best[k][id_key]):
            best[k] = r
    return list(best.values())


def parse_doc(body: str, day) -> list[dict]:
    doc = json.loads(body)
    out = []
    for s in doc["stocks"]:
        vol = s.get("volume")
        out.append({"stock": s.get("stock"), "name": s.get("name"), "close": s.get("close"),
                    "change": s.get("change"), "volume": None if vol is None else int(vol),
                    "market_cap": s.get("market_cap"), "logo": s.get("logo"),
                    "sector": s.get("sector"), "type": s.get("type"), "_extracted_date": day})
    return out
