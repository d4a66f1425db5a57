"""Column expressions for the Brazilian number formats and the screen's headers.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; only HTML pages need Python (see ``read_first_table``).
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Accented letters folded to their plain letter (lower case, precomposed forms).
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿ"
PLAIN = "aaaaaaeeeeiiiiooooouuuucnyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fail_unless_parsed(text: Column, parsed: Column, message: Column | str) -> Column:
    """``parsed``, or a job failure when ``text`` is present but did not parse."""
    msg = F.lit(message) if isinstance(message, str) else message
    # Named once, so that the text is parsed once.
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(msg)))


#: A decimal number with an optional exponent. Casts alone would also take '12d' and 'NaN'.
NUMERAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def strict_double(text: Column) -> Column:
    """The text as a double, or NULL unless it is a plain decimal number."""
    return F.when(text.rlike(NUMERAL), text.try_cast("double"))


def parse_percent(c: Column | str, label: Column | str | None = None) -> Column:
    """Percent text to a fraction: '12,50%' -> 0.125, '-1.117,89%' -> -11.1789.

    Every '.' is a thousands mark and is deleted, ',' is the decimal mark and
    '%' is dropped; the rest must read as a double. NULL stays NULL; any other
    text (including the empty string) fails the job.
    """
    where = label if label is not None else F.lit("percent")
    where = F.lit(where) if isinstance(where, str) else where

    def parse(text: Column) -> Column:
        plain = reduce(lambda t, swap: F.replace(t, *map(F.lit, swap)), ((".", ""), ("%", ""), (",", ".")), text)
        message = F.concat(F.lit("unparsable percent text in "), where, F.lit(": '"), text, F.lit("'"))
        return fail_unless_parsed(text, strict_double(plain) / F.lit(100.0), message)

    # Within an array expression a column adds little to the generated code. Written out for
    # several columns, that code gets too long for the JVM to compile, and runs many times slower.
    return F.get(F.transform(F.array(_col(c)), parse), F.lit(0))


def read_number(c: Column | str) -> Column:
    """Brazilian number text to a double; NULL for any other text."""
    return strict_double(F.translate(_col(c), ",.", "."))


def parse_number(c: Column | str) -> Column:
    """Brazilian number text to a double: '1.234,56' -> 1234.56, '-0,45' -> -0.45.

    An empty or NULL cell is NULL; text that does not read as a number fails.
    """
    text = F.nullif(_col(c), F.lit(""))
    parsed = read_number(text)
    message = F.concat(F.lit("unparsable number text: '"), F.coalesce(text, F.lit("")), F.lit("'"))
    return fail_unless_parsed(text, parsed, message)


def strip(c: Column | str) -> Column:
    """Text without outer white space of any kind."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def fold_accents(c: Column | str) -> Column:
    """Lower-case letters with accents folded to plain ones, in both Unicode forms."""
    return F.regexp_replace(F.translate(_col(c), ACCENTED, PLAIN), r"\p{M}", "")


def normalize_header(c: Column | str) -> Column:
    """Column name derived from a raw screen header.

    Lower-case; each space and '/' becomes '_'; each '.' is deleted; accents are
    folded; runs of '_' collapse to one. 'Dív.Brut/ Patrim.' -> 'divbrut_patrim'.
    """
    step = F.translate(F.lower(_col(c)), " /.", "__")
    return F.regexp_replace(fold_accents(step), "_+", "_")


def _table_reader():
    # Built inside a function so that executors receive the code itself and do
    # not need this package installed.
    from html.parser import HTMLParser

    class FirstTable(HTMLParser):
        """Rows of cell texts of a page's first table; closing tags may be left out.

        The text of a table inside a cell belongs to that cell.
        """

        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.rows, self.depth, self.hidden, self.cell, self.done = None, 0, 0, None, False

        def close_cell(self):
            if self.cell is not None:
                self.rows[-1].append("".join(self.cell).strip())
                self.cell = None

        def handle_starttag(self, tag, attrs):
            if tag in ("script", "style"):
                self.hidden += 1
            elif self.done or self.hidden:
                return
            elif tag == "table":
                self.depth += 1
                self.rows = self.rows or []
            elif self.depth == 1 and tag == "tr":
                self.close_cell()
                self.rows.append([])
            elif self.depth == 1 and tag in ("td", "th"):
                self.close_cell()
                if not self.rows:
                    self.rows.append([])
                self.cell = []

        def handle_endtag(self, tag):
            if tag in ("script", "style"):
                self.hidden = max(0, self.hidden - 1)
            elif self.done or self.hidden or not self.depth:
                return
            elif tag == "table":
                self.depth -= 1
                if not self.depth:
                    self.close_cell()
                    self.done = True
            elif self.depth == 1 and tag in ("td", "th", "tr"):
                self.close_cell()

        def handle_data(self, data):
            if self.cell is not None and not self.hidden:
                self.cell.append(data)

    def read(pages: pd.Series) -> pd.Series:
        def one(page):
            parser = FirstTable()
            parser.feed(page or "")
            parser.close()
            if parser.rows is not None:
                parser.close_cell()
            return parser.rows
        return pages.map(one)

    return F.pandas_udf(read, ArrayType(ArrayType(StringType())))


# Rows and cells of the first table of each HTML page, or NULL without a table.
# Arrow-batched; Spark has no built-in for markup.
read_first_table = _table_reader()
