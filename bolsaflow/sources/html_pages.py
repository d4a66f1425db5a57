"""Parse landed HTML result pages of the fundamentals screen on the executors.

The rows and cells of each page's first table are read by an Arrow-batched HTML
parser that accepts left-out closing tags, and the cells are mapped to columns
by their normalized header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolsaflow.functions.text import normalize_header, parse_number, read_first_table, read_number
from bolsaflow.operators.relational import broadcast_if_small, latest_per_key
from bolsaflow.schemas import BRONZE_FUNDAMENTALS, PERCENT_COLUMNS

# Normalized headers whose cells are text rather than Brazilian numbers.
TEXT_COLUMNS = ("papel",) + PERCENT_COLUMNS


def latest_fetches(payloads: DataFrame, id_col: str) -> DataFrame:
    """Keep, per (url, snapshot_day), only the payload with the latest
    fetched_at (ties: the larger id). The winners are found from the small
    metadata columns alone, so page bodies move at most once."""
    meta = payloads.select("url", "snapshot_day", "fetched_at", id_col)
    winners = latest_per_key(meta, ["url", "snapshot_day"], ["fetched_at"], id_col)
    keep = broadcast_if_small(winners.select(F.col("_winner").alias(id_col)))
    return payloads.join(keep, id_col, "left_semi")


def first_fetches(payloads: DataFrame, id_col: str) -> DataFrame:
    """Keep, per (url, snapshot_day), only the payload with the earliest fetched_at
    (ties: the smaller id)."""
    first = payloads.groupBy("url", "snapshot_day").agg(F.min(F.struct("fetched_at", id_col)).alias("_first"))
    keep = broadcast_if_small(first.select(F.col(f"_first.{id_col}").alias(id_col)))
    return payloads.join(keep, id_col, "left_semi")


def spread_payloads(payloads: DataFrame, id_col: str) -> DataFrame:
    """Payloads dealt over all tasks. A small file can hold very many of them, and one task
    would read it; a fixed number of partitions keeps Spark from joining them again."""
    tasks = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return payloads.repartition(tasks, id_col)


def table_rows(pages: DataFrame, id_col: str = "page_id", strict: bool = True) -> DataFrame:
    """One row per table row below the header: ``id_col``, snapshot_day,
    header (header texts), names (their column names), pos (1-based row number) and cells
    (trimmed cell texts). A page without a table fails the job or, if not ``strict``, gives one row
    whose header is NULL."""
    message = F.concat(F.lit("page without a table: "), F.col(id_col).cast("string"))
    empty_row = F.array().cast("array<string>")
    no_table = F.raise_error(message) if strict else F.array(empty_row, empty_row)
    read = pages.select(id_col, "snapshot_day", read_first_table("html").alias("_rows"))
    header = F.try_element_at("_rows", F.lit(1))
    headed = read.select(
        id_col, "snapshot_day", header.alias("header"), F.transform(header, normalize_header).alias("names"),
        F.when(F.col("_rows").isNull(), no_table).otherwise(F.col("_rows")).alias("_rows"))
    exploded = headed.select(
        id_col, "snapshot_day", "header", "names",
        F.posexplode(F.slice("_rows", 2, F.greatest(F.size("_rows") - 1, F.lit(0)))).alias("_p", "cells"))
    return exploded.select(id_col, "snapshot_day", "header", "names", (F.col("_p") + 1).alias("pos"), "cells")


def header_cells(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``id_col`` and raw_header: one row per header cell of each page's first table."""
    header = F.try_element_at(read_first_table("html"), F.lit(1))
    return pages.select(id_col, F.explode(header).alias("raw_header"))


def parse_screen_pages(pages: DataFrame, latest_only: bool = True, keep_id: bool = False,
                       strict: bool = True) -> DataFrame:
    """Typed fundamentals snapshot rows from landed pages.

    Header texts name the columns after normalization; papel and the percent
    columns stay text, every other cell is a Brazilian number (a cell that does
    not parse fails the job), an empty cell is NULL, repeated rows stay, and
    _extracted_date is the page's snapshot_day. ``keep_id`` adds the page_id
    of each row's page as the first column. If not ``strict``, nothing fails: a last column
    _problem tells what can't be read, on at least one row of each such page.
    """
    if latest_only:
        pages = latest_fetches(pages, "page_id")
    rows = table_rows(spread_payloads(pages, "page_id"), strict=strict).select(
        "page_id", "snapshot_day", "cells", F.col("names").alias("_names"))
    read = parse_number if strict else read_number
    # All numeric cells of a row are parsed by one array expression, which keeps
    # the generated code small however many columns the screen has.
    numbers = F.transform(
        F.arrays_zip(F.col("_names").alias("n"), F.col("cells").alias("t")),
        lambda c: F.when(~c["n"].isin(*TEXT_COLUMNS), read(c["t"])))
    parsed = rows.select("page_id", "snapshot_day", "cells", "_names", numbers.alias("_numbers"))
    out = [F.col("page_id")] if keep_id else []
    for field in BRONZE_FUNDAMENTALS.fields:
        if field.name == "_extracted_date":
            out.append(F.col("snapshot_day").cast("date").alias("_extracted_date"))
            continue
        idx = F.array_position("_names", F.lit(field.name)).cast("int")
        source = "cells" if field.name in TEXT_COLUMNS else "_numbers"
        value = F.when(idx > 0, F.try_element_at(source, idx))
        if field.name in TEXT_COLUMNS:
            value = F.nullif(value, F.lit(""))
        out.append(value.cast(field.dataType).alias(field.name))
    if not strict:
        unread = F.exists(
            F.arrays_zip(F.col("_names").alias("n"), F.col("cells").alias("t")),
            lambda c: ~c["n"].isin(*TEXT_COLUMNS) & (c["t"] != "") & read_number(c["t"]).isNull())
        out.append(F.when(F.col("_names").isNull(), "page without a table")
                   .when(unread, "unparsable number text").alias("_problem"))
    return parsed.select(*out)
