"""Conversations as single texts for training, with a loss mask and their attachments.

A message is a list of typed parts. A visitor turns each part into text: a text part gives
its text, an image, audio or document part a placeholder, and notes what the placeholder
stands for and how many tokens it will expand to. The order of parts stays, so the n-th
placeholder belongs to the n-th attachment.

Marks of the template, and those of other templates that tokenizers may know, can also occur
inside texts. There a backslash follows their first character (one more if some follow it
already), which reading takes out again, so every text comes back exactly.

A NULL role or text is empty, NULL parts and lists add nothing, and an attachment of unknown
size counts as one token. Parts of another kind fail the job. Messages are ordered by ``turn``,
NULL first, then by role and text; repeated messages stay. Messages with a NULL ``conv_id``
form one conversation. No messages give no rows, and other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = ("array<struct<kind: string, text: string, ref: string, width: int, height: int,"
         " seconds: double, pages: int>>")


@dataclass(frozen=True)
class Template:
    """Marks around a message, the role that a model learns to write, and sizes of attachments.

    ``between`` keeps two text parts in a row apart.
    """

    start: str = "<|start|>"
    body: str = "<|message|>"
    between: str = "<|part|>"
    end: str = "<|end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learned: str = "assistant"
    patch: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 1_500

    def __post_init__(self):
        firsts = {mark[0] for mark in self.marks}
        if any(char in firsts for mark in self.marks for char in mark[1:] + "\\"):
            raise ValueError("the first character of a mark may not occur later in any mark")

    @property
    def marks(self) -> tuple[str, ...]:
        return (self.start, self.body, self.between, self.end, *self.placeholders, *self.foreign)

    @property
    def placeholders(self) -> tuple[str, ...]:
        return self.image, self.audio, self.document


def _quoted(*texts: str) -> str:
    return "|".join(map(re.escape, texts))


def _after_firsts(text: Column, template: Template, taken: str, put: str) -> Column:
    """``taken`` replaced where it lies between the first character of a mark and its rest."""
    for first in sorted({mark[0] for mark in template.marks}):
        rests = _quoted(*(mark[1:] for mark in template.marks if mark[0] == first))
        text = F.regexp_replace(text, rf"(?<={re.escape(first)}){taken}(?=\\*+(?:{rests}))", put)
    return text


def escaped(text: Column, template: Template) -> Column:
    """The text with every mark in it broken by a backslash."""
    return _after_firsts(text, template, "", r"\\")


def unescaped(text: Column, template: Template) -> Column:
    """The text before ``escaped``."""
    return _after_firsts(text, template, r"\\", "")


class PartVisitor:
    """What each kind of part adds to a message: ``text``, ``kind``, ``ref`` and ``tokens``."""

    def __init__(self, template: Template):
        self.template = template

    def text(self, part: Column, after_text: Column) -> Column:
        words = escaped(F.coalesce(part["text"], F.lit("")), self.template)
        return self._added(F.when(after_text, F.concat(F.lit(self.template.between), words)).otherwise(words))

    def image(self, part: Column) -> Column:
        tiles = [F.ceil(part[side] / self.template.patch) for side in ("width", "height")]
        return self._added(F.lit(self.template.image), "image", part["ref"], tiles[0] * tiles[1])

    def audio(self, part: Column) -> Column:
        return self._added(F.lit(self.template.audio), "audio", part["ref"],
                           F.ceil(part["seconds"] * self.template.tokens_per_second))

    def document(self, part: Column) -> Column:
        return self._added(F.lit(self.template.document), "document", part["ref"],
                           part["pages"] * self.template.tokens_per_page)

    @staticmethod
    def _added(text: Column, kind: str | None = None, ref: Column | None = None, tokens: Column | None = None) -> Column:
        ref, tokens = (F.lit(None) if value is None else value for value in (ref, tokens))
        tokens = F.coalesce(tokens.cast("long"), F.lit(int(kind is not None)).cast("long"))
        return F.struct(text.alias("text"), F.lit(kind).cast("string").alias("kind"), ref.cast("string").alias("ref"),
                        tokens.alias("tokens"))

    def visit(self, part: Column, before: Column) -> Column:
        """The part's own method by its kind; ``before`` is the part before it or NULL."""
        return (F.when(part["kind"] == "text", self.text(part, F.coalesce(before["kind"] == "text", F.lit(False))))
                .when(part["kind"] == "image", self.image(part))
                .when(part["kind"] == "audio", self.audio(part))
                .when(part["kind"] == "document", self.document(part))
                .otherwise(F.raise_error(F.concat(F.lit("unknown kind of part: "), F.coalesce(part["kind"], F.lit("NULL"))))))


def text_part(text: Column) -> Column:
    """The parts of a message that holds only a text."""
    rest = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            *(F.lit(None).cast(kind).alias(name) for name, kind in rest.items())))


def format_messages(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation from messages with ``conv_id, turn, role, parts`` (see ``PARTS``).

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (first byte and number of bytes in UTF-8 of
    every message that the model learns to write), ``attachments`` in the order of their
    placeholders, and ``expanded_tokens``, which these stand for together.
    """
    visitor = PartVisitor(template)
    role = F.coalesce("role", F.lit(""))
    parts = messages.select("conv_id", "turn", role.alias("role"), F.filter(
        F.coalesce("parts", F.array().cast(PARTS)), lambda part: part.isNotNull()).alias("parts"))
    visited = parts.select("conv_id", "turn", "role", F.transform(
        "parts", lambda part, at: visitor.visit(part, F.get("parts", at - 1))).alias("visited"))
    bodies = visited.select(
        "conv_id", "turn", "role", F.array_join(F.transform("visited", lambda part: part["text"]), "").alias("body"),
        F.transform(F.filter("visited", lambda part: part["kind"].isNotNull()), lambda part: F.struct(
            part["kind"].alias("kind"), part["ref"].alias("ref"), part["tokens"].alias("tokens"))).alias("attached"))
    head = F.concat(F.lit(template.start), escaped(F.col("role"), template), F.lit(template.body))
    size = F.octet_length("head") + F.octet_length("body") + len(template.end.encode())
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "body")
    placed = bodies.withColumn("head", head).select(
        "conv_id", F.row_number().over(in_order).alias("place"), F.concat("head", "body", F.lit(template.end)).alias("message"),
        F.when(F.col("role") == template.learned, F.struct(
            (F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.octet_length("body")
             - len(template.end.encode())).alias("start"), F.octet_length("body").cast("long").alias("bytes"))).alias("span"),
        "attached")
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "message", "span", "attached"))).alias("all"))
    return whole.select(
        "conv_id", F.array_join(F.col("all.message"), "").alias("formatted"),
        F.filter("all.span", lambda span: span.isNotNull()).alias("loss_spans"),
        F.flatten("all.attached").alias("attachments")).withColumn(
        "expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda sum_, part: sum_ + part["tokens"]))


def _read_parts(body: Column, template: Template) -> Column:
    holders = _quoted(*template.placeholders)
    edges = f"{_quoted(template.between)}|(?={holders})|(?<={holders})(?!\\z)"
    kinds = F.create_map(*(F.lit(value) for kind in ("image", "audio", "document") for value in (getattr(template, kind), kind)))

    def part(text: Column) -> Column:
        kind = F.try_element_at(kinds, text)
        return F.struct(F.coalesce(kind, F.lit("text")).alias("kind"),
                        F.when(kind.isNull(), unescaped(text, template)).alias("text"))

    return F.transform(F.split(body, edges), part)


def read_messages(formatted: Column, template: Template = Template()) -> Column:
    """The messages of a formatted conversation: ``role`` and ``parts`` (``kind, text``) each."""
    def message(text: Column) -> Column:
        fields = F.split(text, _quoted(template.body, template.end))
        return F.struct(unescaped(fields[0], template).alias("role"), _read_parts(fields[1], template).alias("parts"))

    return F.transform(F.filter(F.split(formatted, _quoted(template.start)), lambda text: text != ""), message)


def plain_text(parts: Column) -> Column:
    """The text of a message without its attachments."""
    return F.array_join(F.transform(parts, lambda part: part["text"]), "")


def learned_text(formatted: Column, loss_spans: Column, template: Template = Template()) -> Column:
    """All text under the loss mask as it was before formatting, without attachments."""
    def text(span: Column) -> Column:
        found = F.decode(F.substr(formatted.cast("binary"), (span["start"] + 1).cast("int"), span["bytes"].cast("int")), "UTF-8")
        return plain_text(_read_parts(found, template))
    return F.array_join(F.transform(loss_spans, text), "")
