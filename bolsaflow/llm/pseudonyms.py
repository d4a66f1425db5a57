"""Personal data replaced by pseudonyms of the same format.

A Feistel network, keyed and run inside SQL expressions, permutes the letters and
digits of a value within their kind: digits stay digits, lower case stays lower case
and every other character stays where it is. Equal values get equal pseudonyms in all
documents, so records stay linked.

What is replaced: e-mail addresses (the last label stays), phone numbers (a country
code stays), IPv4 addresses with octets up to 255, payment card numbers with a right
check digit (the pseudonym has one too), social security numbers in their valid ranges,
dates that exist in the calendar (moved within 1900-2079; with slashes or dots the day
comes first unless only the other order exists) and quoted credentials assigned to a
name such as ``token``. Values that fail their check are left as they are.

A NULL text stays NULL and a text without such values stays as it is. Rows are handled
one by one, so repeated rows, NULL ids and empty tables need no special care.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: An even number, so that both halves of a value end where they began.
ROUNDS = 6

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
YEAR = r"(?:19\d\d|20[0-7]\d)"
NAMES = r"(?:token|secret|password|passwd|api[_-]?key|access[_-]?key|private[_-]?key)"
DAY_ZERO = "DATE'1900-01-01'"


@dataclass(frozen=True)
class Kind:
    """A format: where it is found, and what of it stays at its start and end."""

    name: str
    pattern: str
    head: str = "^"
    tail: str = "$"


#: Formats in the order in which they are tried at one place of a text. Groups that repeat
#: without bound are possessive: others take a stack frame for each turn.
KINDS = (
    Kind("email", r"(?<![\w.+%-])[\w.+%-]+@(?=[A-Za-z0-9.-]*\.[A-Za-z]{2})"
                  r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", tail=r"\.[A-Za-z]+$"),
    Kind("credential", rf"(?i)(?<![a-z]){NAMES}(?-i)\s*[=:]\s*(?:\"[^\s\"]{{8,}}\"|'[^\s']{{8,}}')",
         head=r"^[^\"']*[\"']", tail=r".$"),
    Kind("ip", rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\w)"),
    Kind("date", rf"(?<![\w/.-])(?:{YEAR}-\d\d-\d\d|\d\d/\d\d/{YEAR}|\d\d\.\d\d\.{YEAR})(?![/.-]?\w)"),
    Kind("ssn", r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"),
    Kind("phone", r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])"
                  r"|(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\w)",
         head=r"^(?:\+\d{1,3}(?=[ .(-]))?"),
    Kind("card", r"(?<![\w.-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}"
                 r"|3\d{3}[ -]\d{6}[ -]\d{5})(?![\w-])"),
)

ANY_KIND = "|".join(f"(?:{kind.pattern})" for kind in KINDS)

#: Every format has a digit, an at sign or a quote; most texts are passed by this test.
MAY_HOLD = r"[0-9@]|[=:]\s*[\"']"


def _noise(key: Column, step: Column, at: Column, other: Column) -> Column:
    """A keyed 60-bit number that depends on a round, a place and the other half."""
    digest = F.sha2(F.concat_ws("|", key, step.cast("string"), at.cast("string"), other), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _shifted(char: Column, by: Column) -> Column:
    """The character moved ``by`` places within the digits or the letters of its case."""
    def turn(first: str, size: int) -> Column:
        return F.char(F.lit(ord(first)) + F.pmod(F.ascii(char) - F.lit(ord(first)) + by, F.lit(size)))
    return (F.when(char.between("0", "9"), turn("0", 10))
            .when(char.between("a", "z"), turn("a", 26))
            .when(char.between("A", "Z"), turn("A", 26))
            .otherwise(char))


def permuted(value: Column, key: Column) -> Column:
    """A keyed permutation of the strings that have the value's format."""
    half = F.floor(F.length(value) / 2).cast("int")

    def halves(left: Column, right: Column) -> Column:
        """Both halves, with a digest of the second that stands for it at every place of the first."""
        bound = F.transform(F.array(right), lambda text: F.struct(
            left.alias("left"), text.alias("right"), F.sha2(text, 256).alias("digest")))
        return bound[0]

    start = halves(F.substr(value, F.lit(1), half), F.substr(value, half + 1))

    def turn(acc: Column, step: Column) -> Column:
        moved = F.transform(F.split(acc["left"], ""), lambda char, at: _shifted(
            char, _noise(key, step, at, acc["digest"])))
        return halves(acc["right"], F.array_join(moved, ""))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda acc: F.concat(acc["left"], acc["right"]))


def permuted_bits(value: Column, key: Column, half_bits: int) -> Column:
    """A keyed permutation of the whole numbers below ``2 ** (2 * half_bits)``."""
    size = 1 << half_bits
    start = F.struct(F.floor(value / size).cast("long").alias("left"),
                     F.pmod(value, F.lit(size)).cast("long").alias("right"))

    def turn(acc: Column, step: Column) -> Column:
        noise = _noise(key, step, F.lit(half_bits), acc["right"].cast("string"))
        return F.struct(acc["right"].alias("left"),
                        F.pmod(acc["left"] + noise, F.lit(size)).cast("long").alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda acc: acc["left"] * size + acc["right"])


def _check_digit(body: Column) -> Column:
    """The digit that completes a card number."""
    digits = F.split(F.reverse(F.regexp_replace(body, "[ -]", "")), "")
    doubled = F.transform(digits, lambda digit, at: F.when(
        at % 2 == 0, digit.cast("int") * 2 - F.when(digit > "4", 9).otherwise(0)
    ).otherwise(digit.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda acc, value: acc + value,
                       lambda acc: F.pmod(-acc, F.lit(10)).cast("string"))


def _card(value: Column, key: Column) -> Column:
    body = permuted(F.substr(value, F.lit(1), F.length(value) - 1), key)
    valid = F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))
    return F.when(valid, F.concat(body, _check_digit(body))).otherwise(value)


def _ip(value: Column, key: Column) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"),
                         lambda acc, octet: acc * 256 + octet.cast("long"))
    return F.aggregate(
        F.array(F.lit(24), F.lit(16), F.lit(8), F.lit(0)),
        F.struct(permuted_bits(number, key, 16).alias("ip"), F.lit("").alias("out")),
        lambda acc, shift: F.struct(acc["ip"].alias("ip"), F.concat(
            acc["out"], F.when(shift == 24, "").otherwise("."),
            F.pmod(F.floor(acc["ip"] / F.pow(F.lit(2), shift)), F.lit(256)).cast("string")).alias("out")),
        lambda acc: acc["out"])


def _date(value: Column, key: Column) -> Column:
    def moved(form: str) -> tuple[Column, Column]:
        day = F.try_to_timestamp(value, F.lit(form)).cast("date")
        days = permuted_bits(F.date_diff(day, F.expr(DAY_ZERO)), key, 8).cast("int")
        return day.isNotNull(), F.date_format(F.date_add(F.expr(DAY_ZERO), days), form)

    forms = {"-": ("yyyy-MM-dd",), "/": ("dd/MM/yyyy", "MM/dd/yyyy"), ".": ("dd.MM.yyyy", "MM.dd.yyyy")}
    out = F.when(F.lit(False), value)
    for mark, tried in forms.items():
        for form in tried:
            exists, pseudonym = moved(form)
            out = out.when(value.contains(mark) & exists, pseudonym)
    return out.otherwise(value)


SPECIAL = {"card": _card, "ip": _ip, "date": _date}


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of one value that a pattern has found, or the value if it is not valid."""
    out = F.when(F.lit(False), found)
    for kind in KINDS:
        head, tail = (F.regexp_extract(found, pattern, 0) for pattern in (kind.head, kind.tail))
        core = F.substr(found, F.length(head) + 1, F.length(found) - F.length(head) - F.length(tail))
        changed = SPECIAL.get(kind.name, permuted)(core, key)
        out = out.when(found.rlike(f"^(?:{kind.pattern})$"), F.concat(head, changed, tail))
    return out.otherwise(found)


def _secret(spark: SparkSession, key: str) -> Column:
    """The key as a value that is only read while a query runs, so that no plan or log shows it."""
    return spark.createDataFrame([(key,)], "secret string").scalar()


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced; its columns and their order stay.

    Whoever knows ``key`` can reverse the pseudonyms, so it must be secret and not empty.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    names = docs.columns
    text, secret = F.col("text"), F.col("secret")
    found = docs.select(F.struct(*names).alias("row"), F.col(text_col).alias("text"),
                        _secret(docs.sparkSession, key).alias("secret")).withColumn(
        "found", F.when(text.rlike(MAY_HOLD), F.regexp_extract_all(text, F.lit(ANY_KIND), F.lit(0))))
    renamed = found.withColumn("renamed", F.when(
        F.size("found") > 0, F.transform("found", lambda value: pseudonym(value, secret))))
    woven = F.array_join(F.zip_with(
        F.split(text, ANY_KIND, -1), F.col("renamed"),
        lambda between, value: F.concat(between, F.coalesce(value, F.lit("")))), "")
    changed = F.when(F.col("renamed").isNotNull(), woven).otherwise(text)
    return renamed.select(*(changed.alias(name) if name == text_col else F.col("row")[name].alias(name)
                            for name in names))
