"""Quality scores for documents: kernel ridge regression on text statistics.

A document is described by a few ratios of its text. Random Fourier features turn them
into a space in which a plain inner product is close to a Gaussian kernel. The normal
equations of ridge regression are sums over labelled documents, so each task adds up its
own part and only one small matrix reaches the driver, however many labels there are. A
monotone step function (isotonic regression on binned scores) turns scores into the
probability of a good document.

A NULL text counts as empty; such texts have defined statistics and get a score like any
other. Repeated rows get equal scores. Without labels, or with one kind only, every
document gets the share of good labels, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolsaflow.llm.quality_rules import BLANKS, SYMBOLS

#: Random features, width of the kernel on standardised statistics, and ridge penalty.
FEATURES = 200
WIDTH = 3.0
PENALTY = 1e-3

BINS = 400


#: Statistics of a text; see ``described``.
STATISTICS = 9


def described(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``x``, an array of ratios: length, word length, different and repeated words,
    repeated lines, symbols, capitals, exclamations and digits."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    lines = F.split(text, "\n")
    counted = docs.select(
        F.col(id_col).alias("id"), F.transform(words, lambda word: F.xxhash64(word)).alias("words"),
        F.char_length(text).alias("chars"),
        (1 - F.size(F.array_distinct(lines)) / F.size(lines)).alias("line_repeats"),
        *(F.regexp_count(text, F.lit(pattern)).alias(name) for name, pattern in (
            ("symbols", SYMBOLS), ("capitals", r"\p{Lu}"), ("cries", "[!?]"), ("digits", "[0-9]"))))
    summed = counted.select(
        "*", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("kinds"),
        F.size(F.filter("words", lambda word, at: word == F.get("words", at - 1))).alias("echoes"))
    n, chars = F.greatest("n", F.lit(1)), F.greatest("chars", F.lit(1))
    return summed.select("id", F.array(*(value.cast("double") for value in (
        F.log1p("n"), F.col("chars") / n, F.col("kinds") / F.sqrt(n), F.col("echoes") / n,
        F.col("line_repeats"), F.least(F.col("symbols") / n, F.lit(3)), F.col("capitals") / chars,
        F.least(F.col("cries") / n, F.lit(3)), F.col("digits") / chars))).alias("x"))


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        near = np.clip((x - self.mean) / self.scale, -8, 8)
        waves = np.cos(near @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.cuts, self.levels)


def increasing(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest increasing sequence: neighbours that fall are pooled to their mean."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            total = pools[-1][1] + weight
            pools[-1] = [(pools[-1][0] * pools[-1][1] + value * weight) / total, total, pools[-1][2] + size]
    return np.concatenate([np.full(int(size), value) for value, _, size in pools])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, 1))


def fit(labelled: DataFrame, seed: int = 11) -> QualityModel:
    """A model of ``good`` (0 or 1) given ``x``, from all labelled rows."""
    width = STATISTICS
    moments = labelled.agg(
        F.count("*").alias("n"), F.avg("good").alias("share"),
        *(F.avg(F.get("x", F.lit(i))).alias(f"m{i}") for i in range(width)),
        *(F.stddev_pop(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(width))).first()
    share = moments.share if moments.n else 0.5
    rng = np.random.default_rng(seed)
    blank = QualityModel(
        np.array([moments[f"m{i}"] or 0.0 for i in range(width)]),
        np.array([moments[f"s{i}"] or 1.0 for i in range(width)]),
        rng.normal(size=(width, FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([share, share]))
    if not 0 < share < 1 or not moments.n:
        return blank
    size = FEATURES + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for rows in batches:
            z = blank.features(_matrix(rows["x"]))
            total += z.T @ np.column_stack([z, rows["good"].to_numpy(float)])
        yield pd.DataFrame({"row": np.arange(size), "part": list(total)})

    parts = labelled.select("x", "good").mapInPandas(sums, "row int, part array<double>")
    rows = parts.select("row", F.posexplode("part").alias("col", "v")).groupBy("row", "col").agg(F.sum("v")).collect()
    equations = np.zeros((size, size + 1))
    for row, col, value in rows:
        equations[row, col] = value
    weights = np.linalg.solve(equations[:, :size] + PENALTY * moments.n * np.eye(size) / size, equations[:, size])
    fitted = QualityModel(**{**blank.__dict__, "weights": weights})

    @F.pandas_udf("int")
    def bin_of(x: pd.Series) -> pd.Series:
        return pd.Series(np.clip(np.floor(fitted.raw(_matrix(x)) * BINS), -BINS, 2 * BINS).astype(np.int32))

    bins = (labelled.select(bin_of("x").alias("bin"), "good").groupBy("bin")
            .agg(F.avg("good").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas())
    levels = increasing(bins["good"].to_numpy(float), bins["n"].to_numpy(float))
    return QualityModel(**{**fitted.__dict__, "cuts": (bins["bin"].to_numpy(float) + 0.5) / BINS, "levels": levels})


def score(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` with ``score``, the probability of a good document, in place of ``x``."""
    @F.pandas_udf("double")
    def probability(x: pd.Series) -> pd.Series:
        return pd.Series(model.probability(_matrix(x)))
    return rows.withColumn("score", probability("x")).drop("x")
