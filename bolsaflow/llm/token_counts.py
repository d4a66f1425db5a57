"""Exact token counts of whole texts without their token ids.

Each document becomes its distinct pre-tokens with their frequencies. A Python worker counts
the tokens of a pre-token when it first meets it and remembers only that number, up to a
bounded number of pre-tokens. A document's count is the sum of sizes times frequencies.
Nothing is shuffled and no token ids are kept, so the cost follows the text once.

A NULL text counts as empty; repeated rows and NULL ids are ordinary rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from bolsaflow.llm.pieces import encoder_of


def token_count(text: Column, tokenizer_path: str) -> Column:
    """How many tokens the byte-level tokenizer file gives for a text."""
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(tokenizer_path)
        for texts in batches:
            yield pd.Series(encoder.counts(texts.fillna("").tolist()))
    return counted(text)
