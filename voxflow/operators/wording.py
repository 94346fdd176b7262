"""Comparing transcripts word by word, for whole Arrow batches.

Words are what is left between white space after a text is put in lower case and composed, so case,
extra white space and the way accents are written make no difference.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from voxflow import session

#: All characters that Unicode counts as white space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def words(text: str | None) -> list[str]:
    """The words of a transcript; a null has none."""
    return [w for w in _WHITE_SPACE.split(unicodedata.normalize("NFC", (text or "").lower())) if w]


def word_errors(known: list[str], heard: list[str]) -> int:
    """The fewest words to insert, remove or replace to turn one list into the other."""
    while known and heard and known[-1] == heard[-1]:
        known, heard = known[:-1], heard[:-1]
    if not known or not heard:
        return max(len(known), len(heard))
    numbers = {w: i for i, w in enumerate(dict.fromkeys(known + heard))}
    row, place = np.arange(len(heard) + 1), np.arange(len(heard) + 1)
    other = np.array([numbers[w] for w in heard])
    for i, word in enumerate(known, 1):
        # Remove or replace first; insertions then carry the least cost to the right.
        best = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (other != numbers[word])))
        row = np.minimum.accumulate(best - place) + place
    return int(row[-1])


def with_word_errors(spark: SparkSession, known: Column, heard: Column) -> Column:
    """A struct of the number of known words and the errors of what was heard."""
    session.ship_package(spark)

    @F.pandas_udf("struct<words: long, errors: long>")
    def compare(known: pd.Series, heard: pd.Series) -> pd.DataFrame:
        pairs = [(words(a), words(b)) for a, b in zip(known, heard)]
        return pd.DataFrame({"words": [len(a) for a, _ in pairs], "errors": [word_errors(a, b) for a, b in pairs]})

    return compare(known, heard)


def normal_text(spark: SparkSession, text: Column) -> Column:
    """The words of a text joined by single spaces, so that equal words give equal texts."""
    session.ship_package(spark)

    @F.pandas_udf("string")
    def joined(text: pd.Series) -> pd.Series:
        return text.map(lambda t: " ".join(words(t)))

    return joined(text)
