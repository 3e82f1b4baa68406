"""Text reduced to what two ways of writing the same name have in common, by Unicode's own rules."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Letters that Unicode doesn't decompose, and how they are written without them.
LETTERS = str.maketrans({"ł": "l", "ø": "o", "đ": "d", "ħ": "h", "ı": "i", "ß": "ss", "æ": "ae", "œ": "oe", "þ": "th", "ð": "d"})


def canonical(text: str | None) -> str | None:
    """``text`` in lower case without accents and white space; None if nothing is left."""
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    plain = "".join(c for c in decomposed if unicodedata.category(c) != "Mn").translate(LETTERS)
    return "".join(plain.split()) or None


def canonical_text(c: Column) -> Column:
    """:func:`canonical` for a column. Spark has no function for Unicode decompositions, so this runs in
    Python, once for each different text of a batch."""

    @F.arrow_udf(T.StringType())
    def reduce(texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()
        return pa.array([canonical(t) for t in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)

    return reduce(c)
