"""Language identification with n-gram filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.llm.frames import column
from dimkit.llm.words import slices

UNDETERMINED = "und"
#: Lengths in UTF-8 bytes of the n-grams looked up.
ORDERS = (3, 5)
SLOT_BITS = 20
#: Text that a task works on at once.
SLICE_BYTES = 1 << 19
#: Odd multipliers, one per probe of the filter, that spread an n-gram over the slots.
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: ASCII characters other than letters separate words.
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


@dataclass
class LanguageFilters:
    """Bloom filters of the languages' n-grams, stored by bit: slot s holds in bit i of its words
    whether s is set in language i's filter, so one read answers for every language.

    ``found_by_chance`` is each language's rate of false positives.
    """

    languages: list[str]
    slots: np.ndarray
    found_by_chance: np.ndarray

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and the share of its n-grams that language knows, 0 to 1."""
        buffer, starts, ends = _joined(texts)
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for order in ORDERS:
            grams = _grams(buffer, order)
            found = self.slots[_slot(grams, PROBES[0])]
            for probe in PROBES[1:]:
                found = found & self.slots[_slot(grams, probe)]
            last = np.maximum(ends - order + 1, starts)
            total += last - starts
            for i in range(len(self.languages)):
                seen = np.concatenate([[0], np.cumsum((found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
                hits[:, i] += seen[last] - seen[starts]
        share = (hits / np.maximum(total, 1)[:, None] - self.found_by_chance) / (1 - self.found_by_chance)
        best = share.argmax(axis=1)
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' letters in lower case as one byte array, each text between spaces."""
    parts = [b" " + (t or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b" " for t in texts]
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    buffer = np.frombuffer(b"".join(parts) + b" " * max(ORDERS), np.uint8).astype(np.uint64)
    return buffer, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends


def _grams(buffer: np.ndarray, order: int) -> np.ndarray:
    out = np.full(len(buffer) - max(ORDERS), order, np.uint64)
    for i in range(order):
        out = (out << np.uint64(8)) | buffer[i : i + len(out)]
    return out


def _slot(grams: np.ndarray, probe: int) -> np.ndarray:
    mixed = grams * np.uint64(probe)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(probe) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def fit_languages(labelled: DataFrame, text_col: str, lang_col: str, docs_per_language: int = 2000, typical: float = 0.5) -> LanguageFilters:
    """Learn the filters from labelled texts; rows without a language or a text are ignored.

    About ``docs_per_language`` texts of each language are read, chosen by a hash of the text:
    more change the result little. A language's filter holds the n-grams seen twice or more whose
    frequency is at least ``typical`` times that in any other language. The n-grams of the sample
    are counted on the cluster; the driver gets the filters, of ``2 ** SLOT_BITS`` slots.
    """
    rows = labelled.select(column(lang_col).alias("lang"), column(text_col).alias("text")).dropna()
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageFilters([UNDETERMINED], np.zeros((1 << SLOT_BITS, 1), np.uint64), np.zeros(1))
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, docs_per_language / n)])[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            langs = np.array([number[x] for x in batch.column("lang").to_pylist()])
            texts = np.array(batch.column("text").to_pylist(), dtype=object)
            for lang in np.unique(langs):
                buffer, _, _ = _joined(list(texts[langs == lang]))
                for order in ORDERS:
                    grams, n = np.unique(_grams(buffer, order), return_counts=True)
                    yield pa.record_batch({"lang": np.full(len(n), lang, np.int32), "gram": grams.view(np.int64), "n": n})

    grams = sample.mapInArrow(count, "lang int, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = grams.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    own = rate.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where(f"n > 1 and rate >= {typical} * most")
    members = own.select("lang", "gram").toArrow()
    slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 64)), np.uint64)
    lang, gram = members["lang"].to_numpy(), members["gram"].to_numpy().view(np.uint64)
    for probe in PROBES:
        np.bitwise_or.at(slots, (_slot(gram, probe), lang // 64), np.uint64(1) << (lang % 64).astype(np.uint64))
    filled = np.array([np.mean((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))])
    return LanguageFilters(languages, slots, np.minimum(filled ** len(PROBES), 0.99))


def language(text: Column, filters: LanguageFilters) -> Column:
    """A struct (lang_pred, score) for the whole of ``text``.

    ``score`` is the share of the text's n-grams that the language's filter holds, corrected for
    false positives. A null text or one without a letter is ``und`` with score 0. Ties go to the
    language first in the alphabet. As a column it leaves a table's other columns, its repeated
    rows and an empty table as they are.
    """
    shared = SparkSession.active().sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for batch in slices([pa.record_batch([texts], ["text"])], "text", SLICE_BYTES):
            found = shared.value.classify(batch.column("text").to_pylist())
            names += found[0]
            scores += found[1].tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return classify(text)
