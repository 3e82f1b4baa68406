"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps with all their
columns, whatever those are named; the last returns where every token piece lies. Each row is a document of its own, also
where rows share a ``doc_id`` or have none: stages decide by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.sizing import broadcast_if_small
from dimkit.llm.frames import stored
from dimkit.llm.exact_dups import exact_duplicates
from dimkit.llm.language_id import UNDETERMINED, fit_languages, language
from dimkit.llm.mixing import mix
from dimkit.llm.queries import pack_documents
from dimkit.llm.simhash import simhash_groups
from dimkit.session import work_root

#: Share of n-grams that some language must know; real text of a learned language is far above.
LEAST_KNOWN = 0.2


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the labelled languages. Those without letters, and those whose n-grams
    no language knows, go."""
    filters = fit_languages(docs, "text", "lang")
    found = _free("found", docs)
    known = (F.col(f"{found}.lang_pred") != UNDETERMINED) & (F.col(f"{found}.score") >= LEAST_KNOWN)
    return docs.withColumn(found, language(F.col("text"), filters)).where(known).drop(found)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most."""
    docs, key = _numbered(docs)
    return _without(docs, key, exact_duplicates(docs, key, "text").where("not kept"))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates by SimHash."""
    docs, key = _numbered(docs)
    return _without(docs, key, simhash_groups(docs, key, "text", shingle=3, distance=3).where(f"{key} <> component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 1, 2, 3 in turn."""
    columns = docs.columns
    docs, key = _numbered(docs)
    # Chance follows the id and the text, so rows that share an id or have none are drawn apart.
    drawn = docs.select(key, "text", "source", F.struct("doc_id", F.xxhash64("text")).alias("drawn"))
    row, copies = _free("row", docs), _free("copies", docs)
    taken = mix(drawn, "drawn", "text", "source", carry=[key]).where("copies > 0").select(F.col(key).row.alias(row), F.col("copies").alias(copies))
    return docs.join(taken, F.col(key).row == F.col(row)).select(
        F.inline(F.array_repeat(F.struct(*[F.col(f"`{c}`") for c in columns]), F.col(copies)))
    )


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of 4096 tokens."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("known_language", known_language),
    ("one_of_equal_texts", one_of_equal_texts),
    ("one_of_similar_texts", one_of_similar_texts),
    ("mixed_sources", mixed_sources),
    ("packed", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the ``documents`` table of ``root``, each reading what the one before
    wrote to the shared folder."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), work_root(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _free(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a key that no two rows share, and the key's name. Keys sort by
    ``doc_id``, null last."""
    name = _free("key", docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    return stored(docs.withColumn(name, key), "numbered"), name


def _without(docs: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``gone``; few of them are broadcast."""
    row = _free("row", docs)
    gone = broadcast_if_small(gone.select(F.col(key).row.alias(row)))
    return docs.join(gone, F.col(key).row == F.col(row), "left_anti").drop(key)
