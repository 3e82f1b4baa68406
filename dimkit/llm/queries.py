"""The text operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.byte_pairs import decoded, encoded
from dimkit.llm.embedding_dups import near_duplicate_vectors
from dimkit.llm.exact_dups import exact_duplicates, without_spaces
from dimkit.llm.frames import saved
from dimkit.llm.language_id import fit_languages, language
from dimkit.llm.lm_score import score_texts
from dimkit.llm.mixing import mix
from dimkit.llm.packing import pack_sequences, token_pieces
from dimkit.llm.simhash import simhash_groups
from dimkit.llm.token_shards import read_shards, token_sequences, write_shards
from dimkit.llm.warc import read_archives, write_archives
from dimkit.llm.whitening import fit_whitening, usable, whitened
from dimkit.session import work_root


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one that stays of all with the same text, white space aside."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    hashed = docs.withColumn("text_sha256", F.sha2(without_spaces(F.col("text")), 256))
    return exact_duplicates(hashed, "doc_id", "text", carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix(docs, "doc_id", "text", "source").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "text", "lang"
    )
    filters = fit_languages(docs.where("not held_out"), "text", "lang")
    return docs.select("doc_id", "held_out", language(F.col("text"), filters).alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in three bits or fewer."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return simhash_groups(docs, "doc_id", "text", shingle=3, distance=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as token pieces in sequences of at most 4096 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(docs, tokenizer).withColumnRenamed("id", "doc_id")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The token pieces of ``doc_id`` and ``text`` with their places in sequences of 4096."""
    return pack_sequences(saved(token_pieces(docs, "doc_id", "text", tokenizer or _tokenizer(), 4096, end_id=1)), 4096)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label that are alike to a cosine of 0.98 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding", "label", 0.98)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages as their web archives hold them: written to new archives, then read back."""
    pages, folder = spark.read.parquet(f"{root}/pages.parquet"), work_root(spark, "archives")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_archives(pages, "page_id", "url", "html", folder, now)
    return read_archives(spark, folder).where("intact").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, "doc_id", "text", ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def training_order(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where training reads each sequence of 2048 ids, as the written shards have it."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), work_root(spark, "shards")
    sequences = token_sequences(docs, "doc_id", "text", tokenizer or _tokenizer(), 2048, end_id=1)
    placed = write_shards(sequences, folder, end_id=1)
    read = read_shards(spark, folder, 2048).select("slot", F.crc32("ids").alias("ids_crc32"))
    return read.join(placed, "slot").select(
        "slot", F.expr("slot div 4096").alias("shard"), (F.col("slot") % 4096 * 4096).alias("byte_offset"), "ids_crc32", "doc_ids"
    )


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_pair_documents(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Every document as byte-level token ids and as the text that these decode to, by their digests."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", encoded(F.col("text"), ranks).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 foremost whitened components of every embedding, entries taken as whole 64ths."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1000000)
    rows = rows.select("vec_id", whole.alias("x"))
    fit = fit_whitening(rows, "x", 16)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums, shares = F.lit(fit.sums).cast("array<long>"), F.lit((fit.variances / fit.total_variance).tolist()).cast("array<double>")
    from_mean = F.zip_with("x", sums, lambda x, s: fit.n * x - s)
    # Null where the sum of squares doesn't fit a long.
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    rows = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitened(F.col("x"), fit)).alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )
