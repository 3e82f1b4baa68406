"""Different keys that denote one person, pair by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.functions.canonical import canonical_text

BLOCK = 1000  # keys compared with all others of a signature in one task


def person_pairs(records: DataFrame, key: str) -> DataFrame:
    """(key_1, key_2, by_email, by_address) for each two keys with a matching record, the smaller key first.

    ``records`` has ``full_name``, ``email`` and ``address`` (street, city, postcode). Two records match
    by e-mail if name and e-mail are equal, by address if name and all parts of the address are; case,
    accents and white space don't count, and missing parts equal nothing.

    Most signatures belong to one key and are dropped first. One that very many keys share is cut
    into blocks, each compared in a task of its own.
    """
    parts = [F.col(c) for c in ("full_name", "email", "address.street", "address.city", "address.postcode")]
    names = ["name", "email", "street", "city", "postcode"]
    raw = records.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), *[p.alias(n) for p, n in zip(parts, names)]).distinct()
    folded = raw.select("key", *[canonical_text(F.col(n)).alias(n) for n in names])
    # The parts hold no spaces, so a space keeps them apart; a NULL part makes the whole NULL.
    joined = lambda *columns: F.when(F.greatest(*[F.col(c).isNull() for c in columns]), None).otherwise(F.concat_ws(" ", *columns))
    signatures = F.explode(F.array(
        F.struct(F.lit(True).alias("by_email"), joined("name", "email").alias("text")),
        F.struct(F.lit(False).alias("by_email"), joined("name", "street", "city", "postcode").alias("text")),
    ))
    signed = folded.select("key", signatures.alias("s")).select("key", "s.*").where("text IS NOT NULL").distinct()
    shared = signed.groupBy("by_email", "text").agg(F.count("*").alias("keys")).where("keys > 1")
    signed = signed.join(shared, ["by_email", "text"]).withColumn("blocks", F.ceil(F.col("keys") / BLOCK))
    one = signed.select("by_email", "text", F.col("key").alias("key_1"), F.pmod(F.xxhash64("key"), "blocks").alias("block"))
    other = signed.select("by_email", "text", F.col("key").alias("key_2"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    pairs = one.join(other, ["by_email", "text", "block"]).where("key_1 < key_2")
    return pairs.groupBy("key_1", "key_2").agg(F.max("by_email").alias("by_email"), F.max(~F.col("by_email")).alias("by_address"))


def linked_groups(pairs: DataFrame) -> DataFrame:
    """(key, person) for every key in ``pairs`` (a, b): the smallest key that it is linked to, also through
    others.

    Each step gives every key the smallest person among its neighbours, then that person's own; so chains
    shorten by half, and the steps needed grow with the logarithm of the longest one.
    """
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    persons = links.groupBy("a").agg(F.least("a", F.min("b")).alias("person")).withColumnRenamed("a", "key").checkpoint()
    while True:
        near = links.join(persons, F.col("b") == F.col("key")).select(F.col("a").alias("key"), "person")
        near = near.unionByName(persons).groupBy("key").agg(F.min("person").alias("person")).checkpoint()
        above = near.select(F.col("key").alias("person"), F.col("person").alias("first"))
        after = near.join(above, "person").select("key", F.col("first").alias("person")).checkpoint()
        if after.join(persons, ["key", "person"], "left_anti").isEmpty():
            return after
        persons = after
