"""Pairs of keys of one person against a comparison of all records. The people are made up."""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pytest

from dimkit.functions.canonical import canonical
from dimkit.operators import persons
from dimkit.plans.insights import duplicate_subscriber_pairs
from dimkit.plans.tables import MIGRATED_LINES, SUBSCRIBER_EXTRACTS, table
from tests.conftest import data_dir

SCHEMA = "id long, full_name string, email string, address struct<street:string,city:string,postcode:string>"


@pytest.mark.parametrize(
    "text, plain",
    [("Łukasz Ørsted", "lukaszorsted"), ("Nguyễn Thị Diệp", "nguyenthidiep"), ("STRASSE", "strasse"), ("Straße", "strasse"),
     ("Æþð Œuvre ħıİ", "aethdoeuvrehii"), ("Ёлкина Й", "елкинаи"), ("  \t", None), ("", None), (None, None), ("é", "e")],
)
def test_canonical_text(text, plain):
    assert canonical(text) == plain


def brute_force(records):
    known = {}
    for key, name, email, address in records:
        if key is not None:
            name, email, *place = map(canonical, (name, email, *(address or [None] * 3)))
            if name and email:
                known.setdefault((name, email), set()).add(key)
            if name and all(place):
                known.setdefault((name, *place), set()).add(key)
    pairs = {}
    for signature, keys in known.items():
        for pair in combinations(sorted(keys), 2):
            by_email, by_address = pairs.get(pair, (False, False))
            pairs[pair] = by_email or len(signature) == 2, by_address or len(signature) > 2
    return {(*pair, *by) for pair, by in pairs.items()}


def rows(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_rules_and_a_very_common_signature(spark, monkeypatch):
    monkeypatch.setattr(persons, "BLOCK", 7)
    home = ("Hlavní 1", "Brno", "602 00")
    people = [
        (1, "Zoë Ng", "z@x.org", home), (2, "ZOE  NG", "Z@X.org", None), (3, "zoe ng", "other@x.org", ("hlavni 1", "BRNO", "60200")),
        (4, "Zoë Ng", "", ("Hlavní 1", None, "602 00")), (5, None, "z@x.org", home), (1, "Zoë Ng", "z@x.org", home), (None, "Zoë Ng", "z@x.org", home),
        (6, unicodedata.normalize("NFD", "Zoë Ng"), "z@x.org", home),
        *[(100 + i, "Shop User", "shop@x.org", None) for i in range(60)],
    ]
    got = rows(persons.person_pairs(spark.createDataFrame(people, SCHEMA), "id"))
    assert got == brute_force(people) and (1, 2, True, False) in got and (1, 3, False, True) in got and (1, 6, True, True) in got
    assert len(got) == 60 * 59 // 2 + 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_of_the_tables(spark, folder):
    root = data_dir(folder)
    records = [tuple(r) for name in (MIGRATED_LINES, SUBSCRIBER_EXTRACTS) for r in table(spark, root, name).select("subscriber_id", "full_name", "email", "address").distinct().collect()]
    assert rows(duplicate_subscriber_pairs(spark, root)) == brute_force(records) != set()


def test_no_records(spark):
    assert persons.person_pairs(spark.createDataFrame([], SCHEMA), "id").isEmpty()


def test_groups_linked_through_others(spark):
    chain = [(i, i + 1) for i in range(40)] + [(90, 70), (80, 90), (70, 80)]
    got = {r.key: r.person for r in persons.linked_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 70: 70, 80: 70, 90: 70}
    assert persons.linked_groups(spark.createDataFrame([], "a long, b long")).isEmpty()
