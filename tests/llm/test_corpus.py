"""Language, model scores, mixing, packing, shards and archives on small rows made for the test."""

from __future__ import annotations

import gc
import gzip
import math
import os
import random
import weakref
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimkit.llm.language_id import fit_languages, language
from dimkit.llm.lm_score import distinct, score_texts, summed, text_bytes
from dimkit.llm.mixing import mix
from dimkit.llm.packing import pack, pack_sequences, token_pieces
from dimkit.llm.token_ids import release_tokenizers, word_tokenizer
from dimkit.llm.token_shards import permuted, read_shards, token_sequences, write_shards
from dimkit.llm.warc import read_archives, salvage, warc_record, write_archives
from dimkit.session import work_root

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SYLLABLES = {"aa": "ka lo mi tan".split(), "bb": "schu ber ung lich".split(), "cc": "été oui çal eau".split()}


def speech(lang: str, seed: int, n: int = 40) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))


def test_language_of_held_out_texts(documents):
    rows = [(i, speech(lang, i), lang) for i in range(60) for lang in SYLLABLES]
    odd = [(900, None, "aa"), (901, "12 !?", "aa"), (902, speech("aa", 7), None)]
    filters = fit_languages(documents(rows[:120] + odd, "doc_id long, text string, lang string"), "text", "lang")
    out = documents(rows[120:] + odd, "doc_id long, text string, lang string").select("doc_id", "lang", language(F.col("text"), filters).alias("f")).select("doc_id", "lang", "f.*").collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in out if r.doc_id < 900)
    assert {r.doc_id: (r.lang_pred, r.score > 0) for r in out if r.doc_id >= 900} == {900: ("und", False), 901: ("und", False), 902: ("aa", True)}


def test_languages_without_labels(documents):
    docs = documents([(1, "some text", None)], "doc_id long, text string, lang string")
    filters = fit_languages(docs, "text", "lang")
    assert docs.select(language(F.col("text"), filters).lang_pred).first()[0] == "und"


def test_scores(documents):
    rows = [(i, speech("aa", i, 60)) for i in range(80)] + [(100, None), (101, " "), (102, "Ka KA\tka"), (103, "new words only here")]
    train = F.col("doc_id") % 4 != 0
    out = {r.doc_id: r for r in score_texts(documents(rows), "doc_id", "text", train).collect()}
    split = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, words in split.items() if i % 4 for w in words)
    total = sum(counts.values())
    for i, words in split.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert out[i].base_score == pytest.approx(base) and out[i].train_tokens == total
        assert (out[i].n_tokens, out[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert out[i].score < 0
    held_out = [i for i in range(80) if i % 4 == 0]
    shuffled = documents([(i, "".join(random.Random(i).sample(rows[i][1], len(rows[i][1])))) for i in held_out] + [r for r in rows if r[0] % 4])
    worse = {r.doc_id: r.score for r in score_texts(shuffled, "doc_id", "text", train).collect()}
    assert all(out[i].score > worse[i] for i in held_out)
    assert score_texts(documents([]), "doc_id", "text", train).count() == 0


def test_each_texts_bytes_are_looked_up_after_their_contexts():
    texts = ["Ab  ab\tab", None, "", "é ab ab"]
    keys, text = text_bytes(pa.array(texts))
    expected = []
    for i, t in enumerate(texts):
        whole = bytes(4) + b"\n" + b" ".join((t or "").encode().lower().split()) + b"\n"
        expected += [(int.from_bytes(whole[at - 5 : at][::-1] + whole[at : at + 1], "big"), i) for at in range(5, len(whole))]
    assert list(zip(keys.tolist(), text.tolist())) == expected
    table, _ = distinct(keys.copy())
    value = np.arange(len(table)) + 0.5
    sums = [sum(value[table.tolist().index(k)] for k, own in expected if own == i) for i in range(5)]
    assert summed(keys, text, 5, table, value).tolist() == sums


def test_mix_meets_its_targets(documents):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice(["a", "b", "b", "b", "c", None])) for i in range(900)] + [(1000, None, "a"), (1001, "x y", "tiny"), (1001, "x y", "tiny")]
    docs = documents(rows, "doc_id long, text string, source string").withColumn("target", F.lit("z"))
    out = mix(docs, "doc_id", "text", "source").collect()
    again = mix(docs.repartition(7), "doc_id", "text", "source").collect()
    assert len(out) == len(rows) and sorted((r.doc_id, r.copies) for r in out) == sorted((r.doc_id, r.copies) for r in again)
    assert all(0 <= r.copies <= 3 for r in out)
    sizes, sources = Counter(), sorted({s for *_, s in rows if s}) + [None]
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    weights = {s: i % 3 + 1 for i, s in enumerate(sources)}
    target, open_ = {}, set(sources)
    while open_:  # reshare by weight until no source is above its limit
        share = (sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in full} or {s: share * weights[s] for s in open_}
        open_ = open_ - full if full else set()
    by_id = {i: s for i, _, s in rows}
    for s in sources:
        own = [r for r in out if by_id[r.doc_id] == s]
        assert own[0].target == pytest.approx(target[s]) and abs(sum(r.size * r.copies for r in own) - target[s]) <= 60
    assert mix(docs.limit(0), "doc_id", "text", "source").count() == 0


def test_pieces_have_the_tokenizers_ids_and_fit(documents):
    rows = [(i, speech("cc", i, 30 + i)) for i in range(40)] + [(90, None), (91, "a<|endoftext|>b  c!"), (92, speech("bb", 1, 900)), (92, speech("bb", 1, 900))]
    pieces = token_pieces(documents(rows), "doc_id", "text", TOKENIZER, 256, end_id=1)
    out = pack_sequences(pieces, 256).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    expected = []
    for i, t in rows:
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(i, n, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256])) for n, at in enumerate(range(0, len(ids), 256))]
    assert sorted((r.id, r.piece, r.start, r.length, r.ids_crc32) for r in out) == sorted(expected)
    places: dict[int, list] = {}
    for r in out:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    lengths = [r.length for r in out]
    assert len(places) <= max(math.ceil(sum(lengths) / 256), sum(n > 128 for n in lengths)) + 1


def test_local_search_empties_a_bin():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # best fit alone needs four bins of 10
    assert len(set(pack(lengths, 10).tolist())) == 3
    assert len(set(pack(np.array([7, 7, 7]), 10).tolist())) == 3


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64, 1000])
def test_permutation_hits_every_slot(n):
    assert sorted(permuted(np.arange(n), n, key=9).tolist()) == list(range(n))


def test_shards_round_trip(spark, documents):
    rows = [(i, speech("aa", i, 50)) for i in range(60)] + [(99, None)]
    folder = work_root(spark, "shards-test")
    placed = write_shards(token_sequences(documents(rows), "doc_id", "text", TOKENIZER, 32, end_id=1), folder, end_id=1, per_shard=8)
    stored = read_shards(spark, folder, 32, per_shard=8).collect()
    assert sorted(r.slot for r in stored) == list(range(placed.count()))
    plain = Tokenizer.from_file(TOKENIZER)
    expected = Counter(t for _, x in rows for t in plain.encode(x or "", add_special_tokens=False).ids)
    found = Counter(np.concatenate([np.frombuffer(r.ids, "<u2") for r in stored]).tolist())
    assert found[1] > 60 and found - Counter({1: found[1]}) == expected
    # A document's ids are those of the slots that name it, and reading resumes at any slot.
    ids = {r.slot: np.frombuffer(r.ids, "<u2").tolist() for r in stored}
    named = {d: [ids[r.slot] for r in placed.collect() if d in r.doc_ids] for d in (0, 33)}
    for d, sequences in named.items():
        want = Counter(plain.encode(rows[d][1], add_special_tokens=False).ids)
        assert not want - Counter(t for one in sequences for t in one)
    rest = read_shards(spark, folder, 32, per_shard=8, first_slot=13).collect()
    assert {r.slot: np.frombuffer(r.ids, "<u2").tolist() for r in rest} == {slot: own for slot, own in ids.items() if slot >= 13}


def test_slots_are_computed_once_when_joined(spark, documents):
    sequences = token_sequences(documents([(1, "ka lo mi")]), "doc_id", "text", TOKENIZER, 32, end_id=1)
    placed = write_shards(sequences, work_root(spark, "shards-test"), end_id=1)
    joined = spark.range(5).withColumnRenamed("id", "slot").join(placed, "slot")
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_archives_round_trip(spark):
    same, short = "<p>" + "word " * 40, "tiny"
    rows = [(3, "http://a b/é", same), (1, None, same), (2, "http://x", same), (4, "u", short), (5, "u", short), (6, "u", None), (7, "u", "WARC/1.1\r\n\r\n" * 20)]
    folder = work_root(spark, "archives-test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html", folder, "2025-01-01T00:00:00Z")
    out = {int(r.record_id): r for r in read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in out.items()} == {1: ("response", None), 2: ("revisit", "1"), 3: ("revisit", "1"), **{i: ("response", None) for i in (4, 5, 6, 7)}}
    assert all(out[i].payload_bytes == len((h or "").encode()) for i, _, h in rows) and bytes(out[7].payload).decode() == rows[6][2]


@pytest.mark.parametrize("zipped", [False, True])
def test_salvage_skips_damage_only(zipped):
    records = [warc_record(str(i), "u", (f"page {i} " * 30).encode(), None, "d") for i in range(5)]
    parts = [gzip.compress(r) for r in records] if zipped else records
    broken = bytearray(parts[1])
    broken[-20] ^= 0xFF  # deliberately corrupted for the test
    data = b"junk" + parts[0] + bytes(broken) + parts[2] + parts[3][:60] + parts[4]  # the fourth is cut off
    found = list(salvage(data))
    kept = [x.fields["warc-record-id"][-2] for x in found if x.fields]
    assert kept == ["0", "2", "4"]
    gaps = [(x.offset, x.length) for x in found if not x.fields]
    first = 4 + len(parts[0])
    assert gaps == [(0, 4), (first, len(broken)), (first + len(broken) + len(parts[2]), 60)]


def test_writing_shards_gives_up_the_tokenizers_of_earlier_tasks():
    word_tokenizer(TOKENIZER)
    assert word_tokenizer.cache_info().currsize > 0
    release_tokenizers()
    assert word_tokenizer.cache_info().currsize == 0


def test_a_released_tokenizer_is_gone_at_once():
    gone = weakref.ref(word_tokenizer(TOKENIZER))
    gc.disable()
    try:
        release_tokenizers()
        assert gone() is None
    finally:
        gc.enable()
