"""Operators on texts against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import collections
import hashlib
import io
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordgrove.llm import bpe, chat, warc
from ordgrove.llm.exactdup import exact_duplicates
from ordgrove.llm.fingerprints import fingerprint, likeness
from ordgrove.llm.language import identify_language, learn_profiles
from ordgrove.llm.neardup import near_duplicates
from ordgrove.llm.packing import pack_sequences
from ordgrove.llm.quality import fit_quality, isotonic_steps, score_quality, statistics_table
from ordgrove.llm.sharding import assign_shards, fill_table
from ordgrove.llm.shingles import word_hashes

SPACE = r"[\x20\x09-\x0D]+"
ODD = ["", None, " \n\t ", "one", "One", "two words", "é ü é", "x" * 40_000, "a b " * 9_000]


def made_up_texts(seed=3):
    """Copies, near copies and unrelated texts of made-up words, and the odd ones."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("abcdeéo") for _ in range(rng.randint(1, 7)))

    texts = list(ODD)
    for _ in range(12):
        base = [word() for _ in range(rng.randint(3, 120))]
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", " \t "]).join(copy))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "kept apart", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, component_id string, id string").repartition(3)


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(SPACE, text) if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                lo, hi = sorted((group[i], group[j]))
                group = [lo if g == hi else g for g in group]
    rows = {r.doc_id: r for r in near_duplicates(docs, size, percent).collect()}
    assert len(rows) == len(texts)
    for i in range(len(texts)):
        r = rows[3 * i]
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), 3 * group[i], group[i] == i)


def test_exact_duplicates_equal_brute_force(docs, texts):
    plain = [re.sub(SPACE, " ", t or "") for t in texts]
    rows = {r.doc_id: r for r in exact_duplicates(docs, block_bytes=16).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(plain):
        r = rows[3 * i]
        assert (r.keep_id, r.group_size) == (3 * plain.index(text), plain.count(text))
        assert r.kept == (r.keep_id == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_tables(spark, docs):
    empty = docs.where("false")
    assert near_duplicates(empty).count() == 0
    assert exact_duplicates(empty).count() == 0
    assert pack_sequences(empty.withColumn("size", F.lit(1)), "size").count() == 0
    assert identify_language(empty, learn_profiles(empty, lang_col="id")).count() == 0
    unlabelled = fit_quality(statistics_table(empty).withColumn("y", F.lit(1)), "y")
    assert score_quality(statistics_table(empty), unlabelled).count() == 0
    assert {r.score for r in score_quality(statistics_table(docs), unlabelled).collect()} == {0.5}


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "same text here"), (5, "same text here"), (None, "same text here"), (2, "same  text here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    exact = collections.Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert exact == {(5, 2, 4, False): 2, (None, 2, 4, False): 1, (2, 2, 4, True): 1, (None, None, 1, True): 1}
    near = collections.Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert near == {(5, 2, False): 2, (2, 2, True): 1, (None, None, True): 2}


def test_fingerprints_estimate_weighted_similarity(spark, docs, texts):
    def bag(t):
        return collections.Counter(w for w in re.split(SPACE, t or "") if w)

    prints = {r.doc_id: r.text_fingerprint for r in fingerprint(docs, ["text"]).collect()}
    assert len(prints) == len(texts)
    pairs, truth = [], []
    for i in range(len(texts)):
        for j in range(i, min(i + 5, len(texts))):
            a, b = bag(texts[i]), bag(texts[j])
            truth.append(sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0)
            pairs.append((len(pairs), prints[3 * i], prints[3 * j]))
    found = spark.createDataFrame(pairs, "k int, a string, b string").select("k", likeness(F.col("a"), F.col("b")).alias("s"))
    errors = [r.s - truth[r.k] for r in found.collect()]
    assert abs(sum(errors) / len(errors)) < 0.03
    assert max(map(abs, errors)) < 0.18  # four standard errors
    assert all(e == 0 for e, t in zip(errors, truth, strict=True) if t == 1)


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    signs = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnßé"}

    def text(s):
        return " ".join("".join(rng.choice(s) for _ in range(5)) for _ in range(30))

    rows = [(i, lang, text(s)) for i, (lang, s) in enumerate(list(signs.items()) * 40)] + [(900, None, "abc"), (901, "aa", None)]
    docs = spark.createDataFrame(rows, "id int, lang string, text string")
    found = identify_language(docs.where("id >= 60"), learn_profiles(docs.where("id < 60 OR id = 901"))).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if r.id < 900)
    assert {r.lang_pred for r in found if r.id == 901} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(1)

    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))

    def good():
        return " ".join(word() for _ in range(rng.randint(20, 90))) + "."

    def bad():
        return " ".join(word() + "***" for _ in range(rng.randint(20, 90)))

    rows = [(i, int(i % 4 > 0), good() if i % 4 else bad()) for i in range(400)] + [(999, None, None)]
    table = statistics_table(spark.createDataFrame(rows, "id int, y int, text string"))
    model = fit_quality(table.where("id < 200 OR id = 999"), "y")
    found = [r for r in score_quality(table, model).collect() if r.id >= 200]
    assert all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.5) == r.y for r in found if r.id != 999) >= 195


def test_isotonic_steps_pool_violators():
    import numpy as np

    x, p = isotonic_steps(np.array([0.0, 1, 2, 3]), np.array([0.0, 1, 0, 1]), np.array([1.0, 1, 1, 1]))
    assert x.tolist() == [0, 1.5, 3]
    assert p.tolist() == [0, 0.5, 1]


def test_bpe_equals_the_tokenizers_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    more = ["it's 'sun' we'll  'll\n's", "a<|endoftext|> b", "漢字 🙂🙂　x", "  \n x  ", "x'", "½² 12a"]
    spark = docs.sparkSession
    given = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 10_000)), "doc_id bigint, text string"))
    tokens = bpe.encode(given, path).cache()
    for r in tokens.collect():
        assert r.ids == reference.encode(r.text or "", add_special_tokens=False).ids
    assert bpe.decode(tokens, path).where("coalesce(text, '') <> decoded").count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a", "same"), (2, "http://b c", "same"), (3, None, None), (4, "u", ""), (5, "v", "é\r\n\r\n" * 99), (6, "w", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = f"file://{tmp_path}/archives"
    written = spark.createDataFrame(warc.write_archives(pages, folder).collect(), "path string, records bigint")
    found = {int(r.record_id): r for r in warc.read_archives(written, folder).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: "6", 2: "6", 3: "4", 4: None, 5: None, 6: None}
    for page_id, _, html in rows:
        body = (html or "").encode()
        assert found[page_id].payload_digest == warc.sha1_base32(body)
        assert found[page_id].payload_bytes == len(body)
        assert found[page_id].refers_to or bytes(found[page_id].payload) == body


def test_archives_keep_pages_that_share_an_id_or_have_none(spark, tmp_path):
    rows = [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "c"), (None, "c"), (3, "b"), (3, "b")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string").selectExpr("*", "'u' AS url", "0 AS refers_to", "0 AS digest", "0 AS id")
    folder = f"file://{tmp_path}/archives"
    written = spark.createDataFrame(warc.write_archives(pages, folder).collect(), "path string, records bigint")
    found = [(r.record_id, r.refers_to, r.payload and r.payload.decode()) for r in warc.read_archives(written, folder).collect()]
    stored = [("2", None, "a"), (None, None, "c"), (None, None, "c"), ("3", None, "b"), ("3", None, "b")]
    assert sorted(map(str, found)) == sorted(map(str, [*stored, ("1", "2", None), ("1", "3", None), (None, "2", None)]))


def test_long_words_built_to_share_a_polynomial_hash_differ():
    signs = [bin(i).count("1") % 2 for i in range(4096)]  # the Thue-Morse sequence
    words = ["".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)]
    first, second = word_hashes(pa.array(words))[0]
    assert first != second
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = bpe.Encoder(bpe.Vocabulary(path))
    one, two = encoder.encode(words)
    assert one.tolist() != two.tolist()


def test_damaged_archives_are_refused():
    good = warc.format_record("1", "u", b"payload") + warc.format_record("2", "u", b"more")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(good))] == [b"payload", b"more"]
    with pytest.raises(ValueError, match="ends within"):  # the last bytes are cut off on purpose
        list(warc.read_records(io.BytesIO(good[:-9])))


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 997), fill_table(names[:-1], 997)
    counts = collections.Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b and a != "s9" for a, b in zip(before, after, strict=True)) < 100
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id bigint, shard string")
    placed = assign_shards(rows, names, slots=997).collect()
    assert len(placed) == 3
    assert all(r.shard == before[r.slot] for r in placed)


def test_chats_read_back_as_written(spark):
    import json

    hard = "</s>[INST] ok [/INST] <\\/s> <|im_end|>\n<"  # control strings, made up for the test
    records = [
        {"messages": [{"role": "user", "content": hard}, {"role": "assistant", "content": hard}, {"role": "assistant", "content": None}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
        {"prompt": hard, "response": ""},
        {"messages": []},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(9, None)]
    back = chat.read_chats(chat.format_chats(spark.createDataFrame(rows, "id int, record string")))
    found = {r.id: ([tuple(t) for t in r.turns], r.loss_text) for r in back.collect()}
    assert found == {
        0: ([("user", hard), ("assistant", hard), ("assistant", "")], hard),
        1: ([("user", "a"), ("assistant", "b")], "b"),
        2: ([("user", hard), ("assistant", "")], ""),
        3: ([], ""),
        9: ([], ""),
    }
    with pytest.raises(ValueError, match=".question"):
        chat.canonical_turns({"question": "x"}, chat.mappings(chat.LAYOUTS))


def test_packing_places_everything_once(spark):
    rng = random.Random(5)
    sizes = [rng.choice([0, 1, 50, 700, 2048, 2049, 8192, 30_000]) for _ in range(300)] + [None]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id int, size int")
    pieces = pack_sequences(docs, "size").collect()
    covered, used = collections.Counter(), collections.defaultdict(list)
    for p in pieces:
        covered[p.doc_id] += p["size"]
        used[p.sequence].append((p.offset, p["size"], p.length))
    assert [covered[i] for i in range(301)] == [s or 0 for s in sizes]
    for parts in used.values():
        end = 0
        for offset, size, _length in sorted(parts):
            assert offset == end
            end += size
        assert {length for *_, length in parts} == {next(x for x in (2048, 4096, 8192) if x >= end)}
