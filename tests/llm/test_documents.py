"""Corpus operators against brute force on small rows, with nulls, repeats, ties, long texts and clashing columns."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm import bpe, licenses, secrets, toxicity
from churnwise.llm import language_model as lm
from churnwise.llm.exact_dedup import CuckooIndex, exact_duplicates
from churnwise.llm.simhash import fingerprint, near_duplicates, near_links

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
# Invented rows: a null and an empty text, repeats, a long text, a null id; the other columns clash with names used inside.
ROWS = [
    (1, None), (2, ""), (3, "One two three four five"), (4, "one TWO three four five"), (5, "One two three four five"), (6, " \t\n "),
    (7, "word " * 30_000), (None, "One two three four five"), (8, "ünï çödé 日本 <|endoftext|> x"), (5, "One two three four five"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "k", 1, 2.0) for r in ROWS], "doc_id long, text string, word string, fp int, score double")


def test_cuckoo_index_grows_and_deletes():
    index, expected, rng = CuckooIndex(2), {}, random.Random(1)
    for n in range(5_000):
        digest = hashlib.sha256(b"%d" % rng.randrange(3_000)).digest()
        if rng.random() < 0.3:
            assert index.delete(digest) == (expected.pop(digest, None) is not None)
        else:
            index.put(digest, n)
            expected[digest] = n
    assert dict(index) == expected and len(index) == len(expected)
    assert all(index.get(d) == n for d, n in expected.items())


def test_exact_duplicates(docs):
    found = sorted(map(tuple, exact_duplicates(docs).collect()), key=str)
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    due = []
    for doc_id, text in ROWS:
        ids = groups[text or ""]
        keep = max(i for i in ids if i is not None)
        due.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert found == sorted(due, key=str)
    assert exact_duplicates(docs.limit(0)).count() == 0


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert {(i, f) for i, f, _ in found} == {(i, f"{slow_fingerprint(t or ''):016x}") for i, t in ROWS}
    component = {i: c for i, _, c in found}
    assert component[3] == component[4] == component[5] == component[None] == 3
    assert component[1] == component[2] == component[6] == 1 and component[7] == 7
    assert near_duplicates(docs.limit(0)).count() == 0
    assert fingerprint("") == 0


@pytest.mark.parametrize("slice_rows", [100_000, 20])
def test_links_connect_what_brute_force_connects(spark, slice_rows):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = {int(c) ^ sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 7))}) for c in centres for _ in range(25)}
    prints = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4

    def labels(matrix):
        label = np.arange(len(matrix))
        while True:
            new = np.array([label[row].min() for row in matrix])
            if (new == label).all():
                return label
            label = new

    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    place = {int(p): n for n, p in enumerate(prints.view(np.int64))}
    linked = np.eye(len(prints), dtype=bool)
    for a, b in near_links(frame, 4, slice_rows).collect():
        linked[place[a], place[b]] = linked[place[b], place[a]] = True
    assert (labels(linked) == labels(near)).all()


def test_secrets(docs, spark):
    # Invented credentials.
    key = "kT9vQ2xLr7ZpW4mNc8Yb3HsJd6Gf1Ae5RuXo0Bi" + "Zq7LwE2"
    texts = [f'x token = "{key}"', "AKIA" + "Q7" * 8, f"see {key} there", "averyveryverylongwordwithoutanysecret", "the-quick-brown-fox-jumps-over", "PASSWORD: short", "ſecret=abcdefghijklmnop"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [secrets.KINDS[s.kind] for s in r.spans] for r in secrets.scan_secrets(frame).collect()}
    assert kinds == {0: ["assign"], 1: ["access"], 2: ["random"], 3: [], 4: [], 5: [], 6: []}
    assert all(r.spans == [] for r in secrets.scan_secrets(docs).collect())
    assert secrets.scan_secrets(docs.limit(0)).count() == 0


def test_long_written_words_are_rarely_secrets():
    rng = random.Random(4)
    letters = "eeeeeeeeeeeetttttttttaaaaaaaaooooooooiiiiiiinnnnnnnsssssshhhhhhrrrrrrddddlllluuucccmmmwwffggyyppbbvk"
    text = [secrets.wording_p_value("".join(rng.choice(letters) for _ in range(40))) for _ in range(500)]
    keys = [secrets.wording_p_value("".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))) for _ in range(500)]
    assert sum(p < 1e-4 for p in text) <= 1 and sum(p < 1e-4 for p in keys) > 480


def test_licenses(docs, spark):
    mit = licenses._MIT_GRANT
    texts = ["Released under the MIT License.", mit.replace("[", "").replace("]", ""), re.sub(r"\[.*?\]", "", mit, flags=re.S), mit.replace("free of charge", "for a fee"), "Licensed under CC BY-NC 4.0.", "licensed under the GNU General Public License, version 3"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.places, r.base_labels, r.labels) for r in licenses.scan_licenses(frame).collect()}
    assert found == {0: ([1], ["mit"], ["mit"]), 1: ([], [], ["mit"]), 2: ([], [], ["mit"]), 3: ([], [], []), 4: ([2], ["cc-by-nc"], ["cc-by-nc"]), 5: ([], [], ["gpl-3"])}
    odd = {r.doc_id: r.n_words for r in licenses.scan_licenses(docs).collect()}
    assert odd[1] == odd[2] == odd[6] == 0 and odd[7] == 30_000


def test_tokens_equal_the_tokenizer(docs):
    tokenizer, rng = Tokenizer.from_file(TOKENIZER), random.Random(1)
    texts = ["", "  a", "it's we'll 'S", "a" * 3_000, "\x1c\x1d a\x85b c", "🎉 👨‍👩‍👧", "<|endoftext|>hi <|endoftext|>"]
    texts += ["".join(rng.choice("ab tehinr  '.,\n1") for _ in range(rng.randint(1, 200))) for _ in range(500)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 0xD7FF), rng.randint(32, 126)])) for _ in range(60)) for _ in range(200)]
    encode = bpe.text_encoder(TOKENIZER)
    for text, (count, ids) in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids and count == len(ids) // 4
    encoded = bpe.encode_texts(docs, TOKENIZER)
    assert sorted(map(tuple, bpe.decode_ids(encoded, TOKENIZER).collect()), key=str) == sorted(((i, t or "") for i, t in ROWS), key=str)


def test_toxicity_learns_and_restores(spark, docs):
    rng = random.Random(6)
    plain = ["garden", "window", "yellow", "market", "silver", "planet", "summer", "letter"]
    rows = [(n, " ".join(rng.choices(plain, k=12)) + f" {n}longestword{n}" + (" blorkhead" if n % 5 == 0 else "")) for n in range(300)]
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n, _ in rows] + [(None, 1), (3_000, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    score = model.scorer()
    for text in ("you blorkhead", "BLORKHEAD!!", "bl0rkh3ad", "b l o r k h e a d", "blooorkhead", "blorkhe@d, no"):
        assert score(text) > 0.5, text
    for text in ("", "a yellow garden", "w1ndow 4 sale", "a b c d e f"):
        assert score(text) < 0.5, text
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())
    nothing = toxicity.learn_toxicity(docs, labels.limit(0))
    assert nothing.scorer()("blorkhead") <= 0.5


def test_toxicity_finds_where_spaced_words_begin_and_which_letters_stay():
    # Invented word counts; the insults are those that the model has to restore.
    common = "you are a an such the man is i and of to in it that was for on with door moor poor floor book amore look soon wood vacuum continuum"
    words = dict.fromkeys(common.split(), 400) | {"a": 4_000, "i": 3_000} | dict.fromkeys(["moron", "loser", "stupid", "scum"], 60)
    model = toxicity.ToxicityModel(dict.fromkeys(["moron", "loser", "stupid", "scum"], 6.0), -2.0, toxicity.NoisyChannel(words))
    score = model.scorer()
    for text in ("you are a m o r o n", "such a l o s e r!", "a s.t.u.p.i.d man", "y o u m o r o n", "a m 0 r o n", "mooron", "stuupid", "scuum"):
        assert score(text) > 0.5, text
    for text in ("a b c d e f", "poor man on the moor", "soon the vacuum", "i a m a m a n", "1 2 3 4 5 6 7", "a book on wood", "b o o k"):
        assert score(text) < 0.5, text


def scores_after(spark, texts, rows):
    """Scores of ``rows`` (doc_id, text) under a model learned from ``texts`` alone."""
    both = [(*row, False) for row in rows] + [(-1 - n, text, True) for n, text in enumerate(texts)]
    scored = lm.score_texts(spark.createDataFrame(both, "doc_id long, text string, learn boolean"), F.col("learn")).collect()
    assert len(scored) == len(both)
    return {r.doc_id: r for r in scored}


@pytest.mark.parametrize("known_share", [2**-18, 2**-6])  # all words are common ones, or few of them
def test_language_model(spark, docs, monkeypatch, known_share):
    monkeypatch.setattr(lm, "KNOWN_SHARE", known_share)
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(200)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (n + 1) for n in range(200)], k=40)) for _ in range(150)]
    counts = Counter(w for t in texts for w in lm.words_of(t))
    total, distinct = sum(counts.values()), len(counts)
    rows = [*enumerate(texts), (900, None), (901, "unseen words only"), (902, " \t " + "W1  w2\n" * 300_000)]
    scored = scores_after(spark, texts, rows)
    for doc_id, text in rows:
        words = lm.words_of(text or "")
        assert scored[doc_id].n_tokens == len(words) and scored[doc_id].n_known == sum(w in counts for w in words)
        assert math.isclose(scored[doc_id].base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert scored[doc_id].train_tokens == total and scored[doc_id].score < 0


def test_language_model_of_odd_rows(spark, docs):
    assert len(lm.score_texts(docs, F.col("doc_id") > 2).collect()) == len(ROWS)
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in lm.score_texts(docs, F.lit(None).cast("boolean")).collect())
    assert lm.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_chunks_and_buckets_do_not_change_counts(spark, monkeypatch):
    texts = [f"the {n % 7} of the {n % 11} and x{n}" for n in range(400)]
    rows = [(n, text) for n, text in enumerate(texts[:50])]
    whole = scores_after(spark, texts, rows)
    monkeypatch.setattr(lm, "LEAST_BUCKETS", 3)
    few = scores_after(spark, texts, rows)
    assert all((whole[n].n_known, whole[n].base_score) == (few[n].n_known, few[n].base_score) for n, _ in rows)
    assert all(math.isclose(whole[n].score, few[n].score, rel_tol=0.1) for n, _ in rows)  # other random draws


def test_chances_after_any_word_add_up_to_one():
    rng = random.Random(9)
    counts = Counter((min(int(rng.expovariate(0.1)), 60), min(int(rng.expovariate(0.05)), 90)) for _ in range(4_000))
    followers = sorted({b for _, b in counts})
    contexts = sorted({a for a, _ in counts})
    times = np.array([[counts[a, b] for b in [*followers, None]] for a in contexts])  # the last follower is an unknown word
    context, dish = (grid.ravel() for grid in np.indices(times.shape))
    nothing = np.empty(0, np.int64)
    words = lm.Words(1, 4_000, len(followers), nothing, nothing, np.ones(len(followers) + 1, np.int64))
    chance = lm.seat_parent((times > 0).sum(axis=0), words, 0.6)
    assert math.isclose(chance.sum(), 1) and (chance > 0).all()
    tables = lm.seat_contexts(context, times.ravel(), chance[dish], np.full(times.size, -1.0), 0.6, 20, 1)
    assert ((tables > (times.ravel() > 0) - 1e-9) & (tables < times.ravel() + 1e-9)).all()  # means of whole numbers
    chunk = SimpleNamespace(before=context, after=dish, dish=np.arange(max(times.shape)), counts=times.sum(axis=1))
    each = lm.chances(chunk, times.ravel() - 0.6 * tables, np.bincount(context, tables)[context], words, lm.Parent(chance, nothing), 0.6)
    assert np.allclose(np.bincount(context, each), 1)


def test_rare_neighbours_are_learned(spark):
    filler = "the of and to in " * 40
    texts = [filler + f"left{n} right{n} " + filler for n in range(300) for _ in range(3)]
    scored = scores_after(spark, texts, [(0, "left7 right7"), (1, "left7 right8")])
    assert scored[0].score > scored[1].score + 1


def test_tables_are_drawn_from_their_exact_distribution():
    discount, base, customers = 0.6, 0.2, 6
    weight = np.exp(lm.log_seatings(discount)[customers, 1 : customers + 1])
    opening = np.cumprod([(lm.STRENGTH + discount * k) * base for k in range(customers)])
    due = weight * opening / (weight * opening).sum()
    drawn = lm.Seating(discount, np.random.default_rng(1)).draw(np.full(40_000, float(customers)), np.zeros(40_000), np.full(40_000, base))
    assert np.allclose(np.bincount(drawn.astype(int), minlength=customers + 1)[1:] / 40_000, due, atol=0.01)
