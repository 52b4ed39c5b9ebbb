"""Packing of documents: every token once, gapless sequences, little padding."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from churnwise.llm import packing
from churnwise.llm.packing import OpenWindows, best_fit, fill_gaps, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def padding(length: int, window: int) -> int:
    return 0 if length & length - 1 == 0 else window - length


def check(rows, texts: dict, window: int) -> int:
    """Assert that the pieces restore all documents; returns the padded tokens."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert documents.keys() == texts.keys()
    for doc, text in texts.items():
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], 0
        for r in sorted(documents[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert np.frombuffer(r.ids, "<u4").tolist() == ids[at : at + r.length]
            at += r.length
        assert at == len(ids)
    padded = 0
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window
        padded += padding(at, window)
    return padded


def test_tightest_window_equals_linear_search():
    draw, tree, rooms = random.Random(1), OpenWindows(64), []
    for window in range(2_000):
        if draw.random() < 0.5:
            rooms.append(draw.randint(1, 64))
            tree.put(rooms[-1], window)
        else:
            need = draw.randint(1, 64)
            fits = [r for r in rooms if r >= need]
            found = tree.take(need)
            assert (found and found[0]) == (min(fits) if fits else None)
            if fits:
                rooms.remove(min(fits))


def test_gaps_are_filled_to_one_open_window():
    draw = random.Random(2)
    pieces = [(i, n, 0, np.arange(n, dtype="<u4")) for i, n in enumerate(draw.choices(range(1, 257), k=500))]
    full, left = fill_gaps(best_fit(pieces, 256), 256)
    sizes = [sum(len(p[3]) for p in w) for w in full]
    assert all(256 - packing.SMALLEST_PIECE < s <= 256 for s in sizes)
    assert sum(sizes) + sum(len(p[3]) for p in left) == sum(p[1] for p in pieces)


def test_odd_texts_are_restored(spark):
    # Made-up texts: blank, without spaces, with special tokens, accents and marks of their own.
    texts = {1: None, 2: "", 3: " \n\t ", 4: "word " * 3_000, 5: "x" * 30_000, 6: "a<|endoftext|>b 's don't Ünïcode é ́ ΣΑΣ İ", 7: "a\x1cb c d", 8: "same", 9: "same"}
    docs = spark.createDataFrame([(k, v, "extra") for k, v in texts.items()], "doc_id bigint, text string, ids string").repartition(2)
    check(pack_documents(docs, TOKENIZER, window=256).collect(), texts, 256)
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_padding_stays_small_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 5_000)
    draw = random.Random(3)
    texts = {i: " ".join(draw.choices(["alpha", "beta", "gamma"], k=draw.randint(0, 900))) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").coalesce(1)
    rows = pack_documents(docs, TOKENIZER, window=512).collect()
    assert check(rows, texts, 512) < 0.02 * sum(r.length for r in rows)
