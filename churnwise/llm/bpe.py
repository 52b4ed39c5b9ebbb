"""Byte-level BPE encoding over a trie of distinct words, and decoding."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.frames import map_blocks, map_texts, texts_of

TOKENIZER_FILE = "byte_bpe_50k.json"
# How the byte-level pre-tokenizer cuts text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KEPT_WORDS = 400_000  # encodings a task remembers
KEPT_PAIRS = 500_000  # verdicts on token pairs a task remembers
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, as letter -> byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file, as bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ids = {raw(t): i for t, i in content["model"]["vocab"].items() if t not in self.special}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = map(raw, merge if isinstance(merge, list) else merge.split(" "))
            pair = (self.ids[left], self.ids[right])
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.beginnings = {token[:end] for token in self.ids for end in range(len(token) + 1)}


class TrieEncoder:
    """Encodes words by the last token of each of their prefixes.

    BPE has one encoding per string, and a prefix's encoding ends in exactly one
    token that its predecessor does not merge with.  So a trie node needs to keep
    only that last token, and words that share a prefix share its nodes.  Sorted
    words come in the trie's depth-first order, which leaves only the current
    path in memory.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._stays: dict[tuple[int, int], bool] = {}
        self._moves: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {b"": (b"", [])}
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of ``token`` while it is put together, each with the rank that ends it."""
        edge = self._edges.get((token, side))
        if edge is None:
            edge, inner, until = [(token, NEVER)], token, NEVER
            while inner in self.vocabulary.parts:
                *pair, until = self.vocabulary.parts[inner]
                inner = pair[side]
                edge.append((inner, until))
            edge.reverse()
            self._edges[token, side] = edge
        return edge

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border of two tokens before both are complete."""
        if len(self._stays) > KEPT_PAIRS:
            self._stays.clear()
        a, b, i, j, apart = self._edge(left, 1), self._edge(right, 0), 0, 0, True
        while apart:
            (x, x_until), (y, y_until) = a[i], b[j]
            crossing = self.vocabulary.rank.get((x, y), NEVER)
            apart = crossing >= x_until or crossing > y_until
            if x_until == y_until == NEVER:
                apart = crossing == NEVER
                break
            i, j = (i + 1, j) if x_until <= y_until else (i, j + 1)
        self._stays[left, right] = apart
        return apart

    def _move(self, text: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """After ``text``: its longest suffix that begins a token, and the tokens it ends in, with their lengths."""
        state = text
        while state not in self.vocabulary.beginnings:
            state = state[1:]
        ids = self.vocabulary.ids
        tokens = [(ids[state[n:]], len(state) - n) for n in range(len(state)) if state[n:] in ids]
        if len(self._moves) > KEPT_PAIRS:
            self._moves.clear()
        self._moves[text] = state, tokens
        return state, tokens

    def encode(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Token ids of each distinct word, as little-endian 32-bit integers."""
        moves, stays, stay_apart = self._moves, self._stays, self._stay_apart
        path: list[tuple[int, int, bytes]] = [(-1, 0, b"")]  # for each prefix of the word: last token, its length, matching state
        before, encoded = b"", {}
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del path[shared + 1 :]
            state = path[-1][2]
            for end in range(shared + 1, len(word) + 1):
                text = state + word[end - 1 : end]
                state, tokens = moves.get(text) or self._move(text)
                for token, length in tokens:
                    if length == end:
                        break
                    pair = path[end - length][0], token
                    apart = stays.get(pair)
                    if apart or apart is None and stay_apart(*pair):
                        break
                path.append((token, length, state))
            tokens, end = array("I"), len(word)
            while end:
                token, length, _ = path[end]
                tokens.append(token)
                end -= length
            tokens.reverse()
            encoded[word] = tokens.tobytes()
            before = word
        return encoded


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file; a worker process keeps it for its next tasks."""
    return TextEncoder(path)


class TextEncoder:
    """Encodes blocks of whole texts; keeps the encodings of recent words."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.trie = TrieEncoder(self.vocabulary)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.vocabulary.special)) + ")") if self.vocabulary.special else None
        self.known = self._special_ids()

    def __call__(self, texts: list[str]) -> Iterable[tuple[int, bytes]]:
        """(number of tokens, ids as little-endian 32-bit integers) of each text."""
        if len(self.known) > KEPT_WORDS:
            self.known = self._special_ids()
        cut = [self._words(text) for text in texts]
        new = {w.encode(): w for w in set(chain.from_iterable(cut)).difference(self.known)}
        self.known.update((new[w], ids) for w, ids in self.trie.encode(new).items())
        for words in cut:
            ids = b"".join(map(self.known.__getitem__, words))
            yield len(ids) // 4, ids

    def _special_ids(self) -> dict[str, bytes]:
        return {token: array("I", [i]).tobytes() for token, i in self.vocabulary.special.items()}

    def _words(self, text: str) -> list[str]:
        """The text's words; special tokens written out in it stay whole."""
        if not any(token in text for token in self.vocabulary.special):
            return WORDS.findall(text)
        pieces = self.special.split(text)
        return [w for n, piece in enumerate(pieces) for w in ([piece] if n % 2 else WORDS.findall(piece))]


class TokenDecoder:
    """The text that little-endian 32-bit ids stand for; broken UTF-8 turns into U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes_of = vocabulary.bytes_of

    def __call__(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens, ids (little-endian 32-bit integers).

    Special tokens written out in a text get their ids; none are added.  A null
    text counts as empty and has no tokens.
    """
    return map_blocks(texts_of(docs, id_col, text_col), {"n_tokens": "bigint", "ids": "binary"}, lambda: text_encoder(tokenizer_path))


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The text that the ``ids`` of each row stand for: doc_id, text."""

    def decoder():
        decode = TokenDecoder(Vocabulary(tokenizer_path))
        return lambda ids: (decode(ids),)

    return map_texts(encoded.select("doc_id", "ids"), {"text": "string"}, decoder)


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text encoded and decoded again in one pass: doc_id, n_tokens, ids, decoded."""

    def coder():
        encode = text_encoder(tokenizer_path)
        decode = TokenDecoder(encode.vocabulary)
        return lambda texts: ((count, ids, decode(ids)) for count, ids in encode(texts))

    return map_blocks(texts_of(docs, id_col, text_col), {"n_tokens": "bigint", "ids": "binary", "decoded": "string"}, coder)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 digests of the ids and of the decoded text."""
    coded = round_trip(docs, tokenizer_path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of ``documents`` with the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
