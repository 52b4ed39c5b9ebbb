"""Packing tokenized documents into training sequences of one length with little padding."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm.frames import texts_of

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 4096
END_ID = 2
BLOCK_TOKENS = 4_000_000  # tokens that a task packs at once
CHUNK_CHARS = 100_000  # text that is tokenized at once
KNOWN_WORDS = 1_000_000  # words whose ids a worker remembers
MARKS = ".,;:!?"
SMALLEST_PIECE = 16  # documents aren't cut to fill a gap smaller than this

Piece = tuple[object, int, int, np.ndarray]  # document id, tokens of the document, start, token ids


class OpenWindows:
    """Windows with room left; a segment tree over the room finds the tightest one that fits."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += change
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        node = need + self._leaves
        if not self._open[node]:
            while node & 1 or not self._open[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not self._open[2 * node])
        room = node - self._leaves
        self._count(room, -1)
        return room, self._windows[room].pop()


def best_fit(pieces: list[Piece], window: int = WINDOW) -> list[list[Piece]]:
    """Best-fit decreasing: the longest piece first, each into the tightest window that has room for it."""
    windows: list[list[Piece]] = []
    tree = OpenWindows(window)
    for piece in sorted(pieces, key=lambda p: -len(p[3])):
        room, found = tree.take(len(piece[3])) or (window, len(windows))
        if found == len(windows):
            windows.append([])
        windows[found].append(piece)
        if room > len(piece[3]):
            tree.put(room - len(piece[3]), found)
    return windows


def _cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
    doc, total, start, ids = piece
    return (doc, total, start, ids[:length]), (doc, total, start + length, ids[length:])


def fill_gaps(windows: list[list[Piece]], window: int = WINDOW) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill the fullest windows with the contents of the emptiest, cutting where needed; what is left fits one window."""
    rooms = [window - sum(len(p[3]) for p in w) for w in windows]
    full = [w for w, room in zip(windows, rooms, strict=True) if room < SMALLEST_PIECE]
    gaps = sorted(((room, i) for i, room in enumerate(rooms) if room >= SMALLEST_PIECE), reverse=True)
    given: list[Piece] = []
    while gaps:
        room, i = gaps.pop()
        while room and (given or gaps):
            if not given:
                given = windows[gaps.pop(0)[1]]
                continue
            piece = given.pop()
            if len(piece[3]) > room:
                piece, rest = _cut(piece, room)
                given.append(rest)
            windows[i].append(piece)
            room -= len(piece[3])
        if room:
            return full, windows[i]
        full.append(windows[i])
    return full, given


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces in sequences whose lengths are powers of two, which need no padding."""
    out: list[list[Piece]] = []
    left = sum(len(p[3]) for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        out.append([])
        while room:
            piece = pieces.pop()
            if len(piece[3]) > room:
                piece, rest = _cut(piece, room)
                pieces.append(rest)
            out[-1].append(piece)
            room -= len(piece[3])
    return out


class WordEncoder:
    """Token ids by a tokenizer whose tokens never span white space; each word seen is encoded once."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Remember new words: one that ends a clause has the ids of the word without the mark, then those of the mark."""
        parts = [(word, *_parts(word)) for word in words]
        new = list({part for _, *pair in parts for part in pair}.difference(self._known))
        encoding = self._tokenizer.encode(" ".join(new), add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        begins = np.cumsum([0, *(len(w) + 1 for w in new)])
        cuts = (4 * np.searchsorted(np.array([start for start, _ in encoding.offsets]), begins)).tolist()
        self._known.update((w, ids[a:b]) for w, a, b in zip(new, cuts[:-1], cuts[1:], strict=True))
        self._known.update((word, self._known[stem] + self._known[marks]) for word, stem, marks in parts)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, little-endian and four bytes each."""
        parts = []
        for chunk in _chunks(text):
            words = chunk.replace("\n", " ").replace("\t", " ").split(" ")
            if len(self._known) > KNOWN_WORDS:
                self._known.clear()
            if new := list(set(words).difference(self._known)):
                self._learn(new)
            parts += map(self._known.__getitem__, words)
        return np.frombuffer(b"".join(parts), "<u4")


def _parts(word: str) -> tuple[str, str]:
    """The word without case and closing marks, and these marks; whole where that could change its tokens."""
    stem = word.rstrip(MARKS)
    if not stem or not stem[-1].isalnum():
        stem = word
    return stem.lower() if stem.isascii() else stem, word[len(stem) :]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that the tasks of one worker process share."""
    return WordEncoder(tokenizer_file)


def _chunks(text: str) -> Iterable[str]:
    """The text cut at spaces."""
    start = 0
    while len(text) - start > CHUNK_CHARS and (end := text.find(" ", start + CHUNK_CHARS)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Token ids of all documents, each ended by ``end_id``, dealt to sequences of at most ``window`` tokens.

    One row per piece: doc_id, start (its document's tokens before it), length, ids
    (little-endian, four bytes each), doc_tokens, sequence_id, offset within the
    sequence.  A null or empty text is its end token alone.  ``window`` must be a
    power of two.

    Documents longer than a window are first cut into full windows.  Each task
    packs the rest of its own documents by best-fit decreasing, in blocks of
    ``BLOCK_TOKENS``, and hands at most one unfinished window to the next block.
    Its last one ends as sequences whose lengths are powers of two.  Sequence ids
    are unique, and those of one task follow each other.
    """
    texts = texts_of(docs, id_col, text_col)
    key = texts.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to other tasks
        encoder = _encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 33
        schema, pieces, held = None, [], 0

        def rows(windows: list[list[Piece]]) -> Iterable[pa.RecordBatch]:
            nonlocal sequence
            for at in range(0, len(windows), 500):
                out = []
                for pieces_of in windows[at : at + 500]:
                    offset = 0
                    for doc, total, start, ids in pieces_of:
                        out.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                        offset += len(ids)
                    sequence += 1
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema(
                [("doc_id", batch.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
                + [(name, pa.int64()) for name in ("doc_tokens", "sequence_id", "offset")]
            )
            for doc, text in zip(*batch.columns, strict=True):
                ids = np.append(encoder.encode(text.as_py()), np.array(end_id, "<u4"))
                whole = len(ids) - len(ids) % window
                doc = doc.as_py()
                yield from rows([[(doc, len(ids), at, ids[at : at + window])] for at in range(0, whole, window)])
                if whole < len(ids):
                    pieces.append((doc, len(ids), whole, ids[whole:].copy()))
                    held += len(ids) - whole
                if held >= BLOCK_TOKENS:
                    full, pieces = fill_gaps(best_fit(pieces, window), window)
                    held = sum(len(p[3]) for p in pieces)
                    yield from rows(full)
        full, pieces = fill_gaps(best_fit(pieces, window), window)
        yield from rows(full + powers_of_two(pieces))

    return texts.mapInArrow(
        pack, f"doc_id {key}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack ``documents`` into training sequences; each piece's token ids appear as their checksum."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
