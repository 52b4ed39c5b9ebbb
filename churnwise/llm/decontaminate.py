"""Finds benchmark items in documents within an edit-distance budget."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.frames import texts_of

ERROR_SHARE = 0.1  # edits allowed for each character of an item
LEAST_CHARS = 24  # shorter items are searched for without edits
ITEMS_PER_PASS = 20_000  # items whose pieces a task holds at once


def plain(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def error_budget(item: str, error_share: float = ERROR_SHARE) -> int:
    return int(len(item) * error_share) if len(item) >= LEAST_CHARS else 0


def cut(item: str, pieces: int) -> list[tuple[int, str]]:
    """The item in ``pieces`` parts of nearly equal length, each with its offset."""
    edges = [len(item) * n // pieces for n in range(pieces + 1)]
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


class EditMatcher:
    """Myers' bit-parallel search for one item: a column of the distance table is two integers."""

    def __init__(self, item: str):
        self.size = len(item)
        self.places: dict[str, int] = {}
        for n, char in enumerate(item):
            self.places[char] = self.places.get(char, 0) | 1 << n

    def distance(self, text: str, budget: int) -> int:
        """Fewest edits between the item and any part of ``text``; more than ``budget`` may stand for any larger number."""
        full, last = (1 << self.size) - 1, 1 << self.size - 1
        rises, falls, score, best = full, 0, self.size, self.size
        for char in text:
            same = self.places.get(char, 0)
            level = (((same & rises) + rises) ^ rises) | same | falls
            up, down = falls | (full & ~(level | rises)), rises & level
            if up & last:
                score += 1
            elif down & last:
                score -= 1
                if score < best:
                    best = score
                    if not best:
                        return 0
            up, down = up << 1 & full, down << 1 & full
            across = same | falls
            rises, falls = down | (full & ~(across | up)), up & across
        return best if best <= budget else budget + 1


@lru_cache(maxsize=100_000)
def halves_around(pieces: int, piece: int) -> tuple[tuple[int, int], ...]:
    """Ranges of pieces that hold ``piece`` when all are halved again and again, from the smallest to all of them."""
    first, last, ranges = 0, pieces, []
    while last - first > 1:
        ranges.append((first, last))
        middle = (first + last) // 2
        first, last = (first, middle) if piece < middle else (middle, last)
    return tuple(reversed(ranges))


class ItemFinder:
    """All items of one pass, found through exact hits of their pieces."""

    def __init__(self, items: list[tuple[int, str]], error_share: float = ERROR_SHARE):
        self.items = [(item_id, item, error_budget(item, error_share)) for item_id, item in items]
        self.matchers: dict[str, EditMatcher] = {}
        pieces: dict[str, list[tuple[int, int, int]]] = {}
        for number, (_, item, budget) in enumerate(self.items):
            for nth, (offset, piece) in enumerate(cut(item, budget + 1)):
                pieces.setdefault(piece, []).append((number, nth, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def __call__(self, text: str) -> dict[int, int]:
        """Fewest edits of each item that occurs in the text within its budget."""
        text = plain(text)
        found: dict[int, int] = {}
        for end, (length, uses) in self.automaton.iter(text):
            for number, nth, offset in uses:
                item_id, item, budget = self.items[number]
                if found.get(item_id) == 0:
                    continue
                start = end + 1 - length - offset
                if start >= 0 and text.startswith(item, start):
                    found[item_id] = 0
                elif budget:
                    edits = self._edits(text, start, item, budget, nth)
                    if edits <= budget:
                        found[item_id] = min(edits, found.get(item_id, edits))
        return found

    def _edits(self, text: str, start: int, item: str, budget: int, nth: int) -> int:
        """Edits of the item around an exact hit of its ``nth`` piece, or more than ``budget``.

        The item is checked in growing parts.  Of n pieces with fewer than n edits
        one half again has fewer edits than pieces, down to a single untouched
        piece; so a hit whose surroundings break this rule can be left to another.
        """
        pieces = budget + 1
        edits = pieces
        for first, last in halves_around(pieces, nth):
            a, b, most = len(item) * first // pieces, len(item) * last // pieces, last - first - 1
            part = item[a:b]
            matcher = self.matchers.get(part)
            if matcher is None:
                matcher = self.matchers[part] = EditMatcher(part)
            edits = matcher.distance(text[max(0, start + a - most) : max(0, start + b + most)], most)
            if edits > most:
                return pieces
        return edits


def find_items(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, edits) for every item that a document contains within the item's budget.

    ``items`` has item_id and text.  An item with a budget of k edits is cut into
    k + 1 pieces; k edits leave one of them whole, so its exact hits are the only
    places to check.  Letter case and the kind and amount of white space don't
    count as edits.  Null and empty documents or items match nothing.  Any number
    of items is searched for, ``ITEMS_PER_PASS`` in each pass over the documents.
    """
    texts = texts_of(docs, id_col, text_col)
    items = items.select("item_id", F.col("text").alias("item")).where("item is not null and item_id is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))

    def search(part: list[tuple[int, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            find = ItemFinder(part, error_share) if part else None
            for batch in batches if find else ():
                ids, hits = batch.column(0).to_pylist(), []
                for doc_id, text in zip(ids, batch.column(1), strict=True):
                    hits += [(doc_id, item_id, edits) for item_id, edits in find(text.as_py()).items()]
                columns = zip(*hits, strict=True) if hits else [()] * 3
                types = (batch.column(0).type, pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "item_id", "edits"])

        return run

    result = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        part = [(r.item_id, item) for r in part if (item := plain(r.item))]
        hits = texts.mapInArrow(search(part), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, item_id bigint, edits bigint")
        result = hits if result is None else result.unionByName(hits)
    return result


def find_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of ``benchmark`` that a row of ``documents`` contains, exactly or nearly."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
