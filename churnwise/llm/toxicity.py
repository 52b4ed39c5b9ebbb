"""Toxicity scores from words restored out of disguised spellings."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.frames import texts_of

SAMPLE_ROWS = 8_000  # labelled documents the classifier and the character model learn from
MODEL_WORDS = 50_000  # most common words of that sample that teach the character model
STEM_LETTERS = (4, 5, 6)  # word beginnings that count as evidence beside whole words
LEAST_DOCS = 5  # toxic documents a word or stem must occur in,
LEAST_TOXIC = 0.015  # the share of all toxic documents that these must be,
LEAST_SHARE = 0.95  # and the share of its documents that must be toxic
STRONGEST = 3  # pieces of evidence that enter a score
KEPT_WORDS = 400_000  # judged words a task remembers

# Letters that a digit or sign can stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¡": "i",
}
COST_SIGN = 1.0  # of reading a digit or sign as a letter, in nats
COST_DROP = 1.0  # of taking a letter that repeats the last one for noise
COST_SKIP = 3.0  # of taking a sign or digit between letters for noise
COST_NEW = 3.0  # of a word that was never met
READINGS = 3  # spellings kept for each pair of last letters
LONGEST = 24  # letters of a word whose letters stand apart
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’…¿–—"
SPACED = re.compile(r"(?<!\w)(?:[^\W_]|[@$!|+])(?:[ .\-_*]{1,2}(?:[^\W_]|[@$!|+])){3,}(?!\w)")
DISGUISED = re.compile(r"[^\W\d_].*[^\w'’\-]|[^\w'’\-].*[^\W\d_]|[^\W\d_].*\d|\d.*[^\W\d_]|([^\W\d_])\1|[^\W\d_][\-_'].*[\-_']")


class NoisyChannel:
    """Restores the likeliest spelling of disguised words.

    Every character opens a set of readings: itself, the letters that it can
    stand for, or nothing when it repeats the letter before it or is a sign.  A gap
    between single letters is either a word border or nothing.  A Viterbi search finds
    the cheapest way through them under a model of letter triples and of whole words,
    both learned from common words.
    """

    def __init__(self, words: dict[str, int]):
        self.triples: Counter[str] = Counter()
        self.pairs: Counter[str] = Counter()
        for word, count in words.items():
            padded = f"  {word} "
            for i in range(len(padded) - 2):
                self.triples[padded[i : i + 3]] += count
                self.pairs[padded[i : i + 2]] += count
        total = sum(words.values())
        self.words = {word: math.log(total / count) for word, count in words.items()}
        self.costs: dict[str, float] = {}

    def _cost(self, triple: str) -> float:
        cost = self.costs.get(triple)
        if cost is None:
            cost = -math.log((self.triples[triple] + 0.05) / (self.pairs[triple[:2]] + 2.0))
            if len(self.costs) < KEPT_WORDS:
                self.costs[triple] = cost
        return cost

    def _extend(self, ways: dict[str, list[tuple[float, float, str]]], char: str) -> dict[str, list[tuple[float, float, str]]]:
        """Ways (cost, the part of it that is noise, letters) by their last two letters, after one more character."""
        after: dict[str, list[tuple[float, float, str]]] = {}
        readings = [(letter, COST_SIGN) for letter in DISGUISES.get(char, "")]
        if char.isalpha():
            readings.append((char, 0.0))
        for state, found in ways.items():
            for letter, price in readings:
                step = price + self._cost(state + letter)
                after.setdefault(state[1] + letter, []).extend([(cost + step, noise + price, text + letter) for cost, noise, text in found])
            repeats = state[1] in [letter for letter, _ in readings]
            if repeats or not char.isalpha():
                price = COST_DROP if repeats else COST_SKIP
                after.setdefault(state, []).extend([(cost + price, noise + price, text) for cost, noise, text in found])
        return {state: found if len(found) == 1 else sorted(set(found))[:READINGS] for state, found in after.items()}

    def _word(self, ways: dict[str, list[tuple[float, float, str]]]) -> tuple[float, str]:
        """The cheapest word that ends here."""
        ended = []
        for state, found in ways.items():
            end = COST_NEW + self._cost(state + " ")
            ended += [(min(cost + end, noise + self.words.get(text, math.inf)), text) for cost, noise, text in found]
        return min(ended, default=(math.inf, ""))

    def restore(self, word: str) -> str:
        ways = {"  ": [(0.0, 0.0, "")]}
        for char in word:
            ways = self._extend(ways, char)
        return self._word(ways)[1] if ways else word

    def restore_spaced(self, letters: str) -> list[str]:
        """The words that single letters with gaps between them spell."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(math.inf, 0, "")] * len(letters)
        for start in range(len(letters)):
            ways = {"  ": [(0.0, 0.0, "")]}
            for end in range(start + 1, min(start + LONGEST, len(letters)) + 1):
                ways = self._extend(ways, letters[end - 1])
                cost, word = self._word(ways)
                best[end] = min(best[end], (best[start][0] + cost, start, word))
        words, end = [], len(letters)
        while end:
            _, end, word = best[end]
            words.append(word)
        return words[::-1]


def evidence_keys(word: str) -> list[str]:
    """The word itself and its beginnings, marked as such."""
    return [word, *(word[:n] + "-" for n in STEM_LETTERS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of words and stems in favour of the toxic label, the base odds, and the channel."""

    weights: dict[str, float]
    prior: float
    channel: NoisyChannel

    def scorer(self):
        """A function from a text to its score between 0 and 1."""
        judged: dict[str, tuple[float, str]] = {}

        def judge(raw: str) -> tuple[float, str]:
            word = raw.strip(EDGES)
            found = max(((self.weights.get(key, 0.0), key) for key in evidence_keys(word)), default=(0.0, ""))
            inner = raw.rstrip(".,;:!?\"')")
            if not found[0] and DISGUISED.search(inner):
                restored = {self.channel.restore(inner), self.channel.restore(word)}
                found = max((self.weights.get(key, 0.0), key) for w in restored for key in evidence_keys(w))
            return found

        def score(text: str) -> float:
            lowered = text.lower()
            words = set(lowered.split())
            for spaced in {"".join(c for c in m.group() if c not in " .-_*") for m in SPACED.finditer(lowered)}:
                words.update(self.channel.restore_spaced(spaced))
            if len(judged) > KEPT_WORDS:
                judged.clear()
            strong = {}
            for raw in words:
                found = judged.get(raw)
                if found is None:
                    found = judged[raw] = judge(raw)
                if found[0]:
                    strong[found[1]] = found[0]
            total = self.prior + sum(sorted(strong.values(), reverse=True)[:STRONGEST])
            return 1 / (1 + math.exp(-total))

        return score


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents (``labels``: doc_id, toxic).

    The sample is the same for the same ids, whatever their order.  Documents with
    the same longest word are taken for copies, and one of them counts, so that
    the words of a text copied many times don't pass for telling.  Rows with a
    null id or label teach nothing; without any labels every text scores 0.5 at most.
    """
    spread = F.xxhash64("doc_id")
    sample = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(spread, "doc_id").limit(sample_rows)
    taught = texts_of(docs, "doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("bigint").alias("toxic"))
    longest = F.array_max(F.transform(F.split("text", r"\s+"), lambda word: F.struct(F.length(word), word)))
    taught = taught.groupBy(longest.alias("longest"), "toxic").agg(F.min("text").alias("text")).select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        toxic, rest = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = {key for raw in set(text.lower().split()) if (word := raw.strip(EDGES)) for key in evidence_keys(word)}
                (toxic if label else rest).update([*found, ""])
        keys = list(toxic.keys() | rest.keys())
        yield from pa.table({"key": keys, "toxic": pa.array([toxic[k] for k in keys], pa.int64()), "rest": pa.array([rest[k] for k in keys], pa.int64())}).to_batches(50_000)

    counts = taught.mapInArrow(count, "key string, toxic bigint, rest bigint").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("rest").alias("rest"))
    common = F.when(F.col("key").endswith("-"), 0).otherwise(F.col("toxic") + F.col("rest"))
    counts = counts.persist()
    totals = counts.where("key = ''").select("toxic", "rest").first() or (0, 0)
    telling = (F.col("toxic") >= max(LEAST_DOCS, LEAST_TOXIC * totals[0])) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("rest")))
    rows = counts.where("key != ''").withColumns({"telling": telling, "common": common}).orderBy(~telling, F.desc("common"), "key").limit(MODEL_WORDS).collect()
    counts.unpersist()
    weights = {r.key: math.log((r.toxic + 0.5) / (totals[0] + 1)) - math.log((r.rest + 0.5) / (totals[1] + 1)) for r in rows if r.telling}
    prior = min(0.0, math.log((totals[0] + 1) / (totals[1] + 1)))
    return ToxicityModel(weights, prior, NoisyChannel({r.key: r.toxic + r.rest for r in rows if r.key.isalpha()}))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance that each whole text is toxic; null texts count as empty."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = model.scorer()
        for batch in batches:
            yield pa.array([score(value.as_py()) for value in batch], pa.float64())

    return scored(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (see ``toxicity_score``), one row per input row."""
    return docs.select(F.col(id_col).alias("doc_id"), toxicity_score(F.col(text_col), model).alias("score"))


def held_out(column: str = "doc_id"):
    """Every fifth document by the CRC-32 of its id; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of ``documents`` with a model learned from ``labels`` outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
