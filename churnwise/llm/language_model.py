"""Text scores under a hierarchical Pitman-Yor language model and an add-one unigram model.

Every word is a context with a restaurant for what follows it.  All these restaurants
share one parent, whose customers are their tables.  In the parent a common word is a
dish of its own; rarer words of about the same count share a dish in equal parts.

Texts are read once, in chunks.  A chunk sends each of its distinct words, and later
each distinct pair of neighbours, to the bucket that adds up all chunks' counts, and
gets back what the bucket knows of them.  These exchanges carry compressed arrays, so a
word or pair costs each chunk one entry however often it occurs there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.frames import checkpointed

END = b"\n"  # the end of a text, and what stands before its first word; no word is like it
SPACE = re.compile(rb"[ \t-\r]")
PIECE_BYTES = 1 << 20  # text that is split into words at once
CHUNK_TOKENS = 2_000_000  # a chunk ends with the text that reaches this
BUCKET_TOKENS = 2_000_000
LEAST_BUCKETS = 32
KNOWN_SHARE = 2**-18  # share of all tokens that sends a word's values to every task: at most 262,144 are
CLASSES = 512  # classes of word counts: each count below 16, then eight for each doubling
BURN_IN, SWEEPS = 10, 20
STRENGTH = 1.0
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
EXACT_CUSTOMERS = 64  # customers of a dish whose tables are drawn from their exact distribution


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z lowered, then the end."""
    return [*text.encode().lower().split(), END]


def log_seatings(discount: float, most: int = EXACT_CUSTOMERS) -> np.ndarray:
    """log S[c, t]: weight of all ways to seat c customers at t tables (generalized Stirling numbers)."""
    table = np.full((most + 1, most + 1), -np.inf)
    table[0, 0] = 0.0
    tables = np.arange(most + 1)
    for c in range(most):
        with np.errstate(divide="ignore"):
            stay = table[c] + np.log(np.maximum(c - tables * discount, 0.0))
        table[c + 1] = np.logaddexp(stay, np.r_[-np.inf, table[c][:-1]])
    return table


class Seating:
    """Gibbs draws of the number of tables at which a dish's customers sit."""

    def __init__(self, discount: float, rng: np.random.Generator):
        self.discount, self.rng, self.weights = discount, rng, log_seatings(discount)

    def draw(self, customers: np.ndarray, other_tables: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Tables of each dish given all others: ``other_tables`` of its restaurant and the parent's probability ``base``.

        Up to ``EXACT_CUSTOMERS`` the full conditional is used; further customers
        join in growing groups, each with the chance of a new table at that point.
        """
        tables = (customers > 0).astype(float)
        few, most = np.minimum(customers, EXACT_CUSTOMERS).astype(int), 1
        while most < EXACT_CUSTOMERS:
            least, most = most, min(2 * most, EXACT_CUSTOMERS)
            alike = np.flatnonzero((few > least) & (few <= most))
            for start in range(0, len(alike), 1 << 14):
                part = alike[start : start + (1 << 14)]
                opening = np.log((STRENGTH + self.discount * (other_tables[part, None] + np.arange(most))) * base[part, None])
                scores = self.weights[few[part], 1 : most + 1] + np.cumsum(opening, axis=1) + self.rng.gumbel(size=(len(part), most))
                tables[part] = scores.argmax(axis=1) + 1
        seated = EXACT_CUSTOMERS
        while (more := np.flatnonzero(customers > seated)).size:
            group = np.minimum(customers[more] - seated, max(1, seated // 8)).astype(int)
            new = (STRENGTH + self.discount * (other_tables[more] + tables[more])) * base[more]
            tables[more] += self.rng.binomial(group, new / (seated - self.discount * tables[more] + new))
            seated += max(1, seated // 8)
        return tables


def pack(values: np.ndarray) -> bytes:
    """A compressed array: all first bytes of its values, then all second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def pack_sorted(values: np.ndarray) -> bytes:
    """Like ``pack``, for integers in mostly rising order: only their steps are kept."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.cumsum(unpack(data, kind), dtype=kind)


def pack_rounded(values: np.ndarray) -> bytes:
    """Like ``pack``, for 32-bit floats kept to 16 binary digits (an error below 0.00001 in their log10)."""
    return pack(((values.astype(np.float32).view(np.uint32) + np.uint32(128)) & np.uint32(0xFFFFFF00)).view(np.float32))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows as Python values, one at a time; lists stay Arrow arrays."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.values if isinstance(value, pa.ListScalar) else value.as_py() for value in row)


def batches_of(rows: Iterable[tuple], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 64):
        arrays = [pa.array(column, kind) for column, kind in zip(zip(*some, strict=True), columns.values(), strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=list(columns))


class Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of(self, text: str) -> np.ndarray:
        data, start, parts = text.encode().lower(), 0, []
        while start < len(data):
            border = SPACE.search(data, start + PIECE_BYTES)
            end = border.start() if border else len(data)
            parts.append(np.fromiter(map(self.__getitem__, data[start:end].split()), np.int32))
            start = end
        return np.concatenate([*parts, np.zeros(1, np.int32)])  # the end has number 0


def read_chunks(texts: DataFrame) -> DataFrame:
    """Texts (doc_id, text, learn) as chunks of numbered words; every text is whole in one chunk."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        chunk, held, numbers, docs = TaskContext.get().partitionId() << 32, 0, Numbers({END: 0}), []

        def finished() -> pa.RecordBatch:
            ids, learn, tokens = zip(*docs, strict=True)
            lengths, learn = np.array([len(t) for t in tokens]), np.array(learn)
            words = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers)).view(np.int64)
            row = [chunk, -1, list(ids), pack(learn), pack(lengths), pack(words), pack(np.concatenate(tokens)), int(lengths[learn].sum()), int(lengths.sum())]
            kinds = [pa.int64(), pa.int32(), pa.list_(id_kind), *[pa.binary()] * 4, pa.int64(), pa.int64()]
            names = ["chunk", "part", "ids", "learn", "lengths", "words", "tokens", "trained", "size"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch in batches:
            id_kind = batch.schema.types[0]
            for doc_id, text, learn in zip(*batch.columns, strict=True):
                docs.append((doc_id.as_py(), learn.as_py(), numbers.of(text.as_py())))
                held += len(docs[-1][2])
                if held >= CHUNK_TOKENS:
                    yield finished()
                    chunk, held, numbers, docs = chunk + 1, 0, Numbers({END: 0}), []
        if docs:
            yield finished()

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        read, f"chunk bigint, part int, ids array<{id_type}>, learn binary, lengths binary, words binary, tokens binary, trained bigint, size bigint"
    )


def count_classes(counts: np.ndarray) -> np.ndarray:
    """The class of each word count: itself below 16, then eight classes for each doubling."""
    return np.where(counts < 16, counts, 16 + (8 * np.log2(np.maximum(counts, 16) / 16)).astype(np.int64))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int64)


def blocks(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array with the slice that holds it."""
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(bucket)], strict=True):
        yield int(bucket[start]), slice(start, end)


@dataclass
class Words:
    """What every task knows of the words; its size is bounded."""

    buckets: int
    tokens: int
    distinct: int
    known: np.ndarray  # sorted keys of common words; dishes below len(known) are theirs, the others classes of counts
    times: np.ndarray  # their counts
    dish_words: np.ndarray  # words that share each dish; the class of count 0 stands for one unknown word


@dataclass
class Parent:
    """The shared restaurant as the contexts see it."""

    chance: np.ndarray  # of one word of each dish
    tables: np.ndarray  # of the restaurants of common words


class Chunk:
    """A chunk's distinct words and pairs of neighbours in the order in which buckets answer."""

    def __init__(self, row: tuple, buckets: int):
        self.ids, self.learn, self.lengths = row[2], unpack(row[3], bool), unpack(row[4], np.int64)
        self.words, self.tokens = unpack(row[5], np.int64), unpack(row[6], np.int32)
        self.learned = np.repeat(self.learn, self.lengths)
        self.word_bucket = bucket_of(self.words, buckets)
        self.word_order = np.lexsort((self.words, self.word_bucket))

    def set_counts(self, answers: list[bytes], words: Words) -> None:
        answer = np.empty(len(self.words), np.int64)
        answer[self.word_order] = np.concatenate([unpack(a, np.int64) for a in answers])
        self.counts, self.only_here = answer >> 1, (answer & 1).astype(bool)
        place = np.minimum(np.searchsorted(words.known, self.words), max(0, len(words.known) - 1))
        is_known = words.known[place] == self.words if len(words.known) else np.zeros(len(self.words), bool)
        self.dish = np.where(is_known, place, len(words.known) + count_classes(self.counts))
        self.key = np.where(is_known, place, self.words)

    def set_pairs(self, words: Words) -> None:
        """Pairs of a common context are dealt over all buckets; those of a rarer one meet in one.

        Some pairs need no bucket, because no other chunk can hold them and their at most
        one customer has its one table: those that end in a word that is only here, after a
        common context, and those after a word that is only here and learned once at most.
        """
        cells, self.cell = np.unique(np.r_[0, self.tokens[:-1]].astype(np.int64) * len(self.words) + self.tokens, return_inverse=True)
        self.before, self.after = np.divmod(cells, len(self.words))
        before, after = self.words[self.before], self.words[self.after]
        self.times = np.bincount(self.cell[self.learned], minlength=len(cells))
        self.common = self.dish[self.before] < len(words.known)
        lone = self.only_here[self.before] & (self.counts[self.before] <= 1)
        self.settled = (self.times <= 1) & np.where(self.common, self.only_here[self.after], lone)
        with np.errstate(over="ignore"):
            dealt = np.where(self.common, before * np.int64(0x9E3779B97F4A7C1) + after, before)
        self.pair_bucket = bucket_of(dealt, words.buckets)
        asked = np.flatnonzero(~self.settled)
        self.pair_order = asked[np.lexsort((self.key[self.after[asked]], self.key[self.before[asked]], self.pair_bucket[asked]))]


def learn_words(chunks: DataFrame, buckets: int, tokens: int) -> tuple[DataFrame, Words]:
    """Count every word; returns each chunk's counts (chunk, part, answer) and what all tasks need."""
    least = max(1.0, KNOWN_SHARE * tokens)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        def rows():
            for row in rows_of(batches):
                chunk = Chunk(row, buckets)
                times = np.bincount(chunk.tokens[chunk.learned], minlength=len(chunk.words))[chunk.word_order]
                keys = chunk.words[chunk.word_order]
                for bucket, part in blocks(chunk.word_bucket[chunk.word_order]):
                    yield bucket, row[0], pack_sorted(keys[part]), pack(times[part])

        return batches_of(rows(), {"part": pa.int32(), "chunk": pa.int64(), "word": pa.binary(), "times": pa.binary()})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        def rows():
            for bucket, asked in groupby(rows_of(batches), lambda row: row[0]):
                _, chunk, keys, times = zip(*asked, strict=True)
                keys = [unpack_sorted(k) for k in keys]
                distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
                totals = np.bincount(place, np.concatenate([unpack(t, np.int64) for t in times])).astype(np.int64)
                answers = (2 * totals + (np.bincount(place) == 1))[place]  # the last bit tells that no other chunk has the word
                for c, part in zip(chunk, np.split(answers, np.cumsum([len(k) for k in keys])[:-1]), strict=True):
                    yield c, bucket, pack(part), None, None, None
                common = totals >= least
                yield None, bucket, None, np.bincount(count_classes(totals[(totals > 0) & ~common]), minlength=CLASSES), distinct[common], totals[common]

        numbers = pa.list_(pa.int64())
        return batches_of(rows(), {"chunk": pa.int64(), "part": pa.int32(), "answer": pa.binary(), "classes": numbers, "known": numbers, "times": numbers})

    asked = chunks.drop("trained", "size").mapInArrow(ask, "part int, chunk bigint, word binary, times binary")
    counted = checkpointed(
        asked.repartition("part")
        .sortWithinPartitions("part", "chunk")
        .mapInArrow(answer, "chunk bigint, part int, answer binary, classes array<bigint>, known array<bigint>, times array<bigint>")
    )
    facts = counted.where("chunk is null")
    sizes = np.zeros(CLASSES, np.int64)
    for place, size in facts.select(F.posexplode("classes")).groupBy("pos").agg(F.sum("col")).collect():
        sizes[place] = size
    known = facts.select(F.explode(F.arrays_zip("known", "times")).alias("w")).select("w.known", "w.times").orderBy("known").toArrow()
    distinct = int(sizes.sum()) + known.num_rows
    sizes[0] = 1
    words = Words(buckets, tokens, distinct, known["known"].to_numpy(), known["times"].to_numpy(), np.r_[np.ones(known.num_rows, np.int64), sizes])
    return counted.where("chunk is not null").select("chunk", "part", "answer"), words


def with_answers(chunks: DataFrame, *answers: DataFrame) -> DataFrame:
    """Each chunk followed by the answers to it, in the order of their parts."""
    rows = chunks.drop("trained", "size")
    for answer in answers:
        rows = rows.unionByName(answer, allowMissingColumns=True)
    return rows.repartition("chunk").sortWithinPartitions("chunk", "part")


def ask_pairs(chunks: DataFrame, counts: DataFrame, sent) -> DataFrame:
    """Every chunk's distinct pairs of neighbours, sent to their buckets; rows with a negative part sum up the settled ones."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        words = sent.value
        dishes, known = len(words.dish_words), len(words.known)
        sums = np.zeros(dishes + known + 2)

        def rows():
            for _, (row, *answers) in groupby(rows_of(batches), lambda row: row[0]):
                chunk = Chunk(row, words.buckets)
                chunk.set_counts([a[7] for a in answers], words)
                chunk.set_pairs(words)
                order = chunk.pair_order
                before, after = chunk.key[chunk.before[order]], chunk.after[order]
                dish, key = chunk.dish[after].astype(np.int32), chunk.key[after]
                times = chunk.times[order].astype(np.int32)
                for bucket, part in blocks(chunk.pair_bucket[order]):
                    rare = key[part][dish[part] >= known]
                    yield bucket, row[0], pack_sorted(before[part]), pack_sorted(dish[part]), pack_sorted(rare), pack(times[part]), None, None
                learned = chunk.settled & (chunk.times == 1)
                sums[:dishes] += np.bincount(chunk.dish[chunk.after[learned]], minlength=dishes)
                sums[dishes:-2] += np.bincount(chunk.dish[chunk.before[learned & chunk.common]], minlength=known)
                sums[-2] += learned.sum()
            some = np.flatnonzero(sums)
            yield -1 - TaskContext.get().partitionId(), None, None, None, None, None, some, sums[some]

        blobs = dict.fromkeys(["before", "dish", "rare", "times"], pa.binary())
        return batches_of(rows(), {"part": pa.int32(), "chunk": pa.int64(), **blobs, "place": pa.list_(pa.int64()), "sum": pa.list_(pa.float64())})

    columns = "part int, chunk bigint, before binary, dish binary, rare binary, times binary, place array<bigint>, sum array<double>"
    asked = with_answers(chunks, counts).mapInArrow(ask, columns)
    return checkpointed(asked)


def seat_contexts(context: np.ndarray, times: np.ndarray, chance: np.ndarray, elsewhere: np.ndarray, discount: float, sweeps: int, seed: int) -> np.ndarray:
    """Mean tables of each pair (context, a word's times and chance) over Gibbs sweeps after burn-in; one each without sweeps.

    ``elsewhere`` is the number of tables of a context whose pairs lie in several
    buckets, as the last seating left it, and negative for the others.
    """
    tables = (times > 0).astype(float)
    free = np.flatnonzero(times > 1)
    if not sweeps or not free.size:
        return tables
    seating, mean = Seating(discount, np.random.default_rng([7, seed])), np.zeros(len(free))
    for sweep in range(BURN_IN + sweeps):
        here = np.bincount(context, tables)[context[free]]
        others = np.where(elsewhere[free] >= 0, elsewhere[free], here) - tables[free]
        tables[free] = seating.draw(times[free], np.maximum(0.0, others), chance[free])
        if sweep >= BURN_IN:
            mean += tables[free] / sweeps
    tables[free] = mean
    return tables


def seat_pairs(asked: DataFrame, words, parent, discount: float, sweeps: int, answers: bool) -> DataFrame:
    """Seat all pairs, bucket by bucket.

    Rows without a chunk hold sums: tables by dish, then by common context, then the
    pairs met once and twice.  With ``answers``, each chunk learns what every pair has
    beyond the parent's share, and the tables of rarer contexts.
    """

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        known, dishes = len(words.value.known), len(words.value.dish_words)
        sums = np.zeros(dishes + known + 2)

        def rows():
            for bucket, blocks_of in groupby(rows_of(batches), lambda row: row[0]):
                _, chunk, before, dish, rare, times = zip(*blocks_of, strict=True)
                before = [unpack_sorted(b) for b in before]
                ends = np.cumsum([len(b) for b in before])[:-1]
                before, dish = np.concatenate(before), np.concatenate([unpack_sorted(d, np.int32) for d in dish])
                word = dish.astype(np.int64)
                word[dish >= known] = np.concatenate([unpack_sorted(r) for r in rare])
                with np.errstate(over="ignore"):
                    mixed = (before ^ (before >> 29)) * np.int64(0x3F58476D1CE4E5B9) + (word ^ (word >> 31)) * np.int64(0x14D049BB133111EB)
                _, first, place = np.unique(mixed, return_index=True, return_inverse=True)
                held = np.bincount(place, np.concatenate([unpack(t, np.int32) for t in times]))
                before, dish = before[first], dish[first]
                context = np.unique(before, return_inverse=True)[1]
                common = (before >= 0) & (before < known)
                elsewhere = np.full(len(before), -1.0)
                elsewhere[common] = parent.value.tables[before[common]]
                tables = seat_contexts(context, held, parent.value.chance[dish], elsewhere, discount, sweeps, bucket)
                sums[:dishes] += np.bincount(dish, tables, dishes)
                sums[dishes:-2] += np.bincount(before[common], tables[common], known)
                sums[-2:] += (held == 1).sum(), (held == 2).sum()
                if answers:
                    own = (held - discount * tables).astype(np.float32)[place]
                    total = np.where(common, 0, np.bincount(context, tables)[context]).astype(np.float32)[place]
                    for c, o, t in zip(chunk, np.split(own, ends), np.split(total, ends), strict=True):
                        yield c, words.value.buckets + bucket, pack_rounded(o), pack_rounded(t), None, None
            some = np.flatnonzero(sums)
            yield None, None, None, None, some, sums[some]

        kinds = {"chunk": pa.int64(), "part": pa.int32(), "own": pa.binary(), "total": pa.binary(), "place": pa.list_(pa.int64()), "sum": pa.list_(pa.float64())}
        return batches_of(rows(), kinds)

    pairs = asked.where("part >= 0").select("part", "chunk", "before", "dish", "rare", "times").repartition("part").sortWithinPartitions("part", "chunk")
    return pairs.mapInArrow(seat, "chunk bigint, part int, own binary, total binary, place array<bigint>, sum array<double>")


def seat_parent(customers: np.ndarray, words: Words, discount: float) -> np.ndarray:
    """The chance of one word of each dish, averaged over Gibbs sweeps, from the tables of all contexts."""
    customers, base = np.rint(customers), words.dish_words / (words.distinct + 1)
    seating, tables, mean = Seating(discount, np.random.default_rng(7)), np.minimum(customers, 1.0), np.zeros(len(customers))
    for sweep in range(2 * BURN_IN):
        tables = seating.draw(customers, tables.sum() - tables, np.maximum(base, 1e-300))
        if sweep >= BURN_IN:
            mean += tables / BURN_IN
    chance = (customers - discount * mean + (STRENGTH + discount * mean.sum()) * base) / (STRENGTH + customers.sum())
    return chance / np.maximum(words.dish_words, 1)


def summed(rows: DataFrame, size: int) -> np.ndarray:
    """The sums (place, sum) that tasks left in rows without a chunk, added up in one array."""
    found = rows.where("chunk is null").select(F.explode(F.arrays_zip("place", "sum")).alias("s")).groupBy("s.place").agg(F.sum("s.sum").alias("sum")).toArrow()
    sums = np.zeros(size)
    sums[found["place"].to_numpy()] = found["sum"].to_numpy()
    return sums


def discount_of(once: float, twice: float) -> float:
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def chances(chunk: Chunk, own: np.ndarray, total: np.ndarray, words: Words, parent: Parent, discount: float) -> np.ndarray:
    """The chance of each distinct pair's word after its context."""
    context = chunk.dish[chunk.before]
    common = context < len(words.known)
    tables = total.astype(float)
    tables[common] = parent.tables[context[common]]
    handed = (STRENGTH + discount * tables) * parent.chance[chunk.dish[chunk.after]]
    return (own + handed) / (STRENGTH + chunk.counts[chunk.before])


def remove_checkpoint(df: DataFrame) -> None:
    """Remove the files of a checkpoint that this run made and that nothing reads any more."""
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(df._jdf.queryExecution().logical().rdd().getCheckpointFile().get())
    path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each finished query: what follows reads checkpoints."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of every whole text under models learned from the rows where ``learn_from`` holds.

    One row per input row: doc_id, n_tokens (words and the end), n_known (tokens seen
    in training), train_tokens, base_score (add-one unigrams) and score (the Pitman-Yor
    model).  A null text counts as empty: one token, its end.  A null condition means no.
    Without rows to learn from, all words are equally unknown.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    send: Callable = docs.sparkSession.sparkContext.broadcast
    with shuffles_removed(docs.sparkSession):
        chunks = checkpointed(read_chunks(texts))
        tokens, size = chunks.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
        counts, words = learn_words(chunks, LEAST_BUCKETS + size // BUCKET_TOKENS, tokens)
        sent = send(words)
        asked = ask_pairs(chunks, counts, sent)

        dishes, known = len(words.dish_words), len(words.known)
        parent, discount = Parent(np.ones(dishes), np.zeros(known)), 0.5
        word_discount = discount_of(words.dish_words[known + 1] + (words.times == 1).sum(), words.dish_words[known + 2] + (words.times == 2).sum())
        settled = summed(asked, dishes + known + 2)
        for sweeps in (0, 1, SWEEPS):
            seated = seat_pairs(asked, sent, send(parent), discount, sweeps, sweeps == SWEEPS)
            if sweeps == SWEEPS:
                seated = checkpointed(seated)
            sums = settled + summed(seated, len(settled))
            parent = Parent(seat_parent(sums[:dishes], words, word_discount), sums[dishes:-2])
            if not sweeps:
                discount = discount_of(*sums[-2:])
        remove_checkpoint(asked)
    last = send(parent)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        words, parent = sent.value, last.value
        for _, (row, *answers) in groupby(rows_of(batches), lambda row: row[0]):
            chunk = Chunk(row, words.buckets)
            chunk.set_counts([a[7] for a in answers if a[7] is not None], words)
            chunk.set_pairs(words)
            own, total = (1 - discount) * chunk.times, chunk.counts[chunk.before].astype(float)  # right for the settled pairs
            for values, place in ((own, 8), (total, 9)):
                values[chunk.pair_order] = np.concatenate([np.empty(0), *(unpack(a[place], np.float32) for a in answers if a[place] is not None)])
            pair = np.log10(chances(chunk, own, total, words, parent, discount))
            alone = np.log10((chunk.counts + 1) / (words.tokens + words.distinct + 1))
            starts = np.cumsum(chunk.lengths) - chunk.lengths
            sums = [np.add.reduceat(v, starts) for v in ((chunk.counts > 0).astype(np.int64)[chunk.tokens], alone[chunk.tokens], pair[chunk.cell])]
            yield pa.RecordBatch.from_arrays([chunk.ids, *map(pa.array, (chunk.lengths, *sums))], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    answers = seated.where("chunk is not null").select("chunk", "part", "own", "total")
    scored = with_answers(chunks, counts, answers).mapInArrow(score, f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(column: str = "doc_id") -> Column:
    """Every seventh document by the CRC-32 of its id; the model never learns from them."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 7 == 2, F.lit(False))


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of ``documents`` with a model learned from those that are not held out."""
    scored = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out())
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", perplexity.alias("perplexity"))
