"""Secret scan: known credential formats, and tokens that pass a battery of randomness tests."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.frames import checkpointed, map_texts, texts_of

KINDS = ("assign", "access", "hex", "random")
ASSIGN_KEYS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")

# Encodings by alphabet, smallest first; a token belongs to the first that holds all its characters.
ENCODINGS = tuple(
    (re.compile(f"[{chars}]+"), size)
    for chars, size in (("0-9", 10), ("0-9a-f", 16), ("0-9A-F", 16), ("a-z", 26), ("A-Z", 26), ("A-Z2-7", 32), ("a-z0-9", 36), ("A-Za-z0-9", 62), ("A-Za-z0-9+/_-", 64))
)
TEXT_COINCIDENCE = 0.066  # chance that two letters of written text are equal
TEXT_SWITCHES = 0.12  # share of neighbours in identifiers and words that change between lower case, upper case, digit and sign
ALPHA = 0.001  # a random token fails one of the two randomness tests this rarely
FALSE_DISCOVERIES = 0.01
LENGTH_EDGES = (24, 32, 48, 64, 128)


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def wording_p_value(token: str) -> float:
    """How easily written text of this length would look as random as ``token``; 1 for tokens that are not random.

    The alphabet's size follows from the inferred encoding.  A token counts as
    random if a chi-squared test keeps an even use of the alphabet and a serial
    test finds neighbouring characters uncorrelated.  Two figures then speak
    against wording: a chi-squared value below what text reaches (non-central,
    growing with the length) and more runs of character classes than words have.
    """
    n = len(token)
    size = next(size for pattern, size in ENCODINGS if pattern.fullmatch(token))
    chi = size / n * sum(c * c for c in Counter(token).values()) - n
    free = size - 1
    if _normal_tail((chi - free) / math.sqrt(2 * free)) < ALPHA:
        return 1.0
    codes = [ord(c) for c in token]
    mean = sum(codes) / n
    spread = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:], strict=False))
    if not spread or 2 * _normal_tail(abs(serial / spread * math.sqrt(n) + 1 / math.sqrt(n))) < ALPHA:
        return 1.0
    shift = n * (size * TEXT_COINCIDENCE - 1)
    uniform = _normal_tail((free + shift - chi) / math.sqrt(2 * (free + 2 * shift))) if shift > 0 else 1.0
    classes = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in token]
    rate = sum(a != b for a, b in zip(classes, classes[1:], strict=False)) / (n - 1)
    if rate <= TEXT_SWITCHES:
        runs = 1.0
    else:  # Chernoff bound of the binomial tail
        rest = (1 - rate) * math.log((1 - rate) / (1 - TEXT_SWITCHES)) if rate < 1 else 0.0
        runs = math.exp(-(n - 1) * (rate * math.log(rate / TEXT_SWITCHES) + rest))
    return min(1.0, 2 * min(uniform, runs))


def find_spans(text: str) -> tuple[list[int], list[int], list[int], list[float]]:
    """(kind, start, end, p-value) lists: matches of the known formats (p-value 0) and tokens to judge."""
    lowered = text.encode().lower()
    found = []
    if any(key in lowered for key in ASSIGN_KEYS):
        found += [(0, m.start(), m.end(), 0.0) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), 0.0) for m in ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), 0.0) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in found)
    passed = reach = 0  # known spans that begin before the token ends, and where the last of them ends
    for m in TOKEN.finditer(text):
        while passed < len(known) and known[passed][0] < m.end():
            reach = max(reach, known[passed][1])
            passed += 1
        if reach <= m.start():
            found.append((3, m.start(), m.end(), wording_p_value(m.group())))
    return tuple(map(list, zip(*found, strict=True))) if found else ([], [], [], [])


def _cut_offs(tested: DataFrame, rate: float) -> list[float]:
    """For each length class the p-value up to which at most ``rate`` of the finds are expected to be false.

    The step-up rule of Benjamini and Hochberg over counts per hundredth of a
    decade: a table whose size does not depend on the number of documents.
    """
    binned = tested.groupBy("length_class", F.floor(F.log10(F.greatest("p_value", F.lit(1e-300))) * 100).alias("bin")).count()
    counts: dict[int, dict[int, int]] = {}
    for length_class, place, count in binned.collect():
        counts.setdefault(length_class, {})[place] = count
    cut_offs = []
    for length_class in range(len(LENGTH_EDGES) + 1):
        of_class = counts.get(length_class, {})
        total, so_far, cut = sum(of_class.values()), 0, -1.0
        for place in sorted(of_class):
            so_far += of_class[place]
            upper = 10 ** ((place + 1) / 100)
            if upper * total <= rate * so_far:
                cut = upper
        cut_offs.append(cut)
    return cut_offs


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Spans of likely secrets in every whole text, one row per input row.

    Columns: doc_id and ``spans``, an array of (start, kind, end, p_value) in
    order; kind numbers ``KINDS``, offsets are code points, end exclusive.
    Matches of the three known formats always count.  Any other long token counts
    when the randomness battery tells it from written text at the given
    false-discovery rate, controlled apart for each class of lengths over all
    documents.  Null and empty texts have no spans.
    """
    columns = {"kind": "array<int>", "start": "array<bigint>", "end": "array<bigint>", "p_value": "array<double>"}
    found = checkpointed(map_texts(texts_of(docs, id_col, text_col), columns, lambda: find_spans))
    spans = found.select("doc_id", F.expr("transform(arrays_zip(start, kind, end, p_value), s -> struct(s.start, s.kind, s.end, s.p_value))").alias("spans"))

    def length_class(span):
        return sum((span["end"] - span["start"] >= edge).cast("int") for edge in LENGTH_EDGES)

    random = len(KINDS) - 1
    tested = spans.select(F.explode("spans").alias("s")).where(F.col("s.kind") == random).select(length_class(F.col("s")).alias("length_class"), "s.p_value")
    cut_offs = F.array(*map(F.lit, _cut_offs(tested, false_discoveries)))
    kept = F.filter("spans", lambda s: (s["kind"] != random) | (s["p_value"] <= F.element_at(cut_offs, length_class(s) + 1)))
    return spans.select("doc_id", F.array_sort(kept).alias("spans"))


def scan_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the spans of known formats, and all spans, for every row of ``documents``."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [counted(kind) for kind in range(len(KINDS))]
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)
    return found.select("doc_id", *counts[:3], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[3])
