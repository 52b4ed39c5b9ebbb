"""Main text of web pages: blocks labelled by a minimum cut."""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.frames import map_texts

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without any text of the page.
SILENT = "script|style|title|noscript|template|iframe|object|svg|math|canvas|audio|video|select|textarea|button"
# What stands in a tag before its end; a quote that is never closed is a character like any other.
INNER = r"""(?:"[^"]*"|'[^']*'|[^>])*+"""
# Markup that is never closed goes on to the end of the page, so every part of a page is read once.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b{INNER}(?<=/)>|<({SILENT})\b{INNER}>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-z][a-z0-9:-]*)({INNER})(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
OUTSIDE = re.compile(
    r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|discussion|disqus|dialog|footer|
    header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|recommend\w*|related|replies|search|share|
    sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""",
    re.IGNORECASE | re.VERBOSE,
)
# Names of surroundings in which even an article element isn't the page's article.
APART = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|discussion|disqus|promo\w*|recommend\w*|related|replies|sponsor\w*)(?:$|[\s_-])", re.IGNORECASE
)
LAYOUT = re.compile(r"\b(?:has|no|with|without)[_-][\w-]+", re.IGNORECASE)  # names that tell what an element has beside its text
INSIDE = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.IGNORECASE)

OUTSIDE_TAGS = frozenset("nav aside footer form menu dialog".split())
APART_TAGS = frozenset("nav aside footer menu".split())
# Evidence for content (above zero) and for boilerplate, in the units of the cut.
IN_ARTICLE, IN_NAMED, PARAGRAPH, HEADING, OTHER = 6.0, 2.0, 1.0, 0.5, -0.5
IN_APART, IN_OUTSIDE, LINKED, EACH_WORD, MOST_WORDS = -24.0, -12.0, -3.0, 0.05, 1.5
NEXT_TO, SAME_PARENT = 0.25, 0.5  # cost of parting neighbours, and of parting blocks of one parent
UNITS = 1_000_000  # the cut counts in whole millionths, so that equal costs compare as equal


@dataclass
class Block:
    """A run of text between block borders, with what its surroundings say about it."""

    parent: int
    evidence: float
    tag: str
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def blocks_of(html: str) -> list[Block]:
    """The page's non-empty blocks in order; unclosed and misplaced tags end where browsers end them."""
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]
    found: list[Block] = [Block(0, 0.0, "")]
    elements = links = at = 0
    unclosed: Counter[str] = Counter()

    def text(raw: str) -> None:
        found[-1].pieces.append(raw)
        if links:
            found[-1].linked += len(raw)

    for match in MARKUP.finditer(html):
        if match.start() > at:
            text(html[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            links = 0 if match[2] else 1
        elif tag == "br":
            found[-1].pieces.append(" ")
        elif tag in BLOCKS:
            if match[2]:
                while unclosed[tag]:
                    ended = stack.pop()[0]
                    unclosed[ended] -= 1
                    if ended == tag:
                        break
            else:
                if stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                    unclosed[stack.pop()[0]] -= 1
                evidence = _surroundings(tag, match[4], stack[-1][2])
                elements += 1
                if tag != "hr":
                    stack.append((tag, elements, evidence))
                    unclosed[tag] += 1
            links = 0
            found.append(Block(stack[-1][1] if stack[-1][0] != "p" else stack[-2][1], stack[-1][2], stack[-1][0]))
    if at < len(html):
        text(html[at:])
    for block in found:
        block.text = " ".join(unescape("".join(block.pieces)).split())
    return [b for b in found if b.text]


def _surroundings(tag: str, attributes: str, outer: float) -> float:
    """Evidence that an element hands down to its blocks.

    What lies outside stays there, but for an article or main element: a page may
    wrap its article in a form or in an element named after its banner.  Only a main
    element counts within menus, asides, footers, adverts and comments.
    """
    if outer == IN_APART and tag != "main":
        return outer
    names = LAYOUT.sub(" ", " ".join(a or b or c for a, b, c in NAMES.findall(attributes))) if attributes else ""
    named = bool(OUTSIDE.search(names))
    if tag == "main" or tag == "article" and not (named and outer <= IN_OUTSIDE):
        return IN_ARTICLE
    if tag in APART_TAGS or tag not in ("html", "body") and APART.search(names):
        return IN_APART
    if outer <= IN_OUTSIDE or tag in OUTSIDE_TAGS or tag == "header" and outer < IN_ARTICLE or tag not in ("html", "body") and named:
        return IN_OUTSIDE
    return max(outer, IN_NAMED) if INSIDE.search(names) else outer


def _evidence(block: Block) -> float:
    """Above zero: what labelling the block boilerplate costs; below: what labelling it content costs."""
    kind = PARAGRAPH if block.tag in ("p", "blockquote", "pre") else HEADING if block.tag[:1] == "h" and block.tag[1:].isdigit() else OTHER
    words = min(MOST_WORDS, EACH_WORD * (block.text.count(" ") + 1))
    return block.evidence + kind + words + LINKED * min(1.0, block.linked / len(block.text))


def minimum_cut(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of edges is cut.

    A node is tied to the source or the sink by its evidence, and to other nodes
    by ``edges``.  Each node tied to the source pushes flow along shortest paths
    until none is left.  If some of its flow then remains, all nodes that it still
    reaches are on the source's side, and no later path can lead through them.
    """
    left = [max(0, round(e * UNITS)) for e in evidence]  # from the source
    right = [max(0, round(-e * UNITS)) for e in evidence]  # to the sink
    capacity: list[dict[int, int]] = [{} for _ in evidence]
    for (a, b), cost in edges.items():
        capacity[a][b] = capacity[b][a] = capacity[a].get(b, 0) + round(cost * UNITS)
    with_source = [False] * len(evidence)
    for start in range(len(evidence)):
        while left[start] and not with_source[start]:
            came_from, waiting, end = {start: -1}, deque([start]), -1
            while waiting:
                node = waiting.popleft()
                if right[node]:
                    end = node
                    break
                for other, flow in capacity[node].items():
                    if flow and other not in came_from and not with_source[other]:
                        came_from[other] = node
                        waiting.append(other)
            if end < 0:
                for node in came_from:
                    with_source[node] = True
                break
            path = [end]
            while came_from[path[-1]] >= 0:
                path.append(came_from[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min([left[start], right[end], *(capacity[a][b] for a, b in steps)])
            left[start] -= flow
            right[end] -= flow
            for a, b in steps:
                capacity[a][b] -= flow
                capacity[b][a] += flow
    return with_source


def main_text(html: str) -> str:
    """The page's main text: its content blocks in order, with an empty line between them."""
    blocks = blocks_of(html)
    edges: dict[tuple[int, int], float] = {}
    last_of: dict[int, int] = {}
    for n, block in enumerate(blocks):
        if n:
            edges[n - 1, n] = NEXT_TO
        if block.parent in last_of:
            pair = last_of[block.parent], n
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last_of[block.parent] = n
    content = minimum_cut([_evidence(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """page_id and ``text``, the main text of each whole page; one row per input row.

    Every block of text gets a cost for either label from its surroundings, kind,
    length and links.  Neighbouring blocks and blocks of one parent cost extra
    when their labels differ, and a minimum cut finds the cheapest labelling.
    Null and empty pages, and pages without content, have an empty text.
    """
    texts = pages.select(F.col(id_col).alias("doc_id"), F.coalesce(html_col, F.lit("")).alias("text"))
    return map_texts(texts, {"main": "string"}, lambda: lambda html: (main_text(html),)).select(F.col("doc_id").alias("page_id"), F.col("main").alias("text"))


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    found = extract_text(keyed, "page")
    return found.select("page_id.page_id", "page_id.url", "text", F.length("text").cast("long").alias("n_chars"))
