"""The main text of web pages, found as the maximum-scoring run of words and tags.

In an article words are dense and tags are rare; in menus and footers it is the other way round. Each
word scores positive and each tag negative, with weights learnt from pages that mark their article. One
linear scan finds the run with the highest sum. The element that holds this run is the article; its text
is returned block by block, without parts that serve another purpose, such as menus, adverts and reader
comments.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import add_columns, hashed_sample

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<svg\b[^>]*>(?:(?<=/>)|.*?(?:</svg\s*>|\Z))"""
    r"""|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-z!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
COMMENT = re.compile(r"""class\s*=\s*["']?(?:[^"'>]*\s)?comment(?:[\s"'>]|$)""", re.IGNORECASE)

#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next one of their kind ends.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an unclosed one inside them can't outlast.
HOLDERS = frozenset("article aside body div footer form header main nav ol section table td ul".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Of elements that are nested deeper only those are told apart that may be another part than the article.
MAX_DEPTH = 200

#: Element names and words of class, id and role that mark parts with another purpose than the article.
OTHER_PARTS = frozenset(
    "nav aside footer form button dialog head ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus disclaimer login menu modal navbar navigation newsletter notice "
    "pagination popup promo recommended related replies search share sharing sidebar signup social sponsored subscribe toolbar "
    "widget".split())
#: Words that leave it open what a part is for. In an article, only names made of these and the ones above mark another part:
#: a section called ``social-science`` belongs to it.
FILLERS = frozenset(
    "a area bar block body bottom box button buttons by card container content count footer form group header icon icons inner "
    "item items js label left line link links list main media message page panel post posts reader right row section site "
    "slot text title to top unit user users wrap wrapper".split())
#: Words that make a class name tell what surrounds or happens to an element, as in ``has-sidebar`` or ``comments-open``.
STATES = frozenset("closed disabled enabled has is no off on open with without".split())
#: Elements that are another part whatever they hold. A form may span the whole page.
NEVER_ARTICLE = OTHER_PARTS - {"form"}
#: Without an article element, text in a part with a telling name is the article if it has this many times the words of any other.
FAR_MORE = 10
#: A run with learnt names must score this many times the best one without.
OUTWEIGHS = 4


@dataclass(frozen=True)
class PageWeights:
    """Scores of a word and of a tag, and the names that speak against an article.

    Text in parts with a name of ``OTHER_PARTS`` is left out. Further names only lower the score of a run.
    """

    word: float = 0.8
    tag: float = -2.0
    other_parts: frozenset[str] = OTHER_PARTS


@dataclass
class Block:
    """A stretch of text between block tags: its words, the tags since the block before, the elements that
    hold it (outermost first), and the names these elements go by.

    ``parts`` are the elements around it that are named like another part but may hold the article, ``other`` says
    that one can't. ``body`` is the article element inside the last of ``parts``, else the element that holds the text.
    ``article`` is the innermost article element, 0 without one; ``title`` is true for headings without links.
    """

    words: list[str]
    tags: int
    holders: tuple[int, ...]
    names: frozenset[str]
    in_article: bool
    parts: tuple[int, ...]
    other: bool
    body: int
    marked: bool
    article: int
    title: bool


@lru_cache(100_000)
def words_of_names(value: str) -> tuple[frozenset[str], bool, bool]:
    """The words of a class, id or role, whether any names another part than the article, and whether a whole name does."""
    words: set[str] = set()
    whole = False
    for name in value.strip("\"'").split():
        found = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if STATES.isdisjoint(found):
            words.update(found)
            whole |= not OTHER_PARTS.isdisjoint(found) and (OTHER_PARTS | FILLERS).issuperset(found)
    return frozenset(words), not words.isdisjoint(OTHER_PARTS), whole


def page_blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, with character references decoded."""
    # Each open element: its name, its number, and what holds for everything inside it: names, parts and other.
    open_: list[tuple[str, int, frozenset[str], tuple[int, ...], bool]] = [("", 0, frozenset(), (), False)]
    pieces: list[str] = []
    tags = count = 0
    linked = False
    # Elements nested too deep to be recorded, by how many recorded ones are around them; their end tags must not close
    # others of the same name.
    skipped: dict[int, Counter[str]] = {}

    def block() -> Iterator[Block]:
        nonlocal tags, linked
        words = html.unescape("".join(pieces)).split()
        pieces.clear()
        if words:
            held = [e for e in open_ if e[0] not in INLINE]
            # A paragraph or heading is held by the element around it.
            outer = held[:-1] if len(held) > 1 and held[-1][0] not in HOLDERS else held
            _, _, names, parts, other = open_[-1]
            article = max((e[1] for e in open_ if e[0] in ARTICLE), default=0)
            marked = article > (parts[-1] if parts else 0)
            yield Block(words, tags, tuple(e[1] for e in outer), names, article > 0, parts, other,
                        article if marked else outer[-1][1], marked, article, held[-1][0] in HEADINGS and not linked)
            tags = 0
        linked = False

    for token in TOKEN.finditer(page):
        if token["text"]:
            pieces.append(token["text"])
            continue
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            yield from block()
        elif name == "br":
            pieces.append(" ")
        elif name == "a":
            linked = True
        tags += 1
        count += 1
        if token["end"]:
            if skipped and skipped.get(len(open_), {}).get(name):
                skipped[len(open_)][name] -= 1
                continue
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] == name:
                    del open_[i:]
                    skipped = {depth: names for depth, names in skipped.items() if depth <= i}
                    break
                if open_[i][0] in HOLDERS and name not in HOLDERS:
                    break
        elif name not in EMPTY:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] in SELF_ENDING.get(name, ()):
                    del open_[i:]
                    break
                if open_[i][0] in HOLDERS and open_[i][0] != "td":
                    break
            own = {name} if name not in INLINE else set()
            rest = token["rest"]
            part, other = name == "form", name in NEVER_ARTICLE
            # What a page or its article is called says what else is there, unless the article is a reader's comment.
            whole = (name in ("html", "body", "main") or name == "article" and not COMMENT.search(rest)
                     and all(e[0] != "article" for e in open_))
            in_article = any(e[0] in ARTICLE for e in open_)
            if "=" in rest and not whole:
                for _, value in ATTRIBUTE.findall(rest):
                    words, telling, named = words_of_names(value)
                    own |= words
                    part |= named if in_article else telling
            if name == "header" and not in_article:
                other = True
            if rest and HIDDEN.search(rest):
                other = True
            if len(open_) >= MAX_DEPTH and not (part or other):
                skipped.setdefault(len(open_), Counter())[name] += 1
                continue
            _, _, names, parts, inside = open_[-1]
            open_.append((name, count, names | own, (*parts, count) if part else parts, inside or other))
    yield from block()


def article_holders(blocks: list[Block], weights: PageWeights) -> set[int]:
    """The elements that are named like another part, yet hold the article.

    They hold the only article element, or an element with far more text than any outside such parts. Text
    that stands in the named element itself, such as a reader comment, never counts.
    """
    free: Counter[int] = Counter()
    held: Counter[tuple[int, tuple[int, ...], bool]] = Counter()
    # Menus are long too, so tags count against parts without an article element.
    for block in blocks:
        if block.parts and not block.other and block.body > block.parts[-1]:
            held[block.body, block.parts, block.marked] += len(block.words) + (0 if block.marked else weights.tag * block.tags)
        elif not block.parts and not block.other:
            free[block.body] += len(block.words)
    most = max(free.values(), default=0)
    found = any(block.marked and not block.parts and not block.other for block in blocks)
    return {part for (_, parts, marked), score in held.items() for part in parts
            if score > (most if marked and not found else FAR_MORE * max(most, 5))}


def best_run(blocks: list[Block], useful: list[bool], weights: PageWeights) -> tuple[float, tuple[int, int] | None]:
    """The highest sum of a run of blocks, and its first and last block. Words that aren't useful count as tags."""
    best, run, start, region = 0.0, 0.0, 0, None
    for i, block in enumerate(blocks):
        run += weights.tag * block.tags
        if run <= 0:
            run, start = 0.0, i
        run += len(block.words) * (weights.word if useful[i] else weights.tag)
        if useful[i] and run > best:
            best, region = run, (start, i)
    return best, region


def extract(page: str | None, weights: PageWeights = PageWeights()) -> str:
    """The article of a page, one line per block; empty if the page has no text outside other parts."""
    blocks = list(page_blocks(page or ""))
    holders = article_holders(blocks, weights)
    useful = [not block.other and holders.issuperset(block.parts) for block in blocks]
    learnt = weights.other_parts - OTHER_PARTS
    likely = [ok and block.names.isdisjoint(learnt) for block, ok in zip(blocks, useful)]
    best, region = best_run(blocks, likely, weights)
    if likely != useful:
        # Names learnt from other pages may mean something else here: far more text outweighs them.
        most, widest = best_run(blocks, useful, weights)
        if most > OUTWEIGHS * best:
            region, likely = widest, useful
    if region is None:
        return ""
    inside = [b.holders for b, ok in zip(blocks[region[0]:region[1] + 1], useful[region[0]:]) if ok]
    shared = 0
    while all(len(h) > shared and h[shared] == inside[0][shared] for h in inside):
        shared += 1
    articles = {b.article for b in blocks if b.article}
    marked = [number for number in inside[0][:shared] if number in articles]
    if marked:
        # The page says where its article ends.
        return "\n".join(" ".join(b.words) for b, ok in zip(blocks, useful) if ok and marked[-1] in b.holders)

    def within(depth: int) -> list[int]:
        return [i for i, b in enumerate(blocks) if useful[i] and b.holders[:depth] == inside[0][:depth]]

    # Short paragraphs, each in an element of its own, belong to the element around them all. So do a title and
    # sections beside the main container, unless the element around adds mostly tags.
    held = within(shared)
    for depth in range(shared - 1, 0, -1):
        around = within(depth)
        if len(around) == len(held):
            continue
        size, total = (sum(len(blocks[i].words) for i in of if likely[i]) for of in (held, around))
        gain = sum(len(blocks[i].words) * (weights.word if likely[i] else weights.tag)
                   + (0 if blocks[i].title else weights.tag * blocks[i].tags) for i in set(around) - set(held))
        if total >= 2 * size or gain > 0:
            shared, held = depth, around
    article = inside[0][:shared]
    return "\n".join(" ".join(b.words) for b, ok in zip(blocks, useful) if ok and b.holders[:shared] == article)


def learn_weights(pages: DataFrame, key: str = "page_id", page: str = "html", max_pages: int = 2_000, min_words: int = 200) -> PageWeights:
    """Weights from about ``max_pages`` pages that mark their article with an element of that name.

    A word (or tag) weighs the logarithm of how much more common it is inside articles than outside. Names
    that hold at least ``min_words`` words, almost none of them in articles, join those that speak against one.
    Without such pages the default weights hold.
    """
    marked = pages.where(F.col(page).rlike("(?i)<(article|main)[ >]")).select(F.col(key).alias("key"), F.col(page).alias("page"))
    chosen = hashed_sample(marked, "key", max_pages)

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        found = []
        for value in batch.column("page").to_pylist():
            seen: Counter[tuple[str, bool]] = Counter()
            for block in page_blocks(value):
                seen["<word>", block.in_article] += len(block.words)
                seen["<tag>", block.in_article] += block.tags
                for name in block.names - ARTICLE:
                    seen[name, block.in_article] += len(block.words)
            found.append([{"name": k, "inside": a, "n": n} for (k, a), n in seen.items()])
        kind = pa.struct([("name", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])
        return [pa.array(found, pa.list_(kind))]

    counted = add_columns(chosen, count, "seen array<struct<name: string, inside: boolean, n: long>>")
    sums = counted.select(F.explode("seen").alias("s")).groupBy("s.name").agg(
        F.sum(F.when(F.col("s.inside"), F.col("s.n")).otherwise(0)).alias("inside"), F.sum("s.n").alias("n"))
    telling = sums.where(F.col("name").startswith("<") | ((F.col("n") >= min_words) & (F.col("inside") < 0.01 * F.col("n"))))
    rows = {r["name"]: (r["inside"], r["n"] - r["inside"]) for r in telling.collect()}
    words, tags = rows.pop("<word>", (0, 0)), rows.pop("<tag>", (0, 0))
    if not min(words):
        return PageWeights()

    def weight(of: tuple[int, int]) -> float:
        inside, outside = ((of[i] + 1) / (words[i] + tags[i] + 2) for i in (0, 1))
        return math.log(inside / outside)

    general = {"html", "body", "div", "section", "ul", "ol", "li", "p", "table", "tr", "td"}
    return PageWeights(max(0.1, weight(words)), min(-0.1, weight(tags)), OTHER_PARTS | (rows.keys() - general))


def add_main_text(pages: DataFrame, weights: PageWeights, page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with ``out``, the main text of each whole page; null pages have an empty one."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([extract(value, weights) for value in batch.column(page).to_pylist()], pa.string())]

    return add_columns(pages, run, f"`{out}` string")
