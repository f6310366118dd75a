"""Main text of web pages by two passes of block rules.

The first pass decides the clear blocks: containers that name themselves as
menus, notices and the like, and lists of links, are left out; blocks with as many
stop words as running text has are kept.  The second pass gives each remaining
block, mostly short ones, the label of the nearest decided block in the same
section.  A container that holds the most running text is no side part, whatever
its name: some pages wrap all they have in one form.  On pages in a language
whose stop words are not listed, long blocks count as running text if they end
like a sentence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
au avec dans de des du en est et la le les par pas pour que qui sur un une
con de del el en es la las lo los no para por que se su un una y
""".split())
# Names in class, id and role attributes that mark what is not part of an article, alone or with words of place.
SIDE_WORDS = frozenset("""
ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
cookie cookies dialog disqus login menu modal nav navbar navigation newsletter notice popup promo related respond
search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
PLACE_WORDS = frozenset("""
area bar block bottom box buttons container content footer header icons inner item items left links list main
outer panel posts primary right secondary section site text top wrap wrapper
""".split())
ATTRIBUTES = r"""((?:"[^"]*"|'[^']*'|[^>"'])*)>"""
SCRIPT = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])([^>]*)>|<[!?][^>]*>")
SCRIPT_END = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style")}
# Elements whose content is not part of the text, if they are closed.
UNSEEN = re.compile(r"(?i)<(/?)(noscript|template|title|svg|iframe|object|select|textarea|button)(?=[\s/>])" + ATTRIBUTES)
TAG = re.compile("<(/?)([a-zA-Z][a-zA-Z0-9]*)" + ATTRIBUTES)
UNQUOTED_END = re.compile(r"""=\s*[^\s"']+\Z""")
HREF = re.compile(r"""(?i)(?:^|[\s"'/])href\s*=""")
MARKS = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
SIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
MAIN_TAGS = frozenset("article main".split())
# Elements that stay open until they are closed; all other blocks end where the next one starts.
CONTAINERS = SIDE_TAGS | MAIN_TAGS | frozenset("header div section ul ol dl table tbody tr td th blockquote figure details".split())

# Letters of scripts that put no spaces between words, from Thai to Khmer and for Chinese and Japanese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
UNSPACED_LETTERS = 3  # so many of them count as a word
SENTENCE_END = re.compile(r"""[.!?…。！？।؟։][\s"'”’»«」』)\]]*\Z""")

LINK_SHARE, STOP_SHARE, LONG_WORDS = 0.5, 0.2, 10
KNOWN_LANGUAGE_SHARE = 0.1  # of stop words in all long blocks of a page
VERY_LONG_WORDS = 40


class Block(NamedTuple):
    text: str
    link_chars: int
    section: int  # number of the article that it is in, 0 outside
    side: int  # number of the innermost menu, notice or the like that it is in, 0 outside, -1 if it is one itself


def closes_itself(attributes: str) -> bool:
    """Whether a tag ends in `/>`; the slash of `<a href=http://x/>` belongs to the address."""
    return attributes.endswith("/") and not UNQUOTED_END.search(attributes)


def _without(html: str, cuts: list[tuple[int, int]]) -> str:
    """The page with a blank for each cut (start, end), in order of start."""
    kept, at = [], 0
    for start, end in cuts:
        kept.append(html[at: start])
        at = max(at, end)
    return " ".join([*kept, html[at:]])


def seen_part(html: str) -> str:
    """The page without scripts, comments and elements that show no text.

    An open script, style or comment runs to the end of the page, as in a
    browser.  Any other element counts only with an end tag of its own.
    """
    cuts, at = [], 0
    while found := SCRIPT.search(html, at):
        at = found.end()
        if found[1] and not closes_itself(found[2]):
            end = SCRIPT_END[found[1].lower()].search(html, at)
            at = end.end() if end else len(html)
        cuts.append((found.start(), at))
    html = _without(html, cuts)
    cuts, opened = [], defaultdict(list)
    for tag in UNSEEN.finditer(html):
        starts = opened[tag[2].lower()]
        if not tag[1]:
            if not closes_itself(tag[3]):
                starts.append(tag.start())
        elif starts:
            start = starts.pop()
            while cuts and cuts[-1][0] > start:
                cuts.pop()
            cuts.append((start, tag.end()))
    return _without(html, cuts)


def names_side_part(attributes: str) -> bool:
    """Whether a whole class, id or role says so: `cookie-notice` and `sidebar-left` do, `has-sidebar` does not."""
    names = (name for m in MARKS.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split())
    return any(parts & SIDE_WORDS and parts <= SIDE_WORDS | PLACE_WORDS
               for parts in ({*re.split(r"[^a-z]+", name)} - {""} for name in names))


def blocks_of(html: str) -> list[Block]:
    """The page's blocks of text in order, markup and unseen parts left out."""
    html = seen_part(html)
    blocks: list[Block] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int, int]] = []  # name, section and side around it
    links = sections = section = sides = side = at = link_chars = 0

    def end_block(own_side: bool = False) -> None:
        nonlocal link_chars
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, link_chars, section, side or -own_side))
        parts.clear()
        link_chars = 0

    marked = False  # whether the current block's own tag names it as a side block
    for tag in TAG.finditer(html):
        closing, name = tag[1], tag[2].lower()
        piece = html[at: tag.start()]
        at = tag.end()
        parts.append(piece)
        if links:
            link_chars += len(piece)
        if name == "a":
            links = int(not closing and bool(HREF.search(tag[3])) and not closes_itself(tag[3]))
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        end_block(marked)
        marked = False
        if closing:
            if any(name == x[0] for x in open_tags):
                while True:
                    last, section, side = open_tags.pop()
                    if last == name:
                        break
            continue
        if closes_itself(tag[3]):
            continue
        marked_side = names_side_part(tag[3])
        named_side = name in SIDE_TAGS or name == "header" and not section or marked_side
        if name in CONTAINERS:
            open_tags.append((name, section, side))
            if name in MAIN_TAGS and not section:
                sections += 1
                section, side = sections, 0
            elif named_side and (name not in MAIN_TAGS or marked_side):
                sides += 1
                side = sides
        elif name not in ("html", "body"):
            marked = named_side
    parts.append(html[at:])
    end_block(marked)
    return blocks


def is_linked(block: Block) -> bool:
    """Whether the block is made of links."""
    return block.link_chars > LINK_SHARE * len(block.text)


def running_text(blocks: list[Block]) -> list[bool]:
    """For each block whether it is long and reads like sentences.

    It does if it has enough stop words.  Where the page as a whole has too few,
    its language is not among those listed; then a sentence mark at the end or a
    great length decides.
    """
    sizes, stops = [], []
    for block in blocks:
        words = re.findall(r"[^\W\d_]+", block.text.lower())
        sizes.append(max(len(words), len(UNSPACED.findall(block.text)) // UNSPACED_LETTERS))
        stops.append(sum(w in STOP_WORDS for w in words))
    long = [size >= LONG_WORDS and not is_linked(b) for b, size in zip(blocks, sizes)]
    judged = [k for k, b in enumerate(blocks) if long[k] and not b.side] or [k for k in range(len(blocks)) if long[k]]
    if sum(stops[k] for k in judged) >= KNOWN_LANGUAGE_SHARE * sum(sizes[k] for k in judged):
        return [is_long and n >= STOP_SHARE * size for is_long, n, size in zip(long, stops, sizes)]
    return [is_long and (size >= VERY_LONG_WORDS or bool(SENTENCE_END.search(b.text)))
            for is_long, size, b in zip(long, sizes, blocks)]


def free_wrapped_text(blocks: list[Block], running: list[bool]) -> list[Block]:
    """The blocks, those of a side part with more running text than any other part no longer marked as such.

    On pages with articles only their insides count, and only if they have no
    running text outside side parts, so long comments do not join an article.
    """
    inside = [(b, runs) for b, runs in zip(blocks, running) if b.section]
    if any(runs and not b.side for b, runs in inside):
        return blocks
    sizes: Counter[int] = Counter()
    for block, runs in inside or zip(blocks, running):
        if runs:
            sizes[block.side] += len(block.text)
    largest = max(sizes, key=sizes.get, default=0)
    return [b._replace(side=0) if b.side == largest else b for b in blocks] if largest > 0 else blocks


def first_pass(blocks: list[Block], running: list[bool]) -> list[bool | None]:
    """For each block whether it belongs to the text; None if the block alone does not tell.

    Links in a row are a list of links.  A single one is left open inside an
    article, and elsewhere between two blocks of running text.
    """
    def is_link(k: int) -> bool:
        return 0 <= k < len(blocks) and not blocks[k].side and blocks[k].section == blocks[at].section and is_linked(blocks[k])

    def runs(k: int) -> bool:
        return 0 <= k < len(blocks) and running[k] and not blocks[k].side

    labels: list[bool | None] = []
    for at, block in enumerate(blocks):
        if block.side:
            labels.append(False)
        elif is_linked(block):
            alone = not is_link(at - 1) and not is_link(at + 1)
            labels.append(None if alone and (block.section or runs(at - 1) and runs(at + 1)) else False)
        else:
            labels.append(True if running[at] else None)
    return labels


def extract_text(html: str | None) -> str:
    """The main text, blocks separated by an empty line."""
    blocks = blocks_of(html or "")
    running = running_text(blocks)
    blocks = free_wrapped_text(blocks, running)
    labels = first_pass(blocks, running)
    nearest: list[tuple[float, bool]] = [(float("inf"), b.section > 0) for b in blocks]
    for order, tie in ((range(len(blocks)), False), (range(len(blocks) - 1, -1, -1), True)):
        seen: dict[int, tuple[int, bool]] = {}  # last decided block of each section
        for k in order:
            section = blocks[k].section
            if labels[k] is not None and not blocks[k].side:
                seen[section] = (k, labels[k])
            elif section in seen:
                at, label = seen[section]
                distance = abs(k - at)
                if distance < nearest[k][0] or tie and distance == nearest[k][0] and label:
                    nearest[k] = (distance, label)
    return "\n\n".join(b.text for b, label, near in zip(blocks, labels, nearest) if (near[1] if label is None else label))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page, empty if it has none: page_id, url, text, n_chars (code points).

    Null pages count as empty; repeated rows are read one by one.
    """
    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(html.as_py()) for html in pages], pa.string())

    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def run_extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of the pages of a tables folder."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
