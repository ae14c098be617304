"""Main text of web pages by tag-path ratios.

A page is read as text blocks, each with the path of tags from the root to it.
Text length and punctuation are summed over all blocks of a path and divided by
their number: running prose scores high in both, lists of links and labels low.
The two ratios are smoothed along the page, multiplied, and compared with a
threshold; the paths above it are content.  The element that holds the content
blocks is the article, and all its text is returned except its menus, forms and
the like.  A class or id that names something else, such as ``sidebar``, counts
only where the scores agree: an element that holds the page's content, or a
section of the article that reads like the rest of it, is kept.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from vaultmart.llm.columns import with_columns

#: A tag's attributes.  As in browsers, quotes enclose a value only right after an equals sign.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{ATTRIBUTES}(?<=/)>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})>"
    r"|</?[a-z!?][^>]*>",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag that ends an open element of these kinds.
ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: An open paragraph also ends where one of these begins.
BLOCKS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split()
)
ARTICLE = frozenset(("article", "main"))
#: Elements that are parts of a text: an article is around them, not in one of them.
TEXT_PARTS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr th blockquote pre figure figcaption".split()
)
#: Elements that are never part of an article.
APART = frozenset("head nav footer aside menu dialog button select object".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu form".split())
#: Words of a class or id that name prose which is not the article's.
OTHER_PROSE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|disqus|cookies?|consent|newsletter|subscribe|popup|modal)(?:$|[\s_-])", re.I)
#: Words that often name what is not the article.
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:sponsor\w*|promo\w*|sidebar|notices?|share|sharing|social|related|recommended|breadcrumbs?|menu|nav|navbar"
    r"|navigation|footer|pagination|pager)(?:$|[\s_-])",
    re.I,
)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、]")
#: Share of the strongest path's score that a content path has at least.
THRESHOLD = 0.1


@dataclass
class Doubtful:
    """An element that may be no part of the article, by its name, role or tag."""

    certain: bool  #: its name or role leaves little doubt
    within_article: bool
    holds_article: bool = False  #: it is around an article or main element

    def is_apart(self, content: int, other: int, outside: int) -> bool:
        """By how much content it holds, how much other text, and how much content the page has besides."""
        if self.holds_article or content and not outside:
            return False
        reads_like_article = content >= other and (self.within_article or content > outside)
        return self.certain or not reads_like_article


def doubts(tag: str, attributes: str, within_article: bool) -> Doubtful | None:
    """Whether an element's tag or attributes name something other than an article."""
    if tag in ("html", "body", *ARTICLE):
        return None
    certain, doubtful = False, tag == "form"
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        if name.lower() == "role":
            certain |= value.lower() in APART_ROLES
        else:
            certain |= bool(OTHER_PROSE.search(value))
            doubtful |= bool(APART_NAMES.search(value))
    return Doubtful(certain, within_article) if certain or doubtful else None


@dataclass
class Block:
    """A run of text that stands by itself."""

    path: tuple[str, ...]
    text: str
    shared: int  #: how many of its elements have been open since the block before it
    doubtful: tuple[Doubtful, ...]  #: the doubtful elements around it


def text_blocks(page: str) -> list[Block]:
    """Every block outside the elements that are never part of an article, in page order."""
    blocks: list[Block] = []
    lowest = 0  # open elements that the last block is in too
    stack: list[tuple[str, str, bool, tuple[Doubtful, ...]]] = []  # tag, name in the path, apart, doubtful ones so far
    words: list[str] = []
    at = 0

    def close_block():
        nonlocal lowest
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            blocks.append(Block(tuple(s[1] for s in stack), text, lowest, stack[-1][3] if stack else ()))
            lowest = len(stack)

    def pop_to(depth: int):
        nonlocal lowest
        close_block()
        del stack[depth:]
        lowest = min(lowest, depth)

    for token in [*TOKEN.finditer(page), None]:
        if not stack or not stack[-1][2]:
            words.append(html.unescape(page[at : token.start() if token else len(page)]))
        if token is None:
            break
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            words.append(" ")
        if not tag or tag in INLINE or tag in VOID and tag != "hr":
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                pop_to(depth)
            continue
        ended = ENDS.get(tag, ()) + (("p",) if tag in BLOCKS else ())
        while stack and stack[-1][0] in ended:
            pop_to(len(stack) - 1)
        close_block()
        if tag == "hr":
            continue
        within = any(s[0] in ARTICLE for s in stack)
        around = stack[-1][3] if stack else ()
        apart = bool(stack) and stack[-1][2] or tag in APART or tag == "header" and not within
        if tag in ARTICLE and not apart:
            for element in around:
                element.holds_article = True
        doubtful = doubts(tag, token[4], within)
        kinds = [v for name, *values in ATTRIBUTE.findall(token[4]) if name.lower() == "class" for v in values if v]
        stack.append((tag, ".".join([tag, *kinds]), apart, (*around, doubtful) if doubtful else around))
    close_block()
    return blocks


def article_blocks(blocks: list[Block], content: set[tuple[str, ...]]) -> list[Block]:
    """The blocks without those in doubtful elements that turn out to be something else."""
    inside: dict[int, list[int]] = {}
    whole = 0
    for block in blocks:
        is_content = block.path in content
        whole += len(block.text) * is_content
        for element in block.doubtful:
            inside.setdefault(id(element), [0, 0])[is_content] += len(block.text)
    apart = {
        id(element) for block in blocks for element in block.doubtful
        if element.is_apart(inside[id(element)][1], inside[id(element)][0], whole - inside[id(element)][1])
    } if inside else set()
    kept, lowest = [], None
    for block in blocks:
        lowest = block.shared if lowest is None else min(lowest, block.shared)
        if not any(id(element) in apart for element in block.doubtful):
            kept.append(replace(block, shared=lowest))
            lowest = None
    return kept


def content_paths(blocks: list[Block]) -> set[tuple[str, ...]]:
    """The paths whose smoothed and fused ratios reach the threshold."""
    sums: dict[tuple[str, ...], np.ndarray] = {}
    for b in blocks:
        sums[b.path] = sums.get(b.path, 0) + np.array([len(b.text), len(PUNCTUATION.findall(b.text)), 1.0])
    ratios = np.array([sums[b.path][:2] / sums[b.path][2] for b in blocks])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = 0.25 * padded[:-2] + 0.5 * padded[1:-1] + 0.25 * padded[2:]
    fused = smooth[:, 0] * (1 + smooth[:, 1])
    scores: dict[tuple[str, ...], list[float]] = {}
    for block, score in zip(blocks, fused):
        scores.setdefault(block.path, []).append(score)
    means = {path: sum(s) / len(s) for path, s in scores.items()}
    return {path for path, mean in means.items() if mean >= THRESHOLD * max(means.values())}


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by an empty line; empty if there is none.

    Character references are decoded and white space within a block becomes one
    space.  A null page is empty; one without tags is a single block.
    """
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    content = content_paths(blocks)
    blocks = article_blocks(blocks, content)
    chosen = [i for i, block in enumerate(blocks) if block.path in content]
    if not chosen:
        return ""
    declared = {
        path[: i + 1] for path in {blocks[i].path for i in chosen} for i, name in enumerate(path) if name.split(".")[0] in ARTICLE
    }
    if declared:  # an article or main element around content paths holds the article with its headings
        return "\n\n".join(b.text for b in blocks if any(b.path[: len(d)] == d for d in declared))
    first, last = chosen[0], chosen[-1]
    path = blocks[first].path
    depth = min([len(path), *[b.shared for b in blocks[first + 1 : last + 1]]])  # of the innermost element around all content blocks
    while depth and path[depth - 1].split(".")[0] in TEXT_PARTS:
        depth -= 1
    while first and blocks[first].shared >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared >= depth:
        last += 1
    return "\n\n".join(b.text for b in blocks[first : last + 1])


def extract_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of the page."""
    kept = [c for c in pages.columns if c != page]
    return with_columns(pages, [page], lambda: lambda rows: (list(map(main_text, rows)),), f"`{text}` string", kept)
