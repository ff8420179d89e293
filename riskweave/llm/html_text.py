"""Main text of web pages by the text density of their tag paths.

All text pieces with the same path of tags from the root are judged together.
Paths of running text hold much text and punctuation per piece; paths of menus
and labels hold little. Both ratios are smoothed over neighbouring paths and
multiplied; an article or main element raises the score of the paths in it. The
elements that hold the text of the best paths are the main text, with all their
headings, lists and tables. Menus, page headers, footers, side bars, notices,
adverts, forms and comments don't count, unless one holds most of the page's running
text: then it is a wrapper around the page, and only what it holds is judged.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.llm.frames import add_columns, struct_array

SCHEMA = "text string, n_chars bigint"

# Comments, then the tags with their name and attributes; quoted attribute values may hold a '>'.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.DOTALL,
)
_CUT_OFF = re.compile(r"<(?:/?[A-Za-z]|!--)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not text of the page.
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Elements that start and end a block of text.
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Elements that end an open element of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "button", "select", "dialog", "head"}

# Words in class, id and role by which pages mark what is not their main text.
_ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo promotion related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar".split()
)

# With one of these before or after them, the same words tell how a page is laid out, as in has-sidebar.
_STATES = set("has with without no is can enabled disabled open closed active visible hidden".split())

# No page stands in these, however long they are.
_NEVER_AROUND = {"comment", "comments", "disqus", "replies"}

# Inside the main text, these mark its own heading.
_HEADER_NAMES = {"header", "masthead"}

_MAIN_TAGS = {"article", "main"}

# Elements that lay out a page. A section is a part of the text around it, so it is not chosen alone.
_HOLDERS = _MAIN_TAGS | {"div", "td", "center"}

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# A path with less than this share of the mean score, weighted by text, holds no running text.
_DENSE_SHARE = 0.5

# Running text consists of blocks of at least this many characters.
_RUNNING_CHARS = 60

# The main element is the innermost one with this share of the running text.
_MAIN_SHARE = 0.9


@dataclass(slots=True)
class _Open:
    tag: str
    path: int
    aside: int
    holder: int
    main: int
    block: str


@dataclass(slots=True)
class _Block:
    """A block of text with its path and innermost block tag, and the innermost aside, holder and article around it (0: none)."""

    path: int
    tag: str
    aside: int
    holder: int
    main: int
    text: str


def _aside_words(tag: str, attributes: str, in_main: bool) -> set[str]:
    """What marks an element as none of the main text; empty if nothing does."""
    if tag in _ASIDE_TAGS or (tag == "header" and not in_main):
        return {tag}
    if not attributes or tag in ("html", "body") or tag in _MAIN_TAGS:
        return set()
    marks, found = _ASIDE_NAMES if in_main else _ASIDE_NAMES | _HEADER_NAMES, set()
    for name in " ".join(part for each in _NAMES.findall(attributes) for part in each).split():
        words = {word.lower() for word in _NAME_PARTS.findall(name)}
        if not words & _STATES:
            found |= words & marks
    return found


def text_blocks(page: str) -> tuple[list[_Block], list[int]]:
    """Blocks of text in page order, without those that are never main text, and the parent of each holder.

    Holders are numbered in page order from 1; 0 is the page.
    """
    root = _Open("", 0, 0, 0, 0, "")
    stack, n_open, pieces, blocks = [root], Counter(), [], []
    parents, asides, is_comment, paths = [0], [0], [False], {}
    at, size, last_end = 0, len(page), page.rfind(">")

    def end_block() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                inner = stack[-1]
                blocks.append(_Block(inner.path, inner.block, inner.aside, inner.holder, inner.main, text))
            pieces.clear()

    def close(tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element of ``tags`` with all inside it, unless one of ``limits`` lies between."""
        if not any(n_open[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                n_open.subtract(each.tag for each in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in limits:
                return

    while at < size:
        # After the last end of a tag there is only text, up to a tag that is cut off.
        found = _MARKUP.search(page, at) if at <= last_end else _CUT_OFF.search(page, at)
        upto = found.start() if found else size
        if upto > at:
            pieces.append(html.unescape(page[at:upto]))
        if not found or at > last_end:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if tag in _BLOCKS:
            end_block()
        elif tag == "br":
            pieces.append("\n")
        if closing:
            if tag in _ASIDE_TAGS:
                end_block()
            close({tag}, set() if tag in _BLOCKS else _BLOCKS)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else size
            continue
        if tag in _VOID or attributes.endswith("/"):
            continue
        if tag in _BLOCKS:
            close({"p"}, _BLOCKS)
            close(_CLOSES.get(tag, set()), {"ul", "ol", "dl", "table"})
        parent = stack[-1]
        aside, holder, main = parent.aside, parent.holder, parent.main
        if words := _aside_words(tag, attributes, main > 0):
            end_block()
            asides.append(aside)
            is_comment.append(bool(words & _NEVER_AROUND))
            aside = len(asides) - 1
        if tag in _HOLDERS:
            parents.append(holder)
            holder = len(parents) - 1
            main = holder if tag in _MAIN_TAGS else main
        path = paths.setdefault((parent.path, tag), len(paths) + 1)
        stack.append(_Open(tag, path, aside, holder, main, tag if tag in _BLOCKS else parent.block))
        n_open[tag] += 1
    end_block()
    left_out = _left_out(blocks, asides, is_comment)
    return [block for block in blocks if not left_out[block.aside]], parents


def _left_out(blocks: list[_Block], asides: list[int], is_comment: list[bool]) -> list[bool]:
    """Whether the text right in each aside is left out; asides around the page itself are kept.

    Such an aside holds most of the running text, in several blocks, and all articles.
    """
    chars, n_running, n_main = [0] * len(asides), [0] * len(asides), [0] * len(asides)
    for block in blocks:
        if len(block.text) >= _RUNNING_CHARS:
            chars[block.aside] += len(block.text)
            n_running[block.aside] += 1
        n_main[block.aside] += block.main > 0
    for i in range(len(asides) - 1, 0, -1):
        for total in (chars, n_running, n_main):
            total[asides[i]] += total[i]
    out = [False] * len(asides)
    for i in range(1, len(asides)):
        is_around = 2 * chars[i] > chars[0] and n_running[i] > 1 and n_main[i] == n_main[0]
        out[i] = out[asides[i]] or is_comment[i] or not is_around
    return out


def path_scores(blocks: list[_Block]) -> np.ndarray:
    """For each block, how much text and punctuation the blocks with its path hold, compared with the other paths."""
    paths = list(dict.fromkeys(block.path for block in blocks))
    number = {path: i for i, path in enumerate(paths)}
    owner = np.array([number[block.path] for block in blocks])
    count = np.bincount(owner)
    chars = np.bincount(owner, [len(block.text) for block in blocks]) / count
    marks = np.bincount(owner, [sum(map(block.text.count, ".,;:!?")) for block in blocks]) / count
    kernel = np.array([0.25, 0.5, 0.25])
    smooth = lambda ratio: np.convolve(np.pad(ratio, 1, mode="edge"), kernel, mode="valid")
    score = np.sqrt(smooth(chars) * chars) * (1 + np.sqrt(smooth(marks) * marks))
    # One article is declared to be the main text; of many with the same path, each says little.
    articles = np.zeros(len(paths))
    for path, main in {(block.path, block.main) for block in blocks if block.main}:
        articles[number[path]] += 1
    return (score * (1 + np.divide(1, articles, out=np.zeros(len(paths)), where=articles > 0)))[owner]


def _main_blocks(blocks: list[_Block], parents: list[int]) -> np.ndarray:
    """Whether each block belongs to the main text."""
    scores, sizes = path_scores(blocks), np.array([len(block.text) for block in blocks])
    dense = scores >= _DENSE_SHARE * np.average(scores, weights=sizes)
    weight, n_blocks = [0.0] * len(parents), [0] * len(parents)
    is_paragraph = [False] * len(parents)
    for block, value in zip(blocks, (scores * sizes * dense).tolist(), strict=True):
        weight[block.holder] += value
        n_blocks[block.holder] += 1
        is_paragraph[block.holder] = block.tag in _HOLDERS - _MAIN_TAGS
    for i in range(len(parents) - 1, 0, -1):
        weight[parents[i]] += weight[i]
        n_blocks[parents[i]] += n_blocks[i]
    # A div with a single text right in it is a paragraph of the element around it.
    is_paragraph = [alone and n == 1 for alone, n in zip(is_paragraph, n_blocks, strict=True)]
    top = max(i for i, value in enumerate(weight) if i == 0 or (value >= _MAIN_SHARE * weight[0] and not is_paragraph[i]))
    around, i = {0}, top
    while i:
        around.add(i)
        i = parents[i]

    # Running text elsewhere brings the element that holds it, but not one that holds the whole page.
    chosen = [i == top for i in range(len(parents))]
    for block, is_dense in zip(blocks, dense.tolist(), strict=True):
        if is_dense:
            holder = parents[block.holder] if is_paragraph[block.holder] else block.holder
            chosen[holder] |= holder not in around
    for i in range(1, len(parents)):
        chosen[i] |= chosen[parents[i]]
    kept = dense | np.array([chosen[block.holder] for block in blocks])

    # A headline may stand before the element with the text; it ranks above all headings in there.
    first = int(kept.argmax())
    rank = lambda block: block.tag if block.tag in _HEADINGS else "h7"
    highest = min(rank(block) for block, is_kept in zip(blocks, kept, strict=True) if is_kept)
    before = [i for i in range(first) if rank(blocks[i]) < highest and blocks[i].main in around]
    if before:
        headline = min(before, key=lambda i: (rank(blocks[i]), -i))
        for i in range(headline, first):
            kept[i] |= blocks[i].holder == blocks[headline].holder
    return kept


def main_text(page: str | None) -> str:
    """Main text of an HTML page, one line per block; empty if it has none."""
    blocks, parents = text_blocks(page or "")
    if not blocks:
        return ""
    return "\n".join(block.text for block, is_kept in zip(blocks, _main_blocks(blocks, parents), strict=True) if is_kept)


def with_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, and ``n_chars``, its characters.

    NULL and empty pages, and pages without main text, give an empty text. Broken
    markup is read as far as it goes. Repeated rows are each extracted.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch]
            yield struct_array(SCHEMA, [texts, [len(text) for text in texts]])

    return add_columns(pages, run, SCHEMA, column)
