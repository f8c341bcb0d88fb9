"""Main text of web pages by line-block distribution.

Markup is stripped to one line per block element. Elements that never hold
article text leave blank lines where they stood, as does the edge of an
article. Text lengths are summed over a sliding window of lines: where the sum
leaves zero the text surges, where it returns to zero it dives, and the text
between a surge and its dive is kept when the sum grows large enough on the way.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from octaspace.llm.frames import append_columns, map_batches

#: Lines in a window, and the characters a window must reach between surge and dive.
WINDOW = 3
SURGE = 80

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)
#: The same for pages with many tags whose quotes are never closed: there a tag ends at the next ``>``.
LOOSE_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)([^>]*)>", re.S | re.I)
UNCLOSED = 10
#: Elements whose content is raw text up to their own end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title"}
REMOVED = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "object", "audio", "video"}
ARTICLE = {"article", "main"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = {"div", "section", "td", "th"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that leave the head open, and those that an end tag does not reach out of.
IN_HEAD = {"html", "head", "base", "link", "meta", *RAW}
CELLS = {"caption", "colgroup", "tbody", "thead", "tfoot", "tr", "td", "th"}
INNER = {"table", "caption", "td", "th", "object", "button"}
ENDS_PARAGRAPH = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: What a start tag ends though it has no end tag, up to the innermost of some elements around it.
IMPLIED = {name: [({"p"}, INNER)] for name in ENDS_PARAGRAPH}
for _names, _ended, _bounds in (
    ("li", {"li"}, ENDS_PARAGRAPH - {"address", "div", "p", "li"} | INNER),
    ("dd dt", {"dd", "dt"}, ENDS_PARAGRAPH - {"address", "div", "p", "dd", "dt"} | INNER),
    ("td th", {"td", "th", "caption"}, {"table", "tr"}),
    ("tr", {"tr", "td", "th", "caption"}, {"table", "tbody", "thead", "tfoot"}),
    ("tbody thead tfoot", CELLS, {"table"}),
    ("option", {"option"}, {"select", "optgroup"}),
    ("optgroup", {"option", "optgroup"}, {"select"}),
):
    for _name in _names.split():
        IMPLIED.setdefault(_name, []).insert(0, (_ended, _bounds))
#: Class, id or role values of boxes around an article's text, and those that are boxes inside an article too.
BOX_NAME = (
    r"(?:(?:site|global|top|bottom|left|right|side|sticky|primary|secondary|reader|user|visitor)[-_])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navigation|navbar|menu|sidebar|header|footer|comments?|complementary|contentinfo|search"
    r"|cookies?|notice|consent|newsletter|subscribe|signup|popup|modal|share|social|related|breadcrumbs?)"
)
BOX = re.compile(BOX_NAME + r"(?:[-_]\w+)*", re.I)
INNER_BOX = re.compile(
    BOX_NAME + r"(?:[-_](?:\d+(?:x\d+)?|box|list|widget|container|wrap|wrapper|inner|outer|bar|block|area|section|panel|form|slot|unit|banner|notice|popup|modal|overlay"
    r"|nav|menu|header|footer|items?|links?|buttons?|icons?|signup|posts?|articles?|stories|thread|top|bottom|left|right))*",
    re.I,
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
HEADING = re.compile(r"\s*<(h[1-6])\b[^>]*>(.*?)</\1\b", re.S | re.I)
#: Boxes inside an article that often have a heading that says the same.
TITLED_BOX = re.compile(r"(?:\w+[-_])?(?:ads?|comments?|share|social|related|newsletter|subscribe|signup)(?![^\W_])", re.I)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_title(ident: str, html: str, at: int) -> bool:
    """Whether ``ident`` is made from the heading that starts the element whose content is at ``at``."""
    heading = HEADING.match(html, at)
    words = re.findall(r"[^\W_]+", unescape(TAG.sub("", heading[2])).lower()) if heading else []
    return bool(words) and re.findall(r"[^\W_]+", ident.lower()) == words


def _is_box(name: str, attributes: str, html: str, at: int, inside: bool) -> bool:
    """Whether an element is a box by its names; ``inside`` an article fewer names count."""
    known = INNER_BOX if inside else BOX
    for kind, *values in NAMED.findall(attributes):
        for word in "".join(values).split():
            if known.fullmatch(word):
                if kind.lower() != "id" or name not in HEADINGS and (TITLED_BOX.match(word) and INNER_BOX.fullmatch(word) or not _is_title(word, html, at)):
                    return True
    return False


def _tags(html: str) -> tuple[list[tuple[int, int, bool, str, str]], dict[int, tuple[int, bool]], list[int], dict[int, int]]:
    """Tags of ``html``, where its elements end, the container before each tag, and the one around each container.

    A tag is the span of text before it, whether it closes, its name and its
    attributes; a last one without a name stands for the end of the page. An
    element, by the place of its start tag, ends at the place of another tag,
    which is its own end tag or not. A container is the place of its start tag,
    or -1 for the page.
    """
    tags: list[tuple[int, int, bool, str, str]] = []
    ends: dict[int, tuple[int, bool]] = {}
    stack: list[tuple[str, int, int]] = []
    holders: list[int] = []
    around: dict[int, int] = {}
    count: Counter[str] = Counter()
    at = 0

    def end(place: int, own: bool = False) -> None:
        name, start, _ = stack.pop(place)
        count[name] -= 1
        ends[start] = len(tags), own

    def end_from(place: int, own: bool = False) -> None:
        while len(stack) > place + 1:
            end(-1)
        end(place, own)

    def end_implied(names: set[str], bounds: set[str]) -> None:
        left = sum(count[name] for name in names)
        if not left:
            return
        last = None
        for place in range(len(stack) - 1, -1, -1):
            if stack[place][0] in names:
                last, left = place, left - 1
                if not left:
                    break
            elif stack[place][0] in bounds:
                break
        if last is not None:
            end_from(last)

    last = html.rfind(">")
    unclosed = 0

    def next_tag(at: int) -> re.Match | None:
        nonlocal unclosed
        while (at := html.find("<", at)) >= 0:
            # Behind the last ``>`` only a comment can begin.
            if at < last or html.startswith("<!--", at):
                if tag := (TAG if unclosed < UNCLOSED else LOOSE_TAG).match(html, at):
                    return tag
                unclosed += html[at + 1 : at + 2].isalpha() or html[at + 1 : at + 2] == "/"
            at += 1
        return None

    before = 0
    while tag := next_tag(at):
        at = tag.end()
        holders.append(stack[-1][2] if stack else -1)
        closing, name = bool(tag[1]), (tag[2] or "").lower()
        if closing:
            if count[name]:
                bounds = {"table"} if name in CELLS else INNER if name not in ("table", *INNER) else set()
                for place in range(len(stack) - 1, -1, -1):
                    if stack[place][0] == name:
                        # What is open within an inline element or a form may outlast it.
                        (end if name in INLINE or name == "form" else end_from)(place, True)
                        break
                    if stack[place][0] in bounds:
                        break
        elif name in RAW:
            found = re.compile(rf"</{re.escape(name)}\b", re.I).search(html, at)
            at = found.start() if found else len(html)
        elif name:
            if name not in IN_HEAD:
                end_implied({"head"}, set())
            for names, bounds in IMPLIED.get(name, ()):
                end_implied(names, bounds)
            if name not in VOID and not tag[3].endswith("/"):
                holder = stack[-1][2] if stack else -1
                if name in CONTAINERS:
                    around[len(tags)] = holder
                    holder = len(tags)
                stack.append((name, len(tags), holder))
                count[name] += 1
        tags.append((before, tag.start(), closing, name, tag[3] or ""))
        before = at
    holders.append(stack[-1][2] if stack else -1)
    if stack:
        end_from(0)
    tags.append((before, len(html), True, "", ""))
    return tags, ends, holders, around


def page_lines(html: str, framed: bool = False) -> tuple[list[str], list[int], list[bool], list[int], dict[int, int]]:
    """Lines of ``html``, the characters of each outside links, whether it lies in an article, and its container.

    The last value is the container around each container; -1 is the page.

    Boxes around the text are left out, by their element or their names. One
    that is never closed ends where an article starts. If ``framed``, a box known
    by its names alone is none when it holds an article.
    """
    lines: list[str] = []
    plain: list[int] = []
    within: list[bool] = []
    held: list[int] = []
    parts: list[str] = []
    linked = articles = 0
    in_link = False

    def end_line(blank: bool = False) -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(text)
            plain.append(max(0, len(text) - linked))
            within.append(articles > 0)
            held.append(holders[place])
        linked = 0
        if blank and not articles:
            lines.extend([""] * WINDOW)
            plain.extend([0] * WINDOW)
            within.extend([False] * WINDOW)
            held.extend([-1] * WINDOW)

    tags, ends, holders, around = _tags(html)

    def is_named(place: int) -> bool:
        name, attributes = tags[place][3:]
        return _is_box(name, attributes, html, tags[place + 1][0], articles > 0 or name == "article")

    mains = [place for place in ends if tags[place][3] == "main"]
    bodies = sorted(mains + [place for place in ends if tags[place][3] == "article" and not is_named(place)])
    mains.sort()

    def is_boxed(place: int) -> bool:
        name = tags[place][3]
        if place not in ends or name in ("html", "body", "main") or not (name in REMOVED or is_named(place)):
            return False
        # What holds the main element, or is a form around an article, is the frame of the page.
        inner = bodies if name == "form" or framed and name not in REMOVED else mains
        after = bisect_right(inner, place)
        return after == len(inner) or inner[after] >= ends[place][0]

    # Place of the tag that ends the box being skipped, and whether that is its own end tag.
    skipped, own = -1, False
    closed = -1
    for place, (start, stop, closing, name, _) in enumerate(tags):
        if place <= skipped:
            if place < skipped and not own and place > closed and not closing:
                if name in ARTICLE and not articles and not is_boxed(place):
                    skipped = -1
                elif place in ends and ends[place][1] and is_boxed(place):
                    closed = ends[place][0]
            if place < skipped or place == skipped and own:
                continue
        else:
            parts.append(html[start:stop])
            if in_link:
                linked += len(parts[-1])
        if not name or name in RAW and not closing:
            continue
        boxed = is_boxed(place)
        if name == "a":
            in_link = not closing
        elif name in ARTICLE and not boxed:
            if closing:
                end_line()
                articles = max(0, articles - 1)
                end_line(blank=True)
            else:
                end_line(blank=True)
                articles += 1
            continue
        if boxed or name not in INLINE:
            end_line(blank=boxed)
        if boxed:
            skipped, own = ends[place]
    end_line()
    # A div of one line is a paragraph of the container around it.
    outer = set(around.values())
    size = Counter(holder for holder, line in zip(held, lines) if line)
    single = {holder for holder, n in size.items() if n == 1 and around.get(holder, -1) >= 0 and tags[holder][3] == "div" and holder not in outer}
    return lines, plain, within, [around[holder] if holder in single else holder for holder in held], around


def _beside(kept: list[tuple[int, int]], stretches: list[tuple[int, int]], lines: list[str], lengths: np.ndarray, held: list[int], around: dict[int, int], surge: int) -> list[tuple[int, int]]:
    """``stretches`` that are in ``kept`` or lie in a container of the text there."""
    running: set[int] = set()
    for start, end in kept:
        size: Counter[int] = Counter()
        for i in range(start, end):
            size[held[i]] += int(lengths[i])
        running.update([max(size, key=size.__getitem__), *(holder for holder, n in size.items() if n >= surge)])
    # What is anywhere in a container belongs to it; the page as a whole has only what is directly in it.
    covered = set(running)
    for holder in around:
        if around[holder] >= 0 and around[holder] in covered:
            covered.add(holder)
    known = set(kept)
    # Lines mostly in links are menus.
    return [s for s in stretches if s in known or any(2 * lengths[i] > len(lines[i]) and held[i] in covered for i in range(*s))]


def main_text(html: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The article of a page, one line per block; empty when there is none.

    In a page with an article element only its lines have length, and all that
    lies between surge and dive there is kept. Elsewhere text in links has no
    length, and when no window reaches ``surge``, the longest stretch is kept.
    Short stretches in the container of a kept one are kept too: what parts them
    from it is only a box inside the text.
    """
    if not html:
        return ""
    lines, plain, within, held, around = page_lines(html)
    if not any(lines):
        # A name like that of a box may belong to a frame around the whole page.
        lines, plain, within, held, around = page_lines(html, framed=True)
    if not lines:
        return ""
    marked = any(within)
    lengths = np.array([len(line) if inside else 0 for line, inside in zip(lines, within)] if marked else plain)
    blocks = np.convolve(lengths, np.ones(window, dtype=int))
    # A block ends at its last line; it is the first one to hold text at a surge.
    filled = np.concatenate(([0], blocks > 0, [0]))
    change = np.diff(filled)
    stretches = list(zip(np.flatnonzero(change == 1).tolist(), (np.flatnonzero(change == -1) - window + 1).tolist()))
    kept = [s for s in stretches if marked or blocks[s[0] : s[1] + window - 1].max() >= surge]
    if not kept and stretches:
        kept = [max(stretches, key=lambda s: lengths[s[0] : s[1]].sum())]
    if not marked and len(kept) < len(stretches):
        kept = _beside(kept, stretches, lines, lengths, held, around, surge)
    return "\n".join(line for start, end in kept for line, inside in zip(lines[start:end], within[start:end]) if line and (inside or not marked))


def with_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``out`` (null and empty pages: empty); repeated rows stay."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield append_columns(batch, {out: pa.array([main_text(x) for x in batch.column(html).to_pylist()], pa.string())})

    return map_batches(pages, run, f"{out} string")
