"""Extract the main text of web pages with wrappers learned for the templates of each host.

A page is read as a stream of tokens: the containers that hold its text, in
order, each named by its tags and their classes.  Pages made from one template
are alike, so their streams are aligned one by one into a wrapper, a regular
expression without alternatives.  A token that some pages lack becomes optional, a group
of tokens that follows itself becomes repeated, and text that differs between
pages becomes a slot, while text that all of them share stays fixed: the template wrote it.

A host may use several templates.  Pages belong to one template when the same
sections hold their text; lists, tables and quotes in a section make no difference.
The wrapper of a template tells two things:

* The main section: the marked article or, without a mark, the innermost section that
  holds most of the text in slots.  All text below it is taken.
* What a container is whose name leaves that open, such as ``market-share``: part of the text
  if it is a slot, part of the template if it is fixed.

Menus, comments and the like are left out.  Wrappers are folded where the pages are read, so very
many pages of a host send one wrapper for each task.  Copies of one page tell nothing
about its template; if there is nothing else, all their text counts as slots.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined by one space.  Null and empty pages have an empty text.
"""

from __future__ import annotations

import difflib
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.rows import flat_map
from ingestkit.session import materialize
from ingestkit.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*>|([^<]+|<)", re.IGNORECASE | re.DOTALL)
NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Tags that give a slot its place; all others are markup inside a block or separate blocks.
CONTAINERS = frozenset("article aside body dialog div fieldset footer form header main menu nav section table ul ol dl figure blockquote".split())
BLOCKS = CONTAINERS | frozenset("address br caption dd details dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary td th tr".split())
#: Containers that never hold main text, and words in the names of others that don't.
OTHER_TAGS = frozenset("aside dialog footer form header menu nav".split())
OTHER_WORDS = re.compile(r"ads?|advert\w*|breadcrumbs?|comments?|cookies?|modal|nav|navbar|navigation|newsletter|popup|sidebar|signup|sponsor\w*|subscribe", re.IGNORECASE)
#: Words that name such a container only if nothing but common words stands beside them.
OPEN_WORDS = re.compile(r"banner|consent|footer|header|menu|notice|promo\w*|related|replies|respond|share|sharing|social|widget", re.IGNORECASE)
COMMON_WORDS = frozenset("0 area bar block bottom box buttons container content icons inner items left links list main outer page post posts right section site top wrap wrapper".split())
#: Containers that divide a page; the others are part of a text.
SECTIONS = frozenset("article body div main section".split())
#: Where no article is marked, a section is main text if it holds this share of the text around it.
MAIN_SHARE = 0.7
#: Longest group of tokens that is seen to follow itself.
GROUP_TOKENS = 4
#: A longer wrapper keeps only the section of tokens that one page had.
WRAPPER_TOKENS = 500
#: Tokens of the wrappers that a task holds before it sends them on.
HELD_TOKENS = 200_000


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """(slot, text) of every block of a page; a slot is its path of containers."""
    path: list[tuple[str, str]] = []
    slot, text = "", []
    for m in TOKEN.finditer(page):
        if m[5]:
            text.append(m[5])
        elif m[3] and (tag := m[3].lower()) in BLOCKS:
            if (done := " ".join(html.unescape("".join(text)).split())):
                yield slot, done
            text = []
            if tag in CONTAINERS:
                if m[2]:
                    at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
                    path = path if at is None else path[:at]
                elif not m[4].endswith("/"):
                    names = " ".join(sorted("".join(n) for n in NAME.findall(m[4])))
                    path.append((tag, re.sub(r"[\d/]+", "0", names)))
                slot = "/".join(f"{t}.{n}" if n else t for t, n in path)
    if (done := " ".join(html.unescape("".join(text)).split())):
        yield slot, done


class Token(NamedTuple):
    """Text of one slot: a hash of it while it is fixed, else None; the pages that had it and their characters there."""

    slot: str
    fixed: int | None
    pages: int
    chars: int

    def joined(self, other: Token, pages: int) -> Token:
        return Token(self.slot, self.fixed if self.fixed == other.fixed else None, pages, self.chars + other.chars)


def fold_repeats(tokens: Iterable[Token]) -> list[Token]:
    """Tokens in which a group that follows itself is left once."""
    out: list[Token] = []
    for token in tokens:
        out.append(token)
        for n in range(1, min(GROUP_TOKENS, len(out) // 2) + 1):
            first, again = out[-2 * n:-n], out[-n:]
            if all(a.slot == b.slot for a, b in zip(first, again)):
                out[-2 * n:] = [a.joined(b, max(a.pages, b.pages)) for a, b in zip(first, again)]
                break
    return out


def stream(page: str) -> list[Token]:
    """The tokens of a page in order of appearance."""
    runs = ((slot, " ".join(text for _, text in run)) for slot, run in groupby(blocks(page), lambda block: block[0]))
    return fold_repeats(Token(slot, zlib.crc32(text.encode("utf-8", "replace")), 1, len(text)) for slot, text in runs)


def align(wrapper: list[Token], tokens: list[Token]) -> list[Token]:
    """Merge tokens into a wrapper; what only one side has stays, as an optional token."""
    left, right = [w.slot for w in wrapper], [t.slot for t in tokens]
    if left == right:
        return [w.joined(t, w.pages + t.pages) for w, t in zip(wrapper, tokens)]
    out: list[Token] = []
    for kind, a, b, c, d in difflib.SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [w.joined(t, w.pages + t.pages) for w, t in zip(wrapper[a:b], tokens[c:d])]
        else:
            out += [*wrapper[a:b], *tokens[c:d]]
    out = fold_repeats(out)
    if len(out) > WRAPPER_TOKENS:
        rare: dict[str, Token] = {}
        for t in out:
            if t.pages == 1 and not is_other(t.slot):
                name = "/".join(section(t.slot))
                rare[name] = Token(name, None, 2, t.chars + (rare[name].chars if name in rare else 0))
        out = [*(t for t in out if t.pages > 1), *rare.values()]
    return out


class Wrappers:
    """Folds the streams of each template into its wrapper; input sorted by template gives one wrapper for each."""

    def __init__(self, is_sorted: bool):
        self.is_sorted = is_sorted
        self.held: dict[tuple[str, str], list[Token]] = {}
        self.size = 0

    def add(self, host: str, kind: str, tokens: list[Token]) -> Iterator[tuple]:
        old = self.held.get((host, kind))
        if self.size > HELD_TOKENS and not self.is_sorted or old is None and self.is_sorted:
            yield from self.rest()
            old = None
        new = self.held[host, kind] = tokens if old is None else align(old, tokens)
        self.size += len(new) - len(old or ())

    def rest(self) -> Iterator[tuple]:
        for (host, kind), wrapper in self.held.items():
            yield host, kind, [t._asdict() for t in wrapper]
        self.held, self.size = {}, 0


class PageWrappers(Wrappers):
    """Wrappers of the pages in one task."""

    def __call__(self, host: str, page: str | None) -> Iterator[tuple]:
        tokens = stream(page or "")
        return self.add(host, template(t.slot for t in tokens), tokens)


class MergedWrappers(Wrappers):
    """Wrappers of several tasks made into one."""

    def __call__(self, host: str, kind: str, wrapper: list[dict]) -> Iterator[tuple]:
        return self.add(host, kind, [Token(**t) for t in wrapper])


def is_furniture(name: str) -> bool | None:
    """Whether a class or id names a container without main text; None leaves it open."""
    words = [word for word in re.split(r"[_-]+|(?<=\D)(?=0)", name) if word]
    if any(OTHER_WORDS.fullmatch(word) for word in words):
        return True
    if not any(OPEN_WORDS.fullmatch(word) for word in words):
        return False
    return True if all(OPEN_WORDS.fullmatch(word) or word.lower() in COMMON_WORDS for word in words) else None


@lru_cache(100_000)
def kinds_of(slot: str) -> frozenset[bool | None]:
    """What the names around a slot say."""
    parts = [part.partition(".") for part in slot.split("/")]
    return frozenset([tag in OTHER_TAGS for tag, _, _ in parts] + [is_furniture(name) for _, _, names in parts for name in names.split()])


def is_other(slot: str) -> bool:
    return True in kinds_of(slot)


def is_marked(part: str, mark: str) -> bool:
    tag, _, names = part.partition(".")
    return tag == mark or re.search(rf"\b{mark}\b", names) is not None


@lru_cache(100_000)
def section(slot: str) -> tuple[str, ...]:
    """The sections around a slot from the outside in, up to an article."""
    found = []
    for part in slot.split("/"):
        if part.partition(".")[0] not in SECTIONS:
            break
        found.append(part)
        if is_marked(part, "article"):
            break
    return tuple(found)


def template(slots: Iterable[str]) -> str:
    """Names the template of a page by the sections that hold its text."""
    return "\n".join(sorted({"/".join(section(slot)) for slot in slots if not is_other(slot)}))


def fixed_slots(wrapper: list[Token]) -> set[str]:
    """Slots that hold only text of the template: the same on all pages that have it, while other text differs."""
    if all(t.fixed is not None for t in wrapper):
        return set()
    return {t.slot for t in wrapper if t.pages > 1} - {t.slot for t in wrapper if t.fixed is None or t.pages == 1}


def main_sections(wrapper: list[Token]) -> list[str]:
    """The sections of a template that hold main text, with all that lies in them; an empty name is the whole page."""
    fixed = fixed_slots(wrapper)
    chars: Counter[tuple[str, ...]] = Counter()
    for t in wrapper:
        if not is_other(t.slot):
            chars[section(t.slot)] += 0 if t.slot in fixed else t.chars
    for mark in ("article", "main"):
        if marked := {path[:i + 1] for path in chars for i, part in enumerate(path) if is_marked(part, mark)}:
            return sorted("/".join(path) for path in marked)
    here: tuple[str, ...] = ()
    while True:
        inside = {path: n for path, n in chars.items() if path[:len(here)] == here}
        below: Counter[tuple[str, ...]] = Counter()
        for path, n in inside.items():
            if path != here:
                below[path[:len(here) + 1]] += n
        largest = max(below, key=lambda path: (below[path], path), default=here)
        if below[largest] < MAIN_SHARE * sum(inside.values()) or largest == here:
            return ["/".join(here)]
        here = largest


def host(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#:]*)", 1)), F.lit("")).alias("host")


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, template, wrapper): the tokens of every template."""
    types = "host string, template string, wrapper array<struct<slot:string,fixed:long,pages:long,chars:long>>"
    parts = flat_map(pages.select(host(), "html"), lambda: PageWrappers(is_sorted=False), types)
    together = parts.repartition("host", "template").sortWithinPartitions("host", "template", "wrapper")
    return flat_map(together, lambda: MergedWrappers(is_sorted=True), types)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every ``page_id, url, html`` row."""
    pages = pages.select("page_id", "url", "html")

    def make_rules():
        def one(name, kind, wrapper):
            tokens = [Token(**t) for t in wrapper]
            yield name, kind, main_sections(tokens), sorted(slot for slot in fixed_slots(tokens) if None in kinds_of(slot))

        return one

    wrappers = materialize(flat_map(learn_wrappers(pages), make_rules, "host string, template string, main array<string>, fixed array<string>"), "wrappers")

    def make():
        def one(page_id, url, name, page):
            found = [(slot, text) for slot, text in blocks(page or "") if not is_other(slot)]
            runs = [(slot, " ".join(text for _, text in run)) for slot, run in groupby(found, lambda block: block[0])]
            yield page_id, url, name, template(slot for slot, _ in runs), [{"slot": slot, "text": text} for slot, text in runs]

        return one

    texts = flat_map(pages.select("page_id", "url", host(), "html"), make,
                     "page_id long, url string, host string, template string, runs array<struct<slot:string,text:string>>")
    is_main = lambda run: F.exists("main", lambda name: (name == "") | F.startswith(F.concat(run["slot"], F.lit("/")), F.concat(name, F.lit("/"))))
    is_taken = lambda run: is_main(run) & ~F.array_contains("fixed", run["slot"])
    text = F.array_join(F.transform(F.filter("runs", is_taken), lambda run: run["text"]), " ")
    return texts.join(wrappers, ["host", "template"], "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, root, "pages"))
