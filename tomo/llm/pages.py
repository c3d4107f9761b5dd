"""Main text of web pages, by deducing each host's page template.

Pages of one host come from a template, so its fixed tokens occur equally often on
the same pages. The tokens here are elements, named by their path of block elements
(``body/article``, ``body/div:2`` for the second plain ``div``), and whole text blocks. For
every host and token, Spark sums the pages, the occurrences and hashes of the (page, count)
vector; tokens that agree in all of them form one equivalence class. Only sums per token
travel, so a host with a third of all pages is no burden.

``deduce`` nests the classes of tokens that occur once on a page, on at least half of the
host's pages, into a template: an element belongs to it if the element around it does. Text
blocks of these classes are fixed; the text between the template's elements lies in slots.
The slots of the element with most of the host's text are the article. Of the others, those
whose text is mostly links are menus, and the rest is kept. Templates need two different
pages; a text that only copies of one article share is not fixed. Within the article, text is
fixed from ``FIXED_PAGES`` pages on: on fewer, articles may just share a sentence.

Menus, notices and the like are also known by their element names, or by words in their class,
id or role. Such words also stand on elements around an article (``with-sidebar``), so they do
not count on an element that holds most of the text of the host's pages that have it, unless
an article or main element is elsewhere. Where the host has too few pages with the element to
tell, the page itself decides in the same way.

Text in a page's blocks has its character references decoded and white space turned
into one space; blocks are joined by a line break. A null page or one without text
gives the empty string. Every input row gives one result row; other columns of the
input are ignored, and pages that arrive twice change nothing.
"""

from __future__ import annotations

import html
import json
import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomo.llm.batches import map_columns
from tomo.session import pin

# Text in an article is fixed only if it stands on so many pages of the host.
FIXED_PAGES = 20
# Elements on at least this share of a host's pages are judged by all of them.
JUDGED_SHARE = 0.1
# Templates of up to so many bytes in all are sent to every executor; beyond, pages are joined
# to them by host.
MAX_SENT_BYTES = 64 << 20

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that nest blocks and so make up paths.
NESTING = frozenset("html body main article section div nav header footer aside form ul ol "
                    "table dialog menu fieldset select button details figure head".split())
# Elements that end the running text block.
BLOCKS = NESTING | frozenset("p h1 h2 h3 h4 h5 h6 li tr td th dt dd dl pre blockquote br hr "
                             "figcaption caption summary address legend option tbody thead".split())
HEADINGS = frozenset("h1 h2 h3".split())
# Elements that a word in their class cannot make a menu or notice.
WHOLE = frozenset("html body main article".split())
# Elements, and words in class, id or role, whose text is not part of an article.
SIDE_ELEMENTS = frozenset("nav footer aside dialog menu select button head".split())
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo promotion related search share sharing sidebar social sponsored "
    "subscribe widget".split())
# With one of these words, a "header" is that of an article.
ARTICLE_NAMES = frozenset("article entry post story".split())


class Block(NamedTuple):
    """A text block: the elements around it, the lengths of the paths to those that look like a
    menu or notice by name, its text, and how many of its characters are links."""
    path: tuple[str, ...]
    named: tuple[int, ...]
    text: str
    linked: int


class Open(NamedTuple):
    """An element that is open while a page is read."""
    name: str
    label: str
    side: bool
    named: bool
    plain: dict[str, int]


def is_named(name: str, given: str, inside: bool) -> bool:
    """Whether an element looks like a menu or notice; ``inside`` an article, headers do not."""
    own = set(re.split(r"[^a-z0-9]+", given))
    return name not in WHOLE and (name == "form" or bool(own & SIDE_NAMES) or (
        "header" in own and not inside and not own & ARTICLE_NAMES))


def in_article(path: tuple[str, ...] | list[str]) -> bool:
    return any(re.split("[.:]", label)[0] in ("article", "main") for label in path)


def text_blocks(page: str) -> list[Block]:
    """The text blocks in page order, without those in menu elements and the like. End tags may
    be missing."""
    found, words, at, linked, in_link, heading = [], [], 0, 0, False, False
    path: list[Open] = []
    leaf: str | None = None
    top: dict[str, int] = {}

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text and not any(p.side for p in path):
            labels = tuple(p.label for p in path)
            named = tuple(i for i, p in enumerate(path, 1) if p.named)
            if leaf:
                labels, named = (*labels, leaf), (*named, len(path) + 1)
            found.append(Block(labels, named, text, min(linked, len(text))))
        words.clear()

    for m in MARKUP.finditer(page):
        words.append(page[at:m.start()])
        if in_link and not heading:
            linked += m.start() - at
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            in_link = not m[2]
        if name not in BLOCKS:
            continue
        end_block()
        linked = 0
        if name in ("br", "hr"):
            continue
        leaf, heading = None, name in HEADINGS and not m[2]
        if m[2]:
            opened = [i for i, p in enumerate(path) if p.name == name]
            if opened and name in NESTING:
                del path[opened[-1]:]
            continue
        given = " ".join(" ".join("".join(x) for x in NAMES.findall(m[4])).lower().split())
        inside = any(p.name in ("article", "main") for p in path)
        named = is_named(name, given, inside)
        label = f"{name}.{given.replace(' ', '.')}"
        if name not in NESTING:
            leaf = label if named else None
        elif not m[4].endswith("/"):
            if not given:
                plain = path[-1].plain if path else top
                plain[name] = plain.get(name, 0) + 1
                label = name if plain[name] == 1 else f"{name}:{plain[name]}"
            path.append(Open(name, label, name in SIDE_ELEMENTS or name == "header" and not inside,
                             named, {}))
    words.append(page[at:])
    end_block()
    return found


def named_chars(blocks: list[Block]) -> dict[str, int]:
    """The characters in each element that looks like a menu or notice, by its path."""
    found: dict[str, int] = defaultdict(int)
    for block in blocks:
        for depth in block.named:
            found["/".join(block.path[:depth])] += len(block.text)
    return found


def text_token(block: Block) -> str:
    """A hash of a text block, other within each element that looks like a menu or notice."""
    around = "/".join(block.path[:block.named[-1]]) if block.named else ""
    return xxhash.xxh64_hexdigest(f"{around}\n{block.text}")


def page_tokens(blocks: list[Block]) -> dict[tuple[str, bool], list[int]]:
    """``[times, named, chars, linked]`` of every ``(token, is_text)`` on a page. The token ``''``
    is the page itself."""
    found: dict[tuple[str, bool], list[int]] = defaultdict(lambda: [0] * 4)
    direct: dict[tuple, list[int]] = defaultdict(lambda: [0] * 2)
    found["", False][0] = 1
    last: tuple[str, ...] = ()
    for block in blocks:
        for depth in range(1, len(block.path) + 1):
            if last[:depth] != block.path[:depth]:
                found["/".join(block.path[:depth]), False][0] += 1
        last = block.path
        direct[block.path, block.named][0] += len(block.text)
        direct[block.path, block.named][1] += block.linked
        found[text_token(block), True][0] += 1
    for (path, named), (chars, linked) in direct.items():
        for depth in range(len(path) + 1):
            own = found["/".join(path[:depth]), False]
            own[1] |= depth in named
            own[2] += chars
            own[3] += linked
    return found


SUMS = ("pages", "times", "vector", "vector2", "chars", "linked", "page_chars")


def token_sums(pages: DataFrame) -> DataFrame:
    """``(host, token, is_text, pages, times, vector, vector2, chars, linked, page_chars, named,
    least, most)`` for every token of a host. ``page_chars`` is the text of the pages that have
    it; ``least`` and ``most`` are hashes of their longest blocks, equal if all have the same."""
    def sums(batch: pa.RecordBatch) -> dict:
        found: dict[tuple, list[int]] = {}
        for host, page in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
            blocks = text_blocks(page)
            tokens = page_tokens(blocks)
            size = tokens["", False][2]
            seed = xxhash.xxh64_intdigest(page)
            longest = max((block.text for block in blocks), key=len, default="")
            look = xxhash.xxh32_intdigest(longest)
            for token, (times, named, chars, linked) in tokens.items():
                vector = xxhash.xxh64_intdigest(str(times), seed)
                new = (1, times, vector & 0xFFFFFFFF, vector >> 32, chars, linked, size)
                own = found.get((host, *token))
                if own is None:
                    found[host, *token] = [*new, int(named), look, look]
                    continue
                for i, value in enumerate(new):
                    own[i] += value
                own[7:] = own[7] | named, min(own[8], look), max(own[9], look)
        columns = [*zip(*found, strict=True)] or [()] * 3
        values = [*zip(*found.values(), strict=True)] or [()] * len(numbers)
        return dict(zip(arrow.names, map(list, (*columns, *values)), strict=True))

    numbers = (*SUMS, "named", "least", "most")
    arrow = pa.schema([("host", pa.string()), ("token", pa.string()), ("is_text", pa.bool_()),
                       *((n, pa.int64()) for n in numbers)])
    parts = map_columns(pages.select("host", "html"), sums, "host string, token string, "
                        "is_text boolean, " + ", ".join(f"{n} bigint" for n in numbers), arrow)
    return parts.groupBy("host", "token", "is_text").agg(
        *[F.sum(n).alias(n) for n in SUMS], F.max("named").alias("named"),
        F.min("least").alias("least"), F.max("most").alias("most"))


def _within(token: str, element: str) -> bool:
    return not element or token == element or token.startswith(element + "/")


def deduce(tokens: list[dict]) -> dict:
    """The template of a host from its frequent tokens: ``elements``, ``fixed`` text, the
    ``main`` element, ``menus`` (elements whose own slots are mostly links), and the elements with
    names of menus and notices that stand ``around`` the article or ``aside``."""
    total = next(t for t in tokens if not t["token"] and not t["is_text"])
    classes: dict[tuple, list[dict]] = defaultdict(list)
    for t in tokens:
        if t["times"] == t["pages"] and 2 * t["pages"] >= total["pages"]:
            classes[t["pages"], t["vector"], t["vector2"]].append(t)
    elements: dict[str, dict] = {}
    fixed: dict[str, int] = {}
    for members in sorted(classes.values(), key=lambda m: -m[0]["pages"]):
        nested = [t for t in members if not t["is_text"]]
        placed = 0
        for t in sorted(nested, key=lambda t: (t["token"].count("/"), t["token"])):
            if not t["token"] or t["token"].rpartition("/")[0] in elements:
                elements[t["token"]] = t
                placed += 1
        if placed:
            fixed |= {t["token"]: t["pages"] for t in members if t["is_text"]}

    judged = [t for t in tokens if t["named"] and t["pages"] >= JUDGED_SHARE * total["pages"]]
    around = {t["token"] for t in judged if 2 * t["chars"] > t["page_chars"]}
    aside = {t["token"] for t in judged} - around
    articles = [e for e in elements if in_article(e.split("/")) and not any(_within(e, a) for a in aside)]
    rivalled = {a for a in around if any(not _within(e, a) and not _within(a, e) for e in articles)}
    around, aside = around - rivalled, aside | rivalled

    children: dict[str, list[str]] = defaultdict(list)
    for e in elements:
        if e:
            children[e.rpartition("/")[0]].append(e)
    main, inner = "", [""]
    while inner:
        main = inner[0]
        inner = [e for e in children[main] if e not in aside and 2 * elements[e]["chars"] > total["chars"]]
    menus = []
    for e, t in elements.items():
        chars, linked = (t[n] - sum(elements[c][n] for c in children[e]) for n in ("chars", "linked"))
        if not _within(e, main) and 2 * linked > chars:
            menus.append(e)
    return {"elements": [*elements], "main": main, "menus": menus, "around": [*around], "aside": [*aside],
            "fixed": [*fixed], "often": [t for t, n in fixed.items() if n >= FIXED_PAGES]}


def page_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)`` for hosts with two different pages, the template as JSON. A host's
    frequent tokens are at most some ten times those of its average page."""
    tokens = pin(token_sums(pages).where("least < most"))
    hosts = tokens.where("token = '' and not is_text").select("host", F.col("pages").alias("all_pages"))
    frequent = tokens.join(hosts, "host").where(
        (F.col("times") == F.col("pages")) & (2 * F.col("pages") >= F.col("all_pages"))
        | (F.col("named") == 1) & (F.col("pages") >= JUDGED_SHARE * F.col("all_pages")))
    grouped = frequent.groupBy("host").agg(F.collect_list(F.struct(
        "token", "is_text", *SUMS, "named")).alias("tokens"))
    return map_columns(
        grouped, lambda batch: {"host": batch.column(0), "template": [
            json.dumps(deduce(tokens)) for tokens in batch.column(1).to_pylist()]},
        "host string, template string", pa.schema([("host", pa.string()), ("template", pa.string())]))


@lru_cache(maxsize=64)
def _read_template(template: str | None) -> dict:
    found = json.loads(template) if template else {}
    return {n: found.get(n, "") if n == "main" else frozenset(found.get(n, ())) for n in (
        "elements", "main", "menus", "around", "aside", "fixed", "often")}


def article(page: str, template: str | None = None) -> str:
    """The text in the article's slots of the host's template."""
    of_host = _read_template(template)
    blocks = text_blocks(page)
    chars, size = named_chars(blocks), sum(len(block.text) for block in blocks)
    within = [{"/".join(block.path[:depth]) for depth in block.named} for block in blocks]
    judged = of_host["around"] | of_host["aside"]
    large = {token for token, n in chars.items() if 2 * n > size and token not in judged}
    whole = of_host["around"] | large
    main = [own for own, block in zip(within, blocks, strict=True) if own <= whole and in_article(block.path)]
    whole -= {token for token in large if any(token not in own for own in main)}

    def is_kept(block: Block) -> bool:
        path = "/".join(block.path)
        fixed = of_host["often" if _within(path, of_host["main"]) else "fixed"]
        slot = path
        while slot and slot not in of_host["elements"]:
            slot = slot.rpartition("/")[0]
        return slot not in of_host["menus"] and not (fixed and text_token(block) in fixed)

    return "\n".join(block.text for own, block in zip(within, blocks, strict=True)
                     if own <= whole and is_kept(block))


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``,
    ``html``)."""
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url",
        F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[^/?#]*:)?//([^/?#]*)", 1), F.lit("")))
        .alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = pin(page_templates(pages))
    size = templates.agg(F.sum(F.octet_length("host") + F.octet_length("template"))).first()[0]
    if (size or 0) <= MAX_SENT_BYTES:
        templates = F.broadcast(templates)
    joined = pages.join(templates, "host", "left").select(
        "page_id", "url", "html", "template")

    def extract(batch: pa.RecordBatch) -> dict:
        texts = [article(*row) for row in zip(
            *(batch.column(i).to_pylist() for i in (2, 3)), strict=True)]
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts,
                "n_chars": [len(t) for t in texts]}

    return map_columns(joined, extract, "page_id bigint, url string, text string, n_chars bigint",
                       pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                                  ("text", pa.string()), ("n_chars", pa.int64())]))
