"""Extract the main text of web pages with wrappers inferred from the pages of each host.

A wrapper is a union-free regular expression over tags and text.  It starts as
one page and is aligned with the next: text that differs becomes a slot, tags on
one side only become an optional group, and runs of the same tags a repeated
group.  Each task infers wrappers from its own pages; these are then aligned with
each other.  The slots show where a host's pages differ: the article or main
element with most of the differing text holds the article, or else the smallest
element around all of that text.
"""

from __future__ import annotations

import html
import json
import os
import re
from collections import Counter
from difflib import SequenceMatcher
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import saved
from ticketlens.session import ship_package

#: A head may lack its end tag; then it ends before the first tag that can't stand in a head.
HEAD = r"""<head\b(?:(?:(?!<body\b).)*?</head\s*>|[^>]*>(?:\s+|<!--.*?-->|<(title|script|style|noscript|template)\b.*?</\1\s*>|</?(?:base|link|meta)\b(?:"[^"]*"|'[^']*'|[^'">])*>)*)"""
HIDDEN = re.compile(HEAD + r"|<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|button)\b.*?(?:</\2\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(/?[a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that tell parts of a page apart.
REGIONS = set("article main section div nav header footer aside form menu dialog table td body".split())
#: Elements and words in class, id or role that mark what isn't the article.
ASIDE_TAGS = set("nav header footer aside form menu dialog".split())
ASIDE_WORDS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu nav
navbar navigation newsletter notice pager pagination popup promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say nothing on their own, as in ``comments-area``.
PLAIN_WORDS = set("area articles bar block box buttons container content group icons inner items links list outer post posts section slot top unit wrap wrapper".split())
#: Elements without text of their own for the reader; what stands around them is one text.
SILENT = set("script style noscript template".split())
ROOMS = ("article", "main")
#: The shortest run of tags and texts that comes twice or more in a row.
TANDEM = re.compile(r"(.{1,12}?)\1+", re.S)


def parts(page: str):
    """``(path, tag, text)`` for each tag and text in page order; ``path`` are the open regions, None within what isn't the article."""
    page = HIDDEN.sub(lambda m: "" if m[0].startswith("<!--") or (m[2] or "").lower() in SILENT else " ", page)
    tags = list(TAG.finditer(page))
    around = around_rooms(tags)
    path: list[tuple[str, bool]] = []
    at = 0
    for tag in tags:
        if tag.start() > at:
            yield regions(path), None, page[at : tag.start()]
        at = tag.end()
        name = (tag[1] or "").lower()
        if name.lstrip("/") in REGIONS:
            if name[0] == "/":
                last = next((k for k in range(len(path) - 1, -1, -1) if path[k][0].split(".")[0] == name[1:]), None)
                path = path if last is None else path[:last]
            elif not tag[2].endswith("/"):
                words = " ".join(filter(None, (x for m in NAMES.finditer(tag[2]) for x in m.groups()))).lower().replace("/", " ")
                aside = name in ASIDE_TAGS or names_aside(words, any(open_name.split(".")[0] == "article" for open_name, _ in path))
                path.append((f"{name}.{words}" if words else name, aside and name != "body" and tag.start() not in around))
        if name:
            yield regions(path), name, None
    if at < len(page):
        yield regions(path), None, page[at:]


def names_aside(names: str, in_article: bool) -> bool:
    """Whether an element's class, id and role mark it as not the article.

    One word is enough outside an article.  Within one, ``related-work`` may be a
    section's own heading, so a name counts only if all of its words say so.
    """
    for name in names.split():
        words = set(re.findall("[a-z]+", name))
        if not ASIDE_WORDS.isdisjoint(words) and not (in_article and words - ASIDE_WORDS - PLAIN_WORDS):
            return True
    return False


def around_rooms(tags: list[re.Match]) -> set[int]:
    """Where the page's main elements and its first article start, and all elements around them.

    Later articles may be comments or teasers, and so may those before a main element.
    """
    found: dict[str, set[int]] = {}
    path: list[tuple[str, int]] = []
    for tag in tags:
        name = (tag[1] or "").lower()
        if name.lstrip("/") not in REGIONS:
            continue
        if name[0] == "/":
            last = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] == name[1:]), None)
            path = path if last is None else path[:last]
        elif not tag[2].endswith("/"):
            path.append((name, tag.start()))
            if name == "main":
                found.setdefault("main", set()).update(start for _, start in path)
                found.pop("article", None)
            elif name == "article" and "article" not in found and ("main" not in found or "main" in dict(path)) and dict(path).keys().isdisjoint(("nav", "aside", "footer", "menu", "dialog")):
                found["article"] = {start for _, start in path}
    return set().union(*found.values())


def regions(path: list[tuple[str, bool]]) -> tuple[str, ...] | None:
    """The open regions; an article's own header belongs to it."""
    rooms = [k for k, (name, _) in enumerate(path) if name.split(".")[0] in ROOMS]
    out = any(aside and not (name.split(".")[0] == "header" and rooms and k > rooms[0]) for k, (name, aside) in enumerate(path))
    return None if out else tuple(name for name, _ in path)


def as_wrapper(page: str) -> tuple[list, Counter]:
    """A page as a wrapper without slots, and its characters of text by region.

    An item is a tag, ``["=", region, hash of the text]``, a slot ``["#", region]``, or a
    group ``["+", ...]`` (repeated) or ``["?", ...]`` (optional).
    """
    items, sizes = [], Counter()
    for path, tag, text in parts(page):
        if tag:
            items.append(tag)
        elif path is not None and text.strip():
            region = "/".join(path)
            sizes[region] += len(text.strip())
            items.append(["=", region, xxhash.xxh3_128_hexdigest(text.strip().encode())])
    return fold(items), sizes


def key(item) -> str:
    """What must agree for two items to be aligned."""
    return item if isinstance(item, str) else f"#{item[1]}" if item[0] in "=#" else "(" + " ".join(map(key, item[1:])) + ")"


def fold(items: list) -> list:
    """Runs of the same tags as repeated groups, inner ones first; texts within them are slots."""
    codes: dict[str, str] = {}
    known: dict[str, object] = {}

    def code(item) -> str:
        sign = codes.setdefault(key(item), chr(256 + len(codes)))
        known.setdefault(sign, item)
        return sign

    line = [code(item) for item in items]
    first = dict(zip(range(len(line)), items, strict=True))
    text, places = "".join(line), list(range(len(line)))
    at = 0
    while found := TANDEM.search(text, at):
        group = ["+", *(slot(known[sign]) for sign in found[1])]
        sign = code(group)
        places[found.start() : found.end()] = [None]
        text = text[: found.start()] + sign + text[found.end() :]
        # What is new can only complete a run that starts a little before it.
        at = max(0, found.start() - 24)
        if text[found.start() + 1 : found.start() + 2] == sign:
            text, places = text[: found.start()] + text[found.start() + 1 :], places[: found.start()] + places[found.start() + 1 :]
    return [known[sign] if place is None else first[place] for sign, place in zip(text, places, strict=True)]


def slot(item):
    return ["#", item[1]] if item[0] == "=" else item


def align(a: list, b: list) -> list:
    """The wrapper that covers both: slots for texts that differ, optional groups for what only one has."""
    left, right = ([key(x[1]) if x[0] == "?" and len(x) == 2 else key(x) for x in side] for side in (a, b))
    merged: list = []
    for same, i, j, k, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if same == "equal":
            merged += [x if x == y else slot(x) if x[0] in "=#" else x if x[0] == "?" else y for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            for only in (a[i:j], b[k:m]):
                merged += [x if x[0] == "?" else ["?", x] for x in only]
    return merged


def slots(wrapper: list) -> set[str]:
    """Regions with text that differs between pages."""
    return {x[1] for x in wrapper if x[0] == "#"} | {r for x in wrapper if not isinstance(x, str) and x[0] in "+?" for r in slots([slot(y) for y in x[1:]])}


def main_region(wrapper: list, sizes: dict[str, int]) -> str:
    """The article or main element with most of the differing text; without one, the smallest region around all differing text."""
    open_regions = slots(wrapper) & set(sizes) or set(sizes)
    if not open_regions:
        return ""
    path = max(open_regions, key=lambda r: (any(x.split(".")[0] in ROOMS for x in r.split("/")), sizes[r], r)).split("/")
    rooms = [k for k, name in enumerate(path) if name.split(".")[0] in ROOMS]
    return "/".join(path[: rooms[0] + 1] if rooms else os.path.commonprefix([r.split("/") for r in open_regions]))


def main_text(page: str, region: str) -> str:
    """The text of the blocks in ``region``, one a line; of the whole page but its asides if it has no such region."""
    blocks: dict[bool, list[list[str]]] = {True: [[]], False: [[]]}
    wanted = tuple(region.split("/"))
    for path, tag, text in parts(page):
        if tag and tag.lstrip("/") not in INLINE:
            for side in blocks.values():
                side.append([])
        elif path is not None:
            text = " " if tag == "br" else text or ""
            blocks[False][-1].append(text)
            if path[: len(wanted)] == wanted:
                blocks[True][-1].append(text)
    for side in (True, False):
        lines = [" ".join(html.unescape("".join(block)).split()) for block in blocks[side]]
        if any(lines):
            return "\n".join(filter(None, lines))
    return ""


def infer_regions(pages: DataFrame) -> DataFrame:
    """``host`` and its main ``region``, from all pages (``host``, ``html``)."""

    def by_task(batches):
        wrappers: dict[str, list] = {}
        sizes: dict[str, Counter] = {}
        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wrapper, text = as_wrapper(page or "")
                wrappers[host] = align(wrappers[host], wrapper) if host in wrappers else wrapper
                sizes.setdefault(host, Counter()).update(text)
        rows = [(h, json.dumps(w), None, None) for h, w in wrappers.items()] + [(h, None, r, n) for h, own in sizes.items() for r, n in own.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("host", "wrapper", "region", "n"), row, strict=True)) for row in rows], pa.schema([("host", pa.string()), ("wrapper", pa.string()), ("region", pa.string()), ("n", pa.int64())]))

    def by_host(host, table):
        rows = sorted(table.to_pylist(), key=lambda r: (r["wrapper"] or "", r["region"] or ""))
        wrapper: list | None = None
        for text, _ in groupby(r["wrapper"] for r in rows if r["wrapper"]):
            wrapper = json.loads(text) if wrapper is None else align(wrapper, json.loads(text))
        region = main_region(wrapper or [], {r["region"]: r["n"] for r in rows if r["region"] is not None})
        return pa.table({"host": [host[0].as_py()], "region": [region]})

    found = pages.mapInArrow(by_task, "host string, wrapper string, region string, n long")
    # Tasks that infer the same wrapper count once, so a host on many tasks stays small.
    found = found.groupBy("host", "wrapper", "region").agg(F.sum("n").alias("n"))
    return saved(found.groupBy("host").applyInArrow(by_host, "host string, region string"), "regions")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text in ``into``: empty for a null or empty page or one without text.

    Pages without a URL, or with one that names no host, are treated as one host.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    regions = infer_regions(pages.select(host.alias("host"), html_col)).withColumnsRenamed({"host": "__host", "region": "__region"})
    joined = pages.drop(into).withColumn("__of", host).join(regions, F.col("__of") == F.col("__host"), "left")

    @F.arrow_udf("string")
    def text(page, region):
        return pa.array([main_text(p or "", r or "") for p, r in zip(page.to_pylist(), region.to_pylist(), strict=True)], pa.string())

    return joined.withColumn(into, text(html_col, "__region")).drop("__of", "__host", "__region")
