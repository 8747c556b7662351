"""Extract the main text of web pages with a wrapper that is inferred for each host.

A page becomes a stream of blocks, each with the elements around it.  The streams of one host
are aligned one after another into a wrapper: an expression without alternatives, in which an
element that some pages lack is optional, one that follows itself is repeated, and text that
differs is a slot.  Text that is the same on all pages belongs to the site, not the page.
The element that holds most of the text that differs is the article.

Tasks align the pages they hold and hand on one wrapper for each host; wrappers are aligned
with each other in the same way, in two levels.  A host with a third of all pages is
therefore never gathered.  The wrapper tells where the article lies and what is template.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from .arrow import steps
from .url_rules import canonical_url

# Pages that a wrapper must rest on before text they all share counts as template.
MIN_PAGES = 5

# Hosts whose wrappers are sent to every executor, some kilobytes each.
BROADCAST_HOSTS = 5_000

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li legend main menu nav ol option p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements of running text; a title (h1) may stand apart from it.
PROSE = frozenset("h2 h3 h4 h5 h6 p pre ul ol dl li dt dd blockquote table figure".split())
# Elements that name what follows, and how many words other such labels have at most.
LABELS = HEADINGS | {"caption", "dt", "th"}
LABEL_WORDS = 3
# Elements whose content is not text of the page, up to their end tag.
HIDDEN = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I)
    for tag in "title script style noscript template textarea svg iframe object select math".split()
}
CLOSED_BY = {"li": "ul ol menu dir", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}

BOILERPLATE_TAGS = frozenset("aside button dialog fieldset footer form menu nav select".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "login menu modal nav navbar navigation newsletter notice notices popup promo related reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe widget complementary contentinfo".split()
)
# Of these tags, none ever stands around an article.
SURE_TAGS = BOILERPLATE_TAGS - {"form", "fieldset"}
# Share of the differing text from which an element is the page's layout, not a part beside the article.
LAYOUT_SHARE = 0.95
# These can also be the head of the article itself, and count only outside it.
OUTER_WORDS = frozenset("banner header masthead topbar".split())

# An unquoted value may end in "/"; any other "/" before ">" closes the element at once.
_TOKEN = re.compile(
    r"<!--.*?-->|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"
    r"(?P<attributes>(?>[^>\"'=/]+|/(?!>)|=\s*[^\s\"'>]+|=|\"[^\"]*\"|'[^']*')*+)(?P<empty>/?)>|<[!?/][^>]*>",
    re.S | re.I,
)
# Elements that cannot stand in a drawing or formula, and so end one that lacks its end tag.
_AFTER_DRAWING = re.compile(r"<(?:body|div|p|h[1-6]|ul|ol|dl|table|pre|blockquote)\b", re.I)
# Class names that tell a state or a topic, not what the element is: "no-sidebar", "comments-open".
_STATES = re.compile(
    r"(?<![\w-])(?:(?:no|not|has|with|without|tag|category)[-_][\w-]+|[\w-]+[-_](?:open|closed|enabled|disabled|on|off))(?![\w-])", re.I
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


# Signatures of the elements around a text, the text, and the elements' numbers on the page.
Block = tuple[tuple[str, ...], str, tuple[int, ...]]


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, each with the elements around it."""
    out: list[Block] = []
    path: list[str] = []
    numbers: list[int] = []
    tags: list[str] = []
    held: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((tuple(path), text, tuple(numbers)))

    def close(wanted: str) -> None:
        at = len(tags) - 1 - tags[::-1].index(wanted)
        del tags[at:], path[at:], numbers[at:]

    def end_of(tag: str, start: int) -> int | None:
        """Where the hidden element that begins before ``start`` ends, if it does."""
        end = None if tag in endless else HIDDEN[tag].search(html, start)
        if end is None:
            endless.add(tag)
            return None
        if tag in ("svg", "math"):
            after = _AFTER_DRAWING.search(html, start, end.start())
            if after and not re.search("<(?:foreignobject|desc|title|annotation-xml)", html[start : after.start()], re.I):
                return after.start()
        return end.end()

    endless: set[str] = set()
    last = 0
    muted = False  # after a hidden element without an end tag, up to the next block
    while token := _TOKEN.search(html, last):
        if not muted:
            held.append(html[last : token.start()])
        last = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        if tag in HIDDEN:
            if token["end"] or token["empty"]:
                continue
            end = end_of(tag, last)
            if end is None and tag in ("script", "style"):
                last = len(html)  # nothing but an end tag ends these
                break
            muted |= end is None
            last = end or last
            continue
        if tag == "option" and muted:
            continue
        if tag not in BLOCKS:
            continue
        flush()
        muted = False
        if token["end"]:
            if tag in tags:
                close(tag)
            continue
        if tags and (tags[-1] == "p" or tags[-1] in HEADINGS):
            close(tags[-1])
        if tag in CLOSED_BY:
            inner = next((i for i in range(len(tags) - 1, -1, -1) if tags[i] in CLOSED_BY[tag].split()), -1)
            same = ("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,)
            open_one = next((t for t in tags[inner + 1 :] if t in same), None)
            if open_one:
                close(open_one)
        if tag == "hr":
            continue
        names = _STATES.sub(" ", " ".join(a or b or c for a, b, c in _NAMES.findall(token["attributes"])))
        words = sorted(set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())))
        tags.append(tag)
        path.append(".".join([tag, *words]) if tag != "body" else tag)
        numbers.append(token.start())
    if not muted:
        held.append(html[last:])
    flush()
    return out


def _tag(signature: str) -> str:
    return signature.partition(".")[0]


def is_boilerplate(path: tuple[str, ...], cleared: Collection[tuple[str, ...]] = ()) -> bool:
    """Whether an element around a block, other than the ``cleared`` ones, marks it as something else than the article."""
    inside = False
    for i, signature in enumerate(path):
        tag, *words = signature.split(".")
        if tag == "body":
            continue
        inside |= tag in ("article", "main")
        if cleared and path[: i + 1] in cleared:
            continue
        if tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words):
            return True
        if not inside and (tag == "header" or not OUTER_WORDS.isdisjoint(words)):
            return True
    return False


def new_wrapper() -> dict:
    return {"pages": 0, "repeated": False, "texts": {}, "size": 0, "inner": {}}


def _mark(text: str) -> str:
    """The text itself, or a short stand-in for a long one."""
    return text if len(text) <= 60 else f"{text[:20]}... {blake2b(text.encode('utf-8', 'replace'), digest_size=12).hexdigest()}"


def page_wrapper(page: list[Block]) -> dict:
    """The expression that matches one page only; one without text matches nothing."""
    top = new_wrapper() | {"pages": min(1, len(page))}
    seen: dict[int, int] = {}
    for path, text, elements in page:
        node = top
        for signature, element in zip(path, elements):
            if signature not in node["inner"]:
                node["inner"][signature] = new_wrapper() | {"pages": 1}
            node = node["inner"][signature]
            node["repeated"] |= seen.setdefault(id(node), element) != element
        mark = _mark(text)
        if mark not in node["texts"]:
            node["texts"][mark] = len(text)
            node["size"] += len(text)
    return top


def align(one: dict, two: dict) -> dict:
    """Extend wrapper ``one`` so that it also matches what ``two`` matches.

    Elements with the same signature in the same place match.  ``texts`` keeps the texts (with
    their lengths) that all pages have there; other text is a slot, known by its ``size`` only.
    An element found on fewer pages than the one around it is optional.
    """
    if not two["pages"]:
        return one
    one["texts"] = {t: n for t, n in one["texts"].items() if t in two["texts"]} if one["pages"] else two["texts"]
    one["pages"] += two["pages"]
    one["repeated"] |= two["repeated"]
    one["size"] += two["size"]
    for signature, inner in two["inner"].items():
        if signature in one["inner"]:
            align(one["inner"][signature], inner)
        else:
            one["inner"][signature] = inner
    return one


def _differing(node: dict) -> int:
    """Characters of the element's own text that are not the same on all pages."""
    return node["size"] - node["pages"] * sum(node["texts"].values())


def expression(wrapper: dict) -> str:
    """The wrapper as a regular expression over elements; "#" is a slot for text."""
    parts = []
    for signature, inner in wrapper["inner"].items():
        text = "#" if _differing(inner) or len(inner["texts"]) > 1 else "".join(inner["texts"])
        body = f"<{signature}>{text}{expression(inner)}</{signature.split('.')[0]}>"
        mark = {(0, 0): "", (0, 1): "+", (1, 0): "?", (1, 1): "*"}[inner["pages"] < wrapper["pages"], inner["repeated"]]
        parts.append(f"({body}){mark}" if mark else body)
    return "".join(parts)


class Content(NamedTuple):
    """Where a wrapper's article lies."""

    root: tuple[str, ...]
    cleared: frozenset[tuple[str, ...]]  # elements that are no boilerplate, whatever their names say
    template: bool  # whether text that all pages share is known to be template


def _has_prose(node: dict) -> bool:
    return any(_tag(s) == "p" or _tag(s) in HEADINGS or _has_prose(inner) for s, inner in node["inner"].items())


def find_content(wrapper: dict) -> Content:
    """The element that holds most of the text that differs between pages.

    An ``article`` or ``main`` that is there once needs to hold only half of it.  Articles that
    are repeated are more likely teasers or comments, and weigh half.  With few pages, or copies
    of one page, all text counts as differing.
    """
    cleared: set[tuple[str, ...]] = set()

    def size(node: dict, path: tuple[str, ...], own) -> float:
        total = own(node)
        for s, inner in node["inner"].items():
            if not is_boilerplate((*path, s), cleared):
                total += size(inner, (*path, s), own) * (0.5 if _tag(s) == "article" and inner["repeated"] else 1)
        return total

    def held(node: dict, path: tuple[str, ...], own) -> float:
        """As ``size``, but whatever the names of the elements within say."""
        return own(node) + sum(held(n, (*path, s), own) for s, n in node["inner"].items() if _tag(s) not in SURE_TAGS)

    def named(node: dict, path: tuple[str, ...], own) -> dict[tuple[str, ...], float]:
        """The outermost elements that only their names or a form mark as boilerplate, with their text."""
        found = {}
        for s, inner in node["inner"].items():
            here = (*path, s)
            if not is_boilerplate(here, cleared):
                found |= named(inner, here, own)
            elif _tag(s) not in SURE_TAGS and _has_prose(inner):
                found[here] = held(inner, here, own)
        return found

    def clear(node: dict, path: tuple[str, ...], own) -> bool:
        """Clear an element beside which next to nothing differs; its names tell of the layout."""
        found = named(node, path, own)
        best = max(found, key=lambda p: (found[p], p), default=None)
        if best is None or found[best] <= LAYOUT_SHARE * (size(node, path, own) + found[best]):
            return False
        cleared.add(best)
        return True

    def descend(own) -> tuple[str, ...]:
        path, node = (), wrapper
        while True:
            while clear(node, path, own):
                pass
            inner = {s: n for s, n in node["inner"].items() if not is_boilerplate((*path, s), cleared)}
            sizes = {s: size(n, (*path, s), own) for s, n in inner.items()}
            best = max(sizes, key=lambda s: (sizes[s], s), default=None)
            # Running text beside the largest element belongs to the article as well.
            prose = own(node) or any(sizes[s] for s in sizes if _tag(s) in PROSE)
            if best is None or not sizes[best] or prose or inner[best]["repeated"] or (path and _tag(path[-1]) == "article"):
                return path
            needed = 0.5 if _tag(best) in ("article", "main") else 0.8
            if sizes[best] < needed * size(node, path, own):
                return path
            path, node = (*path, best), inner[best]

    if wrapper["pages"] >= MIN_PAGES:
        root = descend(_differing)
        if size(wrapper, (), _differing):
            return Content(root, frozenset(cleared), True)
        cleared.clear()
    return Content(descend(lambda node: node["size"]), frozenset(cleared), False)


def is_label(path: tuple[str, ...], text: str) -> bool:
    """Whether a text is a heading or another short name for what follows, not a sentence."""
    return bool(path) and _tag(path[-1]) in LABELS or (len(text.split()) <= LABEL_WORDS and text[-1] not in ".!?")


def main_text(page: list[Block], wrapper: dict, content: Content) -> str:
    """The blocks of the article, joined by an empty line.

    Text that all pages of the host share is template and goes, but for labels between kept
    blocks: every recipe may have its "Ingredients".
    """

    def is_template(path: tuple[str, ...], text: str) -> bool:
        node = wrapper
        for signature in path:
            node = node["inner"].get(signature)
            if node is None:
                return False
        return node["pages"] == wrapper["pages"] and bool(node["texts"]) and _mark(text) in node["texts"]

    def kept(root: tuple[str, ...], cleared: frozenset[tuple[str, ...]]) -> list[str]:
        out: list[str] = []
        labels: list[str] = []
        for path, text, _ in page:
            title = not out and path and _tag(path[-1]) == "h1"
            if (path[: len(root)] == root or title) and not is_boilerplate(path, cleared):
                if not (content.template and is_template(path, text)):
                    out += [*labels, text]
                    labels.clear()
                elif out and is_label(path, text):
                    labels.append(text)
        return out

    root = content.root if any(path[: len(content.root)] == content.root for path, _, _ in page) else ()
    # A page unlike the others of its host is judged by itself.
    return "\n\n".join(kept(root, content.cleared) or kept((), find_content(page_wrapper(page)).cleared))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for rows of (host, html)."""

    def of_pages(batches):
        found: dict[str, dict] = {}
        for batch in batches:
            for some in steps(batch, "html"):
                for host, html in zip(some["host"].to_pylist(), some["html"].to_pylist()):
                    found[host] = align(found.get(host) or new_wrapper(), page_wrapper(blocks(html)))
        yield _wrapper_rows(found, TaskContext.get().partitionId())

    def of_wrappers(batches):
        found: dict[str, dict] = {}
        for batch in batches:
            for host, wrapper in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist()):
                found[host] = align(found.get(host) or new_wrapper(), json.loads(wrapper))
        yield _wrapper_rows(found, TaskContext.get().partitionId())

    schema = "host string, part int, wrapper string"
    first = pages.mapInArrow(of_pages, schema)
    some = first.repartition("host", F.col("part") % 32).mapInArrow(of_wrappers, schema)
    return some.repartition("host").mapInArrow(of_wrappers, schema).select("host", "wrapper")


def _wrapper_rows(found: dict[str, dict], part: int) -> pa.RecordBatch:
    columns = [pa.array(found, pa.string()), pa.array([part] * len(found), pa.int32())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(map(json.dumps, found.values()), pa.string())], names=["host", "part", "wrapper"])


def extract_text(df: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """``key``, ``url`` and ``text`` of every row of ``df``.

    ``text`` is the article without menus, adverts, forms and the like, one block after another
    with an empty line between; it is empty if there is none.  A null page is empty.  Pages with
    a null or malformed URL are one host.  Repeated rows each give a row.
    """
    rows = df.select(
        F.col(key).alias("key"), F.col(url).alias("url"), canonical_url(F.col(url))[0].alias("host"), F.coalesce(html, F.lit("")).alias("html")
    )
    wrappers = infer_wrappers(rows.select("host", "html"))

    def run(batches):
        known: dict[str, tuple[dict, Content]] = {}
        for batch in batches:
            for some in steps(batch, "html"):
                texts = []
                for html, wrapper in zip(some["html"].to_pylist(), some["wrapper"]):
                    wrapper = wrapper.as_py()
                    if wrapper not in known:
                        if len(known) > 1000:
                            known.clear()
                        found = json.loads(wrapper)
                        known[wrapper] = found, find_content(found)
                    texts.append(main_text(blocks(html), *known[wrapper]))
                yield pa.RecordBatch.from_arrays([some["key"], some["url"], pa.array(texts, pa.string())], names=["key", "url", "text"])

    kind = df.schema[key].dataType.simpleString()
    joined = rows.join(bounded_broadcast(wrappers, BROADCAST_HOSTS), "host").select("key", "url", "html", "wrapper")
    return joined.mapInArrow(run, f"key {kind}, url string, text string").withColumnRenamed("key", key)
