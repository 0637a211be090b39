"""Main text of web pages, with site templates found by counting element subtrees.

Every element's subtree is hashed from its tags and text. Spark counts, for each
host, on how many pages a subtree occurs; those that recur on many pages are the
site's template and are deleted, as are elements that say themselves that they
are menus, adverts and the like. What is left of the article is its text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import small_or_shuffled, stored

#: A subtree is part of the template if it is on this many of a host's pages, however many pages the host has.
TEMPLATE_PAGES = 10
#: Most pages whose templates are sent to every executor.
SENT_PAGES = 100_000

MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)>?)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title xmp noembed".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("head script style noscript template iframe object svg math canvas audio video select textarea button".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
#: Elements inside an article that are part of the template if they recur and hold no paragraphs.
CONTAINERS = frozenset("div section ul".split())
#: Elements that may wrap a whole page, whatever their names say.
WRAPPERS = frozenset("form div section".split())
#: Words in class, id or role that mark parts beside the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices"
    " alert sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead contentinfo complementary comment comments disqus"
    " replies related recommended share sharing social newsletter subscribe signup popup modal overlay widget toolbar pagination pager login search".split()
)
#: First words of classes that tell about the page or its subject, as in has-sidebar or tag-search, and last ones, as in comments-open.
STATE_FIRST = frozenset("has no with without is not hide show category tag topic type format status".split())
STATE_LAST = frozenset("open closed enabled disabled".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br input".split()
)
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Start tags that end an open element of these names, down to the nearest of the second names.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_SCOPE = ("button", "table", "td", "th", "object")


def _marks_beside(names: str) -> bool:
    """Whether one of the names in a class, id or role says that the element is beside the article."""
    for name in names.lower().split():
        words = re.findall("[a-z]+", name)
        if words and not BOILERPLATE_NAMES.isdisjoint(words) and words[:2] != ["ad", "hoc"]:
            if len(words) == 1 or words[0] not in STATE_FIRST and words[-1] not in STATE_LAST:
                return True
    return False


def _slug(text: str) -> list[str]:
    """The words of a heading, or of an id made from one, without a number at the end."""
    words = re.findall(r"[^\W_]+", text.lower())
    return words[:-1] if len(words) > 1 and words[-1].isdecimal() else words


class Page:
    """The elements of a page in the order of their start tags, and its text by element and block."""

    def __init__(self, html: str):
        self.names, self.parents, self.beside, self.hashes = ["#page"], [-1], [False], [0]
        self.core, self.titled = [False], [False]  # holds or is the article or its title; holds or is a title or main part
        self.prose = [False]  # holds a paragraph
        self.ids: dict[int, str] = {}  # of elements that only their id puts beside the article
        self.texts: list[tuple[int, int, str]] = []
        self.block, self.stack, self.parts = 0, [0], [[]]
        self.open: dict[str, int] = {}
        at = 0
        while match := MARKUP.search(html, at):
            if match.start() > at:
                self._text(html[at : match.start()])
            at = match.end()
            name = match[2]
            if not name:
                continue
            name = name.lower()
            if match[1]:
                self._end(name)
                continue
            self._start(name, match[3])
            if name in RAW:
                end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
                if name == "textarea":
                    self.parts[-1].append(html[match.end() : at])
        if at < len(html):
            self._text(html[at:])
        while self.stack:
            self._close()
        if self.ids:
            self._keep_headed()

    def _keep_headed(self) -> None:
        """Parts of an article stay if their id only repeats their heading."""
        last, inside, heading, written = list(range(len(self.names))), [False] * len(self.names), [-1] * len(self.names), {}
        for i in range(len(self.names) - 1, 0, -1):
            last[self.parents[i]] = max(last[self.parents[i]], last[i])
        for i, name in enumerate(self.names):
            inside[i] = name in ("article", "main") or i > 0 and inside[self.parents[i]]
            heading[i] = i if name in HEADINGS else heading[self.parents[i]] if i else -1
        for element, _, text in self.texts:
            written.setdefault(heading[element], []).append(text)
        headings = [i for i, name in enumerate(self.names) if name in HEADINGS]
        for i, value in self.ids.items():
            first = bisect_left(headings, i)
            if inside[i] and first < len(headings) and headings[first] <= last[i]:
                self.beside[i] = _slug(unescape("".join(written.get(headings[first], [])))) != _slug(value)

    def _text(self, text: str) -> None:
        self.texts.append((self.stack[-1], self.block, text))
        self.parts[-1].append(text)

    def _close(self) -> None:
        element, parts = self.stack.pop(), self.parts.pop()
        digest = xxhash.xxh64_intdigest("\0".join(parts).encode("utf-8", "surrogatepass"))
        self.hashes[element] = digest
        self.open[self.names[element]] = self.open.get(self.names[element], 1) - 1
        if self.parts:
            self.parts[-1].append(f"\1{digest}")

    def _end(self, name: str) -> None:
        if name not in INLINE:
            self.block += 1
        if self.open.get(name):
            while self.names[self.stack[-1]] != name:
                self._close()
            self._close()

    def _end_open(self, names: tuple[str, ...], scope: tuple[str, ...]) -> None:
        """End the innermost open element of ``names``, unless one of ``scope`` lies in between."""
        if any(self.open.get(n) for n in names):
            for element in reversed(self.stack):
                if self.names[element] in names:
                    self._end(self.names[element])
                    return
                if self.names[element] in scope:
                    return

    def _start(self, name: str, attributes: str) -> None:
        if self.open.get("head") and name not in IN_HEAD:
            self._end("head")
        if name not in INLINE:
            self.block += 1
            self._end_open(("p",), PARAGRAPH_SCOPE)
        if name in CLOSES:
            self._end_open(*CLOSES[name])
        if name in VOID:
            if name == "br":
                self._text(" ")
            return
        beside = name in BOILERPLATE
        if attributes and not beside and name not in ("html", "body"):
            told = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in NAMES.finditer(attributes)]
            told = [(kind, value) for kind, value in told if _marks_beside(value)]
            hidden = bool(HIDDEN.search(attributes))
            beside = bool(told) or hidden
            if told and not hidden and all(kind == "id" for kind, _ in told):
                self.ids[len(self.names)] = told[0][1]
        core, titled = name in ("h1", "main", "article"), name in ("h1", "main")
        for marks in [self.core] * core + [self.titled] * titled + [self.prose] * (name == "p"):
            for element in reversed(self.stack):
                if marks[element]:
                    break
                marks[element] = True
        self.parents.append(self.stack[-1])
        self.stack.append(len(self.names))
        self.names.append(name)
        self.beside.append(beside)
        self.core.append(core)
        self.titled.append(titled)
        self.prose.append(name == "p")
        self.hashes.append(0)
        self.parts.append([name + attributes])
        self.open[name] = self.open.get(name, 0) + 1

    def _boxed(self, element: int) -> bool:
        return self.names[element] in CONTAINERS and not self.prose[element]

    def subtrees(self) -> dict[int, int]:
        """Hashes of the elements that can be part of a template, each with that of the article around it, or 0.

        Those are the blocks that don't hold the article, and in an article
        only containers without paragraphs: passages that a site repeats are
        still its text.
        """
        article, found = [0] * len(self.names), {}
        for i, name in enumerate(self.names):
            around = article[i] = article[self.parents[i]] if i else 0
            if name in ("article", "main") and not self.beside[i]:
                article[i] = around or self.hashes[i]
            elif i and not self.core[i] and name not in INLINE and name not in NEVER_TEXT and (not around or self._boxed(i)):
                found[self.hashes[i]] = around and found.get(self.hashes[i], around)
        return found

    def text(self, templates: frozenset[int] = frozenset()) -> str:
        """Blocks of the article's text, joined by empty lines."""
        template = [h in templates and not c for h, c in zip(self.hashes, self.core, strict=True)]
        gone, articles, within = [False] * len(self.names), [], [-1] * len(self.names)
        for i, name in enumerate(self.names):
            parent = self.parents[i]
            if i:
                gone[i] = gone[parent] or name in NEVER_TEXT or (self.beside[i] and not (self.titled[i] and name in WRAPPERS))
                within[i] = within[parent]
                gone[i] = gone[i] or template[i] and (within[i] < 0 or self._boxed(i))
                gone[i] = gone[i] or name == "header" and within[i] < 0 and not self.core[i]  # of the site
            if name in ("article", "main") and within[i] < 0 and not gone[i]:
                within[i] = i
                articles.append(i)
        titled = {within[i] for i, name in enumerate(self.names) if name == "h1" and not gone[i] and within[i] >= 0}
        chosen = titled or set(articles)
        if articles and not titled and any(name == "h1" and not gone[i] for i, name in enumerate(self.names)):
            # The title is outside: the articles may be cards that lead to other pages, or the title that of the site.
            sizes = dict.fromkeys([-1, *articles], 0)
            for element, _, text in self.texts:
                if not gone[element]:
                    sizes[within[element]] += len(text.strip())
            if sizes[-1] >= max(sizes[i] for i in articles):
                chosen = {-1}
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.texts:
            if not gone[element] and (not chosen or within[element] in chosen):
                blocks.setdefault(block, []).append(text)
        joined = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n\n".join(b for b in joined if b)


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with the column ``text``: the main text of the whole page, empty if there is none.

    A null page counts as empty. Pages whose address has no host aren't compared
    with others. An earlier column ``text`` is replaced.
    """

    @F.arrow_udf("array<struct<hash: long, article: long>>")
    def subtrees(values: pa.Array) -> pa.Array:
        found = [Page(v.as_py() or "").subtrees() for v in values]
        flat = [pa.array(np.array([h for f in found for h in part(f)], np.uint64).view(np.int64)) for part in (dict.keys, dict.values)]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(flat, ["hash", "article"]))

    @F.arrow_udf("string")
    def text(values: pa.Array, templates: pa.Array) -> pa.Array:
        out = []
        for value, template in zip(values, templates, strict=True):
            hashes = np.array(template.as_py() or [], np.int64).view(np.uint64)
            out.append(Page(value.as_py() or "").text(frozenset(hashes.tolist())))
        return pa.array(out, pa.string())

    given = [F.col(f"_given.`{c}`") for c in pages.columns if c != "text"]
    host = F.lower(F.try_parse_url(F.col(url_column), F.lit("HOST")))
    pages = pages.select(F.struct("*").alias("_given"), host.alias("_host"), F.xxhash64(html_column).alias("_page"), F.col(html_column).alias("_html"))
    found = pages.where("_host IS NOT NULL").select("_host", "_page", subtrees("_html").alias("parts"))
    # Copies of a page say nothing about the site, so they count once.
    found = stored(found.groupBy("_host", "_page").agg(F.any_value("parts").alias("parts")))
    found = found.select("_host", "_page", F.inline("parts"))
    counts = found.groupBy("_host", "hash", "article").agg(F.count("*").alias("n"))
    # Copies of an article count once, so that its own lists stay.
    counts = counts.groupBy("_host", "hash").agg(F.sum(F.when(F.col("article") != 0, 1).otherwise(F.col("n"))).alias("n"))
    often = stored(counts.where(F.col("n") >= TEMPLATE_PAGES).select("_host", "hash"))
    of_page = found.join(small_or_shuffled(often), ["_host", "hash"]).groupBy("_host", "_page").agg(F.collect_set("hash").alias("_templates"))
    joined = pages.join(small_or_shuffled(stored(of_page), SENT_PAGES), ["_host", "_page"], "left")
    return joined.withColumn("_text", text("_html", "_templates")).select(*given, F.col("_text").alias("text"))
