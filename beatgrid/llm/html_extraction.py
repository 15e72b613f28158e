"""Main text of web pages by templates deduced per host.

Pages of one host come from one template. Text that stands at the same place on at
least half of the different pages of a host belongs to the template; all other text
fills its slots and is the page's own, and so is all text of an article. Of this, the main text is what lies outside
menus, footers, adverts, forms and reader comments. All slots are kept, so a heading or
a lead paragraph need not be in the same element as the article.

Elements are known as such by their tag or by their class, id and role. A name alone
never removes the element that holds most of a page: it is taken for a container,
unless the page's one article stands beside it.

Texts are counted by hash, so a host with a third of all pages is aggregated like any
other. Pages with the same texts count once. Hosts with few pages show no template;
there, page headers are left out but for their headings.

Defined cases: null or empty html gives an empty text; a page with no text of its own
gives all its text outside those parts; a null or odd url counts as one host; repeated
pages are extracted row by row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.session import stage

#: Fewer pages than this don't show a template of their own.
LEAST_PAGES = 4
#: Share of a host's different pages on which a text of its template occurs.
ON_PAGES = 0.5
#: Share of a page's text from which an element counts as a container, whatever its name.
OF_TEXT = 0.5

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that an element of the same kind ends, and the element that stops the search for one.
_SIBLINGS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements, and words in class, id and role, that mark what is not main text.
_ASIDE_TAGS = frozenset("nav footer aside head menu dialog".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu modal nav navigation navbar "
    "newsletter popup promo promotion related sidebar sponsor sponsored subscribe".split())
#: Names that start so tell what an element has or lacks, not what it is.
_TRAITS = re.compile(r"\.(?:has|with|without|no|is)[_:-][^.]*")
_HEADER_WORDS = frozenset(("header", "masthead"))
_ARTICLE = frozenset(("article", "main"))


def _label(tag: str, attributes: str) -> str:
    """Tag with the words of its class, id and role; numbers in them are not told apart."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""
    return ".".join([tag, *re.sub(r"\d+", "0", names).split()])


@lru_cache(100_000)
def _words(label: str) -> frozenset[str]:
    return frozenset(re.split(r"[._:-]", _TRAITS.sub("", label)))


def _tag(label: str) -> str:
    return label.partition(".")[0]


def in_aside_tag(path: tuple[str, ...], headers: bool) -> bool:
    """Whether a tag on the path is made for menus, footers and the like; with ``headers``, also whether it is in a page header but no heading."""
    in_article = False
    for depth, label in enumerate(path):
        if _tag(label) in _ASIDE_TAGS:
            return True
        in_article = in_article or bool(_words(label) & _ARTICLE)
        if headers and not in_article and _tag(label) not in ("html", "body") and _words(label) & _HEADER_WORDS:
            return not any(_tag(below) == "h1" for below in path[depth:])
    return False


def named_asides(path: tuple[str, ...]) -> list[tuple[str, ...]]:
    """The elements on the path that are forms or named like adverts, comments and so on."""
    return [path[: depth + 1] for depth, label in enumerate(path)
            if _tag(label) not in ("html", "body") and (_tag(label) == "form" or _words(label) & _ASIDE_WORDS)]


def page_blocks(html: str) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """Walks through a page: each element as it opens (path, None), and each text block (path, text)."""
    path: list[str] = []
    text: list[str] = []
    at = 0

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            yield tuple(path), joined

    for found in _MARKUP.finditer(html):
        text.append(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag in _EMPTY:
            text.append(" ")
            continue
        tags = [label.partition(".")[0] for label in path]
        if found[2]:
            if tag in tags:
                yield from block()
                del path[len(tags) - 1 - tags[::-1].index(tag) :]
            else:
                text.append(" ")
            continue
        yield from block()
        if tags and tags[-1] == "p":
            del path[-1]
        elif tag in _SIBLINGS:
            stops = [n for n, t in enumerate(tags) if t in _SIBLINGS[tag]]
            open_ones = [n for n, t in enumerate(tags) if t == tag and n > (stops[-1] if stops else -1)]
            del path[open_ones[0] if open_ones else len(path) :]
        path.append(_label(tag, found[4]))
        yield tuple(path), None
    text.append(html[at:])
    yield from block()


def _beside(a: tuple[str, ...], b: tuple[str, ...]) -> bool:
    return a[: len(b)] != b and b[: len(a)] != a


def main_blocks(html: str, headers: bool) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page outside menus, footers, adverts, forms and comments; ``headers`` leaves out page headers, too."""
    opened, chars, blocks = Counter(), Counter(), []
    for path, text in page_blocks(html):
        if text is None:
            opened[path] += bool(_words(path[-1]) & _ARTICLE)
        elif not in_aside_tag(path, headers):
            blocks.append((path, text, named_asides(path)))
            chars.update(dict.fromkeys(blocks[-1][2], len(text)))
    least = OF_TEXT * sum(len(text) for _, text, _ in blocks)
    filled = {path[:depth] for path, _, _ in blocks for depth in range(1, len(path) + 1) if opened[path[:depth]]}

    def is_container(element: tuple[str, ...]) -> bool:
        articles = [a for a in filled if _beside(a, element) and not named_asides(a)]
        outermost = [a for a in articles if not any(a != b and a[: len(b)] == b for b in articles)]
        return sum(opened[a] for a in outermost) != 1

    containers = {element for element, n in chars.items() if n >= least and is_container(element)}
    return [(path, text) for path, text, named in blocks if containers.issuperset(named)]


def text_token(path: tuple[str, ...], text: str) -> int:
    """A signed 64-bit hash of a text and its place."""
    return xxhash.xxh3_64_intdigest("\0".join((*path, text)).encode("utf-8", "replace")) - 2**63


def main_text(html: str, template: list[int] | None) -> str:
    """The main text blocks of a page that aren't in its host's ``template``, one a line."""
    blocks = main_blocks(html, headers=template is None)
    known = frozenset(template or ())
    own = [text for path, text in blocks if text_token(path, text) not in known or any("article" in _words(label) for label in path)] if known else []
    return "\n".join(own or [text for _, text in blocks])


def host_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per host with enough different pages: ``host``, the number of ``pages`` and the tokens of its ``template``."""

    @F.arrow_udf("array<long>")
    def tokens(column: pa.Array) -> pa.Array:
        return pa.array([sorted({text_token(*b) for b in main_blocks(html, headers=False)}) for html in pc.fill_null(column, "").to_pylist()], pa.list_(pa.int64()))

    seen = pages.select(host_of(F.col(url_col)).alias("host"), tokens(F.col(html_col)).alias("tokens")).where("host != '' and size(tokens) > 0")
    different = seen.withColumn("texts", F.xxhash64("tokens")).dropDuplicates(["host", "texts"])
    # The null token counts the pages.
    each = different.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "tokens")).alias("token"))
    counts = stage(each.groupBy("host", "token").agg(F.count("*").alias("found")).where(F.col("found") >= ON_PAGES * LEAST_PAGES))
    hosts = counts.where(F.col("token").isNull() & (F.col("found") >= LEAST_PAGES)).select("host", F.col("found").alias("pages"))
    common = hosts.join(counts, "host").where(F.col("found") >= ON_PAGES * F.col("pages"))
    return common.groupBy("host", "pages").agg(F.collect_list("token").alias("template"))


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``."""

    @F.arrow_udf("string")
    def text(column: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(h, t) for h, t in zip(pc.fill_null(column, "").to_pylist(), templates.to_pylist())], pa.string())

    templates = stage(host_templates(pages, url_col, html_col)).select("host", "template")
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("page_html"), host_of(F.col(url_col)).alias("page_host"))
    found = rows.join(templates, F.col("page_host") == F.col("host"), "left")
    return found.select(id_col, url_col, text("page_html", "template").alias("text"))
