"""The main text of web pages, without what a site repeats on its pages.

Every element's subtree (tags and text) is hashed. Hashes are counted per host
over pages with different articles; a block that recurs on a large share of them is
the site's template and is deleted. Inline elements, blocks amid text, and paragraphs
and headings inside an article are never taken for template, because articles may
use the same words and quote each other. What elements
say about themselves (``nav``, ``footer``, ``class="ad"`` and so on) removes the
boilerplate of hosts with few pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightowl.llm.text_arrays import row_chunks, schema_with
from nightowl.operators.graph import join_by_node
from nightowl.session import shared_dir

_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[(.*?)\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

# Elements without content, and those whose content is no markup.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title template noscript iframe xmp".split())
# Elements that never hold an article's own words.
_BOILERPLATE_TAGS = set("head nav footer aside form button select dialog menu svg canvas object audio video".split()) | _RAW
_BOILERPLATE_ROLES = set("navigation banner contentinfo complementary search dialog alert menu form".split())
# Words in class and id that name menus, adverts, notices, sidebars and comments.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs header footer "
    "sidebar widget related share sharing social cookie cookies consent notice popup modal newsletter subscribe signup login "
    "comment comments respond replies disqus pagination".split()
)
# Words that may stand beside these in one name, as in "site-header" or "menu-2"; "share-price" names no menu.
_NEUTRAL_NAMES = set(
    "a area bar block bottom box container content div first fixed global inner item items last left link links list main mobile "
    "module outer page panel primary right secondary section site sticky sub text title top widget wrap wrapper".split()
)
# Those that may name a list of articles beside the page's own.
_ARTICLE_LISTS = frozenset("comment comments respond replies disqus related".split())
# Those that never name what stands beside an article, and so no wrapper around one.
_NOTICES = frozenset("ad ads advert adverts advertisement sponsored cookie cookies consent notice popup modal newsletter subscribe pagination".split())
# Text directly in these is no prose.
_LINKS = set("a li option button label select".split()) | _RAW
# Elements that begin and end a block; text on either side is apart by a space.
_BLOCKS = set(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption".split())
# Elements that an element's start tag ends if they are open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CLOSES |= {tag: {"p"} for tag in _BLOCKS - {"br", "li", "dt", "dd", "tr", "td", "th"}}


@dataclass
class Element:
    """An element with its children (elements and texts) and the hash of both."""

    tag: str
    names: set[str] = field(default_factory=set)
    role: str = ""
    inside: list["Element | str"] = field(default_factory=list)
    hash: int = 0
    may_be_template: bool = False
    holds_article: bool = False
    prose: int = 0
    holds_most: bool = False


def _named(values: str) -> set[str]:
    """What the names in a ``class`` or ``id`` say about an element."""
    said: set[str] = set()
    for name in values.lower().split():
        # "has-sidebar" says what stands elsewhere.
        if not name.startswith(("has-", "no-", "with-")):
            words = {w for w in re.split(r"[^a-z0-9]+", name) if w and not w.isdigit()}
            if len(words) == 1 or words <= _BOILERPLATE_NAMES | _NEUTRAL_NAMES:
                said |= words
    return said


def parse_page(page: str) -> Element:
    """The element tree of a page; unclosed and stray tags do no harm."""
    root = Element("root")
    path, at = [root], 0
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            path[-1].inside.append(html.unescape(page[at : found.start()]))
        at = found.end()
        tag = (found[3] or "").lower()
        if found[1]:
            path[-1].inside.append(found[1])
        elif tag and found[2]:
            if any(e.tag == tag for e in path[1:]):
                while path.pop().tag != tag:
                    pass
        elif tag:
            closed = _CLOSES.get(tag, ())
            # Only inline elements stand between a new block and the one it ends.
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag in closed:
                    del path[depth:]
                    break
                if path[depth].tag in _BLOCKS:
                    break
            element = Element(tag)
            for name, *values in _ATTRIBUTE.findall(found[4] or ""):
                if name.lower() == "role":
                    element.role = "".join(values).lower()
                elif name.lower() in ("class", "id"):
                    element.names |= _named("".join(values))
            path[-1].inside.append(element)
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                element.inside.append(page[at : end.start() if end else len(page)])
                at = end.end() if end else len(page)
            elif tag not in _VOID:
                path.append(element)
    path[-1].inside.append(html.unescape(page[at:]))
    return root


def _walk(element: Element) -> Iterator[Element]:
    """All elements below one, in page order."""
    below = [element]
    while below:
        element = below.pop()
        yield element
        below += [x for x in reversed(element.inside) if isinstance(x, Element)]


def _hash(root: Element) -> None:
    """Set what follows from an element's subtree: its hash and whether it holds
    an article or most of the page's prose."""
    for element in reversed(list(_walk(root))):
        parts = [str(x.hash) if isinstance(x, Element) else " ".join(x.split()) for x in element.inside]
        element.hash = xxhash.xxh64_intdigest("\0".join([element.tag, *parts])) - 2**63
        own = element.tag in ("article", "main") or element.role in ("article", "main")
        element.holds_article = own or any(x.holds_article for x in element.inside if isinstance(x, Element))
        held = [x.prose if isinstance(x, Element) else len(x.strip()) * (element.tag not in _LINKS) for x in element.inside]
        element.prose = sum(held) * (element.tag not in _RAW)
    for element in _walk(root):
        element.holds_most = 2 * element.prose > root.prose


def _is_boilerplate(element: Element, in_article: bool, lists: frozenset[str]) -> bool:
    """``lists``: names that make boilerplate even of an element with an article in it."""
    if element.tag in ("html", "body", "article", "main", "root"):
        return False
    names = element.names - {"header"} if in_article else element.names
    wraps = element.holds_article or element.holds_most
    if wraps:
        # "right-sidebar" on a wrapper says what stands beside the article, and a form can span a page.
        names = names & (lists if element.holds_article else lists | _NOTICES)
    tags = _BOILERPLATE_TAGS - {"form"} if wraps else _BOILERPLATE_TAGS if in_article else _BOILERPLATE_TAGS | {"header"}
    return element.tag in tags or element.role in _BOILERPLATE_ROLES and not wraps or bool(names & _BOILERPLATE_NAMES)


def _roots(page: Element, dropped: frozenset[int], lists: frozenset[str]) -> list[Element]:
    """The outermost articles, else the main part, else the whole page."""
    for wanted in ("article", "main"):
        found, below = [], [page]
        while below:
            element = below.pop()
            if element.may_be_template and element.hash in dropped or _is_boilerplate(element, False, lists):
                continue
            if element.tag == wanted or element.role == wanted:
                found.append(element)
            else:
                below += [x for x in reversed(element.inside) if isinstance(x, Element)]
        if found:
            return found
    return [page]


def main_text(page: Element, dropped: frozenset[int] = frozenset(), lists: frozenset[str] = _ARTICLE_LISTS) -> str:
    """The text of a parsed page's article without boilerplate and ``dropped`` subtrees."""
    parts: list[str] = []
    for root in _roots(page, dropped, lists):
        below: list[Element | str] = [" ", root]
        while below:
            part = below.pop()
            if isinstance(part, str):
                parts.append(part)
                continue
            edge = [" "] if part.tag in _BLOCKS else []
            gone = part is not root and (part.may_be_template and part.hash in dropped or _is_boilerplate(part, root is not page, lists))
            below += edge if gone else [*edge, *reversed(part.inside), *edge]
    text = " ".join("".join(parts).split())
    # Without any other text, what looked like a list of comments is the article.
    return text if text or not lists else main_text(page, dropped, frozenset())


def _has_own_text(element: Element) -> bool:
    return any(isinstance(x, str) and x.strip() for x in element.inside)


def _mark_template_candidates(page: Element) -> None:
    """Mark the blocks that may belong to a site's template."""
    below = [(page, False, False)]
    while below:
        element, in_article, amid_text = below.pop()
        whole = element.tag in ("root", "html", "body", "article", "main") or element.role in ("article", "main")
        own_words = in_article and element.tag in _TEXT_BLOCKS
        element.may_be_template = element.tag in _BLOCKS - {"br"} and not (whole or own_words or amid_text)
        if not own_words:
            inner = in_article or element.tag in ("article", "main") or element.role in ("article", "main")
            # Stray text beside a page's main parts does not make them running text.
            amid_text = element.tag not in ("root", "html", "body") and _has_own_text(element)
            below += [(x, inner, amid_text) for x in element.inside if isinstance(x, Element)]


def _parsed(text: str | None) -> Element:
    page = parse_page(text or "")
    _hash(page)
    _mark_template_candidates(page)
    return page


def extract_main_text(pages: DataFrame, least_pages: int = 10, least_share: float = 0.1) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``.

    A block is template if it occurs on ``least_pages`` or more pages of its host
    that differ in their articles, and on ``least_share`` or more of all such pages. White space in a block is one space,
    and so is the border between blocks. A null or empty page has an empty
    text. Rows with a null ``page_id`` keep their recurring subtrees, and rows
    that share one share their template. A column named ``text`` is replaced.
    """
    shared_dir(pages.sparkSession)
    pages = pages.drop("text")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]+)", 1)), F.lit(""))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "html"):
                rows, hashes, articles = [], [], []
                for k, text in enumerate(part.column("html").to_pylist()):
                    page = _parsed(text)
                    # The 0 stands for the page itself and counts the host's pages.
                    own = {0} | {x.hash for x in _walk(page) if x.may_be_template}
                    rows += [k] * len(own)
                    hashes += own
                    articles += [xxhash.xxh64_intdigest(main_text(page)) - 2**63] * len(own)
                take = pa.array(rows, pa.int64())
                hosts = part.column("host").take(take).to_pylist()
                keys, sites = ([xxhash.xxh64_intdigest(f"{h} {x}") - 2**63 for h, x in zip(hosts, y)] for y in (hashes, [0] * len(hosts)))
                arrays = [part.column("page_id").take(take), *(pa.array(x, pa.int64()) for x in (keys, sites, hashes, articles))]
                yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "key", "site", "hash", "article"])

    id_type = pages.select("page_id").schema[0].dataType.simpleString()
    found = pages.select("page_id", host.alias("host"), "html").mapInArrow(subtrees, f"page_id {id_type}, key bigint, site bigint, hash bigint, article bigint").checkpoint()
    distinct = found.groupBy("key", "site", "article").agg(F.count(F.lit(1)).alias("n"))
    recurring = distinct.groupBy("key", "site").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("articles")).where(F.col("articles") >= least_pages)
    recurring = recurring.checkpoint()
    blocks = recurring.where("key != site")
    sites = recurring.where("key = site").select("site", F.col("articles").alias("pages"))
    sites = sites.join(blocks.groupBy("site").agg(F.count(F.lit(1)).alias("n")), "site")
    template = join_by_node(blocks.withColumnRenamed("n", "rows"), sites, "site", "key").where(F.col("articles") >= least_share * F.col("pages"))
    template = template.select("key", F.col("rows").alias("n"))
    dropped = join_by_node(found.select("page_id", "key", "hash"), template, "key", "page_id")
    dropped = dropped.groupBy("page_id").agg(F.collect_set("hash").alias("dropped"))
    schema = schema_with(pages.drop("html"), "text string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "html"):
                gone = part.column("dropped").to_pylist()
                texts = [main_text(_parsed(t), frozenset(g or ())) for t, g in zip(part.column("html").to_pylist(), gone)]
                arrays = [pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in schema.names]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return pages.join(dropped, "page_id", "left").select(*pages.columns, "dropped").mapInArrow(extract, schema)
