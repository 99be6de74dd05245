"""Main text of web pages, found by scoring the page's tree."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "head title style script noscript template iframe object svg canvas nav footer aside button select textarea "
    "input dialog menu".split()
)
#: Words that mark menus, adverts, notices and comments, where a class, id or role holds no others but those below.
DROPPED_NAMES = frozenset(
    "ad ads adv advert advertisement advertisements adsbygoogle sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup paywall share "
    "sharing social comment comments commentlist disqus respond reply replies sidebar widget widgets menu nav navbar "
    "navigation breadcrumb breadcrumbs footer header masthead related recommended recommendations pagination pager "
    "contentinfo complementary search skip".split()
)
#: Words that only say where in a layout such a part stands, or what it is made of.
PLACE_NAMES = frozenset(
    "site page post posts article articles top bottom left right center main primary secondary first last inner outer area bar block box "
    "button btn column container content wrapper wrap section region module panel group list item items link links icon icons "
    "slot unit zone row form message text x".split()
)
#: Those of the first that mark text which can be longer than the article.
TALK_NAMES = frozenset("comment comments commentlist disqus respond reply replies related recommended recommendations".split())
#: Their class names describe the whole page or article, not a part to drop.
KEPT_TAGS = frozenset("html body article main".split())
BLOCK_TAGS = frozenset(
    "html body article main section div header hgroup p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure "
    "figcaption address details summary fieldset center hr table caption thead tbody tfoot tr td th".split()
)
#: Inside an article, these are its text, whatever their names.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption b i em strong span".split())
#: Beside the best element, these belong to it unless they are mostly links.
COMPANION_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW_TAGS = frozenset("title style script textarea noscript iframe".split())
#: An opening tag ends the open elements of this kind up to the nearest of the second kind.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

#: An element around the best one is taken instead if it has this share of its points; passing up leaves half.
SHARED = 0.6

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<attrs>(?>(?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s>]*))*))(?:>|\Z)"  # a quote counts after = only
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
_ATTRIBUTES = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMAS = re.compile("[,،、，]")


class Node:
    """An element: its children are nodes and strings in page order."""

    __slots__ = ("tag", "parent", "children", "points", "n_chars", "n_linked", "dropped", "names")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, names: frozenset[str] = frozenset()) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.names = names  # what speaks against the element, unless it holds the page's text
        self.children: list[Node | str] = []
        self.points = 0.0
        self.n_chars = self.n_linked = 0


def read_attributes(source: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name; of repeated ones the first counts."""
    out: dict[str, str] = {}
    for name, a, b, c in _ATTRIBUTES.findall(source):
        out.setdefault(name.lower(), a or b or c)
    return out


def _is_boilerplate(tag: str, attributes: dict[str, str], inside_article: bool) -> bool:
    if tag in DROPPED_TAGS or tag == "header" and not inside_article:
        return True
    hidden = "hidden" in attributes or "display:none" in attributes.get("style", "").lower().replace(" ", "")
    return hidden and tag not in KEPT_TAGS


def _doubtful_names(tag: str, attributes: dict[str, str], inside_article: bool) -> frozenset[str]:
    """Words of the element's names that mark boilerplate; a form counts as one."""
    if tag in KEPT_TAGS or inside_article and tag in TEXT_TAGS:
        return frozenset()
    words = {"form"} if tag == "form" else set()
    for name in " ".join(attributes.get(a, "") for a in ("class", "id", "role")).split():
        parts = {w.lower() for w in _WORD.findall(name)}
        if parts <= DROPPED_NAMES | PLACE_NAMES:
            words |= parts & DROPPED_NAMES
    return frozenset(words - {"header"} if inside_article else words)


class _Open:
    """Elements without an end tag so far, with the depths at which those of each tag lie, so that none is searched for."""

    def __init__(self, top: Node) -> None:
        self.nodes = [top]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def push(self, node: Node) -> None:
        for kind in self._kinds(node):
            self.depths[kind].append(len(self.nodes))
        self.nodes.append(node)

    def close_from(self, depth: int) -> None:
        while len(self.nodes) > depth:
            for kind in self._kinds(self.nodes.pop()):
                self.depths[kind].pop()

    @staticmethod
    def _kinds(node: Node) -> tuple[str, ...]:
        return (node.tag, "#block") if node.tag in BLOCK_TAGS and node.tag != "p" else (node.tag,)

    def deepest(self, tags: Iterable[str]) -> int:
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)


def parse(page: str) -> Node:
    """The page's tree; missing end tags are supplied, stray ones ignored."""
    top = Node("", None)
    now = _Open(top)
    pos = 0
    while pos < len(page):
        found = _MARKUP.search(page, pos)
        text = page[pos : found.start()] if found else page[pos:]
        if text:
            now.nodes[-1].children.append(text)
        if not found:
            break
        pos = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            if depth := now.deepest([tag]):
                now.close_from(depth)
            continue
        if tag in BLOCK_TAGS:
            closes, until = IMPLIED_ENDS.get(tag, ((), ()))
            if (depth := now.deepest(closes)) > now.deepest(until):
                now.close_from(depth)
            if (depth := now.deepest(["p"])) > now.deepest(["#block"]):  # a block ends an open paragraph
                now.close_from(depth)
        inside = bool(now.depths.get("article") or now.depths.get("main"))
        attributes = read_attributes(found["attrs"]) if found["attrs"] else {}
        node = Node(tag, now.nodes[-1], _is_boilerplate(tag, attributes, inside), _doubtful_names(tag, attributes, inside))
        now.nodes[-1].children.append(node)
        if tag in RAW_TAGS:
            close = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, pos)
            pos = close.end() if close else len(page)
        elif tag not in VOID_TAGS:
            now.push(node)
    return top


def _walk(top: Node) -> Iterator[Node]:
    """Every kept node, parents first."""
    stack = [top]
    while stack:
        node = stack.pop()
        yield node
        stack += [c for c in reversed(node.children) if isinstance(c, Node) and not c.dropped]


def drop_named(top: Node) -> None:
    """Drop elements whose names mark boilerplate, but not those around the page's main element or most of its text.

    Comments and links to other pages can outgrow an article, so these are kept only for one article with most of the text.
    """
    nodes = list(_walk(top))
    if not any(node.names for node in nodes):
        return
    size: dict[Node, int] = {}  # characters outside links
    talk: dict[Node, int] = {}  # those of them in comments and the like
    article: dict[Node, int] = {}  # those of the longest article
    mains = set()
    for node in reversed(nodes):
        inside = [c for c in node.children if isinstance(c, Node) and c in size]
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        size[node] = 0 if node.tag == "a" else own + sum(size[c] for c in inside)
        talk[node] = size[node] if node.names & TALK_NAMES else sum(talk[c] for c in inside)
        article[node] = size[node] if node.tag == "article" else max((article[c] for c in inside), default=0)
        if node.tag == "main" or not mains.isdisjoint(inside):
            mains.add(node)
    for node in nodes:
        if node.names and node not in mains:
            if node.names & TALK_NAMES:
                node.dropped = 2 * article[node] <= size[top]
            else:
                node.dropped = 2 * (size[node] - talk[node]) <= size[top] - talk[top]


def score(top: Node) -> list[Node]:
    """Give every kept node its points, characters and linked characters."""
    nodes = list(_walk(top))
    for node in reversed(nodes):
        own = " ".join(c for c in node.children if isinstance(c, str))
        node.n_chars += len(own.strip())
        if node.tag == "a":
            node.n_linked = node.n_chars
        if node.tag in BLOCK_TAGS or not node.parent:
            inline = node.n_chars - sum(c.n_chars for c in node.children if isinstance(c, Node) and c.tag in BLOCK_TAGS)
            if inline > 0:  # a paragraph: it holds text of its own
                points = 1 + len(_COMMAS.findall(own)) + min(inline / 100, 3)
                points *= 1 - node.n_linked / node.n_chars
                up, share = node.parent or node, 1.0
                while up and share > 0.2:
                    up.points += points * share
                    up, share = up.parent, share / 2
        if node.parent:
            node.parent.n_chars += node.n_chars
            node.parent.n_linked += node.n_linked
    return nodes


def _value(node: Node) -> float:
    return node.points * (1 - node.n_linked / node.n_chars) if node.n_chars else 0.0


def main_nodes(top: Node) -> list[Node]:
    """The best container, or the article around it, and those of its siblings that belong to it."""
    drop_named(top)
    nodes = score(top)
    best = max(nodes, key=_value)  # the outermost of equals
    if not best.n_chars:
        return []
    node, top_value = best, _value(best)
    while node:
        if node.tag in ("article", "main"):
            best = node
            break
        if _value(node) >= SHARED * top_value:  # it holds more than what the best passed up
            best = node
        node = node.parent
    if not best.parent:
        return [best]
    least = 0.2 * _value(best)

    def belongs(c: Node) -> bool:
        linked = c.n_linked / c.n_chars if c.n_chars else 1
        return c is best or linked < 0.5 and (c.tag in COMPANION_TAGS or _value(c) >= least)

    return [c for c in best.parent.children if isinstance(c, Node) and not c.dropped and belongs(c)]


def blocks(node: Node) -> Iterator[str]:
    """Text of the node's blocks in page order, white space as one space, empty ones left out."""
    line: list[str] = []
    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            line.append(item)
            continue
        if item is None or item.tag in BLOCK_TAGS:
            if text := " ".join(html.unescape("".join(line)).split()):
                yield text
            line = []
        if item is None or item.dropped:
            continue
        if item.tag == "br":
            line.append(" ")
        if item.tag in BLOCK_TAGS:
            stack.append(None)
        stack += reversed(item.children)
    if text := " ".join(html.unescape("".join(line)).split()):
        yield text


def main_text(page: str | None) -> str:
    """The article of a page as one line per block, or an empty string."""
    return "\n".join(text for node in main_nodes(parse(page or "")) for text in blocks(node))


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text`` (main text of the whole page) and ``n_chars`` (its code points).

    Paragraphs give points for length and commas to the elements around them, less by link density;
    the best element and the siblings that belong to it are the article.  Menus, headers, footers,
    sidebars, notices, adverts, forms and comments are left out, but not an element that only has such a name and holds the page's text.  A null, empty or text-free page
    gives an empty text.  Columns named ``text`` and ``n_chars`` are replaced.
    """

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    out = pages.withColumn("text", extract(F.col(column)))
    return out.withColumn("n_chars", F.length("text").cast("long"))
