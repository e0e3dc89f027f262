"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and commas and passes them to its
parent in full and to its grandparent by half. A container's points are
discounted by the share of its text that stands in links. The container with
the most points is the article, or the whole article or main element that it
stands in; siblings that score well or read like prose stay with it. Elements that never hold article text (menus, footers, forms,
scripts, adverts, reader comments) are cut before scoring, unless only their
class, id or role says so and they hold the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.common import map_rows

# A comment, or a tag with its name and attributes. Quoted attribute values may hold ">". What never closes runs to the
# end of the page, as in browsers; so no character is tried again for a later tag.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
# Never article text, wherever they stand.
CUT = RAW | frozenset("head nav footer aside form button select dialog menu object canvas".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Opening one of these ends an open paragraph.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
ITEMS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
# Elements that a later tag may end without a closing tag, and those that protect them from tags inside.
ENDED = ITEMS | {"p": ("td", "th", "li", "div", "article", "section")}
ENDING = frozenset(ENDED).union(*ENDED.values())

# Words in a class, id or role that mark parts around an article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notice|newsletter|"
    r"subscribe|signup|popup|modal|sidebar|side-?bar|widget|related|recommended|share|sharing|social|breadcrumbs?|"
    r"pagination|pager|menu|nav|navbar|navigation|toolbar|footer|masthead|comments?|commentlist|disqus|replies|"
    r"complementary|contentinfo|search|login|skip|legal|copyright)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names that tell what a page has or lacks, as "has-sidebar", say nothing of the element itself.
LAYOUT = re.compile(r"(?<![^\s_-])(?:has|with|no)[_-]\S+", re.IGNORECASE)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)
WITHIN = frozenset(("article", "main", "body", "html"))
# Points that a container has from the start.
HEADSTART = {"article": 25.0, "main": 15.0, "section": 2.0, "div": 2.0, "blockquote": 1.0, "ul": -3.0, "ol": -3.0, "table": -3.0}


class Node:
    """An element: its name, parent, children and text in page order, and its points.

    ``ends`` maps "p" and the names of list and table items to the open element that such a tag would end here.
    """

    __slots__ = ("name", "parent", "parts", "cut", "doubtful", "points", "chars", "link_chars", "ends")

    def __init__(self, name: str, parent: Node | None, cut: bool = False):
        self.name, self.parent, self.cut = name, parent, cut
        # Cut for its class, id or role alone, which wrappers of whole pages may share.
        self.doubtful = False
        self.parts: list[Node | str] = []
        self.points, self.chars, self.link_chars = HEADSTART.get(name, 0.0), 0, 0
        self.ends: dict[str, Node] = parent.ends if parent else {}
        if name in ENDING:
            self.ends = {ended: node for ended, node in self.ends.items() if name not in ENDED[ended]}
            if name in ENDED:
                self.ends[name] = self


def parse(html: str) -> Node:
    """The element tree of a page; unclosed and stray tags are put right as browsers do.

    Takes time in proportion to the page's length, however broken it is.
    """
    root = node = Node("html", None)
    # How many elements of each name are open, the root left out.
    opened: Counter[str] = Counter()

    def close(last: Node) -> Node:
        """End all open elements up to ``last``; returns the one that stays open."""
        inner = node
        while inner is not last:
            opened[inner.name] -= 1
            inner = inner.parent
        opened[last.name] -= 1
        return last.parent

    at, doubts = 0, False
    while tag := TAG.search(html, at):
        if tag.start() > at:
            node.parts.append(html[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if closing:
            if opened[name]:
                last = node
                while last.name != name:
                    last = last.parent
                node = close(last)
            continue
        if name in ("html", "body"):
            continue
        if name in CLOSES_PARAGRAPH or name in ITEMS:
            ended = node.ends.get(name if name in ITEMS else "p")
            if ended:
                node = close(ended)
        words = " ".join(value.strip("\"'") for value in ATTRIBUTE.findall(attributes)) if attributes else ""
        cut = name in CUT or (name not in WITHIN and bool(attributes and HIDDEN.search(attributes)))
        around = not cut and name not in WITHIN and bool(AROUND.search(words) and AROUND.search(words := LAYOUT.sub("", words)))
        if name == "header":
            cut, around = not opened["article"], False
        child = Node(name, node, cut or around)
        if around and not COMMENTS.search(words):
            child.doubtful = doubts = True
        node.parts.append(child)
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}\\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not (attributes and attributes.endswith("/") and name not in CLOSES_PARAGRAPH):
            node = child
            opened[name] += 1
    if at < len(html):
        node.parts.append(html[at:])
    if doubts:
        _keep_wrappers(root)
    return root


def _keep_wrappers(root: Node) -> None:
    """Take back the cut of doubtful elements that hold the article.

    These hold a main element, an article with a first-level heading, or more
    than half of the page's text outside links, other cut parts and comments.
    """
    nodes, stack = [], [(root, False)]
    size: dict[Node, int] = {}
    headed: set[Node] = set()
    holds: set[Node] = set()
    while stack:
        node, linked = stack.pop()
        nodes.append(node)
        linked = linked or node.name == "a"
        size[node] = 0 if linked else sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        stack.extend((part, linked) for part in node.parts if isinstance(part, Node) and (part.doubtful or not part.cut))
    for node in reversed(nodes):
        if node.name == "h1":
            headed.add(node)
        if node.name == "main" or node.name == "article" and node in headed:
            holds.add(node)
        if node.parent:
            size[node.parent] += size[node]
            for found in (headed, holds):
                if node in found:
                    found.add(node.parent)
    for node in nodes:
        if node.doubtful and (node in holds or 2 * size[node] > size[root]):
            node.cut = False


def text_of(nodes: list[Node]) -> str:
    """The text of elements: white space runs become one space, and so do block borders."""
    pieces: list[str] = []
    stack: list[Node | str] = list(reversed(nodes))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.cut:
            if part.name in INLINE:
                stack.extend(reversed(part.parts))
            else:
                stack.extend([" ", *reversed(part.parts), " "])
    return " ".join(unescape("".join(pieces)).split())


def score(root: Node) -> list[Node]:
    """Pass points from text blocks to their ancestors; returns the containers that got any."""
    containers: dict[int, Node] = {}
    blocks: list[tuple[Node, list[int]]] = []
    blocks.append((root, [0, 0, 0]))
    stack: list[tuple[Node, bool, list[int]]] = [(root, False, blocks[0][1])]
    nodes: list[Node] = []
    while stack:
        node, linked, own = stack.pop()
        nodes.append(node)
        # own: characters, characters in links and commas of the block that the node belongs to
        for part in node.parts:
            if isinstance(part, str):
                size = len(part.strip())
                own[0] += size
                own[1] += size if linked else 0
                own[2] += part.count(",")
            elif not part.cut:
                if part.name in INLINE:
                    stack.append((part, linked or part.name == "a", own))
                else:
                    blocks.append((part, [0, 0, 0]))
                    stack.append((part, linked, blocks[-1][1]))
    for node, (chars, link_chars, commas) in blocks:
        if not chars:
            continue
        points = 1.0 + commas + min(chars / 100.0, 10.0)
        points *= 1.0 - link_chars / chars
        holder = node if node.name not in ("p", "pre", "br", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "dd", "dt") else node.parent
        share = 1.0
        for _ in range(2):
            if holder is None:
                break
            holder.points += points * share
            containers[id(holder)] = holder
            holder, share = holder.parent, 0.5
        node.chars, node.link_chars = chars, link_chars
    # Parents stand before their children in the list.
    for node in reversed(nodes):
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
    return list(containers.values())


def _whole(best: Node) -> Node:
    """The outermost article element around a container, else its main element, else itself."""
    around: dict[str, Node] = {}
    node: Node | None = best
    while node:
        around[node.name] = node
        node = node.parent
    return around.get("article") or around.get("main") or best


def main_text(html: str) -> str:
    """The article text of a page; empty where it has none."""
    root = parse(html)
    containers = score(root)
    if not containers:
        return ""
    final = {id(node): node.points * (1.0 - node.link_chars / max(1, node.chars)) for node in containers}
    best = max(containers, key=lambda node: final[id(node)])
    threshold = max(10.0, 0.2 * final[id(best)])
    best = _whole(best)
    if best.parent is None:
        return text_of([best])
    kept = []
    for part in best.parent.parts:
        if not isinstance(part, Node) or part.cut:
            continue
        density = part.link_chars / max(1, part.chars)
        prose = part.name in ("p", "h1", "h2") and density < 0.25 and part.chars > (80 if part.name == "p" else 0)
        scores_well = part.name == best.name and final.get(id(part), 0.0) >= threshold
        if part is best or scores_well or prose:
            kept.append(part)
    return text_of(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html) and its length in code points.

    NULL and empty pages, and pages without text, give an empty text. Nothing
    of the article is cut off, however long it is. Repeated rows each give
    their own row, an empty table gives none, and other columns are left out.
    """
    def extract(row: tuple) -> list[tuple]:
        page_id, url, html = row
        text = main_text(html or "")
        return [(page_id, url, text, len(text))]

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_rows(columns, extract, "page_id long, url string, text string, n_chars long")
