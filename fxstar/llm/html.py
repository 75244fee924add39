"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, half as much with each level. What an element gathers
is discounted by the share of its text that lies in links. The best container
is kept with those siblings that look like parts of the same article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Container, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm.tables import read

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
WORD = re.compile(r"[a-z]+")
LAYOUT = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]+[a-z]+")  # says what stands beside an element

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math xmp noembed noframes".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# What opening a tag closes, if open: and the elements that this does not reach beyond.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
SCOPE = frozenset("table td th caption button object".split())

# Elements, roles and words in class or id that mark what is not the article.
FURNITURE = frozenset("head nav footer aside button select fieldset dialog menu object canvas audio video".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alertdialog alert menu form".split())
FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
notification pagination pager paywall popup promo promotion recommended related replies reply respond share sharing
sidebar signup social sponsor sponsored subscribe teaser toolbar widget""".split())
REMARKS = frozenset("comment comments discussion disqus replies reply respond".split())  # of readers: no article of the page in them
MOST_LAYERS = 4  # of marked elements within each other that are looked at one by one
DOUBT = 1 / 4  # what the points in an element with such a word count, if it holds most of the text

KEPT_WHOLE = frozenset(("html", "body", "article", "main"))
PARAGRAPHS = frozenset("p pre blockquote td li dd div section article main body figcaption".split())


class Element:
    """An element with its children in order: text and further elements.

    ``dropped`` elements, those that are not the article's, hold no text. ``marked``
    is where the outermost element around opened that a word in class or id marks.
    """

    __slots__ = ("chars", "children", "doubtful", "dropped", "linked", "marked", "parent", "remarks", "inside", "score", "tag")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False):
        self.tag, self.parent, self.dropped, self.children = tag, parent, dropped, []
        self.score, self.chars, self.linked = 0.0, 0, 0
        self.doubtful, self.marked = False, None
        self.remarks = parent is not None and parent.remarks
        self.inside = tag in ("article", "main") or parent is not None and parent.inside


def is_furniture(tag: str, attributes: str, inside: bool) -> bool:
    if tag in KEPT_WHOLE:
        return False
    if tag in FURNITURE or tag == "header" and not inside:
        return True
    if not attributes.strip():
        return False
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    return bool(found.get("role", "").lower() in FURNITURE_ROLES or "hidden" in found
                or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", ""))


def furniture_words(tag: str, attributes: str) -> set[str]:
    """The words in class or id that mark an element; a form is marked by itself, as whole pages lie in one."""
    own = {"form"} if tag == "form" else set()
    if tag in KEPT_WHOLE or not attributes.strip():
        return own
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    names = LAYOUT.sub(" ", (found.get("class", "") + " " + found.get("id", "")).lower())
    return own | FURNITURE_WORDS.intersection(WORD.findall(names))


def parse(page: str) -> tuple[Element, list[Element]]:
    """The root of the element tree of ``page``, and all elements in order of opening, dropped ones too.

    A word in class or id drops an element, unless it holds most of the text of a
    page without an article element: then it is only doubtful. Below many such
    layers within each other, all that are marked are.
    """
    spared: set[int] = set()
    for _ in range(MOST_LAYERS):
        root, elements, sizes = parse_sparing(page, spared)
        most = max(sizes, key=sizes.get)
        if most is None or 2 * sizes[most] <= sum(sizes.values()) \
                or any(e.tag in ("article", "main") and not e.dropped for e in elements):
            return root, elements
        spared.add(most)
    return parse_sparing(page, range(len(page)))[:2]


def parse_sparing(page: str, spared: Container[int]) -> tuple[Element, list[Element], dict[int | None, int]]:
    """The element tree with the marked elements that open at ``spared``, and the text outside of links by ``marked``."""
    sizes: dict[int | None, int] = {None: 0}
    root = here = Element("body", None)
    elements, at, position = [root], 0, 0
    path = [root]  # the open elements
    depths = defaultdict(list)  # where on the path each tag is open
    end_of_markup = page.rfind(">") + 1  # beyond it no tag can end

    def innermost(tags: set[str] | frozenset[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def close(tags: set[str], barrier: set[str] | frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` unless one of ``barrier`` lies further in."""
        nonlocal here
        depth = innermost(tags)
        if depth > innermost(barrier):
            for node in path[depth:]:
                depths[node.tag].pop()
            del path[depth:]
            here = path[-1]

    def add(text: str) -> None:
        if not here.dropped:
            here.children.append(html.unescape(text))
        if here.tag != "a" and (here.marked is not None or not here.dropped):
            sizes[here.marked] = sizes.get(here.marked, 0) + len(text.strip())

    while match := MARKUP.search(page, position, end_of_markup):
        if match.start() > at:
            add(page[at:match.start()])
        at = position = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if closing:
            close({tag}, SCOPE if tag in INLINE or tag in ("p", "li") else frozenset())
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = position = end.end() if end else len(page)
            continue
        if tag not in INLINE and tag not in VOID:
            close({"p"}, SCOPE)
        if tag in CLOSES:
            close(*CLOSES[tag])
        if tag in VOID:
            here.children.append(" ")
            continue
        furniture = is_furniture(tag, attributes, here.inside)
        words = set() if furniture else furniture_words(tag, attributes)
        doubtful = bool(words) and match.start() in spared
        # An article counts even within a sidebar or the like, but not among readers' comments.
        freed = tag in ("article", "main") and not here.remarks
        dropped = not freed and (here.dropped or furniture or bool(words) and not doubtful)
        opened = Element(tag, here, dropped)
        opened.doubtful = doubtful
        opened.remarks = here.remarks or dropped and not words.isdisjoint(REMARKS)
        if dropped and not furniture:
            opened.marked = here.marked if here.dropped else match.start()
        if not dropped:
            (root if here.dropped else here).children.append(opened)
        elements.append(opened)
        depths[tag].append(len(path))
        path.append(opened)
        here = opened
    if at < len(page):
        add(page[at:])
    return root, elements, sizes


def own_text(node: Element) -> tuple[str, int]:
    """Text of ``node`` outside of blocks in it, and how much of it lies in links."""
    parts, linked, stack = [], 0, [(child, node.tag == "a") for child in reversed(node.children)]
    while stack:
        child, link = stack.pop()
        if isinstance(child, str):
            parts.append(child)
            linked += len(child) if link else 0
        elif child.tag in INLINE:
            stack += [(x, link or child.tag == "a") for x in reversed(child.children)]
    return "".join(parts), linked


def score(elements: list[Element]) -> Element | None:
    """Give every element its points; the best one."""
    # Elements open after those around them: from the last to the first, each has all it gathers before it passes it on.
    for node in reversed(elements):
        text, linked = ("", 0) if node.dropped or node.tag in INLINE else own_text(node)
        size = len(text.strip())
        node.chars += size
        node.linked += min(linked, size)
        if node.tag in PARAGRAPHS and size >= 25:
            holder = node if node.tag in ("div", "section", "article", "main", "body") else node.parent
            holder.score += 1 + text.count(",") + min(size / 100, 3)
        if node.doubtful:
            node.score *= DOUBT
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.score += node.score / 2
    best = max((node for node in elements if not node.dropped), key=discounted)
    return best if best.score else None


def discounted(node: Element) -> float:
    return node.score * (1 - node.linked / node.chars) if node.chars else 0.0


def kept_elements(root: Element, elements: list[Element]) -> list[Element]:
    """The best container and the siblings that belong to it; everything if no paragraph earns points."""
    best = score(elements)
    if best is None:
        kept = [e for e in elements if not e.dropped]
        articles = [e for e in kept if e.tag == "article"] or [e for e in kept if e.tag == "main"]
        return articles[:1] or [root]
    around = best
    while around is not None and around.tag != "article":
        around = around.parent
    best = around or best
    if best.parent is None:
        return [best]
    least = discounted(best) / 5
    return [node for node in best.parent.children if isinstance(node, Element) and (
        node is best or node.tag in ("h1", "h2") or node.chars and node.linked / node.chars < 0.25
        and (discounted(node) >= least or node.tag == "p" and node.chars > 80))]


def block_texts(nodes: list[Element]) -> list[str]:
    """The texts of all blocks in page order, white space made single blanks."""
    blocks, current = [], []
    stack: list = list(reversed(nodes))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            current.append(node)
        elif node is None:
            blocks.append("".join(current))
            current = []
        elif node.tag in INLINE:
            stack += reversed(node.children)
        else:
            stack += [None, *reversed(node.children), None]
    blocks.append("".join(current))
    return [text for block in blocks if (text := " ".join(block.split()))]


def main_text(page: str) -> str:
    """The article of a page as plain text, empty if it has none."""
    return " ".join(block_texts(kept_elements(*parse(page))))


def extract(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole ``html_column`` as ``text_column`` in its place.

    A null or empty page has the empty text. Every row stays, repeated ones too.
    A column that is already called ``text_column`` is replaced.
    """
    others = [name for name in pages.columns if name not in (html_column, text_column)]
    rows = pages.select(*others, F.col(html_column).alias(text_column))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page or "") for page in batch.column(text_column).to_pylist()]
            at = batch.schema.get_field_index(text_column)
            yield batch.set_column(at, text_column, pa.array(found, batch.schema.field(at).type))

    return rows.mapInArrow(texts, rows.schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (extract(read(spark, folder, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
