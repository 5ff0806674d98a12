"""Parse an HTML page into its part of a site style tree: layout nodes and text blocks."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# For these tags, siblings with the same label collapse into one node, regardless of their number.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split()
)
LAYOUT_TAGS = frozenset(
    "main article section div center address figure details summary fieldset legend hgroup "
    "ul ol dl table tr td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button label".split()
)
HIDDEN_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video select "
    "textarea".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Keywords in a class, id or role that identify boilerplate around an article.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination header masthead topbar "
    "footer contentinfo copyright sidebar aside complementary widget related recommended share "
    "sharing social notice alert cookie cookies consent gdpr popup modal dialog newsletter "
    "subscribe signup login search ad ads adv advert adverts advertisement advertising banner "
    "sponsor sponsored promo comment comments reply replies respond disqus".split()
)
_ARTICLE_LABEL = re.compile(r"\b(article|post|entry|story)[-_]*(body|content|text)\b")
# Labels such as `has-sidebar` that describe a setting or topic rather than the element itself.
_MODIFIER_LABEL = re.compile(r"\S*\b(has|with|without|no|tag|category)[-_]\S+")
# Beyond these limits, deeper elements reuse their ancestor's node and later siblings reuse the
# node at the last position.
MAX_TREE_DEPTH = 48
MAX_TREE_POSITIONS = 8


@dataclass(slots=True)
class _Element:
    tag: str
    path: tuple[int, ...]
    parent: "_Element | None" = None
    label: str = ""
    unseen: bool = False
    furniture: bool = False
    in_main: bool = False
    in_article: bool = False
    children: dict[str, int] = field(default_factory=dict)


def outline(html: str) -> dict:
    """Parse a page into layout `nodes` and ordered text `blocks`. Tolerates malformed markup.

    A node is identified by its path of tags, labels and positions, so pages built from the same
    template share nodes. Its `style` is a hash of its children's labels. A block is `marked` if
    the markup identifies it as boilerplate.
    """
    parser = _OutlineParser()
    # These character references risk exceeding Python's int digit limit and are invalid anyway.
    parser.feed(re.sub("&#[0-9]{4000,};?", "\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()

    for element in parser.elements[1:]:
        element.furniture |= element.parent.furniture
    content_elements = [
        element for element, _, _ in parser.blocks if not element.furniture
    ]
    has_article = any(element.in_article for element in content_elements)
    has_main = any(element.in_main for element in content_elements)

    def is_boilerplate(element: _Element, links_only: bool) -> bool:
        if has_article:
            return element.furniture or not element.in_article
        return element.furniture or links_only or (has_main and not element.in_main)

    nodes = {element.path[-1]: element for element in reversed(parser.elements)}
    return {
        "nodes": [
            (
                node,
                elem.path,
                elem.label,
                _hash(" ".join(parser.styles[node])),
                elem.in_article,
            )
            for node, elem in sorted(nodes.items())
        ],
        "blocks": [
            (element.path[-1], text, is_boilerplate(element, links_only))
            for element, text, links_only in parser.blocks
        ],
    }


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = _Element("body", (0,), label="body")
        self.elements = [root]
        self.styles = {0: []}
        self.blocks = []
        self._open, self._depths = [root], {}
        self._parts = []
        self._in_link = False
        self._all_links = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._parts.append(" ")
            return
        self._in_link |= tag == "a"
        attributes = {name: value or "" for name, value in attrs}
        labels = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        hidden = tag in HIDDEN_TAGS or _is_hidden(attributes)
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS or tag in BOILERPLATE_TAGS:
            self._end_implied(tag)
        elif not (hidden or self._depths.get(tag) or self._is_furniture(tag, labels)):
            return
        self._begin(tag, labels, hidden)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if depths := self._depths.get(tag):
            self._end_from(depths[-1])
        elif tag in ("p", "br"):
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._all_links and not self._in_link:
                self._all_links = not any(map(str.isalnum, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![` as a comment, as HTML does. The base method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            links_only = self._all_links and any(map(str.isalnum, text))
            self.blocks.append((self._open[-1], text, links_only))
        self._parts, self._all_links = [], True

    def _begin(self, tag: str, labels: str, hidden: bool) -> None:
        parent = self._open[-1]
        if not (hidden or parent.unseen):
            self.end_block()
        # Strip digits from labels because they are usually page-specific, as in `post-123`.
        label = ".".join([tag, *re.sub(r"\d+", "", labels).split()]) if labels else tag
        parent.children[label] = position = min(
            parent.children.get(label, 0) + 1, MAX_TREE_POSITIONS
        )
        node = _hash(
            f"{parent.path[-1]} {label} {0 if tag in PROSE_TAGS else position}"
        )
        is_main = tag == "main" or "main" in labels.split()
        is_article = tag == "article" or bool(
            labels and _ARTICLE_LABEL.search(labels.lower())
        )
        element = _Element(
            tag,
            (*parent.path, node)[:MAX_TREE_DEPTH],
            parent,
            label,
            unseen=hidden or parent.unseen,
            furniture=not is_main and self._is_furniture(tag, labels),
            in_main=is_main or parent.in_main,
            in_article=is_article or parent.in_article,
        )
        if tag == "main" or (tag == "h1" and parent.in_article):
            # Forms and misleadingly labelled elements that wrap the article are not boilerplate.
            for ancestor in self._open[:MAX_TREE_DEPTH]:
                ancestor.furniture &= (
                    ancestor.tag in BOILERPLATE_TAGS and ancestor.tag != "form"
                )
        self.elements.append(element)
        self.styles[parent.path[-1]].append(label)
        self.styles.setdefault(element.path[-1], [])
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def _is_furniture(self, tag: str, labels: str) -> bool:
        keywords = set()
        if labels and not self._depths.get("pre"):
            tokens = re.findall(
                "[A-Z]?[a-z]+|[A-Z]+(?![a-z])", _MODIFIER_LABEL.sub("", labels)
            )
            keywords = BOILERPLATE_WORDS.intersection(map(str.lower, tokens))
        if tag in BOILERPLATE_TAGS:
            keywords |= {tag}
        if self._open[-1].in_article:
            # Keep an article's header, which holds its title. Treat nested articles as comments.
            return bool(
                keywords - {"header"} or (tag == "article" and self._depths.get(tag))
            )
        return bool(keywords)

    def _end_implied(self, tag: str) -> None:
        def get_innermost_depth(tags: tuple[str, ...]) -> int:
            return max((self._depths.get(name) or [0])[-1] for name in tags)

        if self._open[-1].tag == "p" and tag not in ("button", "label"):
            self._end_from(len(self._open) - 1)
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(get_innermost_depth, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._end_from(close_depth)

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if not self._open[-1].unseen:
                self.end_block()
            self._depths[self._open.pop().tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1
