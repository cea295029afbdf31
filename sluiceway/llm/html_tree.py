"""Parse HTML into an element tree, handling implied tags as a browser does."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)


def tag_set(names: str) -> frozenset[str]:
    """Split whitespace-separated tag names into a set."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
BLOCKS = HEADINGS | tag_set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main menu nav ol p pre section summary
    table ul xmp"""
)
_VOID = tag_set("area base br col embed hr img input link meta param source track wbr")
_ESCAPED_TEXT = tag_set("textarea title")
_RAW_TEXT = _ESCAPED_TEXT | tag_set("iframe noembed noframes noscript script style xmp")
_FOREIGN = tag_set("math svg")
_INERT = tag_set("template")
_IMPLIED = tag_set("colgroup head")
_TABLE_FRAME = ROW_GROUPS | tag_set("table tr")
_TABLE_PARTS = ROW_GROUPS | CELLS | tag_set("caption tr")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | tag_set("button caption object")
_ITEM_SCOPE = _SCOPE | BLOCKS - tag_set("address div p")

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": (tag_set("a"), _SCOPE | BLOCKS),
    "li": (tag_set("li"), _ITEM_SCOPE),
    "option": (tag_set("option"), _SCOPE | tag_set("select")),
    **dict.fromkeys(["dd", "dt"], (tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
}
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I | re.A) for tag in _RAW_TEXT
}
_PARAGRAPH = tag_set("p")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose children are elements or unescaped text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def elements(self, tags: frozenset[str]) -> list["Element"]:
        """Return the child elements whose tag is in ``tags``."""
        return [
            child
            for child in self.children
            if type(child) is not str and child.tag in tags
        ]

    def text(self) -> str:
        """Concatenate the element's direct text nodes."""
        return "".join(child for child in self.children if type(child) is str)


@dataclass(frozen=True)
class Page:
    """A page's element tree and the text of its title and style elements, wherever they appear."""

    root: Element
    titles: list[str]
    styles: list[str]


def parse(source: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and closing open elements at EOF."""
    builder = _TreeBuilder()
    page = Page(builder.root, [], [])
    for token in _tokenize(source):
        if type(token) is str:
            builder.add_text(token)
        elif type(token) is tuple:
            builder.end(*token)
        else:
            builder.start(token)
            if token.tag == "title" and not builder.innermost(_FOREIGN | _INERT):
                page.titles.append(token.text())
            elif token.tag == "style" and not builder.innermost(_INERT):
                page.styles.append(token.text())
    return page


def _tokenize(source: str) -> Iterator[str | Element | tuple[str]]:
    """Yield text as strings, start tags as elements and end tags as ``(tag,)`` tuples."""
    pos = 0
    while match := _MARKUP.search(source, pos):
        if match.start() > pos:
            yield _unescape(source[pos : match.start()])
        pos = match.end()
        closing_slash, name, raw_attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing_slash:
            yield (tag,)
            continue
        element = Element(tag)
        for key, *values in reversed(_ATTRIBUTE.findall(raw_attributes)):
            element.attributes[key.lower()] = "".join(values)
        if tag in _RAW_TEXT:
            start = pos
            pos = _RAW_TEXT_ENDS[tag].search(source, pos).start()
            content = source[start:pos]
            element.children.append(
                _unescape(content) if tag in _ESCAPED_TEXT else content
            )
        yield element
        if tag in _FOREIGN and raw_attributes.endswith("/"):
            yield (tag,)
    yield _unescape(source[pos:])


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    # Very long numeric references can exceed Python's int parsing limit and are not valid code
    # points, so replace them first.
    return html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


class _TreeBuilder:
    """Builds the tree by applying HTML's tag rules to a stack of ``open`` elements."""

    def __init__(self):
        self.open = [Element("body")]
        self.root = Element("html", children=[self.open[0]])
        # Index the depths of open elements by tag to avoid scanning the stack.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tags: frozenset[str] | set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [self._depths[tag][-1] for tag in tags & self._depths.keys()], default=0
        )

    def add_text(self, text: str) -> None:
        if self.open[-1].tag not in _TABLE_FRAME or text.strip():
            self._attach(text)

    def start(self, element: Element) -> None:
        tag = element.tag
        if tag in ("html", "body"):
            existing = self.root if tag == "html" else self.open[0]
            existing.attributes = element.attributes | existing.attributes
            return
        if tag in _IMPLIED or (tag in _TABLE_PARTS and not self._enter_table(tag)):
            return
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in BLOCKS:
            self._close(_PARAGRAPH, _SCOPE)
        if tag == "table":
            self._close({tag}, _SCOPE)
        if tag in _VOID:
            self._attach(element)
        else:
            self._push(element)

    def end(self, tag: str) -> None:
        if tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag in BLOCKS or tag in _SCOPE:
            closed = self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
            if tag == "p" and not closed:
                self._attach(Element(tag))
        elif tag == "br":
            self._attach(Element(tag))
        else:
            self._close({tag}, _SCOPE | BLOCKS)

    def _find(
        self, tags: frozenset[str] | set[str], boundary_tags: frozenset[str]
    ) -> int:
        """Return the depth of the innermost open match for ``tags``, or 0 if none is in scope."""
        depth = self.innermost(tags)
        return depth if depth and depth >= self.innermost(boundary_tags) else 0

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]

    def _close(
        self, tags: frozenset[str] | set[str], boundary_tags: frozenset[str]
    ) -> bool:
        depth = self._find(tags, boundary_tags)
        if depth:
            self._close_from(depth)
        return depth > 0

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to the parent of the table part ``tag``, creating implied parents.

        Return False if no table is in scope.
        """
        parents = [
            "table",
            *["tbody"] * (tag in CELLS or tag == "tr"),
            *["tr"] * (tag in CELLS),
        ]
        depth = self._find({"table"}, _TABLE_SCOPE)
        if not depth:
            return False
        self._close_from(depth + len(parents))
        for level, parent in enumerate(parents[1:], depth + 1):
            allowed_tags = ROW_GROUPS if parent == "tbody" else {parent}
            if level >= len(self.open) or self.open[level].tag not in allowed_tags:
                self._close_from(level)
                self._push(Element(parent))
        return True

    def _push(self, element: Element) -> None:
        if element.tag in _TABLE_PARTS:
            self.open[-1].children.append(element)
        else:
            self._attach(element)
        self._depths[element.tag].append(len(self.open))
        self.open.append(element)

    def _attach(self, node: Element | str) -> None:
        """Append ``node`` to the current element.

        Content inside a table but outside any cell is moved before the table (foster parenting).
        """
        if self.open[-1].tag in _TABLE_FRAME:
            self.open[self.innermost({"table"}) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)
