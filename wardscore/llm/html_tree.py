"""Parse real-world HTML into an element tree, inferring omitted optional tags.

This follows the HTML standard's tree construction rules where they affect visibility or layout.
The stack of open elements is never scanned, so even deeply nested pages parse in linear time.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html.parser import HTMLParser


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
CELLS = tag_set("td th")
LISTS = tag_set("ul ol menu dir")
BLOCKS = (
    HEADINGS
    | LISTS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)

_VOID = tag_set("area base br col embed hr img input link meta param source track wbr")
_FORMATTING = tag_set("a b big code em font i nobr s small span strike strong tt u")
_FOREIGN = tag_set("svg math")
_ROW_GROUPS = tag_set("thead tbody tfoot")
_TABLE_PARTS = _ROW_GROUPS | CELLS | tag_set("tr caption colgroup")
_TABLE_STRUCTURE = _ROW_GROUPS | tag_set("table tr colgroup")

# An explicit or implied end tag cannot close elements beyond the nearest open boundary element of its scope.
_SCOPE_BOUNDARIES = {
    "table": tag_set("table template"),
    "scope": CELLS | tag_set("table template caption object button noscript"),
    "list": CELLS | tag_set("template caption") | BLOCKS - tag_set("address div p"),
    "block": BLOCKS | _TABLE_PARTS | tag_set("template"),
}
_SCOPES_BY_TAG = {
    tag: tuple(
        f"<{scope}>"
        for scope, boundary_tags in _SCOPE_BOUNDARIES.items()
        if tag in boundary_tags
    )
    for tag in frozenset().union(*_SCOPE_BOUNDARIES.values())
}

# Start tag -> (open elements it implicitly closes, scope to search for them).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), "list"),
    "a": (tag_set("a"), "block"),
    "option": (tag_set("option"), "block"),
    "optgroup": (tag_set("option optgroup"), "block"),
    "tr": (CELLS | tag_set("tr caption colgroup"), "table"),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), "list")),
    **dict.fromkeys(tag_set("rt rp"), (tag_set("rt rp"), "block")),
    **dict.fromkeys(CELLS, (CELLS | tag_set("caption colgroup"), "table")),
    **dict.fromkeys(_ROW_GROUPS | tag_set("caption colgroup"), (_TABLE_PARTS, "table")),
}

# Numeric character references this long are invalid, and the longest exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `strays` holds table content outside any cell, rendered before the table (foster parenting)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    strays: list["Element | str"] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: the element tree and the page-level title and style elements."""

    body: Element
    titles: list[Element] = field(default_factory=list)
    styles: list[Element] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    """Parser that builds a `Page`. Head content is never shown, so one root replaces `html`, `head` and `body`."""

    def __init__(self) -> None:
        super().__init__()
        self.page = Page(Element("body"))
        self._open = [self.page.body]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        # Misnested formatting elements whose end tag appeared inside a descendant block. They close with that block.
        self._ended_early: set[Element] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PARTS and not self._depth("table")
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCKS:
            self._close(("p",), "scope")
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close(HEADINGS, "scope")
        if tag == "table" and self._open[-1].tag in _TABLE_STRUCTURE:
            self._close(("table",), "table")
        if tag in _TABLE_PARTS:
            self._close_from(max(map(self._depth, _TABLE_STRUCTURE | {"template"})) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self._insert(Element("tr"))
        self._insert(
            Element(tag, {name: value or "" for name, value in reversed(attrs)})
        )

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Honor self-closing syntax only in SVG and MathML."""
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and any(map(self._depth, _FOREIGN)):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _TABLE_PARTS or tag == "table":
            self._close((tag,), "table")
        elif tag == "template":
            self._close_from(self._depth(tag) or len(self._open))
        elif tag in _FORMATTING:
            if not self._close((tag,), "block") and self._depth(tag) > self._depth(
                "<scope>"
            ):
                self._ended_early.add(self._open[self._depth(tag)])
        elif not self._close(
            HEADINGS if tag in HEADINGS else (tag,), "scope"
        ) and tag in ("p", "br"):
            self._siblings_for(tag).append(Element(tag))

    def handle_data(self, data: str) -> None:
        self._siblings_for(None).append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![` as the start of a comment, as HTML specifies."""
        return self.parse_bogus_comment(i, report)

    def _depth(self, name: str) -> int:
        """Return the stack depth of the innermost open element for a tag or scope, or 0 if there is none."""
        return self._depths[name][-1]

    def _siblings_for(self, tag: str | None) -> list[Element | str]:
        if self._open[-1].tag in _TABLE_STRUCTURE and tag not in _TABLE_PARTS:
            return self._open[self._depth("table")].strays
        return self._open[-1].children

    def _insert(self, element: Element) -> None:
        self._siblings_for(element.tag).append(element)
        if element.tag == "style" and not any(
            map(self._depth, ("template", "noscript"))
        ):
            self.page.styles.append(element)
        if element.tag == "title" and not any(map(self._depth, _FOREIGN)):
            self.page.titles.append(element)
        if element.tag not in _VOID:
            for name in (element.tag, *_SCOPES_BY_TAG.get(element.tag, ())):
                self._depths[name].append(len(self._open))
            self._open.append(element)

    def _close(self, tags: Collection[str], scope: str) -> bool:
        """Close the innermost open element matching `tags` if it is in scope, and return whether it was closed."""
        depth = max(map(self._depth, tags))
        in_scope = depth >= max(self._depth(f"<{scope}>"), 1)
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] in self._ended_early:
            tag = self._open.pop().tag
            for name in (tag, *_SCOPES_BY_TAG.get(tag, ())):
                self._depths[name].pop()


def parse_html(html: str) -> Page:
    """Parse an HTML page or fragment, tolerating malformed markup."""
    builder = _TreeBuilder()
    html = (
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    builder.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    builder.close()
    return builder.page
