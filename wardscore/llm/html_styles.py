"""Resolve an element's visibility from its tag, its attributes and the page's simple embedded CSS rules."""

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from wardscore.llm.html_tree import BLOCKS, Element, Page, tag_set

# Elements whose content is not rendered as text by a browser with scripting enabled.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_SIMPLE_SELECTOR = re.compile(r"([A-Za-z][A-Za-z0-9]*)?([.#][\w-]+)?")

_INLINE_SPECIFICITY = 1000


class Declaration(NamedTuple):
    """A CSS declaration. For each property, the declaration that sorts last takes precedence."""

    important: bool
    specificity: int
    place: int
    name: str
    value: str


def _resolve_cascade(declarations: Iterable[Declaration]) -> list[Declaration]:
    return list(
        {declaration.name: declaration for declaration in sorted(declarations)}.values()
    )


def _parse_declarations(css: str, specificity: int, offset: int) -> list[Declaration]:
    matches = _DECLARATION.finditer(css.lower())
    return [
        Declaration(
            bool(match[3]), specificity, offset + match.start(), match[1], match[2]
        )
        for match in matches
    ]


def _default_display(element: Element) -> str:
    attributes = element.attributes
    if "hidden" in attributes or (element.tag == "dialog" and "open" not in attributes):
        return "none"
    return (
        "block"
        if element.tag in BLOCKS or element.tag in ("caption", "option")
        else "inline"
    )


class Styles:
    """A page's CSS rules for `tag`, `.class`, `#id`, `tag.class` and `tag#id` that apply on every screen.

    Other selectors, rules inside `@media` and linked stylesheets are ignored, so they never hide content.
    """

    def __init__(self, page: Page) -> None:
        self._rules: dict[str, list[Declaration]] = defaultdict(list)
        sheets = (
            style
            for style in page.styles
            if style.attributes.get("media", "all") in ("all", "screen")
        )
        css = _COMMENT.sub(
            "",
            "".join(
                part
                for style in sheets
                for part in style.children
                if isinstance(part, str)
            ),
        )
        depth, selectors, start = 0, "", 0
        for brace in re.finditer("[{}]", css):
            segment = css[start : brace.start()]
            start = brace.end()
            if brace[0] == "{" and depth == 0:
                selectors = segment.rpartition(";")[2].strip()
            elif brace[0] == "}" and depth == 1 and not selectors.startswith("@"):
                self._add_rule(selectors, segment, brace.start() - len(segment))
            depth = depth + 1 if brace[0] == "{" else max(depth - 1, 0)

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's `display`, plus its `visibility` and `white-space` if set."""
        tag, attributes = element.tag, element.attributes
        if tag in _HIDDEN_TAGS:
            return {"display": "none"}
        declarations = (
            _parse_declarations(attributes["style"], _INLINE_SPECIFICITY, 0)
            if "style" in attributes
            else []
        )
        if self._rules:
            suffixes = [
                "",
                f"#{attributes.get('id', '')}",
                *(f".{name}" for name in attributes.get("class", "").split()),
            ]
            declarations += [
                rule
                for suffix in suffixes
                for selector in (suffix, tag + suffix)
                for rule in self._rules.get(selector, ())
            ]
        return {
            "display": _default_display(element),
            **{name: value for *_, name, value in sorted(declarations)},
        }

    def _add_rule(self, selectors: str, body: str, offset: int) -> None:
        """Add a rule, keeping one declaration per selector and property even if the page repeats its stylesheets."""
        declarations = _resolve_cascade(_parse_declarations(body, 0, offset))
        for selector in filter(None, map(str.strip, selectors.split(","))):
            if declarations and (match := _SIMPLE_SELECTOR.fullmatch(selector)):
                tag = (match[1] or "").lower()
                suffix = match[2] or ""
                specificity = bool(tag) + {"#": 100, ".": 10, "": 0}[suffix[:1]]
                new_declarations = [
                    declaration._replace(specificity=specificity)
                    for declaration in declarations
                ]
                self._rules[tag + suffix] = _resolve_cascade(
                    self._rules[tag + suffix] + new_declarations
                )
