"""Extract the visible text of web pages, laid out as in a text browser. Boilerplate is not detected or removed."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.llm.batches import map_chunks, to_python_strings
from wardscore.llm.html_layout import MAX_ALIGNED_DEPTH, TextFlow, TableGrid, collapse
from wardscore.llm.html_styles import Styles
from wardscore.llm.html_tree import CELLS, HEADINGS, LISTS, Element, parse_html, tag_set

_BLANK_LINE_TAGS = HEADINGS | LISTS | tag_set("p blockquote pre table dl figure hr")
_INDENTED_TAGS = tag_set("blockquote dd")
_PREFORMATTED_TAGS = tag_set("pre listing xmp textarea")


class _RenderContext(NamedTuple):
    """Inherited rendering state. `numbers` holds the innermost list's next item number, or None for bullets."""

    flow: TextFlow
    grid: TableGrid | None = None
    table_depth: int = 0
    numbers: list[int | None] | None = None
    visible: bool = True
    verbatim: bool = False


# A generator that renders one element, yielding each child element at the point where it should be rendered.
_RenderStep = Iterator[tuple[Element, _RenderContext]]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    try:
        return int(element.attributes[attribute][:10])
    except (KeyError, ValueError):
        return default


def _render_nodes(nodes: list[Element | str], context: _RenderContext) -> _RenderStep:
    for node in nodes:
        if not isinstance(node, str):
            yield node, context
        elif context.visible:
            context.flow.write(node, context.verbatim)


def _visible_children(element: Element) -> list[Element | str]:
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in element.children
            if not isinstance(child, str) and child.tag == "summary"
        ][:1]
    if (
        element.tag in _PREFORMATTED_TAGS
        and element.children
        and isinstance(element.children[0], str)
    ):
        return [element.children[0].removeprefix("\n"), *element.children[1:]]
    return element.children


def _next_list_marker(item: Element, counter: list[int | None] | None) -> str:
    if not counter or counter[0] is None:
        return "- "
    number = _get_int_attribute(item, "value", counter[0])
    counter[0] = number + 1
    return f"{number}. "


def _render_element_content(element: Element, context: _RenderContext) -> _RenderStep:
    tag = element.tag
    flow = context.flow
    children = _visible_children(element)
    if tag == "br":
        flow.break_line()
    elif tag in LISTS:
        yield from _render_nodes(
            children,
            context._replace(
                numbers=[
                    _get_int_attribute(element, "start", 1) if tag == "ol" else None
                ]
            ),
        )
    elif tag == "table" and context.table_depth == MAX_ALIGNED_DEPTH:
        yield from _render_nodes(children, context._replace(grid=None))
    elif tag == "table":
        grid = TableGrid()
        yield from _render_nodes(
            children, context._replace(grid=grid, table_depth=context.table_depth + 1)
        )
        flow.separate(0)
        for line in grid.lines():
            flow.add_line(line)
    elif tag in CELLS:
        colspan = max(_get_int_attribute(element, "colspan", 1), 1)
        rowspan = _get_int_attribute(element, "rowspan", 1)
        cell_flow = context.grid.add_cell(colspan, rowspan) if context.grid else flow
        yield from _render_nodes(
            children, context._replace(flow=cell_flow, numbers=None)
        )
        cell_flow.separate(0)
    else:
        if tag == "tr" and context.grid:
            context.grid.add_row()
        yield from _render_nodes(children, context)


def _render_element(
    element: Element, context: _RenderContext, styles: Styles
) -> _RenderStep:
    tag = element.tag
    flow = context.flow
    style = styles.of(element)
    if element.strays:
        yield from _render_nodes(element.strays, context)
    if style["display"] == "none":
        return
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            verbatim=style.get("white-space", "pre").startswith("pre")
        )
    if style["display"].startswith(("inline", "contents")):
        yield from _render_element_content(element, context)
        return

    gap = int(tag in _BLANK_LINE_TAGS and not (tag in LISTS and context.numbers))
    is_indented = tag == "li" or tag in _INDENTED_TAGS
    flow.separate(gap)
    if is_indented:
        flow.indent(
            _next_list_marker(element, context.numbers) if tag == "li" else "  "
        )
    yield from _render_element_content(element, context)
    if is_indented:
        flow.dedent()
    flow.separate(gap)


def render(html: str) -> tuple[str | None, str]:
    """Return the title (or None) and the visible text, using an explicit stack to avoid the recursion limit."""
    page, flow = parse_html(html), TextFlow()
    styles = Styles(page)
    stack = [_render_nodes(page.body.children, _RenderContext(flow))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render_element(*child, styles))
        else:
            stack.pop()
    flow.separate(0)
    titles = (
        "".join(part for part in title.children if isinstance(part, str))
        for title in page.titles
    )
    return next(map(collapse, titles), None), "\n".join(flow.lines)


def _render_chunk(chunk: pa.RecordBatch) -> dict[str, tuple]:
    titles, texts = zip(*map(render, to_python_strings(chunk["html"])), strict=True)
    return {"title": titles, "text": texts}


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with the page's `title` and visible `text`, in one pass without a shuffle.

    Paragraphs and headings are separated by blank lines, list items get bullets or numbers, and table
    cells are aligned. Null or empty HTML produces a null title and empty text. All rows and other columns
    are preserved, but existing `title` and `text` columns are replaced. Empty input returns no rows.
    """
    pages = pages.drop("title", "text").withColumn("html", F.col("html").cast("string"))
    passthrough_columns = [name for name in pages.columns if name != "html"]
    return map_chunks(
        pages,
        _render_chunk,
        "title string, text string",
        keep=passthrough_columns,
        column="html",
    )
