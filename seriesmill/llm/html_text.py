"""Extract visible text from web pages, rendering paragraphs, lists and aligned tables like a text browser."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from seriesmill.llm.corpus import utf8_bytes
from seriesmill.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    RAW_TEXT_TAGS,
    Element,
    parse,
)

# Display rules from browsers' default style sheets.
HIDDEN_TAGS = RAW_TEXT_TAGS.union(
    "audio canvas datalist defs desc metadata rp template video".split()
) - {"textarea", "xmp"}
MARGIN_TAGS = HEADING_TAGS.union(
    LIST_TAGS, "blockquote dl figure hr listing p pre table xmp".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())

# Cap indentation and cell padding so that pathological markup cannot inflate the output. Text is never truncated.
MAX_PADDING = 60
MAX_COLUMN_SPAN = 64

_SPACES = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_ROWS_PER_BATCH = 500

# Layout functions yield generators for their children instead of recursing, since nesting depth is unbounded.
_Steps = Iterator["_Steps"]


def extract_text(pages: DataFrame, keys: Iterable[str] = ("page_id",)) -> DataFrame:
    """Return the ``keys`` of each row and the ``text`` rendered from its ``html``, without a shuffle.

    Null pages, empty pages and pages with no visible text produce an empty string. Invalid UTF-8 is replaced
    with U+FFFD. There is no limit on page length or nesting depth. Each input row produces one output row, even
    if its keys are null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    keys = list(keys)

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(offset, _ROWS_PER_BATCH)
                texts = [
                    render(html.decode(errors="replace"))
                    for html in rows["html"].to_pylist()
                ]
                yield rows.select(keys).append_column(
                    "text", pa.array(texts, pa.string())
                )

    schema = pages.select(*keys).schema.add("text", StringType())
    return pages.select(*keys, utf8_bytes("html")).mapInArrow(render_batches, schema)


def render(html: str) -> str:
    """Return the page's visible text. Attributes and inline styles apply; style sheets and scripts are ignored."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    flow = _TextFlow()
    stack = [_layout_children(parse(html), flow, _Style())]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    return "\n".join(flow.finish())


class _Style(NamedTuple):
    """An element's computed style: its display type and the properties its children inherit."""

    display: str = "block"
    is_visible: bool = True
    is_preformatted: bool = False
    in_list: bool = False


def _compute_style(element: Element, inherited: _Style) -> _Style:
    tag, attributes = element.tag, element.attributes
    declarations = (
        dict(_DECLARATION.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    default_display = (
        "none"
        if is_hidden
        else "block" if tag in BLOCK_TAGS or tag in ("option", "textarea") else "inline"
    )
    visibility = declarations.get("visibility", "inherit")
    white_space = declarations.get("white-space")
    return _Style(
        "none" if tag in HIDDEN_TAGS else declarations.get("display", default_display),
        (
            inherited.is_visible
            if visibility == "inherit"
            else visibility not in ("hidden", "collapse")
        ),
        (
            white_space.startswith("pre")
            if white_space
            else inherited.is_preformatted or tag in PREFORMATTED_TAGS
        ),
        inherited.in_list or tag == "li",
    )


class _TextFlow:
    """Output line buffer that collapses whitespace and the margins between blocks."""

    def __init__(self):
        self.indent, self.marker = 0, ""
        self._lines = []
        self._parts = []
        self._wants_gap = False

    def write(self, text: str, is_preformatted: bool) -> None:
        if is_preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self.end_line(even_if_empty=True)
        else:
            text = _SPACES.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._parts.append(text)

    def end_line(self, even_if_empty: bool = False, gap: bool = False) -> None:
        line, self._parts = "".join(self._parts).replace("\xa0", " ").rstrip(" \t"), []
        if line:
            if self._wants_gap and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append(self.marker.rjust(min(self.indent, MAX_PADDING)) + line)
            self.marker, self._wants_gap = "", False
        elif even_if_empty and self._lines:
            self._lines.append("")
        self._wants_gap |= gap

    def finish(self) -> list[str]:
        self.end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _layout_children(parent: Element, flow: _TextFlow, inherited: _Style) -> _Steps:
    """Lay out the children of an element."""
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = [
            child for child in children if getattr(child, "tag", "") == "summary"
        ][:1]
    item_number = _parse_int_attribute(parent, "start", 1) - 1
    for child in children:
        if isinstance(child, str):
            flow.write(
                child if inherited.is_visible else " ", inherited.is_preformatted
            )
        elif (style := _compute_style(child, inherited)).display == "none":
            continue
        elif child.tag == "br":
            flow.end_line(even_if_empty=True)
        elif child.tag != "table" and style.display.startswith(("inline", "contents")):
            yield _layout_children(child, flow, style)
        elif child.tag == "li":
            item_number = _parse_int_attribute(child, "value", item_number + 1)
            yield _layout_block(
                child, flow, style, f"{item_number}. " if parent.tag == "ol" else "- "
            )
        else:
            yield _layout_block(
                child, flow, style, "  " if child.tag in ("blockquote", "dd") else ""
            )


def _layout_block(
    element: Element, flow: _TextFlow, style: _Style, marker: str
) -> _Steps:
    gap = element.tag in MARGIN_TAGS and not (
        element.tag in LIST_TAGS and style.in_list
    )
    flow.end_line(gap=gap)
    pending_marker = flow.marker
    flow.indent, flow.marker = (
        flow.indent + len(marker),
        (pending_marker + marker)[-MAX_PADDING:],
    )
    yield (_table if element.tag == "table" else _layout_children)(element, flow, style)
    flow.end_line(gap=gap)
    flow.indent, flow.marker = flow.indent - len(marker), flow.marker and pending_marker


def _table(table: Element, flow: _TextFlow, style: _Style) -> _Steps:
    """Lay out each cell separately, place it in the first column not occupied by a span, and write the table."""
    rows = []
    groups = sorted(
        _get_displayed_children(table, style),
        key=lambda item: {"thead": -1, "tfoot": 1}.get(item[0].tag, 0),
    )
    for group, group_style in groups:
        if group.tag == "caption":
            yield _layout_block(group, flow, group_style, "")
            continue
        occupied_until = defaultdict(int)
        for row, row_style in _get_displayed_children(group, group_style):
            cells, next_col = {}, 0
            for cell, cell_style in _get_displayed_children(row, row_style):
                yield _layout_children(cell, cell_flow := _TextFlow(), cell_style)
                start_col = next(
                    col for col in count(next_col) if occupied_until[col] <= len(rows)
                )
                next_col = start_col + min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
                )
                occupied_until.update(
                    dict.fromkeys(
                        range(start_col, next_col),
                        len(rows) + _parse_int_attribute(cell, "rowspan", 1),
                    )
                )
                if lines := cell_flow.finish():
                    cells[start_col] = lines
            rows.append(cells)
    flow.write("\n".join(_align_table_rows(rows)), is_preformatted=True)


def _align_table_rows(rows: list[dict[int, list[str]]]) -> Iterator[str]:
    widths = defaultdict(int)
    for cells in rows:
        for col, lines in cells.items():
            widths[col] = min(
                max(widths[col], *map(_display_width, lines)), MAX_PADDING
            )
    cols = sorted(widths)
    for cells in filter(None, rows):
        row_cols = cols[: cols.index(max(cells)) + 1]
        for texts in zip_longest(
            *(cells.get(col, ()) for col in row_cols), fillvalue=""
        ):
            padded = (
                text + " " * (widths[col] - _display_width(text))
                for col, text in zip(row_cols, texts, strict=True)
            )
            yield "  ".join(padded)


def _get_displayed_children(
    parent: Element, inherited: _Style
) -> list[tuple[Element, _Style]]:
    styled_children = (
        (child, _compute_style(child, inherited)) for child in parent.children
    )
    return [
        (child, style) for child, style in styled_children if style.display != "none"
    ]


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and re.match(
        r" *(-?[0-9]{1,9})", element.attributes[attribute]
    )
    return int(match[1]) if match else default
