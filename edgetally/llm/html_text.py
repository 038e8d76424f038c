"""Layout-preserving extraction of visible text from HTML.

All visible text is kept, including navigation and footers; use ``line_dedup`` to remove shared boilerplate. Blocks
start on a new line, paragraphs and headings are separated by blank lines, list items get bullets or numbers, and
table cells are aligned in columns.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from edgetally.llm.documents import (
    field,
    unprefix_columns,
    to_utf8_bytes,
    values,
    prefix_columns,
)
from edgetally.llm.html_styles import HIDING_VALUES, resolve_styles
from edgetally.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

# Elements whose content is not rendered by a browser with scripting enabled.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script style template title "
    "video".split()
)
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_PARAGRAPH_BREAK_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAK_TAGS = (
    BLOCKS | CELLS | frozenset("caption optgroup option textarea tr".split())
)
_INDENTED_TAGS = frozenset("blockquote dd".split())

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_COLUMN_GAP = 2
# These limits cap layout whitespace and never truncate text: wider cells overflow, deeper lists stop indenting, and
# cells in more deeply nested tables are rendered as plain blocks.
_MAX_COLUMN_WIDTH = 80
_MAX_PADDING = 400
_MAX_INDENT = 40
_MAX_COLUMN_SPAN = 64
_MAX_TABLE_DEPTH = 16


def extract_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Return every row with its page's ``title`` and full visible ``text``. Requires no shuffle.

    Excludes scripts, styles, templates and similar elements, the hidden content of a closed ``dialog`` or ``details``,
    and elements hidden by an attribute, an inline style or an embedded stylesheet (see ``html_styles``). External
    stylesheets are not fetched.

    ``text`` is null for a null page and empty for an empty or fully hidden page. ``title`` is null if missing.
    Malformed and arbitrarily nested markup is supported. Duplicate rows are preserved.
    """

    @arrow_udf("title string, text string")
    def render_pages(sources: pa.Array) -> pa.Array:
        results = [
            render(source.decode(errors="replace")) for source in values(sources)
        ]
        return pa.array(results, pa.struct({"title": pa.string(), "text": pa.string()}))

    html = field(html_column)
    # Mark the UDF nondeterministic so Catalyst does not inline it into downstream filters and parse every page twice.
    df = prefix_columns(pages_df).withColumn(
        "page", render_pages.asNondeterministic()(to_utf8_bytes(html))
    )
    return unprefix_columns(
        df,
        {"title": col("page.title"), "text": when(html.isNotNull(), col("page.text"))},
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root, flow, title = parse(html), _TextFlow(), None
    resolve_styles(root)
    # Each layout generator yields the children to lay out next. An explicit stack avoids the recursion limit.
    stack = [_lay_out(root, flow, _Style())]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        elif child[0].tag != "title":
            stack.append(_lay_out(*child))
        elif title is None and len(stack) == 1:
            title = " ".join(
                "".join(
                    part for part in child[0].children if isinstance(part, str)
                ).split()
            )
    return title, "\n".join(flow.lines())


class _Style(NamedTuple):
    is_visible: bool = True
    keeps_spaces: bool = False
    is_block: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    is_right_aligned: bool


class _TextFlow:
    """Line buffer that defers spaces, line breaks and list markers until the next text is written."""

    def __init__(self, table_depth: int = 0):
        self.table_depth = table_depth
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._has_space = False
        self._indent = 0
        self._marker = ""
        self.list_numbers: list[tuple[int, int] | None] = []

    def write(self, text: str, style: _Style) -> None:
        if not style.is_visible:
            self._has_space = True
        elif style.keeps_spaces:
            for i, line in enumerate(text.split("\n")):
                self._breaks += i > 0
                self.put(line)
        else:
            text = _WHITE_SPACE.sub(" ", text)
            self._has_space |= text.startswith(" ")
            self.put(text.strip(" "))
            self._has_space |= text.endswith(" ")

    def put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(self._breaks - 1) if self._lines]
            self._lines.append([self._marker.rjust(min(self._indent, _MAX_INDENT))])
        elif self._has_space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._has_space, self._marker = 0, False, ""

    def break_line(self) -> None:
        self._breaks += 1

    def separate(self, num_breaks: int) -> None:
        """Request a margin: 1 ends the line and 2 leaves a blank line. Adjacent margins collapse."""
        self._breaks = max(self._breaks, num_breaks)

    def indent(self, marker: str) -> None:
        self._indent += len(marker)
        self._marker = (self._marker + marker)[-_MAX_INDENT:]

    def outdent(self, marker: str) -> None:
        self._indent -= len(marker)
        self._marker = self._marker.removesuffix(marker)

    def lines(self) -> list[str]:
        return ["".join(parts).rstrip(" \t") for parts in self._lines]


def _compute_style(element: Element, inherited: _Style) -> _Style | None:
    """Return the element's computed style, or None if its entire subtree is hidden."""
    tag = element.tag
    attributes = element.attributes
    declared = element.declared
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = declared.get("display", "none" if is_hidden else "")
    if tag in _HIDDEN_TAGS or display == "none":
        return None
    visibility = declared.get("visibility")
    whitespace = declared.get("white-space")
    return _Style(
        visibility == "visible"
        or (inherited.is_visible and visibility not in HIDING_VALUES["visibility"]),
        (
            whitespace.startswith(("pre", "break"))
            if whitespace
            else inherited.keeps_spaces or tag in _PREFORMATTED_TAGS
        ),
        (
            not display.startswith(("inline", "contents"))
            if display
            else tag in _LINE_BREAK_TAGS
        ),
    )


def _lay_out(
    element: Element, flow: _TextFlow, inherited: _Style
) -> Iterator[tuple[Element, _TextFlow, _Style]]:
    tag, style, children = (
        element.tag,
        _compute_style(element, inherited),
        element.children,
    )
    if style is None:
        return
    if tag == "br":
        flow.break_line()
    if tag == "details" and "open" not in element.attributes:
        children = [
            child for child in children if getattr(child, "tag", None) == "summary"
        ][:1]
    needs_blank_line = tag in _PARAGRAPH_BREAK_TAGS and not (
        tag in LISTS and flow.list_numbers
    )
    num_breaks = style.is_block * (1 + needs_blank_line)
    marker = (
        ""
        if not style.is_block
        else _marker(element, flow) if tag == "li" else "  " * (tag in _INDENTED_TAGS)
    )

    flow.separate(num_breaks)
    flow.indent(marker)
    if tag in LISTS:
        flow.list_numbers.append(_list_numbering(element) if tag == "ol" else None)
    if tag == "table" and flow.table_depth < _MAX_TABLE_DEPTH:
        yield from _lay_out_table(element, flow, style)
    else:
        for child in children:
            if isinstance(child, str):
                flow.write(child, style)
            else:
                yield child, flow, style
    if tag in LISTS:
        flow.list_numbers.pop()
    flow.outdent(marker)
    flow.separate(num_breaks)


def _list_numbering(ordered_list: Element) -> tuple[int, int]:
    """Return the start number and step of an ordered list."""
    if "reversed" not in ordered_list.attributes:
        return _parse_int_attribute(ordered_list, "start", 1), 1
    num_items = sum(
        getattr(child, "tag", None) == "li" for child in ordered_list.children
    )
    return _parse_int_attribute(ordered_list, "start", num_items), -1


def _marker(item: Element, flow: _TextFlow) -> str:
    if not flow.list_numbers or flow.list_numbers[-1] is None:
        return "* "
    next_number, step = flow.list_numbers[-1]
    number = _parse_int_attribute(item, "value", next_number)
    flow.list_numbers[-1] = number + step, step
    return f"{number}. "


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(
        r"[-+]?[0-9]{1,9}", (element.attributes.get(attribute) or "").strip()
    )
    return int(match[0]) if match else default


def _visible_children(
    parent: Element, tags: frozenset[str] | set[str], inherited: _Style
) -> list[tuple[Element, _Style]]:
    styled = [
        (child, _compute_style(child, inherited))
        for child in parent.children
        if getattr(child, "tag", None) in tags
    ]
    return [(child, style) for child, style in styled if style]


def _lay_out_table(
    table: Element, flow: _TextFlow, style: _Style
) -> Iterator[tuple[Element, _TextFlow, _Style]]:
    for caption, _ in _visible_children(table, {"caption"}, style):
        yield caption, flow, style
    rows = []
    groups = sorted(
        _visible_children(table, ROW_GROUPS, style),
        key=lambda pair: ("thead", "tbody", "tfoot").index(pair[0].tag),
    )
    for group, group_style in groups:
        rowspan_ends: dict[int, int] = {}
        for row, row_style in _visible_children(group, {"tr"}, group_style):
            cells, column = [], 0
            for cell, _ in _visible_children(row, CELLS, row_style):
                while rowspan_ends.get(column, 0) > len(rows):
                    column += 1
                span = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
                )
                content = _TextFlow(flow.table_depth + 1)
                yield cell, content, row_style
                cells.append(
                    _Cell(
                        column,
                        span,
                        content.lines(),
                        cell.attributes.get("align") == "right",
                    )
                )
                rowspan_ends |= dict.fromkeys(
                    range(column, column + span),
                    len(rows) + _parse_int_attribute(cell, "rowspan", 1),
                )
                column += span
            rows.append(cells)
    for line in _align_rows(rows):
        flow.separate(1)
        flow.put(line)


def _align_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    cells = sorted(
        (cell for row in rows for cell in row if cell.lines), key=lambda cell: cell.span
    )
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for cell in cells:
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        stop = cell.column + cell.span
        widths[stop - 1] += max(0, required_width - sum(widths[cell.column : stop]))
    column_offsets = list(accumulate(widths, initial=0))

    for row in rows:
        line_index = 0
        while row := [cell for cell in row if len(cell.lines) > line_index]:
            parts, line_width = [], 0
            for cell in row:
                text = cell.lines[line_index]
                start = column_offsets[cell.column]
                if cell.is_right_aligned:
                    start = max(
                        start,
                        column_offsets[cell.column + cell.span]
                        - _COLUMN_GAP
                        - _display_width(text),
                    )
                padding = min(
                    max(start - line_width, _COLUMN_GAP if parts else 0), _MAX_PADDING
                )
                parts += " " * padding, text
                line_width += padding + _display_width(text)
            yield "".join(parts)
            line_index += 1


def _display_width(text: str) -> int:
    """Return the monospace display width. Wide East Asian characters count as two columns, combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
