"""A lenient HTML tree builder that handles malformed markup and omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Set
from html.parser import HTMLParser


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
BLOCKS = (HEADINGS | LISTS) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p plaintext pre search section summary table xmp"
)
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_FORMATTING = _tag_set("a b big code em font i nobr s small strike strong tt u")
_TABLE_CONTAINERS = ROW_GROUPS | _tag_set("table tr")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
_SCOPE = CELLS | _tag_set(
    "applet button caption marquee noscript object table template"
)
_TABLE_SCOPE = _tag_set("table template")
# These wrappers can be ignored, since their children's own tags determine layout and visibility.
_WRAPPERS = _tag_set("body colgroup head html")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _SCOPE | BLOCKS),
    "button": (_tag_set("button"), _SCOPE),
    "li": (_tag_set("li"), _SCOPE | LISTS),
    "option": (_tag_set("option"), _SCOPE),
    "optgroup": (_tag_set("optgroup option"), _SCOPE),
    "tr": (_tag_set("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _SCOPE | {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (ROW_GROUPS | {"caption"}, _TABLE_SCOPE)),
}
# Python rejects integers with thousands of digits. Truncating to eight is safe, as that still exceeds any code point.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        self.declared: dict[str, str] = {}


def parse(html: str) -> Element:
    """Parse any string into an element tree, decoding character references and dropping comments."""
    builder, html = _TreeBuilder(), _OVERLONG_NUMBER.sub(r"&#\1", html)
    builder.feed(
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    builder.close()
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Element("body", {})
        # Stack of open elements. An element closed before its descendants is replaced by None to preserve their depths.
        self._open: list[Element | None] = [self.root]
        # Depths of open elements by tag, innermost last. This keeps parsing linear in time at any nesting depth.
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _WRAPPERS or (tag in _TABLE_PARTS and not self._depths["table"]):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._end({"p"}, _SCOPE)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._end(HEADINGS, _SCOPE)
        if tag == "table" and self._open[-1].tag in _TABLE_CONTAINERS:
            self._end({"table"}, _TABLE_SCOPE)
        if tag in _TABLE_PARTS:
            self._return_to_table()
            if self._open[-1].tag == "table" and (tag == "tr" or tag in CELLS):
                self._start(Element("tbody", {}))
            if self._open[-1].tag in ROW_GROUPS and tag in CELLS:
                self._start(Element("tr", {}))
        self._start(Element(tag, dict(reversed(attrs))))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if self._open[-1].tag == tag and (
            self._depths["svg"] or self._depths["math"] or tag not in BLOCKS
        ):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" or tag in _TABLE_PARTS:
            self._end({tag}, _TABLE_SCOPE)
        elif tag in ("noscript", "template"):
            self._end({tag}, frozenset())
        elif tag in BLOCKS or tag in _SCOPE:
            if (
                not self._end(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
                and tag == "p"
            ):
                self._append(Element("p", {}))
        elif tag == "br":
            self._append(Element("br", {}))
        elif not self._end({tag}, _SCOPE | BLOCKS if tag in _FORMATTING else _SCOPE):
            # Misnested formatting tag: the inner block stays open, but content after it is outside the formatting.
            if self._find({tag}, _SCOPE):
                self._open[self._depths[tag].pop()] = None

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if parent.tag in ("listing", "pre", "textarea") and not parent.children:
            data = data.removeprefix("\n")
        self._append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Some versions of ``HTMLParser`` raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def _start(self, element: Element) -> None:
        self._append(element)
        if element.tag not in _VOID:
            self._depths[element.tag].append(len(self._open))
            self._open.append(element)

    def _append(self, node: Element | str) -> None:
        is_misplaced = (
            self._open[-1].tag in _TABLE_CONTAINERS
            and getattr(node, "tag", None) not in _TABLE_PARTS
        )
        if is_misplaced and (table_depth := self._find({"table"}, _TABLE_SCOPE)):
            # Foster parenting: content inside a table but outside any cell is inserted before the table.
            self._open[table_depth - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _find(self, tags: Set[str], scope: Set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        if self._open[-1].tag in tags:
            return len(self._open) - 1
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope) else 0

    def _innermost(self, tags: Set[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _end(self, tags: Set[str], scope: Set[str]) -> bool:
        if depth := self._find(tags, scope):
            self._close_from(depth)
        return bool(depth)

    def _return_to_table(self) -> None:
        if depth := self._find(_TABLE_CONTAINERS, _TABLE_SCOPE):
            self._close_from(depth + 1)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] is None:
            if element := self._open.pop():
                self._depths[element.tag].pop()
