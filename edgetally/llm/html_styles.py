"""The subset of the CSS cascade that determines text visibility and flow.

Rules in a page's ``style`` elements apply if they use only tag, class and id selectors. Other rules are conditional
on the element's context, the device or user interaction. They never hide text, and any text they might reveal is kept.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

from edgetally.llm.html_tree import Element

# Maps each supported property to the values that hide text.
HIDING_VALUES = {
    "display": ("none",),
    "visibility": ("hidden", "collapse"),
    "white-space": (),
}

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*"?|'[^'\n]*'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_NAME = re.compile(r"[.#]?[-\w]+")
_PLAIN_SELECTOR = re.compile(r"(?:\*|[-\w]++)?(?:[.#][-\w]++)*")
_CONDITION = re.compile(r"\[[^]]*+]?|:++[-\w]*+(?:\([^)]*+\)?)?")
_COMBINATOR = re.compile(r"[\s>+~]")
_UNCONDITIONAL_MEDIA = ("", "all", "screen")
_INERT_TAGS = ("noscript", "template")


def resolve_styles(root: Element) -> None:
    """Set each element's ``declared`` values. Precedence: ``!important``, inline style, specificity, source order."""
    # Skip the body, since pages only hide it until their scripts have run.
    _, *elements = _iter_elements(root)
    stylesheet = _Stylesheet(
        [element for element in elements if element.tag == "style"]
    )
    match_declarations = cache(stylesheet.offers)
    for element in elements:
        css = element.attributes.get("style")
        if css or stylesheet.rules:
            inline = [
                ((is_important, True), name, value)
                for name, value, is_important in _parse_declarations(css or "")
            ]
            declarations = sorted(
                [*match_declarations(_selector_names(element)), *inline],
                key=lambda decl: decl[0],
            )
            element.declared = {name: value for _, name, value in declarations}


class _Stylesheet:
    def __init__(self, styles: list[Element]):
        # Index each rule by one of its simple selectors, so an element is checked against few irrelevant rules.
        self.rules: dict[str, dict[tuple, tuple]] = defaultdict(dict)
        for order, (
            selector,
            is_unconditional,
            (name, value, is_important),
        ) in enumerate(_rules(styles)):
            subject = _COMBINATOR.split(selector)[-1]
            parts = [
                part if part[0] in ".#" else part.lower()
                for part in _NAME.findall(subject)
            ]
            priority = (
                is_important,
                False,
                subject.count("#"),
                subject.count("."),
                len(parts),
                order,
            )
            self.rules[min(parts, default="*")][
                frozenset(parts), name, is_unconditional, is_important
            ] = (priority, value)

    def offers(self, selector_names: frozenset[str]) -> list[tuple[tuple, str, str]]:
        """Return (priority, property, value) for each declaration applying to an element with these selector names."""
        declarations, overridable = [], set()
        for key in selector_names:
            for (required, name, is_unconditional, _), (
                priority,
                value,
            ) in self.rules.get(key, {}).items():
                if required <= selector_names and is_unconditional:
                    declarations.append((priority, name, value))
                elif required and required <= selector_names:
                    overridable |= {
                        (name, hiding_value) for hiding_value in HIDING_VALUES[name]
                    }
        return [decl for decl in declarations if decl[1:] not in overridable]


def _rules(styles: list[Element]) -> Iterator[tuple[str, bool, tuple[str, str, bool]]]:
    """Yield (selector, is_unconditional, declaration) tuples, skipping conditional declarations that hide text."""
    for style in styles:
        source = "".join(child for child in style.children if isinstance(child, str))
        preludes = [f"@media {style.attributes.get('media') or ''}"]
        for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", source)):
            if brace == "{":
                preludes.append(text.rpartition(";")[2].strip())
            elif len(preludes) > 1:
                # Attribute selectors and pseudo-classes can contain commas, so replace them with a colon first.
                selectors = _CONDITION.sub(":", preludes.pop()).split(",")
                declarations = _parse_declarations(text)
                for selector in (
                    filter(None, map(str.strip, selectors)) if declarations else ()
                ):
                    is_unconditional = bool(
                        _PLAIN_SELECTOR.fullmatch(selector)
                    ) and all(map(_is_unconditional_media, preludes))
                    for name, value, is_important in declarations:
                        if is_unconditional or value not in HIDING_VALUES[name]:
                            yield selector, is_unconditional, (
                                name,
                                value,
                                is_important,
                            )


def _is_unconditional_media(prelude: str) -> bool:
    return prelude.lower().removeprefix("@media").strip() in _UNCONDITIONAL_MEDIA


def _parse_declarations(block: str) -> list[tuple[str, str, bool]]:
    """Parse the supported declarations in a block into (property, value, is_important) tuples."""
    pairs = (
        map(str.strip, declaration.partition(":"))
        for declaration in block.lower().split(";")
    )
    latest = {
        (name, "!" in value): value
        for name, _, value in pairs
        if name in HIDING_VALUES and value
    }
    return [
        (name, value.partition("!")[0].strip(), is_important)
        for (name, is_important), value in latest.items()
    ]


def _selector_names(element: Element) -> frozenset[str]:
    classes = (element.attributes.get("class") or "").split()
    return frozenset(
        [
            "*",
            element.tag,
            f"#{element.attributes.get('id') or ''}",
            *(f".{name}" for name in classes),
        ]
    )


def _iter_elements(root: Element) -> Iterator[Element]:
    """Yield elements in document order, skipping the contents of inert elements, whose styles browsers ignore."""
    stack = [root]
    while stack:
        yield (element := stack.pop())
        if element.tag not in _INERT_TAGS:
            stack += [
                child
                for child in reversed(element.children)
                if not isinstance(child, str)
            ]
