"""Parse and apply the subset of a page's CSS that affects its visible text.

Supports tag, class, id and attribute selectors, with descendant and child combinators.
Pseudo-classes, sibling combinators and nested rules such as media queries are skipped, because they
apply conditionally or need more context than an element's ancestors.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from sluiceway.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)[^;!]*(!\s*important)?"
)
_CONDITION = r"""([.#])([\w-]++)|\[([\w-]++)(?:=["']?([\w-]*+)["']?)?\]"""
_SELECTOR_STEP = re.compile(
    rf"\s*+(>?)\s*+(?=[^\s>])(\*|[\w-]*+)((?:{_CONDITION})*+)(?![^\s>])"
)


class _Declaration(NamedTuple):
    """A CSS declaration. For each property, the one that sorts last takes precedence."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    order: int
    name: str
    value: str


@dataclass(frozen=True, eq=False)
class Step:
    """One compound selector in a selector chain. The last step holds the rule's declarations."""

    tag: str
    classes: frozenset[str]
    attributes: list[tuple[str, str]]
    is_child: bool
    following: "Step | None"
    declarations: list[_Declaration]

    def fits(self, element: Element, classes: list[str]) -> bool:
        """Return whether ``element``, with the given ``classes``, matches this step."""
        attrs = element.attributes
        return (
            self.tag in ("", element.tag)
            and self.classes.issubset(classes)
            and all(
                name in attrs and value in ("", attrs[name])
                for name, value in self.attributes
            )
        )


class StyleSheet:
    """CSS rules parsed from ``sheets``, applied by importance, specificity, then source order."""

    def __init__(self, sheets: list[str]):
        self._first_steps: dict[str, list[Step]] = defaultdict(list)
        for order, (selector, body) in enumerate(_rules(sheets)):
            if step := _parse_selector(selector, body, order):
                key = min((f".{name}" for name in step.classes), default=step.tag)
                element_id = dict(step.attributes).get("id")
                self._first_steps[f"#{element_id}" if element_id else key].append(step)

    def apply(
        self, element: Element, pending: frozenset[Step]
    ) -> tuple[dict[str, str], frozenset[Step]]:
        """Return the style of ``element`` and the pending selector steps for its children.

        ``pending`` comes from the parent and holds the next step of each selector that the
        element's ancestors have partially matched.
        """
        attributes = element.attributes
        if not self._first_steps and "style" not in attributes:
            return {}, pending
        classes = attributes.get("class", "").split()
        keys = [
            "",
            element.tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in classes),
        ]
        candidates = [
            *pending,
            *(step for key in keys for step in self._first_steps.get(key, ())),
        ]
        matched = [step for step in candidates if step.fits(element, classes)]
        declarations = [decl for step in matched for decl in step.declarations]
        declarations += _parse_declarations(attributes.get("style", ""), True, (), 0)
        descendant_steps = [step for step in pending if not step.is_child]
        return (
            {
                decl.name: decl.value
                for decl in sorted(declarations, key=lambda decl: decl[:4])
            },
            frozenset(
                descendant_steps
                + [step.following for step in matched if step.following]
            ),
        )


def _rules(sheets: list[str]) -> Iterator[tuple[str, str]]:
    """Yield (selector, declaration block) for top-level rules that set a supported property."""
    for sheet in sheets:
        depth, selectors = 0, ""
        for text, brace in re.findall(r"([^{}]*)([{}]|\Z)", _COMMENT.sub("", sheet)):
            if brace == "}" and depth == 1 and _DECLARATION.search(text.lower()):
                yield from (
                    (sel.strip(), text)
                    for sel in selectors.rpartition(";")[2].split(",")
                )
            selectors = text if brace == "{" else ""
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _parse_selector(selector: str, body: str, order: int) -> Step | None:
    """Parse ``selector`` into linked steps and return the first, or None if it is unsupported."""
    parts, pos = [], 0
    while pos < len(selector):
        if not (match := _SELECTOR_STEP.match(selector, pos)):
            return None
        tag, conditions = match[2].strip("*").lower(), re.findall(_CONDITION, match[3])
        parts.append((match[1] == ">", tag, conditions))
        pos = match.end()

    prefixes = [prefix for *_, conditions in parts for prefix, *_ in conditions]
    specificity = (
        prefixes.count("#"),
        len(prefixes),
        sum(bool(tag) for _, tag, _ in parts),
    )
    step = None
    declarations = _parse_declarations(body, False, specificity, order)
    for is_child, tag, conditions in reversed(parts):
        classes = frozenset(name for prefix, name, *_ in conditions if prefix == ".")
        attributes = [("id", name) for prefix, name, *_ in conditions if prefix == "#"]
        attributes += [
            (name.lower(), value) for prefix, _, name, value in conditions if not prefix
        ]
        step = Step(tag, classes, attributes, is_child, step, declarations)
        declarations = []
    return step


def _parse_declarations(
    body: str, inline: bool, specificity: tuple[int, ...], order: int
) -> list[_Declaration]:
    return [
        _Declaration(bool(important), inline, specificity, order, name, value)
        for name, value, important in _DECLARATION.findall(body.lower())
    ]
