"""Wrapper induction: infer union-free regular expressions that describe a host's pages (Crescenzi et al., 2001).

A wrapper starts as the token stream of one page and is aligned with each subsequent page. On a
mismatch, it is generalized just enough to match both:

- a tag present on only one side becomes optional, `( )?`;
- a tag seen earlier in the wrapper closes a repeated group, `( )+`;
- text that varies becomes a slot, `#text`, while text shared by all pages stays constant.

Labels are unique among the parts of an element, so neither alignment nor matching backtracks. Each
element is identified by a hash of the labels on its path. A wrapper is therefore a flat table whose
elements can be aligned independently, without recursive traversal.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import xxhash

from embedmill.llm.html_blocks import TEXT, Page
from embedmill.llm.html_names import HEADINGS, strip_label_names
from embedmill.llm.slots import Slot, SlotSums, text_key

ROOT = 0

# These tags are ambiguous without a class or id, so they are distinguished by their leading content.
_GENERIC_LABELS = {"div", "section", "table", "td", "tr"}
_LOOKAHEAD = 2
_START, _END = "<", ">"


class Part(NamedTuple):
    """A child label within an element. Consecutive parts with the same nonzero `group` repeat together.

    Groups also form when pages only differ in part order; `is_repeated` marks repetition within a single page.
    """

    label: str
    group: int = 0
    is_optional: bool = False
    is_repeated: bool = False


class Term(NamedTuple):
    """A wrapper's entry for one path: its `part`, its position in the parent (`place`) and an optional text `slot`."""

    part: Part
    place: int = 0
    slot: Slot | None = None


def align(sequences: Iterable[Sequence[Part]]) -> tuple[Part, ...]:
    """Align `sequences` of parts by generalizing the first at each mismatch until it matches them all."""
    successors = {_START: _END}
    transitions = set()
    optional = set()
    repeated = set()
    for parts in sequences:
        labels = [_START, *(part.label for part in parts)]
        for prev, label in pairwise(dict.fromkeys(labels)):
            if label not in successors:
                successors[label], successors[prev] = successors[prev], label
        transitions.update(pairwise([*labels, _END]))
        for group, members in groupby(parts, attrgetter("group")):
            if group:
                members = list(members)
                transitions.add((members[-1].label, members[0].label))
        optional.update(part.label for part in parts if part.is_optional)
        repeated.update(part.label for part in parts if part.is_repeated)

    order = list(
        accumulate(successors, lambda label, _: successors[label], initial=_START)
    )
    pos = {label: index for index, label in enumerate(order)}
    groups, is_skipped = _resolve_groups_and_skips(
        [(pos[prev], pos[label]) for prev, label in transitions], len(order)
    )
    specs = zip(order[1:-1], groups[1:], is_skipped[1:])
    return tuple(
        Part(label, group, skipped or label in optional, label in repeated)
        for label, group, skipped in specs
    )


def _resolve_groups_and_skips(
    transitions: list[tuple[int, int]], size: int
) -> tuple[list[int], list[bool]]:
    """Return each position's group start, derived from backward `transitions`, and whether any transition skips it."""
    groups = [0] * size
    group_ends = {}
    start = 0
    end = 0
    for first, last in sorted(
        (target, source) for source, target in transitions if target <= source
    ):
        start = start if first <= end else first
        for index in range(max(first, end), last + 1):
            groups[index] = start
        end = group_ends[start] = max(end, last)
    skip_deltas = [0] * (size + 1)
    for source, target in transitions:
        wraparound_ranges = [
            (source + 1, group_ends.get(groups[source], 0) + 1),
            (groups[target], target),
        ]
        for first, stop in (
            wraparound_ranges if target <= source else [(source + 1, target)]
        ):
            skip_deltas[first] += 1
            skip_deltas[stop] -= 1
    return groups, [count > 0 for count in accumulate(skip_deltas)]


def hash_path(parent: int, label: str) -> int:
    """Hash the path formed by appending `label` to `parent`. The result fits in a signed long."""
    return xxhash.xxh64_intdigest(label.encode(), parent) >> 1


def part_labels(page: Page) -> list[str]:
    """Return the label used to align each node of a page."""
    labels = [node.label for node in page]
    for _ in range(_LOOKAHEAD):
        pairs = zip(page, [*labels[1:], ""])
        labels = [
            f"{node.label}/{suffix}" if node.label in _GENERIC_LABELS else node.label
            for node, suffix in pairs
        ]
    return labels


class Outline:
    """The structure of a page: its node `paths` and the element `expressions` inferred from that page alone."""

    def __init__(self, page: Page) -> None:
        self.paths, children = [ROOT], defaultdict(list)
        for node, label in zip(page[1:], part_labels(page)[1:]):
            self.paths.append(hash_path(self.paths[node.parent], label))
            children[node.parent].append(label)
        sequences = defaultdict(dict)
        for parent, labels in children.items():
            sequences[self.paths[parent]][tuple(labels)] = None
        self.expressions = {
            path: _infer_page_expression(tuple(variants))
            for path, variants in sequences.items()
        }

    def layout(self, host: str) -> int:
        """Return a layout hash shared by pages of a host that need the same wrapper terms."""
        return hash_path(ROOT, repr((host, list(self.expressions.values()))))


@lru_cache(maxsize=1024)
def _infer_page_expression(sequences: tuple[tuple[str, ...], ...]) -> tuple[Part, ...]:
    parts = align([Part(label) for label in labels] for labels in sequences)
    return tuple(part._replace(is_repeated=part.group > 0) for part in parts)


@dataclass
class Wrapper:
    """Element `expressions` (parents before children) and aggregates for text `slots`, both keyed by path."""

    expressions: dict[int, tuple[Part, ...]] = field(default_factory=dict)
    slots: dict[int, SlotSums] = field(default_factory=dict)

    @classmethod
    def of(cls, *pages: Page) -> "Wrapper":
        wrapper = cls()
        for page in pages:
            wrapper.add_page(page, Outline(page))
        return wrapper

    def add_page(self, page: Page, outline: Outline) -> None:
        """Generalize this wrapper to also match `page`."""
        blocks = defaultdict(list)
        article = _article_identity(page)
        for node, path in zip(page, outline.paths):
            if node.tag == TEXT:
                blocks[path].append(node)
        self.merge(
            Wrapper(
                outline.expressions,
                {path: SlotSums.of(nodes, article) for path, nodes in blocks.items()},
            )
        )

    def merge(self, other: "Wrapper") -> None:
        """Generalize this wrapper to also match everything that `other` matches."""
        for path, parts in other.expressions.items():
            if (existing := self.expressions.setdefault(path, parts)) != parts:
                self.expressions[path] = align([existing, parts])
        for path, sums in other.slots.items():
            self.slots[path] = (
                self.slots[path].plus(sums) if path in self.slots else sums
            )

    def names(self) -> set[str]:
        """Return the labels in this wrapper that are qualified by a class or id."""
        labels = (
            label
            for parts in self.expressions.values()
            for part in parts
            for label in part.label.split("/")
        )
        return {
            label for label in labels if label not in (TEXT, strip_label_names(label))
        }

    def without_names(self, names: Collection[str]) -> tuple["Wrapper", dict[int, int]]:
        """Return a copy of this single-page wrapper with `names` reduced to bare tags, and an old-to-new path map."""
        generalized, remap = Wrapper(), {ROOT: ROOT}
        for path, parts in self.expressions.items():
            renamed = [
                part._replace(label=_without_names(part.label, names)) for part in parts
            ]
            remap |= {
                hash_path(path, old.label): hash_path(remap[path], new.label)
                for old, new in zip(parts, renamed)
            }
            aligned = tuple(
                part._replace(is_repeated=part.group > 0) for part in align([renamed])
            )
            generalized.merge(Wrapper({remap[path]: aligned}))
        for path, sums in self.slots.items():
            if existing := generalized.slots.get(remap[path]):
                sums = sums.plus(existing)._replace(
                    pages=1, constants=sorted({*sums.constants, *existing.constants})
                )
            generalized.slots[remap[path]] = sums
        return generalized, remap

    def terms(self) -> dict[int, Term]:
        """Return the terms needed to match pages, keyed by path."""
        slots = {path: sums.summary() for path, sums in self.slots.items()}
        terms = {}
        for parent, parts in self.expressions.items():
            paths = (hash_path(parent, part.label) for part in parts)
            terms |= {
                path: Term(parts[index], index, slots.get(path))
                for index, path in enumerate(paths)
            }
        return terms

    def expression(self, *pages: Page) -> str:
        """Render the wrapper, e.g. `<ul>(<li>#text</li>)+</ul>(<p>Thanks</p>)?`, taking constant text from `pages`."""
        text_by_key = {
            text_key(node.text): node.text for page in pages for node in page
        }
        rendered = {}
        for path, sums in self.slots.items():
            is_constant = len(sums.constants) == 1 and sums.blocks == sums.pages
            rendered[path] = (
                text_by_key.get(sums.constants[0], TEXT) if is_constant else TEXT
            )

        def render_part(parent: int, part: Part) -> str:
            inner = rendered.pop(hash_path(parent, part.label))
            markup = (
                inner if part.label == TEXT else f"<{part.label}>{inner}</{part.label}>"
            )
            return f"({markup})?" if part.is_optional else markup

        for path, parts in reversed(self.expressions.items()):
            groups = groupby(parts, attrgetter("group"))
            fragments = (
                (group, "".join(render_part(path, part) for part in members))
                for group, members in groups
            )
            rendered[path] = "".join(
                f"({fragment})+" if group else fragment for group, fragment in fragments
            )
        return rendered.get(ROOT, "")


def match(page: Page, terms: dict[int, Term]) -> Iterator[tuple[Term, bool]]:
    """Match a page against wrapper `terms`, yielding each node's term and whether it starts a group repetition."""
    paths = [ROOT]
    last_terms = {}
    root = Term(Part(""))
    yield root, False
    for node, label in zip(page[1:], part_labels(page)[1:]):
        paths.append(hash_path(paths[node.parent], label))
        term = terms[paths[-1]]
        prev_term = last_terms.get(node.parent, root)
        last_terms[node.parent] = term
        yield term, term.part.is_repeated and (
            term.part.group != prev_term.part.group or term.place <= prev_term.place
        )


def _without_names(label: str, names: Collection[str]) -> str:
    return "/".join(
        strip_label_names(name) if name in names else name for name in label.split("/")
    )


def _article_identity(page: Page) -> str:
    """Return an article's deduplication key: its title and headings, falling back to its longest text."""
    headings = [
        node.text
        for node in page
        if node.tag == TEXT and page[node.parent].tag in HEADINGS
    ]
    return "".join([page[0].text, *headings]) or max(
        (node.text for node in page), key=len
    )
