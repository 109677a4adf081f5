"""Match a page to its host's wrapper and build a tree of regions annotated with host-level statistics."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from embedmill.llm.html_blocks import TEXT, Node, Page
from embedmill.llm.html_names import (
    ARTICLE_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADINGS,
    BoilerplateSignal,
)
from embedmill.llm.slots import text_key
from embedmill.llm.wrappers import Term, match

SECTION_HEADINGS = {"h1", "h2", "h3"}

_LANDMARKS = {"article", "main"}
_PROSE_TAGS = HEADINGS | {TEXT, "blockquote", "dl", "figure", "ol", "p", "pre", "ul"}
_ITEM_TAGS = {"blockquote", "dd", "li"}
_LINK_SHARE = 0.75
# A slot is boilerplate if its ratio of distinct texts to articles is below this threshold.
_BOILERPLATE_NOVELTY = 1 / 3
_MAX_BYLINE_CHARS = 40
# Weight multipliers for repeated containers (such as comments and teasers), containers missing from
# some pages, and static template text.
_RECORD_DISCOUNT = 0.25
_OPTIONAL_DISCOUNT = 0.5
_TEMPLATE_DISCOUNT = 0.01


@dataclass(slots=True, eq=False)
class Region:
    """An HTML element or text block and its matching wrapper `term`.

    `chars` is the average content length of the region's slots across the host's pages, so a page with a very
    short article is handled like any other. `weight` is `chars` after discounts, and `block_chars` is the
    largest average block length among those slots. Running text is a repeated group of variable paragraphs.
    `core` holds the child regions after unwrapping single-child containers and skipping their headings.
    """

    node: Node
    term: Term
    begins_turn: bool
    outer_tag: str
    parts: list["Region"] = field(default_factory=list)
    first_blocks: list["Region"] = field(default_factory=list)
    core: list["Region"] = field(default_factory=list)
    is_furniture: bool = False
    is_constant: bool = False
    is_link: bool = False
    varies: bool = False
    chars: float = 0
    weight: float = 0
    block_chars: float = 0
    has_title: bool = False
    has_landmark: bool = False
    has_running_text: bool = False

    @property
    def is_box(self) -> bool:
        return self.node.tag not in _PROSE_TAGS

    @property
    def heading(self) -> str | None:
        """The tag of the region's leading heading, if any."""
        return tag if (tag := self.first_blocks[0].outer_tag) in HEADINGS else None

    def blocks(self) -> Iterator["Region"]:
        stack = [self]
        while stack:
            if (region := stack.pop()).node.tag == TEXT:
                yield region
            stack += reversed(region.parts)

    @property
    def has_records(self) -> bool:
        """Whether the region has repeated containers with child elements, such as comments or teasers."""
        return any(
            child.begins_turn
            and child.node.tag in ("div", "li")
            and _has_child_elements(child)
            for child in self.core
        )

    def is_thread(self, in_article: bool) -> bool:
        """Return whether the region is a comment thread: optional headings, then repeated byline/body records.

        Inside an article, list items and subheadings are article structure and do not start a comment.
        """
        records = []
        start_tags = {"div"} if in_article else {"div", "li", *HEADINGS}
        for child in self.core:
            if child.begins_turn and child.node.tag in start_tags:
                records.append([])
            if records:
                records[-1] += child.first_blocks
            elif child.node.tag not in HEADINGS:
                return False
        title_tags = HEADINGS if in_article else SECTION_HEADINGS
        return bool(records) and all(
            len(record) > 1 and _is_author_byline(*record[:2], title_tags)
            for record in records
        )


def _is_author_byline(byline: Region, body: Region, title_tags: set[str]) -> bool:
    is_short = (
        len(byline.node.text) <= _MAX_BYLINE_CHARS
        and byline.block_chars < body.block_chars
    )
    is_name = byline.term.slot.page_chars > 0 and not byline.node.text.endswith("?")
    return (
        is_short
        and is_name
        and byline.term is not body.term
        and byline.outer_tag not in title_tags
    )


def _has_child_elements(region: Region) -> bool:
    return any(child.node.tag != TEXT for child in region.parts)


def read_regions(page: Page, terms: dict[int, Term]) -> Region:
    """Build the page's region tree, prune explicitly marked boilerplate, and return the root."""
    regions, landmarks = [], []
    for node_index, (node, term_match) in enumerate(zip(page, match(page, terms))):
        parent = page[node.parent]
        is_in_item = parent.tag == "p" and page[parent.parent].tag in _ITEM_TAGS
        regions.append(
            region := Region(
                node, *term_match, page[parent.parent].tag if is_in_item else parent.tag
            )
        )
        landmark = landmarks[node.parent] if node_index else None
        landmarks.append(node.tag if node.tag in _LANDMARKS else landmark)
        region.is_furniture = _is_boilerplate(page, node_index, landmark)
        if node_index:
            regions[node.parent].parts.append(region)
    _assign_block_weights([region for region in regions if region.node.tag == TEXT])
    bottom_up = [region for region in reversed(regions) if region.node.tag != TEXT]
    for region in bottom_up:
        _summarize(region)
    page_weight = regions[0].weight
    titles = [
        region.first_blocks[0]
        for region in bottom_up
        if region.node.tag == "h1" and region.has_title
    ]
    is_title_known = len(titles) == 1 and titles[0].term.slot.is_shared
    for region in bottom_up:
        region.is_furniture = region.is_furniture and not _is_content_wrapper(
            region, page_weight, is_title_known
        )
        region.parts = [
            child
            for child in region.parts
            if child.first_blocks and not child.is_furniture
        ]
        _summarize(region)
    return regions[0]


def _is_boilerplate(page: Page, node_index: int, landmark: str | None) -> bool:
    """Detect boilerplate, including nested articles (reader comments) but not an article's own header."""
    node = page[node_index]
    if node.marking < BoilerplateSignal.ANCHOR:
        return node.tag == landmark == "article"
    tag, *words = node.label.split(".")
    heading = (
        page[node_index + 2].text
        if node.marking == BoilerplateSignal.ANCHOR
        and page[node_index + 1].tag in HEADINGS
        else ""
    )
    if BOILERPLATE_WORDS.intersection(words, re.findall(r"\w+", heading.lower())):
        return False
    is_header = (BOILERPLATE_TAGS | BOILERPLATE_WORDS).intersection([tag, *words]) == {
        "header"
    }
    return not (is_header and (landmark or ARTICLE_WORDS.intersection(words)))


def _is_content_wrapper(
    region: Region, page_weight: float, is_title_known: bool
) -> bool:
    """Return whether a region marked as boilerplate wraps the article, such as a page-wide form.

    A header belongs to the article if it contains the only title known to vary across the host's pages.
    """
    if is_title_known and region.has_title and "header" in region.node.label.split("."):
        return True
    is_page_form = region.node.tag == "form" and any(
        child.is_furniture or child.has_landmark for child in region.parts
    )
    return (region.has_title or is_page_form) and 2 * region.weight > page_weight


def _assign_block_weights(blocks: list[Region]) -> None:
    """Distribute each slot's average character count evenly across its variable text blocks on this page."""
    slots = {id(block.term): block.term.slot for block in blocks}
    constants = {term_id: set(slot.constants) for term_id, slot in slots.items()}
    for block in blocks:
        slot, text = block.term.slot, block.node.text
        block.first_blocks = [block]
        block.is_constant = (
            bool(slot.constants) and text_key(text) in constants[id(block.term)]
        )
        block.varies = not block.is_constant and slot.novelty >= _BOILERPLATE_NOVELTY
        is_mostly_links = (
            slot.link_share > _LINK_SHARE and 2 * block.node.link_chars > len(text)
        )
        block.is_link = is_mostly_links and block.outer_tag not in HEADINGS
    blocks_per_slot = Counter(id(block.term) for block in blocks if block.varies)
    for block in blocks:
        if block.varies and not block.is_link:
            block.chars = block.weight = (
                block.term.slot.page_chars / blocks_per_slot[id(block.term)]
            )
            block.block_chars = block.term.slot.block_chars
        elif not block.is_link:
            block.weight = _TEMPLATE_DISCOUNT * len(block.node.text)


def _summarize(region: Region) -> None:
    tag = region.node.tag
    wrapper_part = region.term.part
    region.chars = region.weight = region.block_chars = 0
    region.has_title, region.has_landmark, region.has_running_text = (
        False,
        tag in _LANDMARKS,
        False,
    )
    for child in region.parts:
        region.chars += child.chars
        region.weight += child.weight
        region.block_chars = max(region.block_chars, child.block_chars)
        region.has_title |= child.has_title
        region.has_landmark |= child.has_landmark
        is_paragraph = (
            child.node.tag in ("p", TEXT)
            and child.term.part.is_repeated
            and child.chars > 0
        )
        region.has_running_text |= child.has_running_text or is_paragraph
    region.first_blocks = [
        block for child in region.parts[:2] for block in child.first_blocks
    ][:2]
    non_headings = [child for child in region.parts if child.node.tag not in HEADINGS]
    region.core = (
        non_headings[0].core
        if len(non_headings) == 1 and not non_headings[0].term.part.is_repeated
        else region.parts
    )
    region.varies = any(child.varies for child in region.parts)
    region.has_title |= tag == "h1" and region.varies
    if region.is_box and not (region.has_title or region.has_landmark):
        if wrapper_part.is_repeated and _has_child_elements(region):
            region.weight = min(region.weight, _RECORD_DISCOUNT * region.chars)
        elif wrapper_part.is_optional:
            region.weight = min(region.weight, _OPTIONAL_DISCOUNT * region.chars)
