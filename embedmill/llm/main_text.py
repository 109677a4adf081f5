"""Extract a page's article text from the variable slots of its matching wrapper."""

import re
from collections.abc import Iterable
from itertools import takewhile

from embedmill.llm.html_blocks import Page
from embedmill.llm.html_names import CONTENT_TAGS, HEADINGS, BoilerplateSignal
from embedmill.llm.regions import SECTION_HEADINGS, Region, read_regions
from embedmill.llm.wrappers import Term

# Fraction of a region's weight that parts need to qualify as the article, without and with the title.
_DOMINANT_SHARE = 0.6
_TITLED_SHARE = 0.2
# Blocks at least this long count as paragraphs, regardless of the length of the article's other blocks.
_PARAGRAPH_CHARS = 150
# A slot's constant text is a notice if its total length is below this fraction of the slot's typical paragraph.
_NOTICE_SHARE = 2 / 3
_MENU_ITEM_WORDS = 2
_LABEL_WORDS = 4

_INSERT_TAGS = {"div", "section"}
# Text in these tags is structured content, even when it is identical on every page.
_CELL_TAGS = CONTENT_TAGS | {"legend", "li", "summary"}
# Captions that identify a container as boilerplate.
_INSERT_CAPTION = re.compile(
    r"[\W\d]*+(?:ads?|advert(?:isement)?s?|sponsored(?: content| links)?|(?:reader |user )?comments?|replies"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories))[\W\d]*+",
    re.IGNORECASE,
)


def extract_article_text(page: Page, terms: dict[int, Term]) -> str:
    """Return the page's article text, one block per line."""
    region = root = read_regions(page, terms)
    while region and region.node.tag != "article":
        region = _narrow_to_body(region)
    _drop_inline_boilerplate(root)
    blocks = _drop_notices(_drop_menus(root.blocks()))
    return "\n".join(block.node.text for block in blocks)


def _narrow_to_body(region: Region) -> Region | None:
    """Prune a region in place to the article body and adjacent content; return the next part to visit, if any."""
    if (body := _find_body(region)) is None:
        return None
    parts = region.parts
    idx = region.parts.index(body)
    title_idx = None if body.has_title else _find_title(parts[:idx], body)
    landmark_weight = sum(part.weight for part in parts if part.has_landmark)
    is_main_landmark = body.has_landmark and (
        body.has_title or body.weight >= _DOMINANT_SHARE * landmark_weight
    )
    is_confirmed = is_main_landmark or body.has_title
    first = (
        title_idx
        if title_idx is not None
        else (
            idx
            if is_confirmed
            else idx - _count_article_siblings(reversed(parts[:idx]), body)
        )
    )
    last = (
        idx
        if is_main_landmark
        else idx + _count_article_siblings(parts[idx + 1 :], body)
    )
    # A container that starts with the title and holds several article parts is the article's own container.
    if (
        region.node.tag
        and not is_main_landmark
        and first < last
        and parts[first].has_title
        and parts[first].term.place == 0
    ):
        last += len(
            list(takewhile(lambda part: not part.has_records, parts[last + 1 :]))
        )
    selected = parts[first : last + 1]
    if (
        not is_confirmed
        and title_idx is None
        and sum(part.weight for part in selected) <= _DOMINANT_SHARE * region.weight
    ):
        return None
    region.parts = selected
    return (
        body
        if is_confirmed or len(selected) == 1 and not body.term.part.is_repeated
        else None
    )


def _find_body(region: Region) -> Region | None:
    """Find the container with the title and body text, an article landmark, or the highest weight.

    Returns None if the region itself is the article.
    """
    containers = [part for part in region.parts if part.is_box]
    min_weight = _TITLED_SHARE * region.weight
    titled = [part for part in region.parts if part.has_title]
    landmarks = [
        part
        for part in containers
        if part.has_landmark and (part.weight >= min_weight or not titled)
    ]
    has_direct_title = any(not part.is_box for part in titled)
    title_in_header = titled == region.parts[:1] and any(
        _is_header(part) for part in titled
    )
    if (
        len(titled) == 1
        and not (has_direct_title or _is_header(titled[0]))
        and titled[0].weight >= min_weight
    ):
        return titled[0]
    if len(landmarks) == 1:
        return landmarks[0]
    if has_direct_title or title_in_header or len(titled) > 1 or not containers:
        return None
    best = max(landmarks or containers, key=lambda part: part.weight)
    non_containers = [part for part in region.parts if not part.is_box]
    starts_with_heading = (
        region.parts[0].node.tag in SECTION_HEADINGS and region.parts[0].varies
    )
    return (
        None
        if starts_with_heading
        or best.weight <= sum(part.weight for part in non_containers)
        else best
    )


def _is_header(part: Region) -> bool:
    return len(part.first_blocks) == 1 or "header" in part.node.label.split(".")


def _find_title(preceding: list[Region], body: Region) -> int | None:
    """Return the index of the part with the body's title: the last variable `h1`, or else a preceding heading.

    A container with only an `h1` may hold the site name. If the body already has a landmark and a heading,
    that `h1` is accepted only when its slot is shared.
    """
    for idx, part in reversed(list(enumerate(preceding))):
        if part.has_title:
            may_be_site_name = (
                part.is_box
                and len(part.first_blocks) == 1
                and not part.first_blocks[0].term.slot.is_shared
            )
            return (
                None if may_be_site_name and body.has_landmark and body.heading else idx
            )
    n_non_containers = len(
        list(takewhile(lambda part: not part.is_box, reversed(preceding)))
    )
    for idx in range(len(preceding) - n_non_containers, len(preceding)):
        if preceding[idx].node.tag in HEADINGS - {"h1"}:
            return idx
    starts_with_title = (
        preceding
        and preceding[-1].heading in SECTION_HEADINGS
        and preceding[-1].first_blocks[0].varies
    )
    return len(preceding) - 1 if starts_with_title and not body.heading else None


def _count_article_siblings(siblings: Iterable[Region], body: Region) -> int:
    """Count the `siblings` on one side of the body that fall within the article."""
    n_included = 0
    for distance, part in enumerate(siblings, 1):
        if part.has_title or part.is_thread(in_article=False):
            break
        if _continues_body(part, body):
            n_included = distance
    return n_included


def _continues_body(part: Region, body: Region) -> bool:
    """Return whether a part is in the same repeated wrapper group as the body or holds similar content."""
    part_pattern = part.term.part
    body_pattern = body.term.part
    if (
        part_pattern.is_repeated
        and body_pattern.is_repeated
        and part_pattern.group == body_pattern.group
        and not body.has_title
    ):
        return True
    has_paragraphs = (
        part.block_chars >= min(body.block_chars / 2, _PARAGRAPH_CHARS)
        or part.has_running_text
    )
    if (
        not (has_paragraphs or 2 * part.chars >= body.chars)
        or not part.chars
        or _is_caption(part.first_blocks[0])
    ):
        return False
    if part.has_records:
        return (
            part.chars > (1 + body.has_running_text) * body.chars
            and not part.first_blocks[0].is_constant
        )
    is_complete = body.has_running_text and (body.has_title or body.heading)
    if (
        not is_complete
        or not part.is_box
        or part.node.tag == "section"
        or part.heading == "h2"
    ):
        return True
    # Do not extend an already complete article into a container that other pages lack.
    return (
        part.has_running_text
        and not part.node.marking
        and part_pattern.is_optional <= body_pattern.is_optional
    )


def _drop_inline_boilerplate(article: Region) -> None:
    """Remove ads, notices and comments that cannot be identified by the names in their markup."""
    blocks = list(article.blocks())
    total_chars = sum(block.chars for block in blocks)
    has_template = _has_template(blocks)

    def is_boilerplate(container: Region, is_last: bool) -> bool:
        has_signal = container.node.marking > BoilerplateSignal.NONE
        if (
            container.has_title
            or container.node.tag not in _INSERT_TAGS
            and not has_signal
        ):
            return False
        if _is_caption(container.first_blocks[0]):
            return container.chars <= (1 - _TITLED_SHARE) * total_chars
        if not container.varies:
            is_label = len(container.first_blocks) == 1 and not _is_sentence(
                container.first_blocks[0]
            )
            return has_template and (has_signal or not is_label)
        is_teaser = (
            has_signal
            and container.first_blocks[-1].is_link
            and container.block_chars < _PARAGRAPH_CHARS / 2
        )
        return 2 * container.chars < total_chars and (
            is_teaser
            or (is_last or has_signal)
            and container.is_thread(in_article=True)
        )

    stack = [article]
    while stack:
        region = stack.pop()
        region.parts = [
            part
            for part in region.parts
            if not is_boilerplate(part, part is region.parts[-1])
        ]
        stack += (part for part in region.parts if part.is_box)


def _has_template(blocks: list[Region]) -> bool:
    """Return whether text shared by the host's pages comes from a template rather than revisions of one article."""
    shared = [
        block
        for block in blocks
        if not block.varies and not block.is_link and _is_sentence(block)
    ]
    slots = (block.term.slot for block in shared)
    has_paragraphs = any(
        0 < _NOTICE_SHARE * slot.block_chars <= slot.constant_chars for slot in slots
    )
    return not has_paragraphs and sum(len(block.node.text) for block in shared) < sum(
        block.chars for block in blocks
    )


def _drop_menus(blocks: Iterable[Region]) -> list[Region]:
    """Drop links common to all pages, single-word links with no heading, and links under a boilerplate caption."""
    filtered, last_non_link = [], None
    for block in blocks:
        if not block.is_link:
            filtered.append(last_non_link := block)
        elif last_non_link and _is_caption(last_non_link):
            if filtered and filtered[-1] is last_non_link:
                filtered.pop()
        elif block.varies and (
            block.term.slot.block_words >= _MENU_ITEM_WORDS
            or last_non_link
            and last_non_link.heading
        ):
            filtered.append(block)
    return filtered


def _drop_notices(blocks: list[Region]) -> list[Region]:
    """Drop sentences common to all articles, keeping shared headings and labels that introduce content."""
    if not _has_template(blocks):
        return blocks
    content_indices = [idx for idx, block in enumerate(blocks) if not block.is_constant]
    start = content_indices[0] if blocks[content_indices[0]].outer_tag == "h1" else 0

    def is_notice(idx: int, block: Region) -> bool:
        is_outside = (
            idx < start
            or idx > content_indices[-1]
            and block.outer_tag not in _CELL_TAGS - HEADINGS
        )
        return block.is_constant and (
            is_outside or _is_sentence(block) or _is_caption(block)
        )

    return [block for idx, block in enumerate(blocks) if not is_notice(idx, block)]


def _is_sentence(block: Region) -> bool:
    text = block.node.text
    return block.outer_tag not in _CELL_TAGS and (
        text.count(" ") >= _LABEL_WORDS or " " in text and text[-1] in ".!?"
    )


def _is_caption(block: Region) -> bool:
    return bool(_INSERT_CAPTION.fullmatch(block.node.text))
