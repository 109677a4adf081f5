"""Label HTML elements and detect boilerplate from their tag, class, id and role."""

import re
import string
from enum import IntEnum
from functools import lru_cache

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Standard HTML block elements. Any other tag is treated as a custom element.
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup legend li main menu nav ol p pre section summary table td tfoot th thead tr ul".split()
)

# Elements whose class, id and role describe their content rather than their position on the page.
CONTENT_TAGS = HEADINGS | {
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "pre",
    "table",
    "td",
    "th",
    "tr",
}

# Tags and class, id or role keywords that indicate boilerplate. Strong keywords are unambiguous in a
# class name. The others can also refer to a topic, as in `market-share` or `related-work`.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_STRONG_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs disqus navbar pagination sidebar".split()
)
BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | set(
    "advertising alert banner comment comments complementary consent contentinfo cookie cookies footer gdpr"
    " header hidden masthead menu modal nav navigation newsletter notice popup promo related replies reply"
    " respond share sharing signup social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that only describe an element's position or layout.
ARTICLE_WORDS = {"article", "entry", "post", "story"}
_LAYOUT_WORDS = ARTICLE_WORDS | set(
    "area articles bar block body bottom box button buttons container content form global icons inline inner is"
    " item js left links list main mobile outer page panel posts primary reader right secondary section site"
    " slot sticky stories sub text thread top unit user wrap wrapper".split()
)
# Prefixes of names that describe an element's topic or neighbors rather than the element itself.
_DESCRIPTIVE_NAME = re.compile(r"(?:category|has|no|tag|with)[-_]")
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class BoilerplateSignal(IntEnum):
    """Confidence that an element is boilerplate.

    `HINT` is a boilerplate keyword mixed with unrelated words, and only supports other evidence. `ANCHOR` is
    an id that counts as `NAMED` unless it repeats the element's heading. Only `CERTAIN` applies within a sentence.
    """

    NONE = 0
    HINT = 1
    ANCHOR = 2
    NAMED = 3
    CERTAIN = 4


@lru_cache(maxsize=4096)
def describe(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's label and `BoilerplateSignal` value.

    The label is the tag followed by the words in its class, id and role, without serial numbers.
    """
    attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    classes, ids, roles = (
        _tokenize_names(attrs.get(key, "")) for key in ("class", "id", "role")
    )
    if (
        "hidden" in attrs
        or ["hidden"] in classes
        or re.search(r"display:\s*none", attrs.get("style", ""))
    ):
        return f"{tag}.hidden", int(BoilerplateSignal.CERTAIN)
    if tag in HEADINGS:
        ids = []
    words = {stem for name in classes + ids + roles for stem in _stems(name)}
    # Short numbers in a class, as in `col2`, distinguish a template's containers. Long ones are page ids.
    words |= {
        word
        for name in classes
        for word in name
        if not re.search(r"^[0-9]+$|[0-9]{3}", word)
    }
    signals = [
        BoilerplateSignal.NAMED * (tag in BOILERPLATE_TAGS),
        *map(_classify_name, classes + roles),
    ]
    signals += [min(_classify_name(name), BoilerplateSignal.ANCHOR) for name in ids]
    is_certain = any(_stems(name) & _STRONG_BOILERPLATE_WORDS for name in classes)
    signal = (
        BoilerplateSignal.CERTAIN
        if is_certain
        else BoilerplateSignal.NONE if tag in CONTENT_TAGS else max(signals)
    )
    return ".".join([tag, *sorted(words)]), int(signal)


def strip_label_names(label: str) -> str:
    """Reduce a label to its tag. Non-block tags map to `div`, which bounds the number of distinct results."""
    return tag if (tag := label.partition(".")[0]) in _BLOCK_TAGS else "div"


def _tokenize_names(value: str) -> list[list[str]]:
    """Split each name in an attribute value into lowercase words."""
    names = [
        name for name in value.strip("\"'").split() if not _DESCRIPTIVE_NAME.match(name)
    ]
    return [
        [word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+", name)]
        for name in names
    ]


def _stems(name: list[str]) -> set[str]:
    return {stem for word in name if (stem := word.rstrip(string.digits)).isalpha()}


def _classify_name(name: list[str]) -> BoilerplateSignal:
    if (stems := _stems(name)).isdisjoint(BOILERPLATE_WORDS):
        return BoilerplateSignal.NONE
    return (
        BoilerplateSignal.NAMED
        if stems <= BOILERPLATE_WORDS | _LAYOUT_WORDS
        else BoilerplateSignal.HINT
    )
