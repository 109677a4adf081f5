"""Detect licenses by matching digests of their normalized text."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.llm.shuffles import lookup

# Equivalent spellings mapped to their canonical form, based on the SPDX matching guidelines.
# Variants that differ only by a hyphen or a space need no entry.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "utilise": "utilize",
    "whilst": "while",
    "wilful": "willful",
}

# Matches the start of a license text or notice, which ends any copyright notice on the same line.
_LICENCE_OPENING = (
    r"(?<=[.,;|] )(?:this work is )?(?:licen[cs]ed|released|distributed) under|spdx-license-identifier"
    r"|permission (?:is hereby|to use)|redistribution and use|this program is free|this source code form"
)
# Words that follow "copyright" in license terms and therefore do not name a copyright holder.
_NON_HOLDER_WORDS = (
    "also|and|as|claims?|disclaimers?|for|holders?|in|information|infringement|interests?|is|laws?|licen[cs]es?"
    "|notices?|of|on|or|owners?|ownership|permission|protection|statements?|that|the (?:library|software)|to"
    "|treaty|treaties|under"
)
_RIGHTS_RESERVED = "all rights reserved"
# Matches a lowercased copyright notice, but not a wrapped line that happens to start with "copyright". The
# groups capture "all rights reserved" on that line, then the newline and the phrase if it is on the next line.
_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n©(]*+(?:©|\(c\)[ \t]*+[0-9]{4}|copyright(?:[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{])"
    rf"|[ \t:]++(?!(?:{_NON_HOLDER_WORDS})\b|the\W*$)\p{{L}}))"
    rf".*?(?:({_RIGHTS_RESERVED}).*?)?(?=$|{_LICENCE_OPENING})"
    rf"(?:(\n)[^\p{{L}}\p{{N}}\n]*+({_RIGHTS_RESERVED})[^\p{{L}}\p{{N}}\n]*+$)?"
)
# Sentinels for a copyright notice and for one that reserves all rights. Normalized text is lowercase,
# so uppercase letters cannot collide with it.
_CLAIM, _RESERVING_CLAIM = "C", "R"


def find_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match documents against a `catalogue` of `license_id` and `text`, which may have several variants per license.

    Matching is exact apart from case, punctuation, whitespace, copyright lines and `EQUIVALENT_SPELLINGS`.
    The full text is looked up, as is each whole paragraph and line, which detects headers and one-line
    notices even after a copyright notice. The joins use only digests. A copyright notice that reserves all
    rights is treated as an "All rights reserved" line. If the full text matches, its paragraphs and lines
    are not reported, as they may quote other notices.

    Returns one row per match: `doc_id`, `license_id`, `scope` ('text', 'paragraph' or 'line') and
    `position`, the zero-based index of that paragraph or line. A text without letters or digits never
    matches. Rows are processed independently, so duplicates and null `doc_id` values are allowed.
    """
    variants = catalogue.select(
        "license_id",
        _remove_substrings(_normalize_text("text"), _RESERVING_CLAIM, "\n"),
    )
    variants = variants.toDF("license_id", "wording")
    license_digests = (
        variants.filter(F.col("wording") != "")
        .select("license_id", _digest("wording"))
        .dropna()
        .distinct()
    )

    def resolve_sentinel(line: Column) -> Column:
        return F.when(
            line == _RESERVING_CLAIM, _RIGHTS_RESERVED.replace(" ", "")
        ).otherwise(_remove_substrings(line, _RESERVING_CLAIM))

    segments_by_scope = F.create_map(
        *(F.lit("text"), F.array(F.lit(None).cast("string"))),
        *(F.lit("paragraph"), F.split(F.btrim("terms", F.lit("\n")), "\n\n+")),
        *(F.lit("line"), F.transform(F.split("lines", "\n"), resolve_sentinel)),
    )
    digest = F.coalesce(_digest(_remove_substrings("unit", "\n")), "entire").alias(
        "digest"
    )
    segments = (
        docs.select("doc_id", _normalize_text("text").alias("lines"))
        .withColumn("terms", _remove_substrings("lines", _RESERVING_CLAIM))
        .withColumn("entire", _digest(_remove_substrings("terms", "\n")))
        .select(
            "doc_id", "entire", F.explode(segments_by_scope).alias("scope", "units")
        )
        .select(
            "doc_id", "entire", "scope", F.posexplode("units").alias("position", "unit")
        )
        .select("doc_id", "entire", "scope", "position", digest)
    )
    matches = lookup(segments, license_digests, "digest", salt="doc_id")
    full_text_digests = license_digests.select(
        F.col("digest").alias("entire"), F.lit(True).alias("is_known")
    ).distinct()
    matches = lookup(matches, full_text_digests, "entire", salt="doc_id", how="left")
    outermost_matches = matches.filter(
        (F.col("scope") == "text") | F.col("is_known").isNull()
    )
    return outermost_matches.select("doc_id", "license_id", "scope", "position")


def _normalize_text(column_name: str) -> Column:
    """Normalize case and spelling, keeping only letters, digits and newlines."""
    text = F.regexp_replace(
        F.lower(column_name), _COPYRIGHT_LINE, f"{_CLAIM}$1$2{_CLAIM}$3"
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    text = F.regexp_replace(text, r"[^a-z\p{L}\p{N}\n]+", "")
    return _remove_substrings(
        F.replace(
            text,
            F.lit(_CLAIM + _RIGHTS_RESERVED.replace(" ", "")),
            F.lit(_RESERVING_CLAIM),
        ),
        _CLAIM,
    )


def _remove_substrings(text: Column | str, *substrings: str) -> Column:
    return reduce(F.replace, map(F.lit, substrings), text)


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256).alias("digest")
