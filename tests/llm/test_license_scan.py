import random
import re
import textwrap

from embedmill.llm import license_catalogue, queries
from embedmill.llm.license_catalogue import (
    APACHE_HEADER,
    BSD_3_CLAUSE,
    MIT,
    builtin_catalogue,
    read_catalogue,
)
from embedmill.llm.license_scan import EQUIVALENT_SPELLINGS, find_licenses
from tests.compare import assert_same_rows, plan_nodes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_texts,
)


def test_full_text_match_ignores_formatting_but_not_wording(spark, either_join):
    equivalent_texts = [
        MIT,
        "MIT Licence\r\n\r\nCopyright (c) 2021 A. Nobody\r\n\r\n"
        + MIT.upper().replace("SUBLICENSE", "Sub-Licence"),
        textwrap.indent(
            textwrap.fill(MIT.replace(" and ", " & ").replace('"', "“"), 14), " * "
        ),
        "/*\n * © A. Nobody\n */\n" + MIT.replace("HOLDERS", "OWNERS"),
    ]
    bsd = (
        "Copyright 1999, 2004 The Nobody Project.\nAll rights reserved.\n\n"
        + BSD_3_CLAUSE
    )
    altered_texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT + " Do no evil.",
        MIT[:-20],
    ]
    matches_df = find_licenses(
        make_documents_df(spark, [*equivalent_texts, bsd, *altered_texts]),
        builtin_catalogue(spark),
    )
    expected = [(n, "MIT") for n in range(len(equivalent_texts))] + [
        (len(equivalent_texts), "BSD-3-Clause")
    ]
    assert_same_rows(
        matches_df.filter("scope = 'text'").select("doc_id", "license_id"), expected
    )
    assert_same_rows(matches_df.select("doc_id", "license_id").distinct(), expected)


def test_detects_full_text_of_long_licenses(spark, tmp_path):
    license_ids = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-2.1-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    ]
    texts = [
        textwrap.indent(license_catalogue.full_texts()[license_id].upper(), "# ")
        for license_id in license_ids
    ]
    # The last text is altered for this test and is not a real license.
    texts += [
        texts[0].partition("APPENDIX: HOW")[0],
        texts[0].replace("ROYALTY-FREE", "PAID"),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.scan_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.is_license_text for row in rows] == [True] * (len(texts) - 1) + [False]
    assert all(
        license_id in row.licenses.split(",")
        for license_id, row in zip([*license_ids, "Apache-2.0"], rows)
    )


def test_detects_headers_and_notices_in_long_texts(spark):
    header = APACHE_HEADER.partition("\n\n")[0]
    text = f"(c) 2020 Nobody\n{generate_prose(1, 200_000)}\n\n{header}\n\nMore.\nreleased under CC BY-SA 4.0"
    mention = "It is not true that this work is licensed under the MIT License."
    assert_same_rows(
        find_licenses(
            make_documents_df(spark, [text, mention]), builtin_catalogue(spark)
        ),
        [(0, "Apache-2.0", "paragraph", 1), (0, "CC-BY-SA-4.0", "line", 7)],
    )


def test_detects_license_on_same_line_as_copyright_notice(spark):
    texts = [
        "// Copyright (c) 2021 Nobody Ltd. All rights reserved. Licensed under the MIT License.",
        "/*! (c) 2019 A. Nobody | Released under CC BY-SA 4.0 */",
        " ".join(f"Copyright 2004 The Nobody Project {BSD_3_CLAUSE}".split()),
        "Copyright 2021 A. Nobody. Not licensed under the MIT License.",
        f"Copyright 2021 {generate_prose(1, 200_000)}",
    ]
    matches_df = find_licenses(
        make_documents_df(spark, texts), builtin_catalogue(spark)
    ).select("doc_id", "license_id")
    assert_same_rows(
        matches_df.distinct(), [(0, "MIT"), (1, "CC-BY-SA-4.0"), (2, "BSD-3-Clause")]
    )


def test_handles_undated_copyright_reserved_rights_spdx_ids_and_appendices(spark):
    full_texts = license_catalogue.full_texts()
    reserved_id = "LicenseRef-All-Rights-Reserved"
    cases = [
        (f"Copyright Acme Inc.\n\n{MIT}", "MIT"),
        ("Copyright 2020 Acme. All rights reserved.", reserved_id),
        (
            f"{generate_prose(1, 20)}\n(c) 2020 Acme\nAll Rights Reserved\n{generate_prose(2, 20)}",
            reserved_id,
        ),
        *(
            (f"// SPDX-License-Identifier: {license_id}\ncode", license_id)
            for license_id in full_texts
        ),
        *((text, license_id) for license_id, text in full_texts.items()),
    ]
    matches_df = find_licenses(
        make_documents_df(spark, [text for text, _ in cases]), builtin_catalogue(spark)
    )
    assert_same_rows(
        matches_df.select("doc_id", "license_id"),
        [(n, license_id) for n, (_, license_id) in enumerate(cases)],
    )


def test_randomly_formatted_licenses_match_reference_normalizer(spark):
    notices = [
        "Copyright (c) 2021 A. Nobody",
        "Copyright Acme Inc.",
        "© Nobody. All rights reserved.",
    ]
    notices += ["COPYRIGHT: The Nobody Authors"]

    def is_copyright_notice(line):
        return re.match(r"\W*copyright (\(c\)|\[)", line, re.I) or any(
            notice.lower() in line.lower() for notice in notices
        )

    def normalize(text):
        terms = "\n".join(
            line for line in text.lower().split("\n") if not is_copyright_notice(line)
        )
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            terms = terms.replace(variant, canonical)
        return "".join(filter(str.isalnum, terms))

    def randomize_formatting(text):
        width, prefix = rng.choice([1, 20, 45, 200]), rng.choice(
            ["", "# ", " * ", "\t// "]
        )
        text = text.replace(" and ", rng.choice([" and ", " & "])).replace(
            "License", "Licence", 3
        )
        lines = [*rng.sample(notices, rng.randrange(3)), *text.split("\n")]
        wrap = textwrap.TextWrapper(width, break_long_words=False).fill
        wrapped = (
            line if is_copyright_notice(line) or "(C)" in line else wrap(line)
            for line in lines
        )
        text = rng.choice([str, str.upper, str.title])(
            textwrap.indent("\n".join(wrapped), prefix)
        )
        return text.replace("\n", rng.choice(["\n", "\r\n"]))

    rng = random.Random(0)
    licenses = license_catalogue.full_texts() | {
        "MIT": MIT,
        "BSD-3-Clause": BSD_3_CLAUSE,
    }
    # One in five texts is altered for this test and is not a real license.
    texts = [
        randomize_formatting(text if n else text.replace(" of ", " or "))
        for text in licenses.values()
        for n in range(5)
    ]
    license_by_text = {
        normalize(text): license_id for license_id, text in licenses.items()
    }
    expected = [
        (n, license_by_text[normalized])
        for n, normalized in enumerate(map(normalize, texts))
        if normalized in license_by_text
    ]
    assert len(expected) == 4 * len(licenses)
    matches_df = find_licenses(
        make_documents_df(spark, texts), builtin_catalogue(spark)
    ).filter("scope = 'text'")
    assert_same_rows(matches_df.select("doc_id", "license_id"), expected)


def test_findings_are_aggregated_across_duplicate_doc_ids(spark, tmp_path):
    # The password is a dummy test value.
    texts = [
        "Released under the MIT License.\npassword=abcdefgh",
        "All rights reserved.\nMore.",
        "Nothing.",
    ]
    make_documents_df(spark, texts * 2, [1, 1, 2, None, None, 2]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    combined_licenses = "LicenseRef-All-Rights-Reserved,MIT"
    licenses_df = queries.scan_licenses(spark, str(tmp_path))
    secrets_df = queries.scan_secrets(spark, str(tmp_path))
    assert_same_rows(
        licenses_df.select("doc_id", "licenses"),
        [(1, combined_licenses), (None, combined_licenses), (2, "")] * 2,
    )
    assert_same_rows(
        secrets_df.select("doc_id", "n_assign"), [(1, 1), (None, 1), (2, 0)] * 2
    )


def test_handles_edge_cases_with_custom_catalogue(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as you\nplease.")
    (tmp_path / "Blank.txt").write_text("...")
    catalogue_df = read_catalogue(spark, str(tmp_path))
    docs_df = make_documents_df(
        spark,
        ["do as you please"] * 3 + EDGE_CASE_TEXTS,
        ids=[1, 1, None, *range(2, 8)],
    )
    matches_df = find_licenses(docs_df, catalogue_df.union(catalogue_df)).filter(
        "scope = 'text'"
    )
    assert_same_rows(
        matches_df, [(doc_id, "Own-1.0", "text", 0) for doc_id in (1, 1, None)]
    )
    assert find_licenses(make_documents_df(spark, []), catalogue_df).count() == 0
    assert find_licenses(docs_df, catalogue_df.limit(0)).count() == 0


def test_scan_licenses_matches_reference_on_corpus(spark, corpus_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    result_df = queries.scan_licenses(spark, corpus_dir)
    assert not [
        node for node in plan_nodes(result_df) if "Python" in node or "Arrow" in node
    ]
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        lines = [
            "".join(filter(str.isalnum, line.lower()))
            for line in (text or "").split("\n")
        ]
        license_ids = [
            license_id
            for notice, license_id in notices.items()
            if "".join(filter(str.isalnum, notice.lower())) in lines
        ]
        expected.append((doc_id, len(license_ids), ",".join(license_ids), False))
    assert_same_rows(result_df, expected)
