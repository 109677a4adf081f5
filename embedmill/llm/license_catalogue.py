"""Texts and standard notices of well-known licenses, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Full texts of short licenses and standard headers of long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"
BSD_3_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

TEXTS = {
    "Apache-2.0": [APACHE_HEADER, APACHE_HEADER.partition("\n\n")[0]],
    "BSD-2-Clause": [BSD_2_CLAUSE],
    "BSD-3-Clause": [BSD_3_CLAUSE],
    "GPL-2.0-or-later": [GPL_HEADER.format(version=2)],
    "GPL-3.0-or-later": [GPL_HEADER.format(version=3)],
    "ISC": [ISC],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [MIT],
    "MPL-2.0": [MPL_HEADER],
}

# License names used in titles and one-line notices, in addition to the SPDX identifiers.
NAMES = {
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "ISC": ["ISC License"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-2.1-or-later": ["GNU Lesser General Public License, version 2.1 or later"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "LGPL-3.0-or-later": ["GNU Lesser General Public License, version 3 or later"],
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
NOTICE_OPENINGS = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return `license_id` and `text` rows for the licenses above and the full texts in the `licenses` directory."""
    ids, texts = (F.lit(list(values)) for values in zip(*_iter_license_variants()))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(ids, texts)))
        .toDF("license_id", "text")
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from files named `<license_id>.txt`, such as those in the SPDX license list."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(path, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )


def full_texts() -> dict[str, str]:
    """Load the full texts of the long licenses bundled with the package, keyed by identifier."""
    license_files = sorted(
        (files(__package__) / "licenses").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in license_files
    }


def _iter_license_variants() -> Iterator[tuple[str, str]]:
    for license_id, text in full_texts().items():
        yield license_id, text
        # Copies often omit the appendix on how to apply the license.
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end_marker:
            yield license_id, terms + end_marker
    for license_id, texts in TEXTS.items():
        titles = ["", *NAMES.get(license_id, [])]
        yield from (
            (license_id, f"{title}\n{text}") for title in titles for text in texts
        )
    for license_id in sorted({*full_texts(), *NAMES}):
        names = NAMES.get(license_id, [])
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        aliases = [
            license_id,
            *(f"{article} {name}" for name in names for article in ("", "a", "the")),
        ]
        yield from (
            (license_id, f"{prefix} {name}")
            for prefix in NOTICE_OPENINGS
            for name in aliases
        )
