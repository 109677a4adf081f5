"""Generate small film datasets full of edge cases. All text and data corruption is synthetic."""

import random
import shutil
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import encode_example, record

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
FRAGMENTS = [
    *"baro Fowa BOYAR dotaing Zwöre İ 中丁 각 😀 [SEP] ##s 12 3.5 Dr. No. U.S. e.g. . . ? !” ( ¿ :::".split(),
    *["", "\t", "\r", BOM, "\N{NO-BREAK SPACE}", "\N{LINE SEPARATOR}", "\0", "a" * 101],
]
LABELS = ["drama", "drama", "Drama", "comédie", "", " ", None]
IDS = [
    -(2**63) + 1000,
    -1001,
    -1,
    0,
    999,
    1000,
    2**53 + 1,
    2**63 - 1,
    *range(5, 260, 5),
]
START = datetime(2025, 1, 31, 23, 59, 59, 999_999)


class _TableGenerator(random.Random):
    def line(self) -> str:
        return " ".join(self.choices(FRAGMENTS, k=self.choice([0, 1, 3, 12, 40])))

    def text(self) -> str | None:
        edge_cases = [
            None,
            " \n ",
            "No summary.",
            "baro " * self.choice([62, 63, 126, 127, 510, 511]),
        ]
        return self.choice(
            [*edge_cases, *(f"{self.line()}\n{self.line()}" for _ in range(6))]
        )

    def vector(self, width: int = 64) -> list | None:
        valid_vector = [self.randrange(-512, 512) / 512 for _ in range(width)]
        invalid_vectors = [
            [value, *valid_vector[1:]] for value in (None, nan, inf, -inf)
        ]
        return self.choice(
            [
                *[valid_vector] * 20,
                *invalid_vectors,
                None,
                [],
                valid_vector[1:],
                [0.0] * width,
                [0.5] * width,
            ]
        )

    def moment(self) -> datetime:
        return START + timedelta(
            days=self.choice([0, 1, 14, 40]), microseconds=self.choice([0, 1])
        )

    def corpus_lines(self):
        for file_idx, first_line in enumerate(
            ["", BOM, f"{BOM}1 ::: a ::: b ::: c", "007 :::  :::  ::: \r"] * 2
        ):
            file_name = f"f{file_idx}._.txt"
            landed_at = self.moment()
            yield file_name, 1, first_line, landed_at
            for line_no in range(2, file_idx * 9, 2):
                fields = [
                    self.choice(["1", "-2", "+3", " 4", "5.0", "9" * 19]),
                    self.line(),
                ]
                fields += [self.choice(LABELS[:-1]), self.line(), self.line()]
                line = " ::: ".join(fields[: self.choice([0, 1, 2, 3, 4, 4, 4, 4, 5])])
                yield file_name, line_no, line + "\r" * self.randrange(3), landed_at

    def film_summaries(self):
        return [
            (doc_id, self.text(), self.choice(LABELS), self.text()) for doc_id in IDS
        ]

    def summary_revisions(self):
        for revision_id in range(-5, 40):
            timestamps = self.moment(), self.moment()
            state = (
                self.random() < 0.3,
                self.choice(LABELS),
                self.choice([self.text(), "Same text.", None]),
            )
            yield from [
                (revision_id, self.choice([*IDS[:12], 3, 4]), *timestamps, *state)
            ] * self.choice([1, 1, 3])

    def sentence_tokens(self):
        for doc_id, sent_idx in self._sentence_keys():
            token_ids = self.choices(
                [0, 7, 300, 7999, 8000, -1, 2**31 - 1],
                k=self.choice([0, 1, 5, 9, 510, 511]),
            )
            yield doc_id, sent_idx, self.choice([token_ids, token_ids, token_ids, None])

    def sentence_vectors(self):
        for key in self._sentence_keys():
            yield from [(*key, self.moment(), self.vector())] * self.choice([1, 1, 2])

    def embedded_summaries(self):
        return [
            (doc_id, self.text(), self.choice(LABELS), self.vector()) for doc_id in IDS
        ]

    def record_shards(self):
        for index in range(6):
            payloads = [
                encode_example(
                    summary=self.text(),
                    summary_average_embeddings=self.vector(32),
                    label=label,
                )
                for label in LABELS * 2
            ]
            content = b"".join(
                map(record, [*payloads[:3], payloads[3][:-1], b"", *payloads[4:]])
            )
            content = [
                content,
                content[:-1],
                b"",
                content[:900] + b"?" + content[901:],
            ][index % 4]
            yield f"-{index:05d}-of-0000525010{index % 2 + 1}-000000.tfrecord", START, content
        yield "-00000-of-00001250301-000000.tfrecord", START, b"short"

    def search_phrases(self):
        return [(phrase_id, self.text()) for phrase_id in IDS[:9]]

    def documents(self):
        return [
            (doc_id, self.text(), self.choice(LABELS), None, None) for doc_id in IDS
        ]

    def embeddings(self):
        return [
            (1, None, 9),
            *((vec_id, self.vector(), self.choice([0, -1, None])) for vec_id in IDS),
        ]

    def _sentence_keys(self) -> list[tuple[int, int]]:
        indices = [0, 1, 2, 3, 1023, 1024, 2**31 - 1]
        return [
            (doc_id, sent_idx)
            for doc_id in [3, *IDS[:25]]
            for sent_idx in self.sample(indices, self.randint(1, 5))
        ]


def build_tables(
    output_dir: Path, like: Path, seed: int = 0, empty: bool = False
) -> str:
    """Write synthetic tables to `output_dir`, using the schemas and model tables in directory `like`."""
    for name in ("wordpiece_vocab", "encoder_weights", "model_files"):
        shutil.copyfile(like / f"{name}.parquet", output_dir / f"{name}.parquet")
    generator = _TableGenerator(seed)
    for path in sorted(like.glob("*.parquet")):
        if hasattr(generator, path.stem):
            schema = pq.read_schema(path)
            rows = (
                []
                if empty
                else [
                    dict(zip(schema.names, row))
                    for row in getattr(generator, path.stem)()
                ]
            )
            pq.write_table(
                pa.Table.from_pylist(generator.sample(rows, len(rows)), schema),
                output_dir / path.name,
            )
    return str(output_dir)
