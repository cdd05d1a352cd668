"""Synthetic training examples for the personal data tagger, for use when no labeled data is available.

Lines sampled from the corpus provide background text. Synthetic personal data is inserted into
them, first with context and then again without a cue. Hard negatives in the same formats are also
inserted, so the tagger can learn only from context and repetition. All generated values are fake.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonetrade.llm.support.batches import ship_package_to_executors
from stonetrade.llm.support.documents import text_or_empty

MAX_LINE_CHARS = 1000

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_EXAMPLE_SCHEMA = pa.schema([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])
# Character set for each format placeholder. A trailing number is a repeat count, and ~ generates a random name.
_ALPHABETS = {
    "#": string.digits,
    "%": string.hexdigits[:16],
    "^": string.ascii_uppercase,
    "&": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}


class _EntityTemplate(NamedTuple):
    """Value formats (`forms`) and contexts (`frames`) for an entity `kind`, or for hard negatives if `kind` is None."""

    kind: str | None
    frames: Sequence[str]
    forms: Sequence[str]
    weight: int


def _assignment_contexts(names: str) -> list[str]:
    suffixes = ": {}", "={}", " = {}", ' = "{}"', '": "{}"', " is {}"
    return [name + suffix for name in names.split() for suffix in suffixes]


_NAME_FORMATS = ("~", "~ ~", "~ ~", "~ ~-~")
_CODE_FORMATS = (
    "%40",
    "%32",
    "%64",
    "*12",
    "*24",
    "*40",
    "^4*16",
    "&6#2",
    "~#4",
    "&2_*30",
    "&2-*20",
    "&9",
)
_DATE_AND_NUMBER_FORMATS = (
    "#4-#2-#2",
    "#2.#2.#4",
    "#2:#2:#2",
    "#.#",
    "#.#2.#",
    "#3.#2",
    "#4-#4",
    "#3-#4",
    "#2 #3",
)
_TITLES = "Mr. Mrs. Ms. Mr Mrs Miss Dr. Prof. Dear Herr Frau Monsieur Madame Mme Señor Señora Sr. Sra.".split()
_ENTITY_TEMPLATES = (
    _EntityTemplate(
        "person", [f"{title} {{}}" for title in _TITLES], _NAME_FORMATS, 12
    ),
    _EntityTemplate(
        "person",
        ("Name: {}", "Author: {}", "my name is {}", "written by {}", "Regards, {}"),
        _NAME_FORMATS,
        5,
    ),
    _EntityTemplate(
        None,
        (
            "{}",
            "{}",
            "in {}",
            "the {}",
            "close by {}",
            "it is {}",
            "Subject: {}",
            "Well, {}",
        ),
        _NAME_FORMATS,
        20,
    ),
    _EntityTemplate(
        "secret",
        [
            *_assignment_contexts(
                "password pwd secret token api_key Passwort contraseña"
            ),
            "Bearer {}",
        ],
        _CODE_FORMATS,
        14,
    ),
    _EntityTemplate(
        None,
        [
            *_assignment_contexts("commit checksum id build theme file_type Farbe"),
            *["{}"] * 12,
        ],
        _CODE_FORMATS,
        12,
    ),
    _EntityTemplate(
        "account",
        ("{}", "card {}"),
        ("#16", "#15", "#4 #4 #4 #4", "#4-#4-#4-#4", "#3-#2-#4", "^2#20"),
        6,
    ),
    _EntityTemplate(
        "account",
        ("account no. {}", "IBAN {}", "passport {}", "SSN: {}"),
        ("#9", "#12", "^#8", "^2#18"),
        4,
    ),
    _EntityTemplate(
        "telephone",
        ("{}", "call {}"),
        ("#3-#3-#4", "#3.#3.#4", "+# (#3) #3-#4", "+#2 #3 #7"),
        4,
    ),
    _EntityTemplate("telephone", ("({}", "call ({}"), ("#3) #3-#4",), 2),
    _EntityTemplate(
        "telephone",
        ("Tel. {}", "Phone: {}", "Fax: {}", "mobile {}"),
        ("#4 #6", "#3-#4", "#10", "#3 #3 #3"),
        4,
    ),
    _EntityTemplate(
        "address",
        ("{}", "from {}"),
        ("%4:%4:%4:%4:%4:%4:%4:%4", "%2:%2:%2:%2:%2:%2", "#2.#2.#.#2"),
        3,
    ),
    _EntityTemplate(
        None,
        ("{}", "order {}", "no. {}"),
        ("#", "#2", "#3", "#4", "#6", "#9", "#10", "#13", "^#3", "^5"),
        8,
    ),
    _EntityTemplate(None, ("{}",), _DATE_AND_NUMBER_FORMATS, 8),
)

# Lines that may already contain personal data are excluded: left unlabeled, it would train the tagger to miss it.
_CANDIDATE_LINE_PATTERN = "|".join(
    [r"\d{3}|\d[A-Za-z]|[=@]", *(rf"\b{re.escape(title)} " for title in _TITLES)]
)


def generate_seed_examples(docs: DataFrame, count: int = 4000) -> DataFrame:
    """Generate `count` examples (`text`, `spans`) from a hash-based sample of lines across all of `docs`.

    Lines longer than `MAX_LINE_CHARS` are split into chunks. Lines are reused if there are too few;
    if there are none, the examples contain only synthetic data.
    """
    ship_package_to_executors(docs.sparkSession)
    # Sample documents first to avoid splitting every text. The hash ignores IDs, so duplicates are sampled together.
    sampled_df = docs.where(
        F.pmod(F.xxhash64(text_or_empty()), F.lit(max(docs.count(), 1))) < count
    )
    lines_df = sampled_df.select(
        F.explode(
            F.regexp_extract_all(text_or_empty(), F.lit(f".{{1,{MAX_LINE_CHARS}}}"), 0)
        )
    )
    sampled_lines_df = (
        lines_df.where(~F.col("col").rlike(_CANDIDATE_LINE_PATTERN))
        .distinct()
        .orderBy(F.xxhash64("col"), "col")
        .limit(count)
    )
    background_df = sampled_lines_df.agg(
        F.sort_array(F.collect_list("col")).alias("lines")
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["lines"][0].as_py() or [""]
            examples = [
                synthesize_example(texts[i % len(texts)], random.Random(i))
                for i in range(count)
            ]
            yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)

    return background_df.mapInArrow(
        generate_batches,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )


def synthesize_example(line: str, rng: random.Random) -> dict[str, object]:
    """Insert up to three synthetic entities between the words of `line`; return the `text` and personal data `spans`."""
    templates = rng.choices(
        _ENTITY_TEMPLATES,
        [template.weight for template in _ENTITY_TEMPLATES],
        k=rng.randint(0, 3),
    )
    entity_mentions = [_generate_mentions(template, rng) for template in templates]
    insertion_order = [mentions for mentions in entity_mentions for _ in mentions]
    rng.shuffle(insertion_order)
    # Use a distinct position per mention, since adjacent mentions would look like one. Repeat short lines to make room.
    segments = [(None, "{}", word) for word in line.split(" ")]
    segments *= len(insertion_order) // len(segments) + 1
    for position, mentions in zip(
        sorted(
            rng.sample(range(len(segments) + 1), len(insertion_order)), reverse=True
        ),
        insertion_order,
    ):
        segments.insert(position, mentions.pop())
    text, spans = "", []
    for kind, context, value in segments:
        if kind:
            start = len(text) + context.index("{}")
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
        text += context.format(value) + " "
    return {"text": text[:-1], "spans": spans}


def _generate_mentions(
    template: _EntityTemplate, rng: random.Random
) -> list[tuple[str | None, str, str]]:
    """Return (kind, context, value) tuples for an entity's first mention and any later mentions."""
    value = _fill_placeholders(rng.choice(template.forms), rng)
    mentions, variants = [(template.kind, rng.choice(template.frames), value)], [value]
    if template.forms is _NAME_FORMATS:
        surname = value.split(" ")[-1]
        variants += [
            surname,
            surname,
            surname,
            surname.upper(),
            surname + "s" * (len(surname) >= 6),
        ]
        if template.kind and rng.random() < 0.15:
            local_part = ".".join(value.lower().split(" "))
            mentions = [
                (template.kind, "{}", value),
                ("address", "{}", f"{local_part}@example.org"),
            ]
    mentions += [
        (template.kind, "{}", rng.choice(variants))
        for _ in range(rng.choice((0, 0, 0, 1, 1, 2, 3, 6)))
    ]
    return [
        (kind, context + rng.choice(("", "", "", ",", ".")), value)
        for kind, context, value in mentions
    ]


def _fill_placeholders(value_format: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[1] != "~":
            return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2] or 1)))
        letters = (
            rng.choice("aeiou" if i % 2 else "bcdfghjklmnprstvwz") for i in range(10)
        )
        return "".join(letters)[: rng.randint(3, 10)].capitalize()

    return re.sub(r"([~#%^&*])(\d*)", expand_placeholder, value_format)
