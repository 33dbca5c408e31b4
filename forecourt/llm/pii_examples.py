"""Synthetic annotated sentences for training the span classifier when a corpus has no annotations.

Every value is randomly generated in a common format and appears in exactly one sentence.
"""

import json
import random
import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    NON_PII_KEYWORDS,
    UNITS,
)

NUM_SENTENCES = 6_000
# The characters that each format placeholder can expand to.
PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "N": "23456789",
    "L": "12345",
    "T": "4567",
    "x": ascii_lowercase,
    "X": ascii_uppercase,
}
PLACEHOLDER_ALPHABETS["h"] = digits + "abcdef"

# Formats labelled as PII unless the context indicates otherwise.
UNAMBIGUOUS_FORMATS = {
    "email": (
        *(
            "xx.xxxx [at] xxxxxx [dot] org",
            "xxxx(at)xxxxx.com",
            "xx## at xxxxxxx dot net",
            "xxx @ xxxxx.org",
        ),
        "xxx at xxxxxx [dot] io",
    ),
    "ip": (
        "2001:hhh::hhhh:hh:hhhh",
        "2001:hhhh:hhhh:0000:hhhh:hhhh:hhhh:hhhh",
        "fe80::hhh:hhhh",
        "1##.#.N#.1##",
    ),
    "card": (
        "4###.####.####.####",
        "5### #### #### ####",
        "4###############",
        "3### ###### #####",
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "0N# #### ####",
            "0L ## ## ## ##",
        ),
        *("+1 (N##) N##-####", "+N# N# #### ####", "+1N#########"),
    ),
    "iban": (
        "GB## XXXX #### #### #### ##",
        "DE" + "#" * 20,
        "DE## #### #### #### #### ##",
        "BG##XXXX############",
    ),
    "national_id": ("L##-N#-N###", "0N#-#N-###N", "L## N# N###"),
}
# Formats labelled as PII only when the context indicates it. Their check digits are deliberately invalid.
AMBIGUOUS_FORMATS = {
    "card": (
        "4### #### #### ####",
        "5###############",
        "19## 19## 20## 20##",
        "20## 20## 20## 20##",
    ),
    "phone": ("N#########", "1N#########", "44N#########"),
    "iban": ("GB## XXXX #### #### #### ##", "XX##############"),
    "national_id": ("L##N#N###", "9##-00-####"),
}
NON_PII_FORMATS = (
    *(
        "20##-0L-1#",
        "19## 20##",
        "N###",
        "N ### 000",
        "1#:L#:L#",
        "1#.0.1####.###",
        "3##.#.#.#",
        "+#.## (0.#)",
    ),
    *(
        "20##0L1#",
        "1T########",
        "1T########",
        "1T###########",
        "+# ###",
        "+N (#) ## ## ## ## ## ## ## ## ## ##",
    ),
)
# Text between a keyword and a value, for when the keyword refers to the value and for when it is unrelated.
KEYWORD_CONNECTORS = (
    " ",
    ": ",
    " is ",
    " no. ",
    " me on ",
    " number ",
    " - ",
    " to ",
    ":\n",
    " at ",
)
UNRELATED_CONNECTORS = (
    " was ended after ",
    " log shows ",
    " fees came to ",
    " went down in ",
    " queue held ",
    " policy, see ",
)
SENTENCE_PREFIXES = (
    "",
    "and then ",
    "It was ",
    "see\n",
    "here: ",
    "of the ",
    "My ",
    "Thanks. ",
    "é la ",
    "use ",
)
DISTRACTOR_TEMPLATES = ("About the {}. ", "No {} yet, ", "{} done! ", "new {} wanted; ")
SENTENCE_SUFFIXES = ("", ".", " and so on", ", thanks", "\nNext line", " for now")

_ANNOTATED_SCHEMA = "array<struct<template: string, text: string, spans: array<struct<start: int, end: int, kind: string>>>>"


def _apply_check_digits(kind: str, value: str, checksum_offset: int) -> str:
    if kind == "card":
        payload = map(int, re.findall(r"\d", value[-2::-1]))
        total = sum(
            sum(divmod(digit * (2 - position % 2), 10))
            for position, digit in enumerate(payload)
        )
        return f"{value[:-1]}{(checksum_offset - total) % 10}"
    if kind == "iban":
        number = int(
            "".join(
                str(int(char, 36))
                for char in f"{value[4:]}{value[:2]}00".replace(" ", "")
            )
        )
        return f"{value[:2]}{98 + checksum_offset - number % 97:02}{value[4:]}"
    return value


def generate_synthetic_sentences(
    count: int = NUM_SENTENCES, seed: int = 0
) -> Iterator[dict]:
    """Yield records with a ``text``, its PII ``spans`` and its ``template`` (the text preceding the value)."""
    rng, seen_values = random.Random(seed), set()
    while len(seen_values) < count:
        kind = rng.choice([*PII_KINDS, "phone", "phone"])
        formats = rng.choice(
            [
                UNAMBIGUOUS_FORMATS[kind],
                UNAMBIGUOUS_FORMATS[kind],
                AMBIGUOUS_FORMATS.get(kind, NON_PII_FORMATS),
                NON_PII_FORMATS,
            ]
        )
        value = "".join(
            rng.choice(PLACEHOLDER_ALPHABETS.get(char, char))
            for char in rng.choice(formats)
        )
        is_unambiguous = formats is UNAMBIGUOUS_FORMATS[kind]
        value = (
            value
            if formats is NON_PII_FORMATS
            else _apply_check_digits(kind, value, int(not is_unambiguous))
        )
        if value in seen_values:
            continue
        seen_values.add(value)

        pii_keyword, non_pii_keyword, unit = (
            rng.choice(pattern.replace("?", "").split("|"))
            for pattern in (CONTEXT_KEYWORDS[kind], NON_PII_KEYWORDS, UNITS)
        )
        prefix, distractor, connector, suffix = map(
            rng.choice,
            (
                SENTENCE_PREFIXES,
                DISTRACTOR_TEMPLATES,
                KEYWORD_CONNECTORS,
                SENTENCE_SUFFIXES,
            ),
        )
        # Context can only override the label of numbers that have no checksum.
        is_always_pii = is_unambiguous and kind not in ("phone", "national_id")
        contexts = [
            (prefix + pii_keyword + connector, suffix, formats is not NON_PII_FORMATS),
            (
                distractor.format(non_pii_keyword) + pii_keyword + connector,
                suffix,
                formats is not NON_PII_FORMATS,
            ),
            (rng.choice(SENTENCE_PREFIXES) + prefix, suffix, is_unambiguous),
            (
                prefix + pii_keyword + rng.choice(UNRELATED_CONNECTORS),
                suffix,
                is_unambiguous,
            ),
            (prefix + non_pii_keyword + connector, suffix, is_always_pii),
            (
                distractor.format(pii_keyword) + non_pii_keyword + connector,
                suffix,
                is_always_pii,
            ),
            (rng.choice(SENTENCE_PREFIXES) + prefix, f" {unit}", is_always_pii),
        ]
        template, suffix, is_pii = rng.choice(contexts)
        span = {"start": len(template), "end": len(template + value), "kind": kind}
        yield {
            "template": template,
            "text": template + value + suffix,
            "spans": [span] * is_pii,
        }


def build_seed_examples(spark: SparkSession) -> DataFrame:
    """Return the output of ``generate_synthetic_sentences`` as a DataFrame."""
    sentences = F.from_json(
        F.lit(json.dumps(list(generate_synthetic_sentences()))), _ANNOTATED_SCHEMA
    )
    return spark.range(0, 1, 1, 1).select(F.inline(sentences))
