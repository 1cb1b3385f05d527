"""Synthetic training data for the PII detector, for use when no labelled data is available.

All values are randomly generated, not taken from real people. Texts mix PII with hard negatives,
such as dates, amounts, versions and order numbers, with and without context keywords.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.pii.candidates import CONTEXT_KEYWORDS, TOP_LEVEL_DOMAINS
from matchlake.llm.pii.patterns import KINDS, Span, extract_digits, passes_luhn
from matchlake.llm.tasks import map_batches

# Templates for each kind of value. # is a digit, N a digit from 2 to 9, X a hex digit, O an octet (0-255),
# W a word, Z a top-level domain and L the Luhn check digit.
FORMATS = {
    "email": (
        "W@W.Z",
        "W.W@W.Z",
        "W.##@W#.W.Z",
        "W_W#@W-W.Z",
        "W @ W.Z",
        "W [at] W [dot] Z",
        "W.W[at]W.Z",
        "W(at)W(dot)Z",
        "W (at) W.Z",
        "W at W dot Z",
        "W dot W at W dot W dot Z",
        "W.## at W# dot W dot Z",
        "W{at}W[.]Z",
        "W at W [dot] Z",
        "W at W(dot)Z",
        "W at W[.]Z",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O(.)O(.)O(.)O",
        "O dot O dot O dot O",
        "2XXX:XXX::XXXX:XXX",
        "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
        "2XXX:XXX:XX:X:XXXX:XXX:XXXX:XX",
        "fe80::XXXX:XXff:feXX:XXXX",
    ),
    "card": (
        "4### #### #### ###L",
        "5###-####-####-###L",
        "4###.####.####.###L",
        "4##############L",
        "5##############L",
        "6##############L",
        "37## ###### ####L",
        "34############L",
        "36## ###### ###L",
        "4###########L",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "N## N## ####",
        "1-8##-N##-####",
        "+1 (###) N##-####",
        "+N# ## #### ####",
        "+N#N########",
        "+N# (0) ### ######",
        "00N# ### #######",
        "0N# #### ####",
        "0N## ######",
        "0N##/#######",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "6## ## ## ##",
    ),
    "other": (
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "20##-0#-2# 1#:3#:0#",
        "1#:2#:3#",
        "19##-20##",
        "(19##-19##)",
        "N ### ###",
        "N#.###.###",
        "N.###.###.###",
        "N####.##",
        "#.########",
        "N#.######",
        "#.#.####",
        "#.#.####.###",
        "978-#-##-######-#",
        "978##########",
        "1#########",
        "1############",
        "N## N# N N### N#",
        "# ## # ## ## # ##",
        "19## 19## 20## 20##",
        "X" * 32,
        "X" * 40,
        "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX",
        "W-########",
        "W#########",
        "W at W.Z",
        "W at W.W",
        "W@#.#.#",
        "W @ N#.##",
        "W::W",
        "O.O.O.O.O",
        "N##.9##.O.O",
        "N####-####",
    ),
}

# Formats that only count as PII when preceded by a context keyword for that kind.
AMBIGUOUS_FORMATS = {
    "ip": ("#.#.#.#",),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": ("N#########", "N##-####", "0N#########", "N## ### ###", "N#######"),
}

_CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " me on ")
_LETTERS = string.ascii_lowercase * 3 + "äéñóü"
_DOMAINS = sorted(TOP_LEVEL_DOMAINS)


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and ground-truth `spans`. The output is deterministic for a given `seed`."""

    def generate_batch(batch: pa.RecordBatch) -> list:
        return list(
            zip(
                *(
                    example(Random(f"{seed}/{row_id}"))
                    for row_id in batch["id"].to_pylist()
                )
            )
        )

    return map_batches(
        spark.range(count),
        generate_batch,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def example(rng: Random) -> tuple[str, list[Span]]:
    """Generate a short text and its PII spans."""
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice(KINDS) if rng.random() < 0.5 else "other"
        template = rng.choice(FORMATS[kind])
        has_keyword = rng.random() < 0.35
        if kind != "email" and rng.random() < 0.25:
            format_kind = kind if kind != "other" else rng.choice(["card", "phone"])
            template = rng.choice(AMBIGUOUS_FORMATS[format_kind])
            has_keyword = has_keyword or kind != "other"
        text += _fill_template("W " * rng.randint(0, 8), rng)
        if has_keyword:
            text += rng.choice(CONTEXT_KEYWORDS[kind].split()) + rng.choice(_CONNECTORS)
        value = _fill_template(template, rng)
        value = value.upper() if rng.random() < 0.1 else value
        if kind != "other":
            spans.append(Span(kind, len(text), len(text) + len(value)))
        elif rng.random() < 0.15:
            value += " " + rng.choice(CONTEXT_KEYWORDS["unit"].split())
        text += value + rng.choice([" ", " ", ", ", ". ", "\n", "! "])
    return text + _fill_template("W " * rng.randint(0, 4), rng), spans


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "X": lambda: rng.choice(string.hexdigits[:16]),
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(_LETTERS, k=rng.randint(2, 11))),
        "Z": lambda: rng.choice(_DOMAINS),
    }
    value = re.sub("[#NXOWZ]", lambda match: generators[match[0]](), template)
    if value.endswith("L"):
        return value[:-1] + next(
            digit
            for digit in string.digits
            if passes_luhn(extract_digits(value) + digit)
        )
    return value
