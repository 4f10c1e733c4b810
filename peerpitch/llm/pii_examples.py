"""Synthetic labelled sentences for bootstrapping the PII tagger until labels from the corpus are available.

All data is generated from the templates below. The tagger uses only word shapes, so the words do not need to be real.
"""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from peerpitch.llm.shapes import CUES

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Templates per PII kind. «» delimit the span if the template includes context, # is a digit, and {names} are placeholders.
_PII_TEMPLATES = {
    "email": (
        "{word}@{word}.{word}",
        "{word}.{word}@{word}.{domain}",
        "{word}.{number}@{word}#.{word}.{word}",
        "{word}_{word}##@{word}-{word}.{word}",
        "{Word}.{Word}@{word}.{word}",
        "{word} {at} {word} {dot} {domain}",
        "{word}.{word} [{at}] {word} [{dot}] {domain}",
        "{word}({at}){word}.{domain}",
    ),
    "ip": (
        *["{octet}.{octet}.{octet}.{octet}"] * 3,
        "{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
        "2001:db8::{hex}:{hex}",
    ),
    "card": (
        *["################"] * 2,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
        "{card} «3##############»",
        "{card}: «#### #### #### ####»",
    ),
    "phone": (
        *["+1 (###) ###-####"] * 2,
        "+## ## #### ####",
        "+## ### #######",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "{phone} «###-####»",
        "{phone}: «0### ######»",
        "{phone} «##########»",
    ),
    "name": (
        "{title}. «{Word} {Word}»",
        "{title} «{Word} {Word}»",
        "{title}. «{Word}»",
        "{name}: «{Word} {Word}»",
        "name is «{Word} {Word}»",
    ),
    "address": ("{number} {Word} {street}", "{number} {Word} {Word} {street}"),
    "id_number": (
        "###-##-####",
        "{identity}: «#########»",
        "{identity} «X########»",
        "DE####################",
    ),
}

# Hard negatives: text that resembles PII but is not.
_NON_PII_TEMPLATES = (
    *(
        "{number}",
        "19##",
        "20##",
        "20##-0#-1#",
        "1#/0#/20##",
        "1#.0#.20##",
        "19##-20##",
        "1#:##",
        "1#:##:##",
        "######",
    ),
    *(
        "#.#",
        "#.#.",
        "#.",
        "#.##.#",
        "{code} #.#",
        "{code} #.",
        "{code} ########",
        "{code} 978-#-###-#####-#",
        "v#.#",
    ),
    *(
        "${number}.##",
        "{number}%",
        "#,###,###",
        "{number} {word}",
        "({number})",
        "{number}-{number}",
        "# + # = ##",
    ),
    *(
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "{WORD} {WORD}-{WORD} #.#.",
        "{WORD} {Word}",
        "{word}#",
    ),
    *(
        '{word} = "{digest}"',
        "{digest}",
        "https://{word}.{domain}/{word}",
        "{word}.{word}",
        "@{word}",
        "{word}'{word}",
    ),
    *(
        "{name}",
        "{street}",
        "{phone}",
        "{card}",
        "{dot}",
        "{word} {at} {word} {word} {word}",
        "{word}-{word}",
    ),
    *(
        "{word} {at} {word} {dot} {word}",
        "{domain}",
        "{word}.{domain}",
        "{year} {year} {year} {year}",
    ),
)

_NOISE_TOKENS = (" |", "!!", "###", "$$$", "%%%", "&&&", "***", " *", ";")


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))


def _fill_template(template: str, rng: Random) -> str:
    def generate_value(placeholder: str | None) -> str:
        if placeholder in CUES:
            cue = rng.choice(CUES[placeholder])
            return cue.title() if rng.random() < 0.5 else cue
        generators = {
            None: lambda: rng.randrange(10),
            "word": lambda: _random_word(rng),
            "Word": lambda: _random_word(rng).title(),
            "WORD": lambda: _random_word(rng).upper(),
            "number": lambda: rng.randrange(10 ** rng.randint(1, 4)),
            "octet": lambda: rng.randrange(rng.choice([10, 256, 256, 256])),
            "hex": lambda: f"{rng.getrandbits(16):x}",
            "digest": lambda: rng.randbytes(20).hex(),
        }
        return str(generators[placeholder]())

    return re.sub(r"\{(\w+)\}|#", lambda match: generate_value(match[1]), template)


def _generate_sentence(rng: Random) -> dict:
    """Generate a labelled mix of random words, PII and hard negatives, sometimes uppercased or with punctuation noise."""
    noise = rng.choice(_NOISE_TOKENS) if rng.random() < 0.25 else ""
    text, spans = "", []
    for _ in range(rng.randint(1, 8 if noise else 14)):
        kind, draw = None, rng.random()
        if draw < 0.14:
            kind = rng.choice(list(_PII_TEMPLATES))
            part = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
        elif draw < 0.28:
            part = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        else:
            part = "at" if draw < 0.34 else _random_word(rng)
            part = part.title() if not text or text.endswith(f".{noise} ") else part
        prefix, _, value = part.removesuffix("»").rpartition("«")
        if kind:
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
        text += prefix + value + rng.choices(["", ",", "."], [8, 1, 1])[0] + noise + " "
    return {
        "text": text.rstrip().upper() if rng.random() < 0.1 else text.rstrip(),
        "spans": spans,
    }


def generate_synthetic_examples(
    spark: SparkSession, n: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``n`` sentences as ``text``, each with ``spans`` of ``kind``, ``start`` and ``end`` in code points."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_sentence(rng) for _ in range(n)]),
        LABELLED_SCHEMA,
    )
