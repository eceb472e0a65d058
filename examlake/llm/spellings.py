"""Generate synthetic PII in varied formats, plus hard negatives, for training the tagger.

Patterns can label only standard formats, so a tagger trained on those alone would add no coverage.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

# Placeholders: # is a digit, O an octet, H a group of hexadecimal digits, W a word and T a top-level
# domain. The formats under None are hard negatives that only resemble PII.
_FORMATS = {
    "email": (
        "W@W.T",
        "W.W##@W.W.T",
        "W @ W.T",
        "W[at]W[dot]T",
        "W [at] W [dot] T",
        "W.W [at] W.T",
        "W(at)W.T",
        "W_W (at) W (dot) T",
        "W at W dot T",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2001:H:H:H:H:H:H:H",
        "2001:H::H:H",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "####/####/####/####",
        "#### - #### - #### - ####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "(##) #####-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "00## ## #######",
    ),
    None: (
        "20##-##-##",
        "##/##/20##",
        "20##-##-## ##:##:##",
        "#.##.#",
        "#,###.##",
        "$###",
        "##%",
        "####",
        "(####)",
        "######",
        "19##-20##",
        "HHHHHHHH",
        "www.W.T",
        "https://W.T/W",
        "@W",
        "W at W",
        "atW dotW",
        "W at W doW",
        "[W]",
    ),
}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "br")


def generate_synthetic_pii(
    rng: random.Random, words: Sequence[str]
) -> tuple[str | None, str]:
    """Return a random PII kind (None for a hard negative) and a value with names from `words`."""
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "O": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "H": lambda: f"{rng.getrandbits(rng.choice((8, 16, 16))):x}",
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    kind = rng.choices(list(_FORMATS), [len(formats) for formats in _FORMATS.values()])[
        0
    ]
    return kind, re.sub(
        "[#OHWT]", lambda match: generators[match[0]](), rng.choice(_FORMATS[kind])
    )
