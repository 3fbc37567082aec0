"""Template-based synthetic examples for training detectors on formats a corpus may lack."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    map_from_arrays,
    pmod,
    size,
    split,
    transform,
)

from evenkeel.functions.draws import DEFAULT_SEED, random_bits

_ALPHANUMERIC = string.ascii_letters + string.digits

# Character set for each template placeholder. All other characters are literals.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "123456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "!": "0123456789abcdef",
    "?": string.ascii_uppercase + string.digits,
    "*": _ALPHANUMERIC,
    "&": _ALPHANUMERIC + "-_",
    "$": _ALPHANUMERIC + "+/",
}


def deterministic_choice(choices: Column, salt: str, *keys: Column) -> Column:
    """Pick a pseudorandom array element, deterministically for the given salt and keys."""
    index = pmod(random_bits(DEFAULT_SEED, salt, *keys), size(choices))
    return choices[index.cast("int")]


def fill(template: Column, key: Column) -> Column:
    """Replace each placeholder in the template with a pseudorandom character seeded by ``key``."""
    charsets = [split(lit(charset), "") for charset in PLACEHOLDERS.values()]
    charset_map = map_from_arrays(lit(list(PLACEHOLDERS)), array(*charsets))

    def sample_char(char: Column, position: Column) -> Column:
        return deterministic_choice(
            coalesce(charset_map[char], array(char)), "fill", key, position
        )

    return array_join(transform(split(template, ""), sample_char), "")
