"""Synthetic training data for the PII model: generated sentences with ground-truth spans.

This bootstraps the detector when no annotated corpus is available. It can be supplemented or
replaced with real annotations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    replace,
    split,
    struct,
    when,
)

from evenkeel.llm.pii_candidates import CONTEXT_KEYWORDS, luhn_remainder
from evenkeel.llm.templates import fill, deterministic_choice

# Template placeholder for the Luhn check digit.
_CHECK_DIGIT = "="

# Templates that are PII in any context, unless a keyword indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": "~~~.~~~~@~~~~~.com|~~~~ [at] ~~~~~ [dot] org|~~~~~(at)~~~~.de|~~~ at ~~~~ dot com"
    "|~~~~.~~~~~## at ~~~~~~~ dot co dot uk|~~~~~ @ ~~~~~~.net|~~~~.~~~[at]~~~~~~~[dot]com",
    "ip": "1##.%#.%.1##|2001:db8:!!!!::!!!!:!!!|fe80::!!!!:!!!:!!!!|2001:db8::%"
    "|2a0#:!!!!:!!!!:!!!!:!!!!:!!!!:!!!!:!!!!",
    "card": "4##############=|5### #### #### ###=|4###-####-####-###=|37## ###### ####="
    "|4###.####.####.###=",
    "phone": "+1 (%##) ###-####|+4# %# #### ####|(%##) ###-####|%##-###-####|%##.###.####"
    "|1-%##-###-####|0%# #### ####|0% ## ## ## ##|(0%#) #######|0%##/#######",
    "national_id": "%##-##-####",
    "iban": "DE## #### #### #### #### ##|GB##^^^^##############|NL## ^^^^ #### #### ##"
    "|FR## #### #### #### #### #### ###|ES######################",
    "address": "%## ^~~~~ Street|%# ^~~~ ^~~~~~ Road|%### ^~~~~~~ Ave",
}

# Templates that are PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "email": "~~~~~ at ~~~~~~.com",
    "card": "4###############|5### #### #### ####",
    "phone": "%#########|%## ### ####|%##-####|%## ### ###",
    "national_id": "%########|%## ## ####",
    "birth_date": "1#/0%/19##|19##-0%-2#|%.%.19##|0%/2#/200#",
}

# Templates that are never PII.
_NON_PII_TEMPLATES = (
    "%.%.%#|%.##.####.###|%##.9##.###.%#|1#:3#:4#|19##-20##|20## 20## 20##|%# ### ###|%#####|%#"
    "|978-%-####-####-#|16###########|%# %# %# %# %#|^^##^^^^####|+%.##|%##.####|%###|+%# ###"
    "|%#.######|20##-0%-1# 1#:3#|%#######-%###-%###|%###################%#"
    "|~~~~~~ at %#.%##.9##.%#|~~~~~~~~~ at %##.9##.%##.%##|~~~~ at ~~~~~~.##|~~~~~~~ at %#.##"
)

_PLAIN_PREFIXES = "|see|and then|it was|on|under|we have|by|Lorem ipsum.|from|use"
_NUMERIC_PREFIXES = "lot 90210|room 7781|10115"
_SEPARATORS = " | |: | is | no. | = |\n"
_SUFFIXES = "|.| today|, and so on|.\nThe end|)| or later| %###################| %##.9##.###.%##"


def generate_synthetic_annotations(
    spark: SparkSession, n_rows: int = 8000
) -> DataFrame:
    """Generate ``text`` and ground-truth ``spans``, with one PII value or hard negative per row."""
    cases = [
        (None, _NON_PII_TEMPLATES, f"{_PLAIN_PREFIXES}|{CONTEXT_KEYWORDS['other']}")
    ] * 6
    for kind, templates in _UNAMBIGUOUS_TEMPLATES.items():
        cases += [
            (kind, templates, _PLAIN_PREFIXES),
            (kind, templates, CONTEXT_KEYWORDS.get(kind, "at")),
        ]
        cases += [(kind, templates, _NUMERIC_PREFIXES)]
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        cases += [
            (kind, templates, CONTEXT_KEYWORDS[kind]),
            (None, templates, _PLAIN_PREFIXES),
        ]
        cases += [(None, templates, CONTEXT_KEYWORDS["other"])]
    cases += [
        (None, _UNAMBIGUOUS_TEMPLATES[kind], CONTEXT_KEYWORDS["other"])
        for kind in ("phone", "national_id")
    ]
    row_id = col("id")

    def choose(choices: Column, salt: str) -> Column:
        return deterministic_choice(split(choices, r"\|"), salt, row_id)

    case = deterministic_choice(lit(list(map(list, cases))), "case", row_id)
    parts = spark.range(n_rows, numPartitions=4).select(
        case[0].alias("kind"),
        concat(choose(case[2], "lead"), choose(lit(_SEPARATORS), "joint")).alias(
            "lead"
        ),
        fill(choose(case[1], "template"), row_id).alias("value"),
        fill(choose(lit(_SUFFIXES), "tail"), -row_id).alias("ending"),
    )
    with_zero_check_digit = replace(parts.value, lit(_CHECK_DIGIT), lit("0"))
    check_digit = ((10 - luhn_remainder(with_zero_check_digit)) % 10).cast("string")
    value = replace(parts.value, lit(_CHECK_DIGIT), check_digit)
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        concat("lead", value, "ending").alias("text"),
        when(parts.kind.isNotNull(), array(span)).otherwise(array()).alias("spans"),
    )
