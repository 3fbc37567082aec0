"""Secret detection using regex rules and likelihood scoring against learned credential formats.

One probabilistic automaton is learned per kind of labelled credential. Every long token is a
candidate, and is classified as a secret if it is far more likely under some format than under both
background models: one for generic identifiers and one for the long tokens in this corpus.
"""

import itertools
import math
import re
import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    inline,
    isnull,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    transform,
    xxhash64,
)

from evenkeel.llm.automata import Automaton, infer_automaton
from evenkeel.llm.samples import bounded_sample
from evenkeel.llm.spans import redact
from evenkeel.llm.templates import fill, deterministic_choice
from evenkeel.llm.workers import map_texts
from evenkeel.plans.lineage import materialize

# Rule name -> (pattern, minimum secret length). The pattern's last group captures the secret.
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Templates for well-known token formats, learned alongside the secrets found in the corpus.
KNOWN_FORMATS = {
    "cloud_key": ["ASIA" + "?" * 16, "AIza" + "&" * 35],
    "repository_token": ["ghp_" + "*" * 36, "gho_" + "*" * 36, "glpat-" + "&" * 20],
    "chat_token": [f"xox{role}-{'#' * 11}-{'#' * 12}-{'*' * 24}" for role in "bp"],
    "service_key": [
        "sk_live_" + "*" * 24,
        "sk-" + "*" * 48,
        "npm_" + "*" * 36,
        "hf_" + "*" * 34,
    ],
    "web_token": [
        f"eyJ{'&' * 17}.eyJ{'&' * size}.{'&' * 43}" for size in (20, 60, 400)
    ],
    "random_key": ["*" * 24, "*" * 32, "$" * 40, "$" * 43 + "=", "&" * 64],
}

MAX_EXAMPLES = 2000

# Minimum natural-log likelihood ratio of format to background model for a candidate to be a secret.
MIN_LOG_ODDS = 12.0

# Longer labelled values are blobs with no learnable format. The rules still detect them.
MAX_EXAMPLE_LENGTH = 128

_SAMPLES_PER_FORMAT = 240

_CANDIDATE_PATTERN = re.compile(r"[\w+/-][\w+/.-]{14,}[\w+/-]={0,2}", re.ASCII)

# Character classes in a candidate, and their transition probabilities in identifiers and numbers.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_.=-",
)
_CLASS_TRANSITION_PROBS = (
    (0.86, 0.04, 0.03, 0.07),
    (0.45, 0.47, 0.03, 0.05),
    (0.04, 0.04, 0.80, 0.12),
    (0.45, 0.25, 0.25, 0.05),
)
_IDENTIFIER_BIGRAM_PROBS = {
    first + second: prob / len(next_class)
    for prev_class, probs in zip(_CHAR_CLASSES, _CLASS_TRANSITION_PROBS)
    for next_class, prob in zip(_CHAR_CLASSES, probs)
    for first, second in itertools.product(prev_class, next_class)
}
_PRIOR_BIGRAM_COUNT = 1000

# Prefilters: "assign" requires one of these stems; other matches lie in runs of 16+ token bytes.
_KEYWORD_STEMS = (b"passw", b"secret", b"token", b"api")
_IS_TOKEN_BYTE = bytes(chr(code) in "".join(_CHAR_CLASSES) for code in range(256))
_LONG_TOKEN_PATTERN = re.compile(b"\1" * 16 + b"\1*")

# Start symbol used as the bigram context for a token's first character.
_START = "."

_TOKENS_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_POSITION_FIELDS = dict.fromkeys(("start", "end", "value_start"), pa.int32())
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_POSITION_FIELDS, "log_odds": pa.float64()})
)


@dataclass(frozen=True)
class SecretModel:
    """One automaton per credential kind, plus character-bigram background models."""

    formats: dict[str, Automaton]
    ordinary: list[dict[str, float]]

    def best_format(self, value: str) -> tuple[float, str]:
        """Return the best format's log odds against the best background model, and its kind."""
        scores = (
            (automaton.log_likelihood(value), kind)
            for kind, automaton in self.formats.items()
        )
        score, kind = max(scores, default=(-math.inf, ""))
        if score > -math.inf:
            bigrams = list(map(str.__add__, _START + value, value))
            score -= max(
                sum(map(model.__getitem__, bigrams)) for model in self.ordinary
            )
        return score, kind


def fit_secret_model(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> SecretModel:
    """Learn credential formats from ``KNOWN_FORMATS``, rule matches and ``credentials``.

    ``credentials`` has ``kind`` and ``value`` columns. At most ``max_examples`` distinct values are
    sampled from it and the rule matches. The corpus background model is fitted on all other
    candidates in ``docs``, deduplicated so that a frequently copied secret cannot skew it.
    """
    token_arrays = map_texts(
        "text", lambda texts: list(map(_extract_tokens, texts)), _TOKENS_TYPE
    )
    tokens = materialize(docs.select(inline(token_arrays)).distinct())
    labelled = (
        tokens
        if credentials is None
        else tokens.union(credentials.select("kind", "value"))
    )
    is_valid = col("kind").isNotNull() & length("value").between(1, MAX_EXAMPLE_LENGTH)
    sample = bounded_sample(
        labelled.filter(is_valid).distinct(), max_examples, "kind", "value"
    )
    examples = sorted(
        sample.drop("draw")
        .union(_generate_synthetic_credentials(docs.sparkSession))
        .collect()
    )
    formats = {
        kind: infer_automaton([row.value for row in rows])
        for kind, rows in itertools.groupby(examples, key=lambda row: row.kind)
    }
    bigram_counts = _count_bigrams(tokens.filter(isnull("kind")))
    return SecretModel(
        formats, [_fit_bigram_model({}), _fit_bigram_model(bigram_counts)]
    )


def find_secret_spans(
    text: Column | str, model: SecretModel, min_log_odds: float = MIN_LOG_ODDS
) -> Column:
    """Return all secret spans as ``kind``, ``start``, ``end``, ``value_start`` and ``log_odds``.

    Every ``RULES`` match yields a span with null ``log_odds``; matches of different rules may
    overlap. Candidates not covered by a match are added as ``<kind>_format`` if they score at least
    ``min_log_odds``. Ties between formats go to the name that sorts last. Null and empty texts have
    no spans.
    """

    def find_spans(text: str) -> list[tuple]:
        matches, candidates = _scan(text)
        spans = [(*match, None) for match in matches]
        for candidate in candidates:
            log_odds, kind = model.best_format(candidate[0])
            if log_odds >= min_log_odds:
                spans.append(
                    (f"{kind}_format", *candidate.span(), candidate.start(), log_odds)
                )
        return spans

    return map_texts(text, lambda texts: list(map(find_spans, texts)), _SPANS_TYPE)


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace every secret value in the ``text`` column with ``[SECRET]``.

    Overlapping secrets are merged into one placeholder. Null and empty texts, duplicate rows and
    all other columns are preserved. Empty input produces empty output.
    """
    value_spans = transform(
        find_secret_spans("text", model),
        lambda span: span.withField("start", span.value_start).withField(
            "kind", lit("secret")
        ),
    )
    return docs.withColumn("text", redact(col("text"), value_spans))


def _scan(text: str) -> tuple[list[tuple[str, int, int, int]], list[re.Match]]:
    """Return the rule matches and the candidate tokens that they do not fully cover.

    The text is prefiltered with byte searches, which are many times faster than the regexes.
    """
    text_bytes = text.encode("ascii", "replace").lower()
    runs = [
        run.span()
        for run in _LONG_TOKEN_PATTERN.finditer(text_bytes.translate(_IS_TOKEN_BYTE))
    ]
    search_ranges = {
        "assign": (
            [(0, len(text))] if any(s in text_bytes for s in _KEYWORD_STEMS) else []
        )
    }
    matches = [
        (kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in RULES.items()
        for search_range in search_ranges.get(kind, runs)
        for match in re.compile(pattern).finditer(text, *search_range)
        if len(match[1]) >= min_length
    ]
    is_covered = bytearray(len(text))
    for _, start, end, _ in matches:
        is_covered[start:end] = b"\1" * (end - start)
    tokens = (
        token for run in runs for token in _CANDIDATE_PATTERN.finditer(text, *run)
    )
    return matches, [token for token in tokens if is_covered.count(0, *token.span())]


def _extract_tokens(text: str) -> list[tuple[str | None, str]]:
    """Return ``(kind, value)`` for rule matches and ``(None, value)`` for other candidates."""
    matches, candidates = _scan(text)
    secrets = [(kind, text[value_start:end]) for kind, _, end, value_start in matches]
    return secrets + [(None, token[0]) for token in candidates]


def _generate_synthetic_credentials(spark: SparkSession) -> DataFrame:
    """Generate synthetic credentials from the ``KNOWN_FORMATS`` templates."""
    formats = map_from_arrays(
        lit(list(KNOWN_FORMATS)), lit(list(KNOWN_FORMATS.values()))
    )
    df = spark.range(_SAMPLES_PER_FORMAT, numPartitions=1).select(
        "id", explode(formats)
    )
    value = fill(
        deterministic_choice(df.value, "template", df.id), xxhash64(df.key, df.id)
    )
    return df.select(df.key.alias("kind"), value.alias("value"))


def _count_bigrams(tokens: DataFrame) -> dict[str, int]:
    """Count character bigrams. The result has at most 68 x 68 entries."""
    bigrams = regexp_extract_all(concat(lit(_START), "value"), lit("(?=(..))"), 1)
    return dict(
        tokens.select(explode(bigrams).alias("pair")).groupBy("pair").count().collect()
    )


def _fit_bigram_model(counts: dict[str, int]) -> dict[str, float]:
    """Return log P(second | first) for each bigram, smoothed with the identifier prior."""
    totals = dict.fromkeys("".join(_CHAR_CLASSES), _PRIOR_BIGRAM_COUNT)
    for bigram, count in counts.items():
        totals[bigram[0]] += count
    return {
        bigram: math.log(
            (counts.get(bigram, 0) + _PRIOR_BIGRAM_COUNT * prior) / totals[bigram[0]]
        )
        for bigram, prior in _IDENTIFIER_BIGRAM_PROBS.items()
    }
