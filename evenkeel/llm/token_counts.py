"""Exact token statistics computed from a histogram of document token counts.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums over this
histogram give totals, quantiles and truncation costs for any context limit.
"""

import base64
import functools
import os
import re
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from evenkeel.llm.workers import map_texts
from evenkeel.operators.running import with_running_sums
from evenkeel.plans.lineage import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for byte-level BPE, defined here because rank files do not include it.
BYTE_BPE_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# Very long whitespace runs overflow tiktoken's regex engine unless they are encoded separately.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{10000,}})(?={_SPACE}|\Z)"
)


def token_count(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """Count the tokens in the full text (0 for null). Special tokens are not added or parsed.

    ``tokenizer_file`` is the path to a ``.tiktoken``, ``.json`` or ``.model`` vocabulary on the
    driver. It defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if path.suffix not in _COUNTER_FACTORIES:
        raise ValueError(
            f"a tokenizer file ends in one of {', '.join(_COUNTER_FACTORIES)}"
        )
    load_counter = _COUNTER_FACTORIES[path.suffix]
    vocabulary_bc = SparkSession.active().sparkContext.broadcast(path.read_bytes())
    return map_texts(
        text,
        lambda texts: list(map(load_counter(vocabulary_bc.value), texts)),
        pa.int64(),
    )


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return one row per distinct token count ``n_tokens`` in ``docs``, or no rows if it is empty.

    ``n_docs`` is the number of documents of that length. ``docs_at_least`` and ``tokens_at_least``
    count the documents of at least that length and their tokens. ``truncated_tokens`` is the corpus
    size after truncating every text to that length, and ``share_at_most`` is the fraction of texts
    that need no truncation. ``total_docs`` and ``total_tokens`` are repeated on every row.

    Duplicate rows are counted separately, and null and empty texts have length 0. Texts are
    tokenized in full, and only the ``text`` column is read.
    """
    lengths = docs.select(token_count("text", tokenizer_file).alias("n_tokens"))
    counts = materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    n_tokens = col("n_tokens")
    n_docs = col("n_docs")
    sums = with_running_sums(
        counts, [n_tokens.desc()], docs=n_docs, tokens=n_tokens * n_docs
    )
    dropped_tokens = sums.running_tokens - n_tokens * sums.running_docs
    n_longer = sums.running_docs - n_docs
    return sums.select(
        "n_tokens",
        "n_docs",
        sums.running_docs.alias("docs_at_least"),
        sums.running_tokens.alias("tokens_at_least"),
        (sums.total_tokens - dropped_tokens).alias("truncated_tokens"),
        ((sums.total_docs - n_longer) / sums.total_docs).alias("share_at_most"),
        "total_docs",
        "total_tokens",
    )


def truncation_costs(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``docs_cut``, ``tokens_cut`` and ``tokens_kept`` for each ``context_limit``."""
    exploded = histogram.withColumn("context_limit", explode(lit(list(limits))))
    is_truncated = exploded.n_tokens > exploded.context_limit
    n_long_docs = F.max(when(is_truncated, exploded.docs_at_least).otherwise(0))
    long_doc_tokens = F.max(when(is_truncated, exploded.tokens_at_least).otherwise(0))
    dropped_tokens = long_doc_tokens - n_long_docs * exploded.context_limit
    return exploded.groupBy("context_limit").agg(
        n_long_docs.alias("docs_cut"),
        dropped_tokens.alias("tokens_cut"),
        (F.max("total_tokens") - dropped_tokens).alias("tokens_kept"),
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers at least each ``fraction`` of the texts."""
    decimal_fractions = lit([Decimal(str(fraction)) for fraction in fractions])
    exploded = histogram.withColumn("fraction", explode(decimal_fractions))
    cumulative_docs = exploded.total_docs - exploded.docs_at_least + exploded.n_docs
    return (
        exploded.filter(cumulative_docs >= exploded.fraction * exploded.total_docs)
        .groupBy(exploded.fraction.cast("double").alias("fraction"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


# Tokenizer libraries are imported lazily, so only the one in use has to be installed.
@functools.lru_cache(maxsize=1)
def _tiktoken_counter(vocabulary: bytes) -> Callable[[str], int]:
    import tiktoken

    lines = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=BYTE_BPE_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(part))
        for part in _LONG_WHITESPACE_PATTERN.split(text)
    )


@functools.lru_cache(maxsize=1)
def _huggingface_counter(vocabulary: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@functools.lru_cache(maxsize=1)
def _sentencepiece_counter(vocabulary: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _tiktoken_counter,
    ".json": _huggingface_counter,
    ".model": _sentencepiece_counter,
}
