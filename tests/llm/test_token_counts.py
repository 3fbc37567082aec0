"""Tests for the length histogram against reference per-document token counts."""

import math
import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from evenkeel.llm.queries import token_counts
from evenkeel.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_count,
    truncation_costs,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table_rows


def vocabulary(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return list(
        map(len, tokenizer.encode_batch([text or "" for text in texts], False, False))
    )


def test_histogram_totals_truncation_costs_and_quantiles_match_reference(
    spark, sample_dir
):
    lengths = sorted(
        reference_token_counts(
            row["text"] for row in table_rows(sample_dir, "documents")
        )
    )
    histogram = token_counts(spark, sample_dir)
    total = sum(lengths)

    def count_retained(limit):
        return sum(min(n, limit) for n in lengths)

    def build_expected_row(length):
        tail = [n for n in lengths if n >= length]
        cdf = sum(n <= length for n in lengths) / len(lengths)
        stats = lengths.count(length), len(tail), sum(tail), count_retained(length), cdf
        return length, *stats, len(lengths), total

    assert_same_rows(histogram, map(build_expected_row, set(lengths)))
    limits = [0, 1, 512, lengths[500], 10**6]
    assert_same_rows(
        truncation_costs(histogram, limits),
        [
            (
                m,
                sum(n > m for n in lengths),
                total - count_retained(m),
                count_retained(m),
            )
            for m in limits
        ],
    )
    per_mille = [0, 70, 500, 999, 1000]
    assert_same_rows(
        length_quantiles(histogram, [p / 1000 for p in per_mille]),
        [
            (p / 1000, lengths[max(0, math.ceil(p * len(lengths) / 1000) - 1)])
            for p in per_mille
        ],
    )


def test_encodes_special_tokens_and_long_whitespace_runs_as_plain_text(spark):
    texts = ["<|endoftext|>", "it's  2024\n\n", "a\x1c\x1c b"]
    texts += [f"a{' ' * 1_200_000}b", "\n" * 10_001]
    counts = documents(spark, texts).select("doc_id", token_count("text"))
    assert_same_rows(counts, enumerate(reference_token_counts(texts)))


def test_supports_hugging_face_and_sentencepiece_vocabularies(spark):
    text = "Grüße from <s> nowhere"
    piece_ids = SentencePieceProcessor(
        model_file=vocabulary("piece_bpe_32k.model")
    ).encode(text)
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    counts = documents(spark, [text]).select(
        *(token_count("text", vocabulary(n)) for n in names)
    )
    assert counts.collect() == [(*reference_token_counts([text]), len(piece_ids))]


def test_histogram_includes_all_edge_case_rows(odd_docs):
    shortest = length_histogram(odd_docs).orderBy("n_tokens").first()
    assert (shortest.n_tokens, shortest.n_docs, shortest.total_docs) == (
        0,
        2,
        len(EDGE_CASE_ROWS),
    )
    assert shortest.total_tokens == sum(
        reference_token_counts(row[1] for row in EDGE_CASE_ROWS)
    )


def test_handles_empty_input(no_docs):
    assert length_histogram(no_docs).collect() == []
