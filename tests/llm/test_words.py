"""Test vectorized tokenization and shingling against a plain Python reference."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm.words import TokenizedTexts

TEXTS = st.lists(st.text("abABéÉ7𐐀 \n.-\x00", max_size=30), min_size=1, max_size=6)


def same_partition(left, right):
    return len(left) == len(right) and len(set(left)) == len(set(right)) == len(
        set(zip(left, right))
    )


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
def test_hashes_match_iff_words_or_shingles_match(texts, shingle_size):
    tokens_per_text = [regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts]
    tokenized = TokenizedTexts(texts)
    assert tokenized.counts.tolist() == list(map(len, tokens_per_text))
    assert same_partition(tokenized.hashes(), sum(tokens_per_text, []))
    assert same_partition(
        tokenized.hashes(2), [word[:2] for word in sum(tokens_per_text, [])]
    )

    hashes, is_start = tokenized.shingles(shingle_size)
    shingles = [
        tuple(tokens[start : start + shingle_size])
        for tokens in filter(None, tokens_per_text)
        for start in range(max(1, len(tokens) - shingle_size + 1))
    ]
    assert same_partition(hashes[is_start], shingles)


def test_unicode_tokens_round_trip():
    original = TokenizedTexts(
        [" ".join(chr(code) for code in range(0x20000) if chr(code).isprintable())]
    )
    retokenized = TokenizedTexts(original.spellings(np.arange(len(original.starts))))
    assert (
        set(retokenized.counts) == {1}
        and retokenized.hashes().tolist() == original.hashes().tolist()
    )
