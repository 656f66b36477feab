"""Tests for word tokenization, word hashing and sliding windows."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from etalage.llm import words

READER = words.WordTokenizer(words.as_written)


@settings(deadline=None)
@given(st.text(st.sampled_from("ab \t\n\x0b\x0c\r\x00\x1c\xa0é😀"), max_size=40))
def test_tokens_match_word_pattern_and_hash_consistently(text):
    tokens = READER.words(text)
    expected = re.findall(words.WORD_PATTERN, text)
    assert [
        text[start:end] for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert (
        len(set(zip(expected, tokens.hashes.tolist())))
        == len(set(expected))
        == len(set(tokens.hashes.tolist()))
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 9))
def test_equal_windows_share_hash_and_minimizer_without_hash_collisions(letters, width):
    word_hashes = READER.words(" ".join(letters)).hashes
    windows = [
        tuple(letters[start : start + width])
        for start in range(len(letters) - width + 1)
    ]
    window_hashes = words.window_hashes(word_hashes, width).tolist()
    minimizer_offsets = (
        words.sliding_argmin(word_hashes, width) - np.arange(len(windows))
    ).tolist()
    assert (
        len(set(zip(windows, window_hashes, minimizer_offsets, strict=True)))
        == len(set(windows))
        == len(set(window_hashes))
    )
    assert all(0 <= offset < width for offset in minimizer_offsets)


def test_thue_morse_sequences_do_not_cause_polynomial_hash_collisions():
    sequence = ["ab"[number.bit_count() % 2] for number in range(2048)]
    complement = ["ba"["ab".index(letter)] for letter in sequence]
    assert (
        len(
            set(
                READER.words(
                    f"{''.join(sequence)} {''.join(complement)}"
                ).hashes.tolist()
            )
        )
        == 2
    )
    sequence_hash, complement_hash = (
        words.window_hashes(READER.words(" ".join(letters)).hashes, 2048)
        for letters in (sequence, complement)
    )
    assert sequence_hash != complement_hash


def test_text_normalisation():
    assert (
        words.WordTokenizer(words.ascii_lower_case).spaced("ÉTÉ  à\nParis!")
        == " ÉtÉ à paris! "
    )
    assert (
        words.WordTokenizer(words.letters_and_digits).spaced("ÉTÉ, à Paris-2!")
        == " été à paris 2 "
    )
    assert words.WordTokenizer(words.letters_and_digits).spaced("") == " "
