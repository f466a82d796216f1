"""Tests for pre-tokenization against the tokenizers library."""

import random
import sys
from itertools import product

import pyarrow as pa
import pytest

from tocsin.llm.pre_tokens import PreTokenizer
from tocsin.llm.queries import BYTE_TOKENIZER_FILE, tokenizer_path
from tocsin.llm.token_counts import load_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_path(BYTE_TOKENIZER_FILE))


def split(tokenizer, texts):
    return PreTokenizer(tokenizer).split(pa.array(texts, pa.string())).to_pylist()


def reference_pre_tokenize(tokenizer, texts):
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return [
        [text[start:end] for _, (start, end) in pre_tokenize(text)] for text in texts
    ]


def test_all_short_character_combinations_match_library(tokenizer):
    texts = [
        "".join(chars) for n in range(5) for chars in product("'sre1! \n　é", repeat=n)
    ]
    assert split(tokenizer, texts) == reference_pre_tokenize(tokenizer, texts)


def test_random_unicode_texts_match_library(tokenizer):
    rng = random.Random(0)
    code_points = [*range(0x3100), *rng.sample(range(0xE000, sys.maxunicode + 1), 3000)]
    fragments = [
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'L",
        "'l",
        " ",
        "  ",
        "\xa0",
        "x",
        "7",
    ]
    texts = [
        chr(code_point).join(rng.choices(fragments, k=3)) + rng.choice(fragments)
        for code_point in code_points
    ]
    assert split(tokenizer, texts) == reference_pre_tokenize(tokenizer, texts)


def test_special_tokens_are_not_split_or_matched_across_texts(tokenizer):
    special_token = "<|endoftext|>"
    assert split(
        tokenizer, [f"a  {special_token}{special_token}'s", "", "<|endof", "text|>"]
    ) == [
        ["a", "  ", special_token, special_token, "'s"],
        [],
        ["<|", "endof"],
        ["text", "|>"],
    ]


@pytest.mark.parametrize("texts", [[], [""], ["", ""]])
def test_empty_input_returns_no_pre_tokens(tokenizer, texts):
    assert split(tokenizer, texts) == [[]] * len(texts)
