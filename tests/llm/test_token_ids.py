"""The ids of texts encoded part by part equal those of encoding each text at once."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from logweave.llm.tokens import TextEncoder, shared_encoder


@pytest.mark.parametrize("remembered", [10, 100_000])
def test_ids_equal_whole_text_encoding(remembered):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    encoder = TextEncoder(path, remembered)
    # Made-up texts of letters, digits, marks and white space of many kinds.
    pieces = [" ", " ", " ", "\n", "\t", "\r", "\0", "\x85", "\xa0", " ", "'", "'s", "'ll", "re", "A", "b", "é", "ß", "1", "²", "½",
              ",", ".", "...", "_", "ª", "\xad", "́", "͸", "ж", "中", "😀", "<|endoftext|>"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 12))) for _ in range(5_000)]
    for at in range(0, len(texts), 50):
        part = texts[at:at + 50]
        expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in part]
        assert encoder.ids(part) == expected


def test_tasks_of_a_worker_share_what_was_learned():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared_encoder(path).ids(["some words.\nMore of them"])
    learned = shared_encoder(path).parts
    # Two lines that meet at "words.\nMore" are unlikely to meet again, so only the words are remembered.
    assert {"words", "of", "them"} <= learned.keys() and not any("\n" in part for part in learned)


def test_only_frequent_words_are_remembered_with_their_marks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), remembered=8)
    encoder.ids(["So early, then later words; words! words?! words."])
    assert "early," in encoder.parts and "words" in encoder.parts
    assert not [part for part in encoder.parts if part.startswith("words") and part != "words"]
