"""Token ids of whole texts from a byte-level tokenizer file.

Such a tokenizer splits a text into words before it merges bytes, and a single
space always starts a new word. So texts are cut at their spaces and the ids
of each distinct part are remembered. New parts are split by the tokenizer's
own rule, and its merges run on the single words. A text whose spaces touch
other white space is encoded as a whole, since the cuts would not hold in it,
and so is every text if the tokenizer splits by another rule. The ids always
equal those of encoding the whole text at once.
"""

from __future__ import annotations

import codecs
import re
import struct
from functools import cache, cached_property, lru_cache
from itertools import islice

import numpy as np
import regex

REMEMBERED = 550_000
# Words without a space before them are few and frequent, such as marks and line feeds.
REMEMBERED_LOOSE = 20_000

# How byte-level tokenizers split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Marks that end words; several of them in a row are one word of their own.
MARKS = ".,;:!?"
# Latin, Greek and Cyrillic text. All versions of Unicode agree on which of these characters are letters or digits.
FAMILIAR = re.compile("[\n\x20-\x7e\xa1-ԯ]+")
# The characters by which a byte-level vocabulary writes bytes: printable ones stand for themselves.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = iter(range(0x100, 0x200))
_WRITTEN = "".join(chr(b if b in _PRINTABLE else next(_OTHERS)) for b in range(256))
_SPACE = _WRITTEN[0x20]


class TextEncoder:
    """Encodes texts with one tokenizer file, remembering the ids of about ``remembered`` parts.

    A control token that is spelled out in a text is ordinary text.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        splitter = self.tokenizer.pre_tokenizer
        self.by_words = (
            isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space
            and self.tokenizer.normalizer is None
            and all(t.special for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.merge = self.tokenizer.model.tokenize
        self.word = lru_cache(REMEMBERED_LOOSE)(self._word)
        self.remembered = remembered
        self.parts = _SpacedParts(self)

    @cached_property
    def widths(self) -> np.ndarray:
        """How many bytes of a text each token id covers; the vocabulary writes each byte as one character."""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        widths = np.zeros(max([*vocabulary.values(), *added]) + 1, np.int64)
        for token, i in vocabulary.items():
            widths[i] = len(token)
        for i, token in added.items():
            widths[i] = len(token.encode())
        return widths

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; an empty text has none."""
        if len(self.parts) > self.remembered:
            # The parts learned first are the most frequent ones.
            kept = islice(self.parts.items(), self.remembered * 3 // 4)
            self.parts = _SpacedParts(self, kept)
        return [self._text(t) for t in texts]

    def _text(self, text: str) -> bytes:
        if not text:
            return b""
        first, *spaced = text.split(" ")
        if not self.by_words or first.strip() != first:
            return self.whole(text)
        try:
            return (self.part(first) if first else b"") + b"".join(map(self.parts.__getitem__, spaced))
        except _NotSeparable:
            return self.whole(text)

    def whole(self, text: str) -> bytes:
        encoded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoded.ids, "<u4").tobytes()

    def part(self, text: str) -> bytes:
        """The ids of a text that neither starts nor ends at white space, but for one space before it."""
        if not FAMILIAR.fullmatch(text):
            return self.whole(text)
        return b"".join([self.parts[word[1:]] if word[0] == " " and word[1:].isalpha() else self.word(word)
                         for word in WORDS.findall(text)])

    def _word(self, word: str) -> bytes:
        """The ids of a single word as the tokenizer splits them."""
        written, _ = codecs.charmap_decode(word.encode(), "strict", _WRITTEN)
        return self.merged(written)

    def merged(self, written: str) -> bytes:
        """The ids of a single word that is written as in the vocabulary."""
        ids = [token.id for token in self.merge(written)]
        return struct.pack(f"<{len(ids)}I", *ids)


@cache
def shared_encoder(path: str) -> TextEncoder:
    """The encoder of a Python worker; its later tasks use what it has learned, and only one takes up memory."""
    return TextEncoder(path)


class _NotSeparable(Exception):
    """A space of the text touches other white space."""


class _SpacedParts(dict):
    """The ids of each part of a text that follows a space, that space included; new parts are encoded when asked for."""

    def __init__(self, encoder: TextEncoder, known=()):
        super().__init__(known)
        self.encoder, self.merged = encoder, encoder.merged
        self.most_marked = encoder.remembered // 4

    def __missing__(self, part: str) -> bytes:
        if part.isalpha():
            if part.isascii():
                ids = self.merged(_SPACE + part)
            else:
                ids = self.encoder._word(" " + part) if FAMILIAR.fullmatch(part) else self.encoder.part(" " + part)
            self[part] = ids
            return ids
        line, end, following = part.partition("\n")
        if end and following.isalpha() and FAMILIAR.fullmatch(following):
            # The end of one line and the start of the next hardly ever meet again.
            return self[line] + self.encoder.word(end) + self.encoder.word(following)
        word = part.rstrip(MARKS)
        if word.isalpha() and (word.isascii() or FAMILIAR.fullmatch(word)):
            ids = self[word] + self.encoder.word(part[len(word):])
            # Words meet many marks. Only the frequent ones, which come first, are remembered with each.
            if len(self) < self.most_marked:
                self[part] = ids
            return ids
        if not part or part.strip() != part:
            raise _NotSeparable
        ids = self.encoder.part(" " + part)
        if not end:
            self[part] = ids
        return ids
