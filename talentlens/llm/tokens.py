"""Token ids of whole texts, with each distinct word encoded once.

The tokenizer lower-cases, drops white space and never joins words across it.
The ids of a text are therefore the ids of its words in a row, and the
tokenizer itself has to run only on words that a task has not seen lately.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WORD_TOKENIZER = "word_bpe_49k.json"

# Distinct words a Python worker remembers (about 200 bytes each).
REMEMBERED_WORDS = 400_000

# Texts whose new words are encoded together; what is remembered can grow by their words.
TEXTS_AT_ONCE = 500

# Words of printable ASCII and Latin-1 letters can skip the tokenizer's Unicode
# normalisation, which takes most of its time. They are lower-cased and split as
# the tokenizer splits: contractions, letters, single digits, runs of the rest.
_PLAIN_WORD = re.compile("[!-~À-ÿ]+")
_PLAIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class _WordNumbers(dict):
    """Numbers words as they come; ``new`` lists those not encoded yet."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordEncoder:
    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._parts = self._tokenizer.model.tokenize
        bytes_as_text = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._latin = {c: bytes_as_text(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self._forget()

    def _forget(self) -> None:
        self._numbers = _WordNumbers()
        self._ids = np.empty(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def _word_numbers(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        number = self._numbers.__getitem__
        found = []
        for text in texts:
            words = text.split()
            found.append(np.fromiter(map(number, words), np.int64, len(words)))
        if new := self._numbers.new:
            encoded = [self._encode_word(w.decode("utf-8", "replace")) for w in new]
            self._ids = np.concatenate([self._ids, np.array([i for ids in encoded for i in ids], np.uint32)])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum([*map(len, encoded)])])
            new.clear()
        return found

    def _encode_word(self, word: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(word) or "<|" in word:  # "<|" may start a special token
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower()
        parts = _PLAIN_PARTS.findall(word)
        if not word.isascii():
            parts = [part.translate(self._latin) for part in parts]
        return [token.id for part in parts for token in self._parts(part)]

    def _places(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For the words of each text, where their ids start and how many they are."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            for numbers in self._word_numbers(texts[at:at + TEXTS_AT_ONCE]):
                first = self._starts[numbers]
                yield first, self._starts[numbers + 1] - first

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text."""
        out = []
        for first, sizes in self._places(texts):
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            out.append(self._ids[np.repeat(first - ends + sizes, sizes) + np.arange(total)])
        return out

    def count(self, texts: list[bytes]) -> list[int]:
        """How many ids each UTF-8 text has."""
        return [int(sizes.sum()) for _, sizes in self._places(texts)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, kept from task to task."""
    return WordEncoder(path)
