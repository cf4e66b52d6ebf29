"""Distinct words encoded by a tokenizers model, past the slow part of the library.

Most of the time that the tokenizers library takes for a short text goes into
its normalizer, its split pattern and its offsets.  A word of plain letters goes
through all of them unchanged, so the BPE model can encode it directly.  Any
other word takes the whole way.
"""

from __future__ import annotations

import functools
import gc
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kaiji.session import ship_by_value

ship_by_value(__name__)

CACHED_WORDS = 300_000
# Bytes of text whose words are looked at together: the more, the fewer words occur anew.
TEXT_BYTES = 8_000_000
WORDS_AT_ONCE = 2_000
# Longer words hardly occur again and would fill the memory.
LONG_WORD = 200
# Up to here, letters are letters in every version of Unicode (Latin, Greek and Cyrillic).
LAST_LETTER = "԰"
# Marks behind a word are a pre-token of their own; an apostrophe may begin a contraction.
MARKS = string.punctuation.replace("'", "")


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if it can be printed, else one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


CHARACTERS = byte_characters()
# The same for every letter up to the last one.
LETTERS = {code: "".join(CHARACTERS[byte] for byte in chr(code).encode()) for code in range(ord(LAST_LETTER))}


def load(tokenizer: str) -> Tokenizer:
    """The tokenizer of a JSON text; strings of special tokens are ordinary text to it."""
    # Spark's tasks already use every core; more threads only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_str(tokenizer)
    loaded.encode_special_tokens = True
    return loaded


class WordIds:
    """The ids of words as bytes, each distinct word encoded once.

    ``before`` stands before every word when it is encoded, except before one
    that begins with a newline; ``fold`` is what the tokenizer's normalizer does
    to plain letters.
    """

    def __init__(self, tokenizer: Tokenizer, kind: str, before: str = "", fold: Callable[[str], str] = str) -> None:
        self.tokenizer, self.kind, self.before, self.fold = tokenizer, kind, before, fold
        self.model = tokenizer.model
        self.ids = [number.tobytes() for number in np.arange(tokenizer.get_vocab_size(), dtype=kind)]
        # Letters without the marks behind them, in the form that the model sees.
        self.stems: dict[str, bytes] = {}
        self._marks = functools.cache(self._plain)
        self._spaced = before.translate(LETTERS)

    def whole(self, texts: list[str]) -> list[bytes]:
        """The ids of any texts, by the whole tokenizer."""
        return [np.array(own.ids, self.kind).tobytes() for own in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, text: str) -> bytes:
        """The ids of a text as the model sees it."""
        ids = self.ids
        return b"".join([ids[token.id] for token in self.model.tokenize(text)])

    def _distinct(self, words: list[str]) -> list[bytes]:
        if len(self.stems) > CACHED_WORDS:
            self.stems.clear()
        stems, fold, spaced, newline = self.stems, self.fold, self._spaced, self._marks(CHARACTERS[10])
        found, rest = [], []
        for at, word in enumerate(words):
            stem = word.rstrip(MARKS)
            letters = fold(stem)
            line = letters[:1] == "\n"
            if line:
                letters = letters[1:]
            plain = letters.isalpha() and len(letters) <= LONG_WORD
            if plain and not letters.isascii():
                plain = max(letters) < LAST_LETTER
                letters = letters.translate(LETTERS)
            if not plain:
                rest.append(at)
                found.append(b"")
                continue
            if not line:
                letters = spaced + letters
            ids = stems.get(letters)
            if ids is None:
                ids = stems[letters] = self._plain(letters)
            if line:
                ids = newline + ids
            found.append(ids + self._marks(word[len(stem) :]) if len(stem) < len(word) else ids)
        for start in range(0, len(rest), WORDS_AT_ONCE):
            part = rest[start : start + WORDS_AT_ONCE]
            texts = [words[at] if words[at][:1] == "\n" else self.before + words[at] for at in part]
            for at, ids in zip(part, self.whole(texts)):
                found[at] = ids
        return found

    def joined(self, texts: pa.ListArray) -> list[bytes]:
        """The ids of each text, given as the list of its words."""
        words = texts.flatten().dictionary_encode()
        # Every word makes a list of tokens for a moment: without a pause Python looks for cycles among them all the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            distinct = self._distinct(words.dictionary.to_pylist())
        finally:
            if collecting:
                gc.enable()
        ids = pa.array(distinct, pa.large_binary()).take(words.indices)
        # The ids of all words lie in a row, so those of a text begin where its first word's do.
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
        ends = ends[texts.offsets.to_numpy() - texts.offsets[0].as_py()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]
