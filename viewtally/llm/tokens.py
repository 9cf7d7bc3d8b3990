"""Token ids of whole texts, with each different word encoded once per worker.

For tokenizers that split at white space before anything else, the ids of a text are those of its
words one after the other.  ``TextEncoder`` uses that: it finds the words of an Arrow
chunk at once and passes only new ones to the tokenizer.  The tokenizer used here ignores case and
parts letters from the punctuation after them, so "Word," is looked up as "word" and ",".
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtally.llm.words import LOWER, SPACE, Words, split_words, string_parts

TOKENIZER_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 2_000_000
LETTER = np.zeros(256, bool)
LETTER[97:123] = True
MARK = np.zeros(256, bool)
MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class ByteLetters(dict):
    """How the tokenizer's model spells each character, for ``str.translate``."""

    def __init__(self) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self.level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class TextEncoder:
    """Encodes texts; remembers up to ``KNOWN_WORDS`` words, then starts anew."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = ByteLetters()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes in order
        self.place = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.first = np.zeros(1, np.int64)

    def _encode_word(self, word: str) -> list[int] | None:
        """Ids of a word of small letters, which the tokenizer would hand to its model unchanged."""
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            return [x.id for x in self.model.tokenize(word.translate(self.letters))]
        return None

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> None:
        """Encode new words, which come in the order of their hashes."""
        texts, tokenize = words.to_pylist(), self.model.tokenize
        # The model spells ASCII letters as themselves.
        plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_pylist()
        ids = [[x.id for x in tokenize(text)] if simple else self._encode_word(text)
               for text, simple in zip(texts, plain, strict=True)]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([texts[i] for i in rest],
                                                                   add_special_tokens=False), strict=True):
            ids[i] = found.ids
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        at = np.searchsorted(self.known, hashes)
        self.place = np.insert(self.place, at, len(self.first) - 1 + np.arange(len(hashes)))
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()))
        self.first = np.append(self.first, self.first[-1] + np.cumsum(sizes))

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of different words are; new words are encoded first."""
        data, offsets = string_parts(words)
        hashes = Words(data, offsets[:-1], offsets[1:], np.array([0, len(words)])).hashes()
        order = np.argsort(hashes)  # neighbours are looked up one after the other, which is faster
        hashes = hashes[order]
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new |= at == len(self.known)
        if new.any():
            if len(self.known) + new.sum() > KNOWN_WORDS:
                self._forget()
                new[:] = True
            self._learn(words.take(pa.array(order[new])), hashes[new])
            at = np.searchsorted(self.known, hashes)
        places = np.empty(len(order), np.int64)
        places[order] = self.place[at]
        return places

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, ``end`` after each, and each text's place in them."""
        words = split_words(texts)
        inside = np.append(0, np.cumsum(words.stop - words.start))
        letters = words.data[~SPACE[words.data]]
        pieces = words.first
        if b"<|" not in letters.tobytes():  # special tokens have their case and their punctuation
            letters = LOWER[letters]
            letter = LETTER[letters]
            accented = (letters[:-1] == 0xC3) & (letters[1:] != 0x97) & (letters[1:] != 0xB7)
            letter[1:] |= accented
            cuts = np.flatnonzero(letter[:-1] & MARK[letters[1:]]) + 1
            cuts = cuts[inside[np.searchsorted(inside, cuts)] != cuts]
            pieces = words.first + np.searchsorted(cuts, inside[words.first])
            inside = np.insert(inside, np.searchsorted(inside, cuts), cuts)
        flat = pa.StringArray.from_buffers(len(inside) - 1, pa.py_buffer(inside.astype(np.int32)),
                                           pa.py_buffer(letters))
        coded = flat.dictionary_encode()
        word = self._places(coded.dictionary)[coded.indices.to_numpy()]
        sizes = self.first[word + 1] - self.first[word]
        # Every id's place: after the ids before it and the ends of the texts before it.
        before = np.append(0, np.cumsum(sizes))
        first = before[pieces] + np.arange(len(pieces))
        out = np.full(first[-1], end, np.uint32)
        source = np.arange(before[-1]) + np.repeat(self.first[word] - before[:-1], sizes)
        keep = np.ones(len(out), bool)
        keep[first[1:] - 1] = False
        out[keep] = self.ids[source]
        return out, first


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)


def ids_crc32(ids: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
