"""Tokenizing large corpora word by word.

A byte-pair tokenizer never merges across a lone space, and most words of a
corpus repeat.  ``WordwiseEncoder`` therefore cuts a text at lone spaces, asks
the tokenizer only for words it has not met, and joins the remembered ids.
The result equals encoding the whole text at once.

Where white space and case make no difference to the ids, Arrow cuts and lowers
the texts and numbers their words, so that Python sees each word once a batch.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc

MAX_REMEMBERED_WORDS = 400_000
MAX_REMEMBERED_LENGTH = 64
LONE_SPACE = re.compile(r" (?<=\S )(?=\S)")
BEYOND_LATIN = r"[^\x00-\x{FF}]"
WORD_END = r"([A-Za-zÀ-ÖØ-öø-ÿ])([[:punct:]])"  # no token holds a letter and punctuation after it


def byte_table() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from code point 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    table = {chr(b): b for b in plain}
    table.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))})
    return table


class WordwiseEncoder:
    """Encodes texts with a tokenizer file, without special tokens.

    ``spaces_are_tokens`` tells whether the vocabulary keeps white space (a
    word then carries the space before it) or the tokenizer drops it and case.
    """

    def __init__(self, tokenizer_file: str, spaces_are_tokens: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.spaces_are_tokens = spaces_are_tokens
        self.characters = {byte: character for character, byte in byte_table().items()}
        self.words: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        """The words between lone spaces, where spaces are tokens; the first word is marked by a line end before it."""
        words, solid = text.split(" "), text.split()
        if sum(map(len, solid)) + len(solid) - 1 != len(text):  # longer white space is left to the tokenizer
            words = LONE_SPACE.split(text)
        words[0] = "\n" + words[0]
        return words

    def _full(self, word: str) -> str:
        if not self.spaces_are_tokens:
            return word
        return word[1:] if word.startswith("\n") else " " + word

    def _ids(self, word: str) -> bytes | None:
        """The ids of a word of Latin letters, with a comma or full stop after them, which never merge with letters.

        Such a word needs no normalizing but for case, so it goes straight to
        the model, with the characters that stand for its bytes.
        """
        full, end = self._full(word), b""
        if full[-1:] in (",", "."):
            full, end = full[:-1], self.ends[full[-1]]
        if not full.isascii() and max(full) > "\xff" or not (full[1:] if full[:1] == " " else full).isalpha():
            return None
        full = full if self.spaces_are_tokens else full.lower()
        found = self.model.tokenize(full.encode().decode("latin-1").translate(self.characters))
        return array("I", [token.id for token in found]).tobytes() + end

    @cached_property
    def ends(self) -> dict[str, bytes]:
        return {end: array("I", self.tokenizer.encode(end, add_special_tokens=False).ids).tobytes() for end in ",."}

    def _learn(self, new: set[str]) -> None:
        others = []
        for word in new:
            ids = self._ids(word)
            if ids is None:
                others.append(word)
            else:
                self.words[word] = ids
        for i in range(0, len(others), 10_000):
            some = others[i:i + 10_000]
            found = self.tokenizer.encode_batch_fast(list(map(self._full, some)), add_special_tokens=False)
            self.words.update((word, array("I", x.ids).tobytes()) for word, x in zip(some, found))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit numbers; null counts as empty."""
        if len(self.words) > MAX_REMEMBERED_WORDS:  # the words met first are the most common
            self.words = dict(islice(self.words.items(), MAX_REMEMBERED_WORDS // 2))
        if not self.spaces_are_tokens:
            return self._encode_loose(texts)
        split = [self._split(text or "") for text in texts]
        new = set().union(*split).difference(self.words)
        self._learn(new)
        ids = [b"".join(map(self.words.__getitem__, words)) for words in split]
        self._forget_long(new)
        return ids

    def _encode_loose(self, texts: list[str | None]) -> list[bytes]:
        """The ids where the tokenizer drops white space and case: words are also cut from punctuation after them.

        Only Latin-1 texts are lowered beforehand; in others, marks may first have to join the capitals before them.
        """
        plain = pc.replace_substring(pa.array(texts, pa.large_string()).fill_null(""), "\n", " ")
        plain = pc.if_else(pc.match_substring_regex(plain, BEYOND_LATIN), plain, pc.utf8_lower(plain))
        split = pc.split_pattern(pc.replace_substring_regex(plain, WORD_END, r"\1 \2"), " ")
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(words).difference(self.words)
        self._learn(new)
        ids = pa.array(map(self.words.__getitem__, words), pa.large_binary()).take(numbered.indices)
        self._forget_long(new)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()

    def _forget_long(self, new: set[str]) -> None:
        for word in new:
            if len(word) > MAX_REMEMBERED_LENGTH:
                del self.words[word]


@lru_cache(maxsize=4)
def encoder(tokenizer_file: str, spaces_are_tokens: bool) -> WordwiseEncoder:
    """One encoder for each Python worker, so that its words stay known between batches."""
    return WordwiseEncoder(tokenizer_file, spaces_are_tokens)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, whose ids take less memory."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
