"""Whole-text encoding with a word-level BPE file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import re
import struct

from personae.llm.text import RecentCache

# A Latin word, lower or upper case, with the punctuation that may follow it.
# These are single code points in normal form whose lower case is one code point.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others are numbered from U+0100.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordEncoder:
    """Token ids of whole texts, as the library gives them without special tokens added.

    The vocabulary ignores white space and never merges across it, so a text's
    ids are those of its words in turn; each distinct word is encoded once and
    remembered.  Plain words go straight to the library's BPE model, everything
    else (digits, symbols, other scripts, special strings) through its full pipeline.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.words = RecentCache(self._encode_word)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text)
        if plain and plain[2]:
            return self.words[plain[1].encode()] + self.words[plain[2].encode()]
        if plain:
            shown = text.lower().encode().decode("latin-1").translate(self.characters)
            ids = [t.id for t in self.model.tokenize(shown)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task with what it remembers."""
    return WordEncoder(path)
