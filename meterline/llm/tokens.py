"""Encoding texts into token ids inside Spark tasks.

The tokenizer file is read once where the job starts and sent to the tasks
as text, so executors need no copy of it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import regex

if TYPE_CHECKING:
    from tokenizers import AddedToken

#: Words and word parts remembered per Python worker (about 150 bytes each).
REMEMBERED_WORDS = 500_000

_SPACE_RUN = re.compile(r" \s")
_SPACE = regex.compile(r"\s")
#: How a byte-level BPE cuts text before it merges bytes.
_WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_file(path: str | None = None) -> str:
    """The JSON of a byte-level BPE tokenizer, from ``path`` or from
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The letter a byte-level BPE writes for each byte: printable Latin-1
    characters stand for themselves, the others for those from 256 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _added_pattern(token: AddedToken) -> str:
    """Where an added token stands in a text, with white space it takes after it."""
    content = f"({regex.escape(token.content)})"
    if token.single_word:
        content = rf"(?<!\w){content}(?!\w)"
    return content + (r"\s*+" if token.rstrip else "")


class Remembered(dict):
    """Values worked out once, and forgotten together when there are many."""

    def __init__(self, work_out: Callable[[str], bytes]):
        self._work_out = work_out

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = self._work_out(word)
        return found


class IdEncoder:
    """Turns texts into little-endian unsigned 32-bit ids.

    The merges of a byte-level BPE stay within a word, so words met before
    are looked up: first what single spaces separate, then its parts. Texts
    where a space meets other white space are cut into parts at once.
    Tokens added to the vocabulary, such as ``<|endoftext|>``, are found in a
    text before it is cut into words, as the tokenizer itself does.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = tokenizer.model.tokenize
        added = tokenizer.get_added_tokens_decoder()
        self._added = {token.content: struct.pack("<I", token_id) for token_id, token in added.items()}
        longest_first = sorted(added.values(), key=lambda token: -len(token.content))
        self._takes_space_before = {token.content for token in added.values() if token.lstrip}
        self._find_added = regex.compile("|".join(map(_added_pattern, longest_first)))
        self._letters = _byte_letters()
        self._parts = Remembered(self._encode_part)
        self._words = Remembered(self._encode_word)

    def _encode_part(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            letters = part.replace(" ", self._letters[32])
        else:
            letters = part.encode().decode("latin-1").translate(self._letters)
        ids = [token.id for token in self._merge(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word after a space; one of letters only is a single part."""
        return self._parts[" " + word] if word.isascii() and word.isalpha() else self._encode(" " + word)

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, _WORD_PARTS.findall(text)))

    def _encode_plain(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self._words.__getitem__, rest))

    def _encode_with_added(self, text: str) -> bytes:
        ids, end = [], 0
        for found in self._find_added.finditer(text):
            content, start = found[found.lastindex], found.start()
            while content in self._takes_space_before and start > end and _SPACE.match(text[start - 1]):
                start -= 1
            ids += [self._encode_plain(text[end:start]), self._added[content]]
            end = found.end()
        return b"".join([*ids, self._encode_plain(text[end:])])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, as bytes; a null text has none."""
        for text in texts:
            if not text:
                yield b""
            elif any(content in text for content in self._added):
                yield self._encode_with_added(text)
            else:
                yield self._encode_plain(text)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> IdEncoder:
    """This Python worker's encoder, kept between tasks."""
    return IdEncoder(tokenizer_json)
