"""Token ids of whole texts by a saved tokenizer, with repeated words encoded once.

A text is cut into stretches that can be encoded one by one and remembered:
before the white space that follows other characters, and after a run of Latin
letters.  Byte-level tokenizers that split texts into runs of letters, digits and
signs never join characters across such a place.
"""

from __future__ import annotations

import json
import re
import struct
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"

#: Latin letters before ASCII or the end; other characters up to white space; white space at the end.
#: White space is what Unicode says; Python also counts four control characters.
_STRETCH = re.compile(rf"[^\S\x1c-\x1f]*+[{_LATIN}]++(?=[\x00-\x7f]|\Z)|[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|[^\S\x1c-\x1f]++")
_WORD = re.compile(rf"[^\S\x1c-\x1f]*([{_LATIN}]+)").fullmatch
_SPACED = re.compile(rf" ?[{_LATIN}]+").fullmatch

#: Characters of stretches that a worker remembers.
REMEMBERED = 8 << 20


class WordIds:
    """Ids of texts as the tokenizer in ``path`` gives them, without added start or end tokens.

    With ``plain_specials``, the strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.word, self.encode_words = _latin_words(path)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        cut = [_STRETCH.findall(text) for text in texts]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = {part for parts in cut for part in parts if part not in self.known}
        self.size += sum(map(len, new))
        words = {part: word for part in new if (word := self.word(part))}
        self.known.update(zip(words, self.encode_words(list(words.values()))))
        new.difference_update(words)
        new = list(new)
        for part, found in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            ids = found.ids
            self.known[part] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(self.known.__getitem__, parts)) for parts in cut]


def _latin_words(path: str):
    """How to tell Latin words that a byte-level vocabulary takes as one run, and a bulk encoder of them.

    A line feed ends each word.  Where the vocabulary marks word ends (and ignores case and white
    space), it stands for the mark: the first tokens are single bytes without and with the mark, so
    it merges with the last byte before anything else does.  Elsewhere it is a token of its own, and
    a word may begin with one space.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    mark = model.get("end_of_word_suffix") or ""
    byte, ids = byte_level_alphabet(), {}
    for token, i in model["vocab"].items():
        plain = token.removesuffix(mark)
        if plain and all(c in byte for c in plain):
            spelt = bytes(map(byte.__getitem__, plain))
            if not mark or plain == token:
                ids[spelt] = i
            elif b"\n" not in spelt:
                ids[spelt + b"\n"] = i
    library = tiktoken.Encoding("words", pat_str=r"[^\n]+\n" if mark else r"[^\n]+|\n", mergeable_ranks=ids, special_tokens={})
    last = np.zeros(max(ids.values()) + 1, bool)
    last[[i for spelt, i in ids.items() if spelt.endswith(b"\n") and (mark or spelt == b"\n")]] = True

    def encode(words: list[str]) -> list[bytes]:
        found = np.array(library.encode_ordinary("".join(f"{w}\n" for w in words)), "<u4")
        packed, ends = found.tobytes(), (4 * np.flatnonzero(last[found]) + 4).tolist()
        return [packed[lo:hi if mark else hi - 4] for lo, hi in zip([0, *ends], ends)]

    if mark:
        return lambda part: (word := _WORD(part)) and word[1].lower(), encode
    return lambda part: part if _SPACED(part) else None, encode


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, U+0100 and on for the other bytes in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


@cache
def word_ids(path: str, plain_specials: bool = False) -> WordIds:
    """The same object for all tasks of a worker, so that later tasks find the words of earlier ones."""
    return WordIds(path, plain_specials)
