"""Token ids of whole texts, with a bounded memory of words met before.

The word vocabulary drops white space and never joins characters across it, so a
text's ids are those of its space-separated parts in order. Most parts of a
corpus repeat: their ids come from a dictionary, and only new ones reach the
tokenizer. New parts in Latin letters skip its general text handling (there is
nothing to normalise but the case) and go straight to its merge model.
"""

from __future__ import annotations

import os
from array import array

import regex

#: Parts remembered by one Python worker; beyond it the memory starts anew.
REMEMBERED = 600_000
#: Longer parts are encoded each time and not remembered.
LONGEST = 64

#: The vocabulary's own split of a text into words.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [b for b in range(256) if b not in set(_PRINTED)]
#: Byte-level vocabularies write printable bytes as they are and the others from U+0100 on.
_LETTERS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}

_encoders: dict[str, "WordEncoder"] = {}


def word_vocabulary() -> str:
    """The path of the word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Ids by the `tokenizers` library for a vocabulary that splits at white space."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._parts: dict[str, bytes] = {"": b""}
        self._words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if (ids := self._words.get(word)) is None:
            letters = word if word.isascii() else "".join([_LETTERS[b] for b in word.encode()])
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()
            if len(word) <= LONGEST:
                self._words[word] = ids
        return ids

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        plain, other = {}, []
        for part in parts:
            if max(part) < "ɐ" and part.isprintable() and "<|" not in part:
                plain[part] = b"".join([self._word(word) for word in _WORD.findall(part.lower())])
            else:
                other.append(part)
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        return plain | {part: array("I", e.ids).tobytes() for part, e in zip(other, encoded)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for NULL."""
        if len(self._parts) > REMEMBERED or len(self._words) > REMEMBERED:
            self._parts, self._words = {"": b""}, {}
        known, out = self._parts, []
        for text in texts:
            parts = (text or "").replace("\n", " ").split(" ")
            new = set(parts).difference(known)
            if new:
                known.update(self._learn(list(new)))
            out.append(b"".join([known[part] for part in parts]))
            for part in new:
                if len(part) > LONGEST:
                    del known[part]
        return out


def word_encoder(path: str) -> WordEncoder:
    """The encoder of one vocabulary file, loaded once per Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
