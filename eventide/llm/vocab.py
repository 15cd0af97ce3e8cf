"""Token ids of whole texts through the ``tokenizers`` library, with repeated words encoded once.

A text is cut at its spaces. In the supported tokenizers (byte-level BPE, and BPE with word ends)
a space that follows or precedes a visible character starts a new piece, and a run of letters is
one piece, so the ids of the parts, joined, are the ids of the whole text. Where a cut would
divide a run of white space, the text is cut only before a space that a visible character follows.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable

from tokenizers import Tokenizer, pre_tokenizers

#: A space between two white-space characters, or after one at the end: a plain cut would divide a run.
_RUN = re.compile(r"\s (?:\s|\Z)")
_BEFORE_WORD = re.compile(r" (?=\S)")


class _WordIds(dict):
    """Ids, as little-endian unsigned 32-bit integers, of words that all follow a space
    (``space=" "``) or all start a line (``space=""``)."""

    def __init__(self, tokenizer: Tokenizer, most: int, space: str, at_line_start: _WordIds | None = None):
        super().__init__()
        self._tokenizer, self._most, self._space = tokenizer, most, space
        self._line = self if at_line_start is None else at_line_start
        self._model, self._normalizer = tokenizer.model, tokenizer.normalizer
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._joined = space if self.whole(" a") != self.whole("a") else ""
        self._newline = self.whole("\n")
        self._ends: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        head, newline, tail = word.partition("\n")
        if newline and head and tail and not head[-1].isspace() and not tail[0].isspace():
            ids = self[head] + self._newline + self._line[tail]
        else:
            ids = self._letters_and_marks(word) or self.whole(self._space + word)
        if len(self) >= self._most:
            self.clear()
        self[word] = ids
        return ids

    def _letters_and_marks(self, word: str) -> bytes | None:
        """The ids of letters with ASCII punctuation after them, without the slower full encoder."""
        letters = word.rstrip(string.punctuation)
        piece = letters if self._normalizer is None else self._normalizer.normalize_str(letters)
        if not (letters.isalpha() and piece.isalpha()):
            return None
        if piece.isascii():
            piece = "Ġ" + piece if self._joined else piece
        else:
            piece = self._bytes.pre_tokenize_str(self._joined + piece)[0][0]
        ids = array("I", [token.id for token in self._model.tokenize(piece)]).tobytes()
        if end := word[len(letters):]:
            if end not in self._ends:
                if len(self._ends) >= 10_000:
                    self._ends.clear()
                self._ends[end] = self.whole(end)
            ids += self._ends[end]
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. It keeps the ids of up to
    ``max_words`` distinct words, so its memory is bounded."""

    def __init__(self, tokenizer_file: str, max_words: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self._first = _WordIds(self.tokenizer, max_words // 4, "")
        self._later = _WordIds(self.tokenizer, max_words, " ", self._first)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        if not text:
            return b""
        first, *rest = _BEFORE_WORD.split(text) if _RUN.search(text) else text.split(" ")
        return self._first[first] + b"".join(map(self._later.__getitem__, rest))
