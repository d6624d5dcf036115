"""Token ids of texts, fast for tokenizers that look at each word alone."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

MAX_WORDS = 1_000_000


class TextEncoder:
    """Encodes whole texts to id bytes with a ``tokenizers`` file.

    A tokenizer that drops white space gives each word the same ids wherever it stands, so its words are encoded
    once and remembered (``MAX_WORDS`` at most, then the memory starts anew).  Whether a tokenizer is of that kind is
    tried on samples when it is loaded; any other encodes whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        letters = {}
        for c in filter(str.isalpha, map(chr, range(0x250))):
            pieces = self._pieces(c)
            if len(pieces) == 1:
                letters[c] = pieces[0]
        self._table = str.maketrans(letters)
        self._simple = re.compile(f"([{''.join(letters)}]+)([.,]*)").fullmatch
        self._known: dict[str, bytes] = {}
        samples = ["ab", "Éa", "of.", "it,", "x1", "a-b", "“q”", "don't", "."]
        self._by_word = bool(letters) and all(self._word(w) == self._plain(w) for w in samples) and all(
            b"".join(map(self._plain, samples)) == self._plain(blank.join(samples)) for blank in (" ", "\n", "  "))
        self._known.clear()

    def _pieces(self, text: str) -> list[str]:
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if t.normalizer else text
        return [p for p, _ in t.pre_tokenizer.pre_tokenize_str(text)] if t.pre_tokenizer else [text]

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, word: str) -> bytes:
        simple = self._simple(word)
        if not simple:
            return self._plain(word)
        letters, marks = simple.groups()
        if marks:
            return self._remembered(letters) + self._remembered(marks)
        return np.array([t.id for t in self.tokenizer.model.tokenize(letters.translate(self._table))], self.dtype).tobytes()

    def _remembered(self, word: str) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            if len(self._known) >= MAX_WORDS:
                self._known.clear()
            ids = self._known[word] = self._word(word) if self._simple(word) else self._plain(word)
        return ids

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if not self._by_word:
            return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        known, out = self._known, []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            try:
                out.append(b"".join([known[w] for w in words]))
            except KeyError:
                out.append(b"".join([known[w] if w in known else self._remembered(w) for w in words]))
        return out
