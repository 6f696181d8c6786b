"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import gc
import os
from array import array
from functools import lru_cache

import numpy as np

#: Longer words are encoded where they stand and not kept.
LONGEST_KEPT = 64
#: Stands between words that are encoded together.
MARK = "\x00"


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids.

    Where a tokenizer drops white space and never joins characters across it,
    a text's ids are those of its words in a row; each word is then encoded
    once and looked up afterwards.  Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str, kept_words: int = 1_100_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._kept_words = kept_words
        self._known: dict[str, bytes] = {}
        mark = self._whole(MARK)
        self._mark_id = np.frombuffer(mark, "<u4")[0]
        self._by_word = len(mark) == 4 and self._whole(f"ab cd\n12 {MARK} ef") == b"".join(
            map(self._whole, ("ab", "cd", "12", MARK, "ef")))
        self._lowers = self._whole("\u00c9aB") == self._whole("\u00e9ab")
        # Whether what a tokenizer does before its model leaves words of lower-case ASCII letters as they are.
        self._model = self._tokenizer.model
        trial = ("a", "the", "don", "unlikelihood", "qzxvw" * 5)
        self._direct = self._lowers and self._by_word and all(self._letters(w) == self._whole(w) for w in trial)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """The ids of a word of lower-case ASCII letters, straight from the model."""
        return array("I", [token.id for token in self._model.tokenize(word)]).tobytes()

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of ``words``; those of ordinary ones are kept.

        A word of letters is looked up in lower case, and a comma or full stop
        behind it is a token of its own, so most new words are known already.
        """
        parts = {}
        for w in words:
            stem, end = (w[:-1], w[-1]) if w[-1:] in (",", ".") and w[:-1].isalpha() else (w, "")
            parts[w] = (stem.lower() if self._lowers and "\u03a3" not in stem and (end or w.isalpha()) else stem, end)
        found = {x: self._known.get(x) for pair in parts.values() for x in pair}
        new = [x for x, ids in found.items() if ids is None]
        odd = [x for x in new if len(x) > LONGEST_KEPT or MARK in x]
        new = list(set(new).difference(odd))
        direct = [w for w in new if w.isascii() and w.isalpha() and w.islower()] if self._direct else []
        found.update((w, self._letters(w)) for w in direct)
        rest = [w for w in new if found[w] is None]
        for at in range(0, len(rest), 64):
            some = rest[at:at + 64]
            ids = np.frombuffer(self._whole(f" {MARK} ".join(some)), "<u4")
            ends = [*np.flatnonzero(ids == self._mark_id), len(ids)]
            starts = [0, *(x + 1 for x in ends[:-1])]
            found.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, starts, ends, strict=True))
        if len(self._known) > self._kept_words:
            self._known.clear()
        self._known.update((x, found[x]) for x in new)
        found.update((w, self._whole(w)) for w in odd)
        learnt = {w: found[stem] + found[end] for w, (stem, end) in parts.items()}
        self._known.update((w, ids) for w, ids in learnt.items() if len(w) <= LONGEST_KEPT)
        return learnt

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if not self._by_word:
            return [self._whole(x) if x else b"" for x in texts]
        # Nothing here makes cycles, and looking for them among all known words takes a seventh of the time.
        collects = gc.isenabled()
        gc.disable()
        try:
            return self._encode_words(texts)
        finally:
            if collects:
                gc.enable()

    def _encode_words(self, texts: list[str | None]) -> list[bytes]:
        split = [x.replace("\n", " ").split(" ") if x else [] for x in texts]
        ids = [list(map(self._known.get, x)) for x in split]
        new = self._learn({w for x, y in zip(split, ids) if None in y for w, i in zip(x, y) if i is None})
        return [b"".join([new[w] if i is None else i for w, i in zip(x, y)] if None in y else y)
                for x, y in zip(split, ids)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(tokenizer_json)
