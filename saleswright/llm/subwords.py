"""Encoding whole texts with a subword vocabulary inside Spark tasks."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np

WORDS_REMEMBERED = 1_000_000
_BATCH = 50
_MARKS = "".join(c for c in string.punctuation if c != "'")
#: Latin letters, then any punctuation except apostrophes, which can belong to the letters beside them.
#: U+0130 is left out: in lower case it ends in a combining mark, which is no letter.
_LETTERS_AND_MARKS = re.compile(rf"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]++)([{re.escape(_MARKS)}]*+)")


class SubwordEncoder:
    """Encode texts as little-endian unsigned 32-bit token ids.

    For vocabularies that drop white space and never join text across it, so
    a text's ids are the ids of its words in order. Each distinct word is
    encoded once and remembered, as long as it is among the latest; at most
    ``remembered`` words are. Where the vocabulary never joins letters with
    the punctuation after them, both are encoded apart, so that a word is not
    encoded again for each comma or full stop that follows it.
    """

    #: Stands between words that are encoded together; a token of its own.
    MARK = "\x01"

    def __init__(self, definition: str, remembered: int = WORDS_REMEMBERED):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        (self.mark,) = self._ids(self.MARK)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remembered = remembered
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.largest_id = max(vocabulary.values())
        splitter, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        self.parts_marks = (
            splitter is not None
            and all(len(splitter.pre_tokenize_str(f"a{mark}")) == 2 for mark in _MARKS)
            and not any(_LETTERS_AND_MARKS.match(token.content) for token in added)
        )
        #: Whether a token ends a word, for vocabularies that say so.
        self.ends = np.zeros(self.largest_id + 1, bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_together(self, words: list[str], between: str, last: Callable[[np.ndarray], np.ndarray], skip: int) -> list[str]:
        """Remember the ids of ``words``, encoded in groups; returns the words of groups that can't be told apart.

        ``last`` finds the tokens where a word is over, of which ``skip`` belong to no word.
        """
        if not words:
            return []
        groups = [words[i : i + _BATCH] for i in range(0, len(words), _BATCH)]
        unclear = []
        encoded = self.tokenizer.encode_batch_fast([between.join([*group, ""]) for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encoded):
            ids = np.array(encoding.ids, "<u4")
            stops = (4 * np.flatnonzero(last(ids)) + 4).tolist()
            if len(stops) != len(group):
                unclear += group
                continue
            raw, start = ids.tobytes(), 0
            for word, stop in zip(group, stops):
                self.known[word] = raw[start : stop - 4 * skip]
                start = stop
        return unclear

    def _learn(self, words: set[str]) -> None:
        cut = {w: found.groups() for w in words if (found := _LETTERS_AND_MARKS.fullmatch(w))} if self.parts_marks else {}
        letters = {stem for stem, _ in cut.values() if stem not in self.known}
        rest = words.difference(cut).union({marks for _, marks in cut.values() if marks not in self.known})
        rest.update(self._encode_together(list(letters), " ", lambda ids: self.ends[ids], 0))
        marked = {w for w in rest if self.MARK in w}
        for word in marked:
            self.known[word] = np.array(self._ids(word), "<u4").tobytes()
        self._encode_together(list(rest - marked), f" {self.MARK} ", lambda ids: ids == self.mark, 1)
        for word, (stem, marks) in cut.items():
            if marks:
                self.known[word] = self.known[stem] + self.known[marks]

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; a null text has none."""
        words = (text or "").replace("\n", " ").split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            new = {w for w, ids in zip(words, found) if ids is None}
            if len(self.known) + len(new) > self.remembered // 2:
                self.known, self.older = {}, self.known
                new = set(words)
            again = self.older.keys() & new
            self.known.update((w, self.older[w]) for w in again)
            if new := new - again:
                self._learn(new)
            found = map(self.known.__getitem__, words)
        return b"".join(found)


@lru_cache(maxsize=2)
def encoder(definition: str, remembered: int = WORDS_REMEMBERED) -> SubwordEncoder:
    """The encoder of a Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return SubwordEncoder(definition, remembered)


def read_definition(path: str) -> str:
    """A vocabulary file's content, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
