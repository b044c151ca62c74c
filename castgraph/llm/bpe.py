"""A byte-pair-encoding vocabulary and the test that two tokens can stand side by side."""

from __future__ import annotations

import json
from functools import cached_property

import ahocorasick

NEVER = 1 << 60
END = "\ue000"


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for every byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(moved)}


class Vocabulary:
    """Tokens and merges of a tokenizer file, with cached facts about token pairs.

    A sequence of tokens is what byte-pair encoding gives for a text exactly when
    every two neighbours are what it gives for their own concatenation.
    """

    def __init__(self, definition: str):
        """``definition`` is the text of the tokenizer's JSON file."""
        parsed = json.loads(definition)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made_at: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.rank[pair] = rank
            if whole not in self.parts:
                self.parts[whole], self.made_at[whole] = pair, rank
        self.known_pairs: dict[int, bool] = {}
        self._edges: dict[int, tuple[list[int], list[int]]] = {}

    def closed(self, token: str) -> str:
        """A token's letters, with one character in place of the mark that ends a word."""
        return token.removesuffix(self.word_end) + END if self.word_end and token.endswith(self.word_end) else token

    @cached_property
    def text_of(self) -> dict[int, str]:
        return {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}

    def _edge(self, token: int, side: int) -> tuple[list[int], list[int]]:
        """The pieces that stand at one edge of a token while it is merged, smallest first, and the
        rank of the merge that ends each."""
        known = self._edges.get(token << 1 | side)
        if known is None:
            pieces = [token]
            while pieces[-1] in self.parts:
                pieces.append(self.parts[pieces[-1]][side])
            pieces.reverse()
            known = self._edges[token << 1 | side] = (pieces, [*(self.made_at[p] for p in pieces[1:]), NEVER])
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' joined text gives these two tokens.

        Both tokens are built up in merge order; they fit unless, at some time,
        the two pieces at the border merge before either piece grows. Of equal
        merges the leftmost comes first.
        """
        key = left << 20 | right
        known = self.known_pairs.get(key)
        if known is not None:
            return known
        (a, grows_a), (b, grows_b) = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            grow_left, grow_right = grows_a[i], grows_b[j]
            across = self.rank.get((a[i], b[j]), NEVER)
            if across < grow_left and across <= grow_right and across != NEVER:
                fit = False
                break
            if grow_left == grow_right == NEVER:
                fit = True
                break
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1
        if len(self.known_pairs) > 4_000_000:  # a cache only: pairs are tested again when needed
            self.known_pairs.clear()
        self.known_pairs[key] = fit
        return fit

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Suffix automaton over the tokens: at every position, all tokens that end there, longest first."""
        found = ahocorasick.Automaton()
        for text, i in self.ids.items():
            text = self.closed(text)
            found.add_word(text, (len(text), i))
        found.make_automaton()
        return found
