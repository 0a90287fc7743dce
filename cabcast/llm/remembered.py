"""Results for words seen lately, so that each is worked out once while it stays in use."""

from __future__ import annotations

from collections.abc import Callable, Sequence

MOST = 200_000


class Remembered:
    """Looks words up and passes those it does not know to `learn`, many at once.

    When `recent` is full it becomes `older`, and what `older` held is forgotten, so at most
    about twice `most` words are held.
    """

    def __init__(self, learn: Callable[[list], Sequence], most: int = MOST):
        self.learn, self.most = learn, most
        self.recent: dict = {}
        self.older: dict = {}

    def values(self, words: list) -> list:
        """The value of each word, in order; `learn` never returns None for one."""
        found = list(map(self.recent.get, words))
        if None in found:
            new = self._learned({word for word, value in zip(words, found) if value is None})
            found = [new[word] if value is None else value for word, value in zip(words, found)]
        return found

    def _learned(self, words: set) -> dict:
        known = {word: self.older[word] for word in words if word in self.older}
        rest = list(words - known.keys())
        known.update(zip(rest, self.learn(rest)))
        if len(self.recent) + len(known) > self.most:
            self.older, self.recent = self.recent, {}
        self.recent.update(known)
        return known
