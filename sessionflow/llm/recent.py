"""A bounded cache for values that cost much to compute and repeat unevenly."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """Maps keys to ``compute(key)``, keeping those asked for lately.

    When ``size`` keys are held they become the older generation, which is
    still searched; a key that nobody asks for until the next change is gone.
    ``longest`` is the length of the longest key to keep.
    """

    def __init__(self, compute: Callable, size: int, longest: int = 64):
        super().__init__()
        self.compute, self.size, self.longest, self.older = compute, size, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
