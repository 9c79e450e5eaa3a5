"""Results that a worker process remembers."""

from __future__ import annotations

from collections.abc import Callable


LONGEST_KEY = 64


class Remembered(dict):
    """``compute(key)`` for every string, remembered for up to twice ``entries`` of them.

    When full, it forgets the keys that were not used since it was last full.
    Keys longer than :data:`LONGEST_KEY` are rare and large, and not remembered.
    """

    def __init__(self, compute: Callable, entries: int) -> None:
        super().__init__()
        self.compute, self.entries = compute, entries
        self.older: dict = {}

    def __missing__(self, key):
        if len(key) > LONGEST_KEY:
            return self.compute(key)
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


_memories: dict[str, dict] = {}


def memory_of(operator: str) -> dict:
    """What an operator remembers in this worker process, across tasks.

    Spark uses a worker again for other operators, so what one remembers is
    forgotten when another asks for its own memory.
    """
    if operator not in _memories:
        _memories.clear()
    return _memories.setdefault(operator, {})
