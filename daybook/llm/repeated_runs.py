"""Find stretches of a text that repeat themselves, and cut them to one period.

A run is a stretch of words with period ``q``: every word but the first ``q`` is
the one ``q`` words earlier.  It is found online, by sparse dynamic programming
over diagonals.  For each word, an earlier occurrence at the same distance (lag)
as that of the word before lengthens the active match by one; where the lag
changes, the match has ended, and if it is long enough its run is emitted.

A frequent word has very many earlier occurrences, and most lead nowhere.  So
words are told apart by what follows them: for lags above ``w / 2`` and up to
``w``, with ``w`` a power of two, an occurrence counts only if the next ``w``
words are the same.  Inside a run with smallest period ``q`` such stretches recur
exactly every ``q`` words, so only the latest occurrence has to be looked at.
That finds every run in ``n log n`` steps, also where a text is one long run.

Words are separated by ASCII white space, texts are searched whole, and null is
read as empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

RUN = "struct<start: int, length: int, period: int>"
_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())]))


def find_runs(words: Sequence, periods: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order.

    A run has its smallest period, holds that at least ``periods`` (3 or more) times,
    is ``least`` words long or longer, and can't be extended on either side.
    """
    runs = []
    seen: dict = {}
    names = [seen.setdefault(word, len(seen)) for word in words]
    width = 1  # a name stands for so many words, from its place on
    while names and periods * (width // 2 + 1) <= len(words):
        latest: dict[int, int] = {}
        lag = since = 0
        for place, name in enumerate([*names, -1]):
            now = place - latest.get(name, place) if name >= 0 else 0
            latest[name] = place
            if now != lag:
                length = place - since + width - 1 + lag
                if width < 2 * lag <= 2 * width and length >= max(least, periods * lag):
                    runs.append((since - lag, length, lag))
                lag, since = now, place
        # Twice as long: two names in a row.  Those found once can't be part of a run.
        counts, seen = Counter(names), {}
        counts[-1] = 0
        names = [
            seen.setdefault((name, follows), len(seen)) if counts[name] > 1 and counts[follows] > 1 else -1
            for name, follows in zip(names, names[width:])
        ]
        width *= 2
        if not seen:
            break
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run, the first period stays."""
    if not runs:
        return list(words)
    stays = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        stays[start + period : start + length] = bytes(length - period)
    return list(compress(words, stays))


def collapse_runs(text: Column | str, periods: int = 4, least: int = 6) -> Column:
    """``runs``, the runs of a text, and ``collapsed``, its other words joined by single spaces."""

    @arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def collapsed(texts: pa.Array) -> pa.Array:
        found, rest = [], []
        for text in texts.to_pylist():
            words = (text or "").encode().split()  # bytes split at ASCII white space only
            runs = find_runs(words, periods, least)
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            rest.append(b" ".join(collapse(words, runs)).decode())
        return pa.StructArray.from_arrays([pa.array(found, _RUNS), pa.array(rest, pa.string())], ["runs", "collapsed"])

    return collapsed(text)
