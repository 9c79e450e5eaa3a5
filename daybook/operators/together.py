"""Activities that people do on the same day.

Days are packed into bitmaps, one bit per day and activity.  How often a set occurs is then
counted by combining its activities' bits, block by block where the days are.  Sets are tried
in order of size, and only those whose parts are all frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.activities import activity_columns

# Sets counted at a time, so that their bits stay in a processor's cache.
SETS_AT_ONCE = 512


def _bitmaps(survey: DataFrame, names: list[str]) -> DataFrame:
    """Blocks of days: for each activity in turn, a bit for every day on which it has minutes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                done = [pc.fill_null(pc.greater(c, 0), False).to_numpy(zero_copy_only=False) for c in batch.columns]
                bits = np.packbits(np.stack(done), axis=1)
                bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))  # whole words of 64 bits
                yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()], pa.binary())], ["bits"])

    return survey.select(*names).mapInArrow(pack, "bits binary")


def _days_of(blocks: DataFrame, n_names: int, sets: np.ndarray) -> DataFrame:
    """``place, days``: on how many days all activities of each set are done; a set is a row of numbers."""
    step = SETS_AT_ONCE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        days = np.zeros(len(sets), np.int64)
        for batch in batches:
            for block in batch.column(0):
                bits = np.frombuffer(block.as_buffer(), np.uint64).reshape(n_names, -1)
                for at in range(0, len(sets), step):
                    some = sets[at : at + step]
                    both = bits[some[:, 0]]
                    for k in range(1, some.shape[1]):
                        both &= bits[some[:, k]]
                    days[at : at + step] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(days)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(days[found])], ["place", "days"])

    return blocks.mapInArrow(count, "place long, days long").groupBy("place").agg(F.sum("days").alias("days"))


def _larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one more activity, of which every part is among ``sets``."""
    known = set(sets)
    joined = (
        (*a, b[-1]) for _, alike in groupby(sorted(sets), lambda s: s[:-1]) for a, b in combinations(alike, 2)
    )
    return [s for s in joined if all(s[:k] + s[k + 1 :] in known for k in range(len(s) - 2))]


def activities_done_together(survey: DataFrame, percent: int = 1) -> DataFrame:
    """All sets of two or more activities done together on ``percent`` of the days or more.

    ``activities``: the set, in order and joined by commas; ``size``; ``days``: rows on which all of
    them have minutes; ``lift``: how many times as often as if they were independent.
    Only the frequent sets, whose number doesn't grow with that of the days, are gathered.
    """
    spark = survey.sparkSession
    names = sorted(activity_columns(survey))
    done = [F.count(F.when(F.col(a) > 0, 1)).alias(a) for a in names]
    total, *single = survey.agg(F.count(F.lit(1)).alias("days"), *done).first()
    frequent = [(a, n) for a, n in zip(names, single) if n and 100 * n >= percent * total]
    found = []
    blocks = _bitmaps(survey, [a for a, _ in frequent]).cache()
    try:
        sets = _larger_sets([(k,) for k in range(len(frequent))])
        while sets:
            counts = _days_of(blocks, len(frequent), np.array(sets)).where(100 * F.col("days") >= percent * total)
            level = [(sets[r["place"]], r["days"]) for r in counts.collect()]
            found += level
            sets = _larger_sets([s for s, _ in level])
    finally:
        blocks.unpersist()
    rows = [
        (",".join(frequent[k][0] for k in s), len(s), n, n / total / prod(frequent[k][1] / total for k in s))
        for s, n in found
    ]
    return spark.createDataFrame(rows, "activities string, size int, days long, lift double")
