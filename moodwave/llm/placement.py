"""Places rows by a plan over ranks: the driver plans with counts per group, the tasks look their rows up.

A plan has a bounded number of ranges, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_BITS = 44


@dataclass(frozen=True)
class Range:
    """Ranks from start on of one group: `per_bin` rows side by side in each bin, from first_bin on.

    The k-th row of a bin stands at base + k * step.
    """

    group: int
    start: int
    first_bin: int
    per_bin: int
    base: int
    step: int


def place(group: Column, rank: Column, plan: list[Range]) -> Column:
    """Struct of bin and place for rows of a group with ranks from 0."""
    ranges = sorted(plan, key=lambda x: (x.group, x.start))
    starts = np.array([(x.group << RANK_BITS) + x.start for x in ranges], np.int64)
    fields = np.array([(x.start, x.first_bin, x.per_bin, x.base, x.step) for x in ranges], np.int64).reshape(-1, 5)

    @F.pandas_udf("bin long, place long")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for groups, ranks in batches:
            keys = (groups.to_numpy(np.int64) << RANK_BITS) + ranks.to_numpy(np.int64)
            start, first, per_bin, base, step = fields[np.searchsorted(starts, keys, "right") - 1].T
            row = ranks.to_numpy(np.int64) - start
            yield pd.DataFrame({"bin": first + row // per_bin, "place": base + row % per_bin * step})

    return look_up(group, rank)
