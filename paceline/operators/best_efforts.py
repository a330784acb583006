"""Fastest times over standard distances, anywhere within an activity."""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.columns import activity_id_from_path

DISTANCES_M = {"1 km": 1000, "1 mile": 1609.34, "5 km": 5000, "10 km": 10000, "half marathon": 21097.5, "marathon": 42195}


def shortest_time(times: np.ndarray, low: np.ndarray, high: np.ndarray, metres: float) -> tuple[int, int] | None:
    """(duration, start) of the fastest stretch of ``metres``; of equally fast ones the first.

    ``times`` ascend without repeats; ``low`` and ``high`` are the least and greatest distance recorded at each.
    Growth counts in whole centimetres.
    """
    least = (round(metres * 100) - 0.5) / 100
    if (np.diff(low) >= 0).all() and (np.diff(high) >= 0).all():
        start = np.minimum(np.searchsorted(low, high - least, side="right"), np.arange(len(times))) - 1
        ends = np.flatnonzero(start >= 0)
        if not len(ends):
            return None
        taken = times[ends] - times[start[ends]]
        best = int(taken.argmin())
        return int(taken[best]), int(times[start[ends[best]]])
    # The distance also falls: keep starts whose distance is below that of all later ones. A start that an
    # end has reached is done with, as later ends only take longer.
    best, open_starts = None, deque()
    for now, lowest, highest in zip(times.tolist(), low.tolist(), high.tolist(), strict=True):
        while open_starts and highest - open_starts[0][1] >= least:
            start = open_starts.popleft()[0]
            if best is None or now - start < best[0]:
                best = (now - start, start)
        while open_starts and open_starts[-1][1] >= lowest:
            open_starts.pop()
        open_starts.append((now, lowest))
    return best


def _file_efforts(samples: pd.DataFrame) -> pd.DataFrame:
    at = samples.groupby("at")["distance"].agg(["min", "max"]).sort_index()
    times, low, high = at.index.to_numpy(), at["min"].to_numpy(), at["max"].to_numpy()
    found = [(name, best) for name, metres in DISTANCES_M.items() if (best := shortest_time(times, low, high, metres))]
    own = samples[["athlete_id", "source_path"]].iloc[[0] * len(found)].reset_index(drop=True)
    return own.assign(distance=[n for n, _ in found], taken=[b[0] for _, b in found], start=[b[1] for _, b in found])


def best_efforts(records: DataFrame, running_files: DataFrame) -> DataFrame:
    """Each athlete's fastest time over every distance of DISTANCES_M, from the samples of ``running_files``.

    An effort is two samples of one file, the second later, between which the
    distance grows enough; pauses count. Samples without a time or a finite
    distance are left out. Ties go to the earliest start, then the first path.
    One file's samples are searched in one task, and only efforts leave it.
    """
    usable = F.col("distance").isNotNull() & ~F.isnan("distance") & (F.abs("distance") < float("inf")) & F.col("timestamp").isNotNull()
    samples = (
        records.where(usable).join(running_files, ["athlete_id", "source_path"], "left_semi")
        .select("athlete_id", "source_path", F.unix_micros("timestamp").alias("at"), "distance")
    )
    efforts = samples.groupBy("athlete_id", "source_path").applyInPandas(
        _file_efforts, "athlete_id bigint, source_path string, distance string, taken bigint, start bigint"
    )
    best = efforts.groupBy("athlete_id", "distance").agg(F.min(F.struct("taken", "start", "source_path")).alias("b"))
    return best.select(
        "athlete_id", "distance", (F.col("b.taken") / 1e6).alias("seconds"), F.timestamp_micros("b.start").alias("started_at"),
        activity_id_from_path("b.source_path").alias("activity_id"), F.col("b.source_path").alias("source_path"),
    )
