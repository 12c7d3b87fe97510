"""Dates at which a series of daily revenue moves to another level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT_WEIGHT = 3.0
"""What another stretch costs, in units of the day-to-day variance times the logarithm of the number of days."""


def stretches(values: np.ndarray) -> list[int]:
    """Where each stretch of the cheapest cut begins.

    A stretch costs its squared distance from its mean plus a fixed amount that
    grows with the day-to-day changes. The cheapest cut up to a day extends a
    cheapest cut up to an earlier one. At equal costs the fewest stretches win.
    """
    n = len(values)
    fixed = SHIFT_WEIGHT * math.log(n) * (np.square(np.diff(values)).mean() / 2 if n > 1 else 0)
    centred = values - values.mean()
    sums, squares = np.r_[0, centred.cumsum()], np.r_[0, np.square(centred).cumsum()]
    rounding = 1e-12 * (squares[-1] + fixed)
    cost, count, begins = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        days = end - np.arange(end)
        within = squares[end] - squares[:end] - np.square(sums[end] - sums[:end]) / days
        total = cost[:end] + np.maximum(within, 0) + fixed
        cheapest = np.flatnonzero(total <= total.min() + rounding)
        begins[end] = cheapest[count[cheapest].argmin()]
        cost[end], count[end] = total[begins[end]], count[begins[end]] + 1
    found = [int(begins[n])]
    while found[-1]:
        found.append(int(begins[found[-1]]))
    return found[::-1]


def revenue_level_shifts(daily_rows: DataFrame) -> DataFrame:
    """The stretches of steady revenue of every province and product, with the change from one to the next.

    ``daily_rows`` has ``date, province_code, product_code, revenue``. A day on
    which others have revenue but a series has none counts as 0. A series holds
    one value a day, so a task has few rows however large the loads are.
    """
    dates = sorted(r["date"] for r in daily_rows.select("date").distinct().collect())
    place = {day: i for i, day in enumerate(dates)}

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(len(dates))
        values[[place[day] for day in series["date"]]] = series["revenue"]
        starts = np.array(stretches(values))
        ends = np.r_[starts[1:], len(values)]
        levels = np.array([values[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        return pd.DataFrame(
            {
                "province_code": series["province_code"].iloc[0],
                "product_code": series["product_code"].iloc[0],
                "valid_from": [dates[a] for a in starts],
                "valid_to": [dates[b - 1] for b in ends],
                "days": ends - starts,
                "daily_revenue": levels,
                "change": [None, *np.diff(levels)],
            }
        )

    return (
        daily_rows.select("date", "province_code", "product_code", F.col("revenue").cast("double").alias("revenue"))
        .groupBy("province_code", "product_code")
        .applyInPandas(
            cut,
            "province_code string, product_code string, valid_from date, valid_to date, days long, daily_revenue double, change double",
        )
    )
