"""Changes of level in monthly series."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 6  # months between two changes


def best_cuts(x: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut a series so that its stretches keep to their means.

    The squared distances from the means are added up, and each cut costs three times the logarithm of the length
    times the variance that neighbouring values suggest. Of equal costs, fewer cuts win, then earlier ones.
    """
    n = len(x)
    if n < 2 * shortest:
        return []
    x = x - x.mean()
    price = 3 * np.log(n) * (np.diff(x) ** 2).mean() / 2
    sums, squares = (np.append(0, np.cumsum(v)) for v in (x, x**2))
    # best[j]: the cost of the first j values and the cuts in them.
    best: list[tuple[float, list[int]]] = [(0.0, [])] + [(np.inf, [])] * n
    costs = np.full(n + 1, np.inf)
    costs[0] = -price  # the first stretch begins without a cut
    for j in range(shortest, n + 1):
        starts = np.arange(0, j - shortest + 1)
        total = costs[starts] + price + squares[j] - squares[starts] - (sums[j] - sums[starts]) ** 2 / (j - starts)
        low = total.min()
        equal = starts[total <= low + 1e-9 * (1 + abs(low))].tolist()
        cuts = min(([*best[i][1], i] if i else [] for i in equal), key=lambda c: (len(c), c))
        best[j], costs[j] = (low, cuts), low
    return best[n][1]


def spending_breaks(pagamentos: DataFrame, first_year: int = 2003, last_year: int = 2018) -> DataFrame:
    """Months in which a buying unit's level of spending changed, with the mean before and after.

    Payments are added up by unit and month before a unit's series is looked at, so no series has more rows than
    the range has months. Months without payments, or with a negative sum, count as 0; levels are compared by
    logarithm. Series of less than a year have no changes.
    """
    dated = pagamentos.where(F.col("dt_Pagamento").between(date(first_year, 1, 1), date(last_year, 12, 31)))
    month = F.year("dt_Pagamento") * 12 + F.month("dt_Pagamento") - 1
    monthly = dated.groupBy("cd_UGestora", month.alias("month")).agg(F.sum("vl_Pagamento").cast("double").alias("paid"))

    def breaks(rows: pd.DataFrame) -> pd.DataFrame:
        start = rows["month"].min()
        paid = np.zeros(rows["month"].max() - start + 1)
        paid[rows["month"] - start] = rows["paid"].fillna(0).clip(lower=0)
        cuts = best_cuts(np.log1p(paid))
        means = [float(s.mean()) for s in np.split(paid, cuts)]
        changed = start + np.array(cuts, np.int64)
        return pd.DataFrame({"cd_UGestora": rows["cd_UGestora"].iloc[0], "month": changed, "md_Antes": means[:-1], "md_Depois": means[1:]})

    found = monthly.groupBy("cd_UGestora").applyInPandas(breaks, "cd_UGestora string, month int, md_Antes double, md_Depois double")
    begins = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return found.select("cd_UGestora", begins.alias("dt_Mes"), "md_Antes", "md_Depois")
