"""Scalable quantile computation without sorting or shuffling column values.

Spark's `percentile` collects all distinct values of a column in one task. Here each pass only builds a histogram.
The counts identify the bucket containing the target rank, and the next pass subdivides that bucket until a
single value remains. Two passes are typical, and heavily duplicated values only make the search converge sooner.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from fitloom.functions.columns import quote
from fitloom.operators.series import Series, lookup_by_series

# The value range is unknown on the first pass, so it uses log-scale buckets that cover every double.
BUCKETS_PER_LOG_UNIT = 256
BUCKETS_PER_RANGE = 4096
# Maximum rank error of an approximate quantile, as a fraction of the value count.
SKETCH_RELATIVE_ERROR = 2.5e-4


@dataclass(frozen=True)
class _RankSearch:
    """Search state for the value at zero-based `rank` among a series' values in [`low`, `high`]."""

    series: int
    low: float
    high: float
    rank: int

    @property
    def found(self) -> bool:
        return self.low == self.high

    @property
    def span(self) -> tuple[int, float, float]:
        return self.series, self.low, self.high


def compute_exact_quantiles(
    series: Series, probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Return each series' quantiles, linearly interpolated at p * (n - 1). Quantiles of an empty series are None."""
    log_bucket_sql = (
        f"floor(signum(value) * log1p(abs(value)) * {BUCKETS_PER_LOG_UNIT})"
    )
    histograms = _compute_bucket_stats(series.values, "series", log_bucket_sql)
    positions = {
        series_id: [p * (int(histogram.n.sum()) - 1) for p in probabilities]
        for series_id, histogram in histograms.items()
    }
    searches = {
        (series_id, rank): _narrow_search(series_id, rank, histograms[series_id])
        for series_id, target_positions in positions.items()
        for position in target_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    while pending := {
        key: search for key, search in searches.items() if not search.found
    }:
        searches |= _refine_searches(series, pending)

    def interpolate(series_id: int, position: float) -> float:
        lower = searches[series_id, math.floor(position)].low
        upper = searches[series_id, math.ceil(position)].low
        fraction = position % 1
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    return [
        (
            [interpolate(series_id, position) for position in positions[series_id]]
            if series_id in positions
            else [None] * len(probabilities)
        )
        for series_id in range(series.count)
    ]


def compute_approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Estimate each column's quantiles in one scan by tree aggregation; `percentile_approx` merges in a single task."""
    estimates = df.approxQuantile(
        [quote(name) for name in columns], list(probabilities), SKETCH_RELATIVE_ERROR
    )
    return [quantiles or [None] * len(probabilities) for quantiles in estimates]


def _refine_searches(
    series: Series, searches: dict[tuple, _RankSearch]
) -> dict[tuple, _RankSearch]:
    """Narrow all searches in one pass. Searches over the same range share a histogram."""
    spans = sorted({search.span for search in searches.values()})
    spans_by_series = [[] for _ in range(series.count)]
    for span_no, (series_id, low, high) in enumerate(spans):
        spans_by_series[series_id].append(
            {"span_no": span_no, "low": low, "high": high}
        )
    in_range_df = series.values.select(
        "value",
        inline(
            lookup_by_series(
                spans_by_series, "array<struct<span_no int, low double, high double>>"
            )
        ),
    ).where("value BETWEEN low AND high")
    histograms = _compute_bucket_stats(
        in_range_df,
        "span_no",
        f"floor((value - low) / (high - low) * {BUCKETS_PER_RANGE})",
    )
    return {
        key: _narrow_search(
            search.series, search.rank, histograms[spans.index(search.span)]
        )
        for key, search in searches.items()
    }


def _compute_bucket_stats(
    values_df: DataFrame, group_col: str, bucket_sql: str
) -> dict[int, pd.DataFrame]:
    """Return a histogram per group: the count, min and max of each non-empty bucket, in ascending order."""
    stats_df = values_df.groupBy(group_col, expr(bucket_sql).alias("bucket")).agg(
        expr("count(*) AS n"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    return {
        int(key): histogram
        for key, histogram in stats_df.toArrow()
        .to_pandas()
        .sort_values("bucket")
        .groupby(group_col)
    }


def _narrow_search(series_id: int, rank: int, histogram: pd.DataFrame) -> _RankSearch:
    cumulative_counts = histogram.n.to_numpy().cumsum()
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    size = int(histogram.n.iat[index])
    low = float(histogram.low.iat[index])
    high = float(histogram.high.iat[index])
    if not (math.isfinite(low) and math.isfinite(high)):
        raise ValueError(
            "Quantiles need finite numbers; turn NaN and infinite values into null first."
        )
    rank -= int(cumulative_counts[index]) - size
    if rank == 0:
        high = low
    elif rank == size - 1:
        low = high
    return _RankSearch(series_id, low, high, rank)
