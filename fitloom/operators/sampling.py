"""Deterministic splits, folds, samples and label noise that depend only on a seed and row ids.

Each row's hash is the hex MD5 of '<purpose>:<seed>:<id>'. Unlike `rand`, it is stable across repartitioning
and retries, and hashes for different purposes are independent.

Exact-size splits do not require a global sort. Only the hashes at the split boundaries are needed, and these
are found by counting hashes per prefix. Hashes are uniformly distributed, so each boundary's approximate position
is known, and longer prefixes are used near it. One pass is usually enough for a small table, and two are
enough for a trillion rows. The rows themselves are never shuffled.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, md5, when

from fitloom.functions.columns import column

# Default seeds: one for splits, folds and samples, and one for label noise.
DEFAULT_SEED = 42
NOISE_SEED = 0
# Fold id for the remainder rows after forming equal folds. They are always used for training, never validation.
NO_FOLD = -1

HASH_HEX_DIGITS = 32
# With fewer than 16 ** 16 rows, sampling noise makes a boundary unpredictable beyond eight hex digits.
EXPECTED_PREFIX_DIGITS = 8
# Each pass extends the known or expected boundary prefix by this many digits.
DIGITS_PER_PASS = 3
# Once at most this many rows share a prefix, count their full hashes to finish the search.
MAX_WHOLE_DRAWS = 20_000
HASH_UPPER_BOUND = "g"


def draw(row_id: str, purpose: str, seed: int) -> Column:
    """Return a seeded hash of the row id as 32 hex digits."""
    return md5(concat(lit(f"{purpose}:{seed}:"), column(row_id).cast("string")))


@dataclass(frozen=True)
class ExactSplit:
    """Assigns rows to exact-size splits by consecutive hash ranges."""

    draw: Column
    sizes: Mapping[str | int, int]
    boundaries: Sequence[str]

    def assign(self, df: DataFrame, name: str) -> DataFrame:
        """Add the column `name` with each row's split assignment."""
        *split_names, last_split = self.sizes
        split_expr = lit(last_split)
        for split_name, boundary in reversed(list(zip(split_names, self.boundaries))):
            split_expr = when(expr(f"_draw < '{boundary}'"), split_name).otherwise(
                split_expr
            )
        return (
            df.withColumn("_draw", self.draw).withColumn(name, split_expr).drop("_draw")
        )


def build_holdout_split(
    df: DataFrame,
    row_id: str,
    train_share: float = 0.8,
    holdout: str = "test",
    seed: int = DEFAULT_SEED,
) -> ExactSplit:
    """Build a split with floor(train_share * N) rows in 'train' and the rest in the holdout set."""

    def compute_sizes(n_rows: int) -> dict[str, int]:
        n_train = _fraction_to_row_count(n_rows, train_share)
        return {"train": n_train, holdout: n_rows - n_train}

    return build_exact_split(df, draw(row_id, "split", seed), compute_sizes)


def three_way_split(
    df: DataFrame, row_id: str, holdout_share: float = 0.2, seed: int = DEFAULT_SEED
) -> ExactSplit:
    """Build a split with floor(holdout_share * N) rows each in 'validation' and 'test', and the rest in 'train'."""

    def compute_sizes(n_rows: int) -> dict[str, int]:
        n_holdout = _fraction_to_row_count(n_rows, holdout_share)
        return {
            "train": n_rows - 2 * n_holdout,
            "validation": n_holdout,
            "test": n_holdout,
        }

    return build_exact_split(df, draw(row_id, "split", seed), compute_sizes)


def build_kfold_split(
    df: DataFrame, row_id: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> ExactSplit:
    """Build folds 0 to `n_folds` - 1 with floor(N / n_folds) rows each, assigning the remainder to `NO_FOLD`."""

    def compute_sizes(n_rows: int) -> dict[int, int]:
        return {
            **dict.fromkeys(range(n_folds), n_rows // n_folds),
            NO_FOLD: n_rows % n_folds,
        }

    return build_exact_split(df, draw(row_id, "fold", seed), compute_sizes)


def build_exact_split(
    df: DataFrame, row_hash: Column, compute_sizes: Callable[[int], Mapping]
) -> ExactSplit:
    """Find the hash boundaries that produce the split sizes returned by `compute_sizes` for the total row count."""
    hashes_df = df.select(row_hash.alias("draw"))
    prefix_counts = _count_prefixes(
        hashes_df, _build_initial_prefix_length_expr(compute_sizes)
    )
    sizes = compute_sizes(sum(prefix_counts.values()))
    if min(sizes.values()) < 0:
        raise ValueError(f"The shares leave a part with fewer than no rows: {sizes}")
    *ranks, _ = accumulate(sizes.values())

    while True:
        prefixes = [*sorted(prefix_counts), HASH_UPPER_BOUND]
        offsets = [0, *accumulate(prefix_counts[prefix] for prefix in prefixes[:-1])]
        boundary_indices = [bisect_right(offsets, rank) - 1 for rank in ranks]
        # A prefix is a valid boundary once the number of hashes sorting below it equals the target rank.
        unresolved_prefixes = {
            prefixes[index]
            for index, rank in zip(boundary_indices, ranks)
            if offsets[index] != rank
        }
        if not unresolved_prefixes:
            return ExactSplit(
                row_hash, sizes, [prefixes[index] for index in boundary_indices]
            )
        known_digits = max(map(len, unresolved_prefixes))
        if known_digits == HASH_HEX_DIGITS:
            raise ValueError("Parts of exact size need row ids that are unique.")
        candidates_df = hashes_df.filter(
            col("draw").rlike(f"^({'|'.join(sorted(unresolved_prefixes))})")
        )
        max_count = max([prefix_counts.pop(prefix) for prefix in unresolved_prefixes])
        prefix_counts |= _count_prefixes(
            candidates_df,
            (
                HASH_HEX_DIGITS
                if max_count <= MAX_WHOLE_DRAWS
                else known_digits + DIGITS_PER_PASS
            ),
        )


def _build_initial_prefix_length_expr(compute_sizes: Callable[[int], Mapping]) -> str:
    """Build SQL for a prefix length that grows with the leading digits a hash shares with an expected boundary."""
    *expected_boundaries, _ = accumulate(
        compute_sizes(16**EXPECTED_PREFIX_DIGITS).values()
    )
    boundary_prefixes = [
        f"{value:0{EXPECTED_PREFIX_DIGITS}x}"
        for boundary in expected_boundaries
        for value in (boundary - 1, boundary)
    ]
    cases = []
    for shared_digits in range(EXPECTED_PREFIX_DIGITS):
        prefixes_sql = ", ".join(
            sorted({f"'{prefix[: shared_digits + 1]}'" for prefix in boundary_prefixes})
        )
        prefix_length = shared_digits + DIGITS_PER_PASS if shared_digits else 1
        cases.append(
            f"WHEN left(draw, {shared_digits + 1}) NOT IN ({prefixes_sql}) THEN {prefix_length}"
        )
    return f"CASE {' '.join(cases)} ELSE {EXPECTED_PREFIX_DIGITS + DIGITS_PER_PASS} END"


def _count_prefixes(hashes_df: DataFrame, prefix_length: int | str) -> dict[str, int]:
    table = (
        hashes_df.selectExpr(f"left(draw, {prefix_length}) AS prefix")
        .groupBy("prefix")
        .count()
        .toArrow()
    )
    if table["prefix"].null_count:
        raise ValueError("Row ids must not be null.")
    return dict(zip(table["prefix"].to_pylist(), table["count"].to_pylist()))


def _fraction_to_row_count(n_rows: int, share: float) -> int:
    return math.floor(n_rows * Fraction(str(share)))


def sample_rows(
    df: DataFrame, row_id: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly min(size, N) rows without replacement by taking those with the smallest hashes."""
    # Prefilter so that tasks do not each send `size` rows to a single task. P(too few rows remain) < exp(-100).
    is_candidate = _is_hash_below_fraction(
        col("_draw"), (2 * size + 200) / max(df.count(), 1)
    )
    hashed_df = df.withColumn("_draw", draw(row_id, "sample", seed))
    return hashed_df.filter(is_candidate).orderBy("_draw").limit(size).drop("_draw")


def flip_labels(
    df: DataFrame, row_id: str, label: str, rate: float = 0.05, seed: int = NOISE_SEED
) -> DataFrame:
    """Negate each signed label independently with probability `rate`, adding `flipped` and `<label>_noisy` columns."""
    if not 0 <= rate <= 1:
        raise ValueError(f"The rate must lie between 0 and 1, not {rate}.")
    noisy_label = when(col("flipped"), -column(label)).otherwise(column(label))
    return df.withColumn(
        "flipped", _is_hash_below_fraction(draw(row_id, "noise", seed), rate)
    ).withColumn(f"{label}_noisy", noisy_label)


def _is_hash_below_fraction(row_hash: Column, share: float) -> Column:
    """Return whether the hash falls in the lowest `share` of the hash space."""
    threshold = math.ceil(share * 16**8)
    return row_hash < (f"{threshold:08x}" if threshold < 16**8 else HASH_UPPER_BOUND)
