"""Detect and mitigate data skew caused by hot keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from seriesmill.session import choose_shuffle_partitions
from seriesmill.sources.scratch import materialize

# Caps the size of broadcast hot key lists. Results are unaffected: a key beyond the cap is
# processed without salting, and holds at most 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 20_000

# This many bytes from a join's skewed side, a few thousand rows, can be enough to keep a task busy.
BYTES_PER_SALT = 8 << 10

# A partition is skewed if its row count exceeds both SKEW_ROW_THRESHOLD and SKEW_FACTOR times the mean.
SKEW_ROW_THRESHOLD = 1_000_000
SKEW_FACTOR = 2


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins (the file size for a table). Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_bucketed(df: DataFrame) -> bool:
    """Return whether ``df`` uses a bucketed scan, which avoids shuffles on the bucket key. Does not trigger a job."""
    return "Bucketed: true" in df._jdf.queryExecution().sparkPlan().toString()


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is known to be small, so that joins and writes are planned with its actual size."""
    return df if fits_broadcast(df) else materialize(df, "sized")


def has_key_skew(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether shuffling by ``keys`` would produce a skewed partition. Reads only the key columns."""
    n_partitions = choose_shuffle_partitions(df.sparkSession)
    partition_counts = df.groupBy(
        expr(f"pmod(hash({', '.join(keys)}), {n_partitions})")
    ).count()
    threshold_expr = (
        f"greatest({SKEW_FACTOR} * sum(count) / {n_partitions}, {SKEW_ROW_THRESHOLD})"
    )
    return bool(
        partition_counts.selectExpr(f"max(count) > {threshold_expr}").first()[0]
    )


def compute_salt_counts(
    df: DataFrame, key: str, rows_per_salt: int
) -> dict[int, list[int]]:
    """Group the integer keys with more than ``rows_per_salt`` rows by the number of salts they need.

    Salt counts are rounded up to a power of two and capped at the partition count. At most ``MAX_HOT_KEYS``
    keys are collected. Using them as literals enables file skipping and avoids a join.
    """
    hot_keys = (
        df.groupBy(key).count().filter(f"count > {rows_per_salt} AND {key} IS NOT NULL")
    )
    n_partitions = choose_shuffle_partitions(df.sparkSession)
    keys_by_salt_count = defaultdict(list)
    for value, count in hot_keys.orderBy(desc("count"), key).head(MAX_HOT_KEYS):
        keys_by_salt_count[
            min(1 << ((count - 1) // rows_per_salt).bit_length(), n_partitions)
        ].append(value)
    return keys_by_salt_count


class SaltedJoin:
    """A salted equi-join for cases where the output, or the downstream work, is far larger than the inputs.

    Spark partitions a join based on its input sizes, and would run such a join in only a few tasks. Here the
    ``lane`` column holds each row's shuffle partition ID. A key gets one partition, or several if it has more
    than ``rows_per_lane`` rows on the skewed side: those rows are salted across its partitions, and the other
    side's rows are replicated to each. Windows and aggregates whose keys include ``lane`` need no further shuffle.

    Rows with a null key never match, and are spread across all partitions. Passing ``counts``, a DataFrame of
    the keys and their ``count`` on the skewed side, avoids an extra pass to count them.
    """

    def __init__(
        self,
        skewed_df: DataFrame,
        keys: Sequence[str],
        rows_per_lane: int,
        counts: DataFrame | None = None,
    ):
        self._keys = list(keys)
        self._width = choose_shuffle_partitions(
            skewed_df.sparkSession, estimate_size_in_bytes(skewed_df) / BYTES_PER_SALT
        )
        # Equal numbers of different types hash differently, so cast both sides to the skewed side's types.
        dtypes = dict(skewed_df.dtypes)
        self._first_lane = (
            f"hash({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
        )
        counts = skewed_df.groupBy(*keys).count() if counts is None else counts
        hot_keys = counts.filter(f"count > {rows_per_lane}")
        salt_count_expr = (
            f"least(ceil(count / {rows_per_lane}), {self._width}) AS _n_lanes"
        )
        self._hot = (
            hot_keys.orderBy(desc("count"), *keys)
            .limit(MAX_HOT_KEYS)
            .selectExpr(*keys, salt_count_expr)
        )

    def deal(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Salt each row by hashing the ``by`` columns, setting ``lane`` to one of its key's partitions."""
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self._keys)
        salt_count_expr = f"IF({has_null_key}, {self._width}, coalesce(_n_lanes, 1))"
        return self._with_lane(
            df, f"pmod(xxhash64({', '.join(by)}), {salt_count_expr})"
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key, add ``lane`` and repartition by it."""
        return self.move(
            self._with_lane(df, "explode(sequence(0L, coalesce(_n_lanes, 1) - 1))")
        )

    def move(self, df: DataFrame) -> DataFrame:
        """Repartition using ``lane`` as the partition ID."""
        return df.repartitionById(self._width, "lane")

    def join(
        self, salted_df: DataFrame, replicated_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on the keys and ``lane``. Returns the same rows as an unsalted inner, left or semi join, plus ``lane``."""
        return self.move(salted_df).join(
            replicated_df.hint("merge"), [*self._keys, "lane"], how
        )

    def _with_lane(self, df: DataFrame, salt_expr: str) -> DataFrame:
        partition_id_expr = (
            f"int(pmod({self._first_lane} + _salt, {self._width})) AS lane"
        )
        salted_df = df.join(broadcast(self._hot), self._keys, "left").selectExpr(
            "*", f"{salt_expr} AS _salt"
        )
        return salted_df.selectExpr("* EXCEPT (_n_lanes, _salt)", partition_id_expr)


def join_skewed_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    Spark splits skewed joins automatically, but not if either side comes directly from an aggregate or a
    window. So unless one side can be broadcast, hot keys are salted here using the columns listed in ``by``.
    See ``SaltedJoin`` for ``counts``.
    """
    if fits_broadcast(df) or fits_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), how)
    salted_join = SaltedJoin(df, keys, SKEW_ROW_THRESHOLD, counts)
    return salted_join.join(
        salted_join.deal(df, [by]), salted_join.copy(lookup_df), how
    ).drop("lane")
