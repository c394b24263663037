"""Cleaning and deduplication of raw probe requests.

Five rules are applied, and their order affects the result:

1. Drop records with an invalid capture time.
2. Deduplicate by address and time, keeping the first record.
3. Drop records whose RSSI is out of range. A later duplicate does not replace a dropped record.
4. Normalize RSSI over all remaining records, including those from blocklisted addresses.
5. Drop records from blocklisted addresses.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    stddev_samp,
    struct,
    when,
)

from roomtally.functions.columns import (
    evaluate_once,
    nan_to_null,
    quoted,
    require_columns,
)
from roomtally.functions.fingerprint import FIELDS, with_fingerprint
from roomtally.functions.stats import has_variation
from roomtally.functions.times import parse_time
from roomtally.operators.blocklist import Blocklist, drop_blocked
from roomtally.operators.sieve import BloomFilter
from roomtally.sources.workspace import materialize

# Range of plausible RSSI values, in dBm.
RSSI_MIN = -90.0
RSSI_MAX = 0.0

REQUIRED_COLUMNS = ("datetime", "src", "rssi")
# The timestamp comes first because it is nearly unique, so its 8-byte sort prefix resolves most
# comparisons.
DEDUP_KEY = ("datetime", "src")
READ_ORDER = ("file_name", "line_no")
# Number of full records that one task can sort in memory.
SORT_RECORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for cleaning and fingerprinting.

    `order` lists the columns that rank duplicates; together they must uniquely identify a record.
    `time_pattern` is a Spark datetime pattern for captures with non-ISO timestamps.
    """

    blocklist: Blocklist = ()
    rssi_min: float = RSSI_MIN
    rssi_max: float = RSSI_MAX
    order: Sequence[str] = READ_ORDER
    time_pattern: str | None = None
    fingerprint_fields: Sequence[str] = FIELDS

    def __post_init__(self) -> None:
        if not self.rssi_min <= self.rssi_max:
            raise ValueError(
                f"No signal lies between {self.rssi_min} and {self.rssi_max} dBm"
            )

    def in_range(self, rssi_col: str = "rssi") -> Column:
        """Return whether the RSSI is within the inclusive bounds, or false if it is null."""
        return coalesce(col(rssi_col).between(self.rssi_min, self.rssi_max), lit(False))


DEFAULT_RULES = CleaningRules()


def parse_capture_time(
    probes: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Parse `datetime` as a wall-clock timestamp, returning null for invalid values."""
    if dict(probes.dtypes)["datetime"] == "string":
        return parse_time(col("datetime"), rules.time_pattern)
    return col("datetime").cast("timestamp_ntz")


def parse_times(probes: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse the `datetime` column and replace NaN with null, without dropping any rows."""
    require_columns(probes, ["datetime"])
    return nan_to_null(probes).withColumn(
        "datetime", evaluate_once(parse_capture_time(probes, rules))
    )


def filter_valid_times(
    probes: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse timestamps and drop rows without a valid one (rule 1)."""
    return parse_times(probes, rules).filter("datetime IS NOT NULL")


def first_copies(records: DataFrame, order: Sequence[str] = READ_ORDER) -> DataFrame:
    """Deduplicate by address and time, keeping the first record (rule 2).

    Null addresses compare equal. Spark applies the rank limit both before and after the shuffle,
    so each input task shuffles at most one row per key, however many duplicates there are.
    """
    row_number = F.row_number().over(Window.partitionBy(*DEDUP_KEY).orderBy(*order))
    return (
        records.withColumn("_copy_no", row_number)
        .filter("_copy_no = 1")
        .drop("_copy_no")
    )


def sifted_first_copies(
    records: DataFrame, order: Sequence[str] = READ_ORDER
) -> DataFrame:
    """Deduplicate like `first_copies`, using a Bloom filter to shuffle only possible duplicates.

    Finding the candidates takes two extra scans, which run eagerly. This pays off when records are
    wide, or when downstream steps benefit from preserving file order.
    """
    candidates_df, unique_df = BloomFilter(records, DEDUP_KEY, repeated=True).split(
        records
    )
    return unique_df.unionByName(materialize(first_copies(candidates_df, order)))


def normalize_signal(records: DataFrame) -> DataFrame:
    """Add `rssi_norm`, the z-score of the RSSI, or null if the RSSI is constant (rule 4).

    Uses the sample standard deviation. The statistics come from a scalar subquery, so they are not
    computed when the column is unused.
    """
    stddev = when(has_variation("rssi"), stddev_samp("rssi"))
    stats = records.agg(struct(avg("rssi").alias("mean"), stddev.alias("deviation")))
    return (
        records.withColumn("_signal", stats.scalar())
        .withColumn(
            "rssi_norm", expr("try_divide(rssi - _signal.mean, _signal.deviation)")
        )
        .drop("_signal")
    )


def clean(
    probes: DataFrame, rules: CleaningRules = DEFAULT_RULES, *, sifted: bool = False
) -> DataFrame:
    """Apply all five cleaning rules. Other columns pass through; row order is not guaranteed.

    Set `sifted` to deduplicate with a Bloom filter (`sifted_first_copies`); the result is the same.
    """
    require_columns(probes, [*REQUIRED_COLUMNS, *rules.order])
    deduplicate = sifted_first_copies if sifted else first_copies
    valid_df = deduplicate(filter_valid_times(probes, rules), rules.order).filter(
        rules.in_range()
    )
    return drop_blocked(normalize_signal(valid_df), rules.blocklist)


def clean_and_fingerprint(
    probes: DataFrame, rules: CleaningRules = DEFAULT_RULES, *, sifted: bool = False
) -> DataFrame:
    """Clean the probes and add `fingerprint`.

    Fingerprinting runs first so that a 16-character hash is shuffled instead of the frame payload.
    """
    records = clean(
        with_fingerprint(probes, rules.fingerprint_fields), rules, sifted=sifted
    )
    other_cols = [quoted(name) for name in records.columns if name != "fingerprint"]
    return records.select(*other_cols, "fingerprint")


def sort_by_time(records: DataFrame, estimated_rows: int | None = None) -> DataFrame:
    """Sort cleaned records by time, then by address so a skewed timestamp can span partitions.

    If `estimated_rows` is given, use enough partitions for each to be sorted in memory.
    """
    if estimated_rows is not None:
        parallelism = records.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(estimated_rows / SORT_RECORDS_PER_TASK)
        )
        records = records.repartitionByRange(num_partitions, *DEDUP_KEY)
    return records.orderBy(*DEDUP_KEY)
