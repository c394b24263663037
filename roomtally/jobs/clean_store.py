"""A stored table of cleaned records that is updated incrementally from new captures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, expr, lead, lit, row_number

from roomtally.functions.columns import require_columns
from roomtally.functions.fingerprint import with_fingerprint
from roomtally.functions.times import DAY
from roomtally.operators.blocklist import drop_blocked, inline_blocklist
from roomtally.operators.cleaning import (
    DEDUP_KEY,
    DEFAULT_RULES,
    CleaningRules,
    first_copies,
    filter_valid_times,
)
from roomtally.operators.sieve import BloomFilter
from roomtally.operators.windows import collect_distinct_dates
from roomtally.sources.spans import Spans
from roomtally.sources.stored_table import StoredTable
from roomtally.sources.workspace import (
    RECORD_CODEC,
    bounded_tasks,
    materialize,
    mark_rereadable,
    scratch_scope,
)

RECORD_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "room_id": "bigint",
    "arrived_at": "timestamp_ntz",
    "datetime": "timestamp_ntz",
    "src": "string",
    "rssi": "double",
    "occupancy": "double",
    "fingerprint": "string",
}
_METADATA_COLUMNS = {
    "accepted": "boolean",
    "batch": "string",
    "displaced_room": "bigint",
}


def iter_arrival_batches(
    probes: DataFrame, max_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Yield up to `max_batches` (name, DataFrame) pairs, split by arrival date, oldest first."""
    days = collect_distinct_dates(probes, "arrived_at")
    for i in range(max_batches):
        if batch_days := days[
            i * len(days) // max_batches : (i + 1) * len(days) // max_batches
        ]:
            in_batch = (
                col("arrived_at").cast("date").between(batch_days[0], batch_days[-1])
            )
            yield f"arrivals-{batch_days[0]}-{batch_days[-1]}", probes.filter(in_batch)


class CleanStore:
    """A deduplicated table holding the first occurrence of every record ingested so far.

    First occurrences with an out-of-range RSSI are also stored, with `accepted` set to false, so
    that their later duplicates are still dropped. Duplicates share a capture timestamp, so even a
    late-arriving batch reads only the stored rows in its own time ranges, and shuffles only those
    that it may duplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CleaningRules = DEFAULT_RULES,
        period: timedelta = DAY,
    ) -> None:
        schema = ", ".join(map(" ".join, (RECORD_COLUMNS | _METADATA_COLUMNS).items()))
        self.table = StoredTable(
            spark, folder, schema, "datetime", period, grouped_by=["room_id"]
        )
        self.rules = replace(rules, blocklist=inline_blocklist(rules.blocklist))

    def records(self, time_spans: Spans | None = None) -> DataFrame:
        """Return the accepted records, optionally limited to the given time spans."""
        return self.table.read(time_spans).filter("accepted").select(*RECORD_COLUMNS)

    def added_by(self, batch: str) -> DataFrame:
        """Return the accepted records added by `batch`, which must be the latest batch."""
        return self._entries_of(batch).filter("accepted").select(*RECORD_COLUMNS)

    def changed_by(self, batch: str) -> DataFrame:
        """Return `room_id` and `datetime` of accepted records the latest batch added or removed."""
        room_ids = explode(expr("array(IF(accepted, room_id, NULL), displaced_room)"))
        return (
            self._entries_of(batch)
            .select(room_ids.alias("room_id"), "datetime")
            .dropna()
        )

    def append(self, batch: str, probes: DataFrame) -> None:
        """Insert new records, keeping the earliest arrival. Stored rows are never replaced."""
        if self.table.has_batch(batch):
            return
        with scratch_scope(self.table.spark):
            unique_df, candidates_df, stored_df = self._sift(
                self._prepare(batch, probes)
            )
            deduped_df = first_copies(candidates_df, ["arrived_at", *self.rules.order])
            seen_keys_df = stored_df.selectExpr(
                "datetime AS seen_at", "src AS seen_src"
            )
            join_cond = expr("datetime = seen_at AND src <=> seen_src")
            new_df = materialize(
                deduped_df.join(seen_keys_df.hint("merge"), join_cond, "left_anti")
            )
            self.table.append(batch, mark_rereadable(unique_df.unionByName(new_df)))

    def merge(self, batch: str, probes: DataFrame) -> None:
        """Upsert a batch so that the table matches a full reprocessing of all captures so far.

        A duplicate that comes first in source order replaces the stored row, even if it arrives
        later.
        """
        if self.table.has_batch(batch):
            return
        with scratch_scope(self.table.spark), bounded_tasks(self.table.spark):
            unique_df, candidates_df, stored_df = self._sift(
                self._prepare(batch, probes)
            )
            deduped_df = first_copies(candidates_df, self.rules.order)
            # Each key has at most two rows. A tie means a redelivery, so keep the stored row.
            is_new = col("batch") == batch
            dedup_window = Window.partitionBy(*DEDUP_KEY).orderBy(
                *self.rules.order, is_new
            )
            ranking_cols = {
                "place": row_number().over(dedup_window),
                "displaces": lead("batch").over(dedup_window).isNotNull(),
                "displaced_room": lead(expr("IF(accepted, room_id, NULL)")).over(
                    dedup_window
                ),
            }
            ranked_df = deduped_df.unionByName(stored_df).withColumns(ranking_cols)
            upserts_df = materialize(ranked_df.filter(is_new & (col("place") == 1)))
            added_df = mark_rereadable(
                unique_df.unionByName(upserts_df.select(unique_df.columns))
            )
            self.table.upsert(
                batch, added_df, upserts_df.filter("displaces").select(*DEDUP_KEY)
            )

    def _prepare(self, batch: str, probes: DataFrame) -> DataFrame:
        """Filter and fingerprint a batch and conform it to the table schema, keeping duplicates."""
        require_columns(
            probes, [name for name in RECORD_COLUMNS if name != "fingerprint"]
        )
        # Duplicates share a source address, so the blocklist can be applied before deduplication.
        filtered_df = drop_blocked(
            filter_valid_times(probes, self.rules), self.rules.blocklist
        )
        incoming_df = with_fingerprint(
            filtered_df, self.rules.fingerprint_fields
        ).select(
            *RECORD_COLUMNS,
            self.rules.in_range().alias("accepted"),
            lit(batch).alias("batch"),
            lit(None).cast("long").alias("displaced_room"),
        )
        return materialize(incoming_df.to(self.table.schema), RECORD_CODEC)

    def _sift(self, incoming_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Find candidate duplicates with a Bloom filter.

        Returns the unique incoming rows, the incoming candidates and the stored candidates.
        """
        stored_df = self.table.read(Spans.of(incoming_df, "datetime"))
        bloom_filter = BloomFilter(
            incoming_df.unionByName(stored_df), DEDUP_KEY, repeated=True
        )
        candidates_df, unique_df = bloom_filter.split(incoming_df)
        return unique_df, candidates_df, bloom_filter.split(stored_df)[0]

    def _entries_of(self, batch: str) -> DataFrame:
        return self.table.read_latest().filter(col("batch") == batch)
