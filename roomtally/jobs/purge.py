"""Purge newly blocklisted source addresses from historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, substring_index, to_date

from roomtally.functions.times import DAY, window_start
from roomtally.operators.blocklist import Blocklist, flag_blocked, inline_blocklist
from roomtally.sources import files
from roomtally.sources.spans import Spans
from roomtally.sources.stored_table import StoredTable
from roomtally.sources.workspace import materialize, create_literal_df


class IncompletePurgeError(OSError):
    """The table was purged, but superseded files from earlier runs still contain blocked rows."""

    def __init__(self, rows_by_file: dict[str, int], report: DataFrame) -> None:
        self.rows_by_file = rows_by_file
        self.report = report
        super().__init__(
            f"{sum(rows_by_file.values())} blocked rows have left the table but are still on disk. "
            "To finish the purge, delete these files, which nothing reads any more:\n"
            + "\n".join(rows_by_file)
        )


def purge_blocked(table: StoredTable, blocklist: Blocklist) -> DataFrame:
    """Delete rows from blocked addresses and return a daily report of row and removal counts.

    Only files containing blocked rows are rewritten. Superseded files are deleted if this process
    wrote them. As long as any other file on disk contains a blocked row, every purge ends by
    raising `IncompletePurgeError`, which lists the files for their owner to delete.
    """
    blocklist, day = inline_blocklist(blocklist), to_date(table.time_column).alias(
        "day"
    )
    day_start = window_start(table.time_column, DAY).alias("midnight")
    counts_df = materialize(
        flag_blocked(table.read(), blocklist)
        .groupBy(day_start, expr("IF(is_blocked, src, NULL) AS sender"))
        .count()
    )

    def flag_stale(df: DataFrame) -> DataFrame:
        return flag_blocked(df, blocklist).withColumnRenamed("is_blocked", "is_stale")

    purge_spans = Spans.of(counts_df.filter("sender IS NOT NULL"), "midnight", DAY)
    if purge_spans.stretches:
        batch = f"purge-{table.version}"
        empty_df = create_literal_df(table.spark, [], table.schema)
        table.replace(
            batch,
            empty_df,
            purge_spans,
            flag_stale,
            last_purge={batch: purge_spans.stretches},
        )

    before_df = counts_df.groupBy(to_date("midnight").alias("day")).agg(
        F.sum("count").alias("rows_before"),
        count_distinct("sender").alias("addresses_removed"),
    )
    after_df = materialize(
        table.read().groupBy(day).agg(F.count("*").alias("rows_after"))
    )
    rows_removed = expr("rows_before - rows_after AS rows_removed")
    report = before_df.join(after_df, "day", "left").fillna(0)
    report = report.select(
        "day", "rows_before", rows_removed, "rows_after", "addresses_removed"
    )
    if rows_by_file := _count_blocked_rows_by_file(
        table, table.remove_superseded(), blocklist
    ):
        raise IncompletePurgeError(rows_by_file, report)
    return report


def get_purged_time_spans(table: StoredTable) -> Spans | None:
    """Return the days affected by the table's latest batch if it was a purge, otherwise None."""
    time_ranges = table.notes.get("last_purge", {}).get(table.latest_batch)
    return Spans(time_ranges) if time_ranges else None


def _count_blocked_rows_by_file(
    table: StoredTable, paths: list[str], blocklist: Blocklist
) -> dict[str, int]:
    if not paths:
        return {}
    df = table.spark.read.schema(table.schema).parquet(*map(files.literal, paths))
    path_suffix = substring_index("_metadata.file_path", "/", -2).alias("ending")
    blocked_df = flag_blocked(df.select("src", path_suffix), blocklist).filter(
        "is_blocked"
    )
    paths_by_suffix = {"/".join(path.split("/")[-2:]): path for path in paths}
    counts = sorted(blocked_df.groupBy("ending").count().collect())
    return {paths_by_suffix[suffix]: count for suffix, count in counts}
