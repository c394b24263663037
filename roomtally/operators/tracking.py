"""Track devices across MAC address rotations within a visit.

A randomized address is linked to one that appears soon after it was last seen, with the same frame
content and similar RSSI. Phones of one model scan at the same interval, so the typical gaps for
each frame content, estimated from its link candidates, separate true successors from nearby devices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    lower,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from roomtally.functions.text import strip_whitespace
from roomtally.functions.times import epoch_micros
from roomtally.operators.components import connected_components
from roomtally.operators.joins import lookup_join
from roomtally.operators.senders import IS_RANDOMIZED_ADDRESS
from roomtally.operators.visits import merge_partial_visits, build_partial_visits
from roomtally.sources.workspace import RECORD_CODEC, materialize

# Maximum gap before a successor appears, and the bin width for comparing gaps, both in seconds.
LONGEST_PAUSE, PAUSE_STEP = 600, 3
# Typical RSSI difference, in dB, between two addresses of the same device.
SIGNAL_NOISE = 4
_CELL_KEYS = ["room_id", "content", "slot", "band"]


def find_device_visits(records: DataFrame) -> DataFrame:
    """Return one row per device visit: `room_id`, `visit_start`, `visit_end` and mean `rssi`."""
    tracks_df = _assign_track_ids(_build_address_tracks(records))
    randomized_df = tracks_df.filter("random")
    starts_df = materialize(_assign_start_cohorts(randomized_df))
    links_df = _match_mutual_best(
        _find_link_candidates(randomized_df, starts_df), starts_df
    )
    components_df = connected_components(links_df).withColumnRenamed("node", "track")
    return (
        tracks_df.join(components_df.hint("merge"), "track", "left")
        .groupBy("room_id", coalesce("leader", "track").alias("device"))
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            expr("sum(rssi * requests) / sum(requests) AS rssi"),
        )
        .drop("device")
    )


def _build_address_tracks(records: DataFrame) -> DataFrame:
    """Sessionize records into per-address visits, with their frame `content` hash and mean `rssi`."""
    enriched_df = records.withColumns(
        {
            "src": lower("src"),
            "content": when(
                isnotnull("dot11elt"), xxhash64(strip_whitespace("dot11elt"))
            ),
            "random": expr(IS_RANDOMIZED_ADDRESS),
        }
    )
    extra_aggs = [
        expr(sql)
        for sql in ("min(content) content", "max(random) random", "sum(rssi) rssi")
    ]
    visits_df = merge_partial_visits(
        build_partial_visits(enriched_df, more=extra_aggs), more=extra_aggs
    )
    return visits_df.withColumn("rssi", expr("rssi / requests")).drop(
        "dwell_seconds", "max_rssi"
    )


def _assign_track_ids(tracks_df: DataFrame) -> DataFrame:
    """Replace the address with a numeric `track` ID, which is much cheaper to shuffle repeatedly.

    The ID is used as a tiebreaker, so its order depends on the row values, not the partitioning.
    """
    sorted_df = tracks_df.orderBy(concat_ws(" ", "room_id", "visit_start", "src"))
    with_ids_df = sorted_df.withColumn("track", monotonically_increasing_id())
    return materialize(with_ids_df.drop("src"), RECORD_CODEC)


def _with_cell_keys(tracks_df: DataFrame, time_col: str) -> DataFrame:
    epoch_seconds = epoch_micros(col(time_col)) / 1e6
    time_bucket = floor(epoch_seconds / LONGEST_PAUSE)
    rssi_bucket = floor(col("rssi") / SIGNAL_NOISE)
    return tracks_df.withColumns(
        {"at": epoch_seconds, "slot": time_bucket, "band": rssi_bucket}
    )


def _assign_start_cohorts(tracks_df: DataFrame) -> DataFrame:
    """Assign one `cohort` ID to all tracks that start in the same grid cell and the same second."""
    cohort = (
        F.min("track")
        .over(Window.partitionBy(*_CELL_KEYS, floor("at")))
        .alias("cohort")
    )
    return _with_cell_keys(tracks_df, "visit_start").select(
        *_CELL_KEYS, "track", "at", "rssi", cohort
    )


def _find_link_candidates(tracks_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Return each `cohort` that could continue a track `a` ending at time `at`, with the link `cost`.

    A cohort is scored by its earliest track, which represents all its members. This bounds the
    number of candidates per track regardless of how crowded the room is.
    """
    cohorts_df = starts_df.groupBy(*_CELL_KEYS, "cohort").agg(
        F.min(struct("at", "rssi")).alias("next"),
        F.max("at").alias("latest"),
        count("*").alias("size"),
    )
    ends_df = (
        _with_cell_keys(tracks_df, "visit_end")
        .withColumn("slot", expr("explode(array(slot, slot + 1))"))
        .withColumn("band", expr("explode(sequence(band - 2, band + 2))"))
    )
    within_max_gap = f"latest > at AND next.at <= at + {LONGEST_PAUSE}"
    gap_sql = "greatest(next.at - at, 0)"
    pairs_df = materialize(
        lookup_join(
            ends_df, cohorts_df, _CELL_KEYS, "inner", within_max_gap
        ).selectExpr(
            "track AS a",
            "at",
            "cohort",
            "size",
            "content",
            f"floor({gap_sql} / {PAUSE_STEP}) AS pause",
            f"{gap_sql} / 60 + pow((next.rssi - rssi) / {SIGNAL_NOISE}, 2) / 2 AS cost",
        )
    )
    expected_count = (
        F.sum("count").over(Window.partitionBy("content")) * PAUSE_STEP / LONGEST_PAUSE
    )
    gap_counts_df = pairs_df.groupBy("content", "pause").agg(
        F.sum("size").alias("count")
    )
    typical_gaps_df = gap_counts_df.withColumn(
        "lift", (col("count") + 1) / (expected_count + 1)
    ).filter("lift >= 1")
    scored_df = lookup_join(pairs_df, typical_gaps_df, ["content", "pause"], "inner")
    return scored_df.selectExpr("a", "at", "cohort", "cost - ln(lift) AS cost")


def _match_mutual_best(candidates_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Link ending tracks `a` to tracks `b` in their lowest-cost cohorts until no more can be linked.

    Candidates and unmatched tracks share one DataFrame, so each iteration takes two shuffles.
    Each iteration resolves at least the lowest-cost candidate.
    """
    unmatched_df = starts_df.selectExpr("track AS b", "at", "cohort")
    pending_df = candidates_df.unionByName(unmatched_df, allowMissingColumns=True)
    track_window = Window.partitionBy("a", "b")
    link_dfs = []
    while True:
        is_cheapest = row_number().over(track_window.orderBy("cost", "cohort")) == 1
        assigned_df = materialize(
            _assign_successors(
                _accept_best_candidates(pending_df.withColumn("cheapest", is_cheapest))
            )
        )
        link_dfs.append(
            assigned_df.filter("accepted AND linked").selectExpr("a", "successor AS b")
        )
        if assigned_df.filter("a IS NOT NULL AND NOT accepted").isEmpty():
            return reduce(DataFrame.unionByName, link_dfs)
        flagged_df = assigned_df.withColumn("taken", F.max("linked").over(track_window))
        pending_df = flagged_df.filter("NOT taken AND NOT accepted").select(
            pending_df.columns
        )


def _accept_best_candidates(df: DataFrame) -> DataFrame:
    """Accept candidates that are both a track's lowest-cost option and among the cohort's n cheapest.

    Here n is the number of unmatched tracks in the cohort.
    """
    cohort_window = Window.partitionBy("cohort")
    count_cols = {
        "endings": count("a").over(cohort_window),
        "capacity": count("b").over(cohort_window),
        "rank": row_number().over(cohort_window.orderBy(isnull("a"), "cost", "a")),
    }
    eligible_df = df.withColumns(count_cols).filter("endings > 0 AND capacity > 0")
    is_accepted = expr("a IS NOT NULL AND cheapest AND rank <= capacity")
    return eligible_df.withColumn("accepted", is_accepted).drop("cheapest", *count_cols)


def _assign_successors(df: DataFrame) -> DataFrame:
    """Assign each accepted ending track, in time order, the next unmatched track in its cohort.

    That track is its `successor`. Both rows are flagged `linked` if it starts within `LONGEST_PAUSE`.
    """
    time_window = Window.partitionBy("cohort").orderBy("at", "a", "b")
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count_cols = {
        "begun": count("b").over(running_window),
        "ended": count_if("accepted").over(running_window),
    }
    is_accepted = col("accepted")
    is_unmatched = isnotnull("b")
    skipped_starts = F.max(when(is_accepted, expr("begun - ended + 1"))).over(
        running_window
    )
    pair_index = when(is_accepted, col("ended") + skipped_starts).when(
        is_unmatched, col("begun")
    )
    pair_window = Window.partitionBy("cohort", "turn")
    end, start = (
        F.max(when(side, col("at"))).over(pair_window)
        for side in (is_accepted, is_unmatched)
    )
    is_linked = (start <= end + LONGEST_PAUSE).eqNullSafe(True)
    return (
        df.withColumns(count_cols)
        .withColumn("turn", pair_index)
        .withColumns({"successor": F.max("b").over(pair_window), "linked": is_linked})
        .drop("turn", *count_cols)
    )
