"""Entity resolution for devices that rotate their MAC addresses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    struct,
)

from roomtally.functions.fingerprint import EMPTY_FINGERPRINT
from roomtally.functions.times import MICROSECOND, MINUTE, epoch_micros
from roomtally.operators.components import connected_components
from roomtally.operators.joins import lookup_join
from roomtally.operators.quality import SEQUENCE_MODULUS
from roomtally.operators.senders import IS_RANDOMIZED_ADDRESS
from roomtally.operators.windows import ROOM_WINDOW_KEYS, with_window
from roomtally.sources.workspace import materialize

# Maximum sequence number gap between an old address's last frame and a new address's first frame.
MAX_ADVANCE = 64


def link_devices_by_fingerprint(records: DataFrame) -> DataFrame:
    """Map each address to a device, linking addresses that share a fingerprint, room and window.

    Each group forms a star graph around its lowest address, which needs only one edge per member.
    The empty fingerprint (a frame with no payload) never links addresses.
    """
    group_keys = ["fingerprint", *ROOM_WINDOW_KEYS]
    observations = materialize(
        with_window(records).filter("src IS NOT NULL").select(*group_keys, "src")
    )
    hubs = (
        observations.filter(col("fingerprint") != EMPTY_FINGERPRINT)
        .groupBy(*group_keys)
        .agg(F.min("src").alias("hub"), F.max("src").alias("highest"))
        .filter("hub < highest")
        .drop("highest")
    )
    edges = lookup_join(observations, hubs, group_keys, "inner").selectExpr(
        "hub AS a", "src AS b"
    )
    return _assign_devices(observations.select("src").distinct(), edges)


def link_devices_by_sequence(
    records: DataFrame, max_gap: timedelta = 15 * MINUTE
) -> DataFrame:
    """Map each randomized address to a device by tracking sequence numbers across address changes.

    Address A links to address B if B's first frame has the same room and payload as A's last frame,
    follows it by at most `max_gap`, and is 1 to `MAX_ADVANCE` sequence numbers ahead.
    """
    frame = struct(
        epoch_micros(col("datetime")).alias("micros"),
        "room_id",
        "dot11elt",
        pmod("seq_num", SEQUENCE_MODULUS).alias("number"),
    )
    addresses = materialize(
        records.filter(
            f"{IS_RANDOMIZED_ADDRESS} AND seq_num IS NOT NULL AND dot11elt IS NOT NULL"
        )
        .select("src", frame.alias("frame"))
        .groupBy("src")
        .agg(F.min("frame").alias("first"), F.max("frame").alias("last"))
    )
    endings = addresses.select("src", "last.*")
    beginnings = addresses.select("src", "first.*")
    edges = _build_handover_edges(endings, beginnings, max_gap // MICROSECOND)
    return _assign_devices(addresses.select("src"), edges)


def _build_handover_edges(
    endings: DataFrame, beginnings: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Build a linear number of edges with the same connectivity as all address handovers.

    Phones of the same model that reset their sequence counter all match each other, so the number
    of handovers can be quadratic. Time is bucketed into slots of `max_gap_micros`. Within a slot,
    and between adjacent slots, the time condition reduces to a single comparison, encoded as
    `ending.turn < beginning.turn`. For a given join key and sequence number, the ending with the
    lowest `turn` matches everything the other endings match, and likewise the beginning with the
    highest. Joining all addresses to these representatives alone therefore preserves connectivity.
    """
    offset = f"pmod(micros, {max_gap_micros})"
    slot = f"(micros - {offset})"

    def expand_to_slots(
        frames: DataFrame, same_slot_sql: str, next_slot_sql: str
    ) -> DataFrame:
        stack_sql = f"stack(2, false, {same_slot_sql}, true, {next_slot_sql}) AS (crosses, slot, turn)"
        payload_hash_sql = "unhex(sha2(dot11elt, 256)) AS content"
        return frames.selectExpr("*", payload_hash_sql).selectExpr(
            "src", "room_id", "content", "number", stack_sql
        )

    ends = expand_to_slots(
        endings, f"{slot}, {offset}", f"{slot} + {max_gap_micros}, -{offset} - 1"
    )
    starts = expand_to_slots(beginnings, f"{slot}, {offset}", f"{slot}, -{offset}")
    # Negating `turn` and `number` lets the same rule match backwards, from beginnings to endings.
    negated_cols = {
        "turn": -col("turn"),
        "number": pmod(-col("number"), SEQUENCE_MODULUS),
    }
    backward_edges = _match_latest_successors(
        starts.withColumns(negated_cols), ends.withColumns(negated_cols)
    )
    return _match_latest_successors(ends, starts).unionByName(backward_edges)


def _match_latest_successors(
    predecessors: DataFrame, successors: DataFrame
) -> DataFrame:
    """Link each predecessor to the latest successor for each of the next `MAX_ADVANCE` numbers."""
    join_keys = ["slot", "crosses", "room_id", "content"]
    band = floor(col("number") / MAX_ADVANCE)
    latest_successors = (
        successors.groupBy(*join_keys, "number")
        .agg(F.max("turn").alias("taker_turn"), max_by("src", "turn").alias("b"))
        .withColumn("band", band)
        .withColumnRenamed("number", "taker_number")
    )
    candidate_bands = array(band, (band + 1) % (SEQUENCE_MODULUS // MAX_ADVANCE))
    sequence_gap_sql = f"pmod(taker_number - number, {SEQUENCE_MODULUS})"
    return lookup_join(
        predecessors.withColumn("band", explode(candidate_bands)),
        latest_successors,
        [*join_keys, "band"],
        "inner",
        where=f"turn < taker_turn AND {sequence_gap_sql} BETWEEN 1 AND {MAX_ADVANCE}",
    ).selectExpr("src AS a", "b")


def _assign_devices(addresses: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each address with its component's lowest address (`device`) and address count."""
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "src")
    )
    devices = components.groupBy("leader").agg(
        F.min("src").alias("device"), count("*").alias("size")
    )
    return addresses.join(
        lookup_join(components, devices, ["leader"]), "src", "left"
    ).select(
        "src",
        coalesce("device", "src").alias("device"),
        coalesce("size", lit(1)).alias("n_addresses"),
    )
