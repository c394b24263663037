"""Per-room random forests, trained in parallel.

Spark ML fits one model at a time, and using one task per room would not scale to large rooms.
Instead, each room is split into blocks of bounded size. For each tree level, every block computes
histograms of its rows, Spark sums them per room and tree, and the best splits are chosen from the
sums. Bin edges are derived from the exact ranks of all the room's values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from roomtally.functions.columns import quoted, require_columns
from roomtally.ml.features import OCCUPANCY_TASK, PredictionTask, fill_missing
from roomtally.ml.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from roomtally.ml.tree_levels import (
    HISTOGRAM_SCHEMA,
    MODEL_SCHEMA,
    SPLIT_SCHEMA,
    TreeBuilder,
    added,
    with_estimates,
)
from roomtally.operators.joins import lookup_join
from roomtally.operators.ordered import with_running_totals
from roomtally.sources import files
from roomtally.sources.commits import get_current_version_path, new_version
from roomtally.sources.workspace import materialize

BLOCK_ROWS = 100_000
# Maximum number of histograms summed per group in one reduce stage.
FAN_IN = 128


@dataclass(frozen=True)
class RoomForests:
    """Per-room random forests, stored as a DataFrame with one row per room."""

    models: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        task: PredictionTask = OCCUPANCY_TASK,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> RoomForests:
        """Fit one forest per room, using only that room's rows."""
        builder = TreeBuilder(
            task.features,
            task.label,
            settings.trees,
            settings.max_depth,
            settings.max_bins,
        )
        input_df = fill_missing(train, task).select(
            col("room_id").cast("long"),
            xxhash64(lit("bootstrap"), lit(settings.seed), *task.key).alias("_draw"),
            *map(quoted, task.columns),
        )
        input_df = materialize(input_df)
        models_df = _grow_by_level(
            _init_room_models(input_df, builder),
            _RoomBlocks(input_df, ["_draw"]),
            builder,
        )
        return cls(materialize(models_df))

    def predict(
        self, df: DataFrame, task: PredictionTask = OCCUPANCY_TASK
    ) -> DataFrame:
        """Score each row with its room's forest. `estimate` is null if the room has no forest."""
        require_columns(df, ["room_id", *task.features, *task.key])
        blocks = _RoomBlocks(df, task.key)
        schema = blocks.rows.withColumn("estimate", lit(None).cast("double")).schema
        scored_df = blocks.beside(self.models).applyInArrow(with_estimates, schema)
        return scored_df.drop("_size", "_block")

    def save(self, folder: str) -> None:
        """Save the forests as the current version in `folder`, partitioned by room."""
        with new_version(self.models.sparkSession, folder) as version_path:
            self.models.write.mode("append").partitionBy("room_id").parquet(
                version_path
            )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, room_id: int | None = None
    ) -> RoomForests:
        """Load the most recently saved forests from `folder`, optionally filtered to one room."""
        path = files.literal(get_current_version_path(spark, folder))
        models_df = spark.read.schema(MODEL_SCHEMA).parquet(path)
        return cls(
            models_df if room_id is None else models_df.where(col("room_id") == room_id)
        )


class _RoomBlocks:
    """Room data split into blocks by key hash. `rows` adds `_block` and the room's row count, `_size`."""

    def __init__(self, df: DataFrame, key: Sequence[str]) -> None:
        spark = df.sparkSession
        room_sizes_df = materialize(
            df.groupBy("room_id").agg(count("*").alias("_size"))
        )
        num_blocks = ceil(col("_size") / BLOCK_ROWS)
        total_blocks, self.most = (
            room_sizes_df.agg(F.sum(num_blocks), F.max(num_blocks)).fillna(0).first()
        )
        # Blocks are small but compute-heavy, so set the partition count to stop AQE coalescing them.
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = max(
            min(total_blocks, shuffle_partitions),
            2 * spark.sparkContext.defaultParallelism,
        )
        all_block_ids = explode(sequence(lit(0).cast("long"), num_blocks - 1))
        self._all = room_sizes_df.select("room_id", all_block_ids.alias("_block"))
        block_id = pmod(xxhash64(*key), num_blocks)
        self.rows = lookup_join(df, room_sizes_df, ["room_id"]).withColumn(
            "_block", block_id
        )

    def beside(self, models_df: DataFrame) -> PandasCogroupedOps:
        """Cogroup each block with a replica of its room's model."""
        block_keys = ["room_id", "_block"]
        replica_keys = ["_room", "_copy"]
        replicas_df = lookup_join(
            self._all.repartition(self._tasks), models_df, ["room_id"], "inner"
        )
        replicas_df = replicas_df.withColumnsRenamed(
            dict(zip(block_keys, replica_keys, strict=True))
        )
        grouped_blocks = self.rows.repartition(self._tasks, *block_keys).groupBy(
            *block_keys
        )
        return grouped_blocks.cogroup(
            replicas_df.repartition(self._tasks, *replica_keys).groupBy(*replica_keys)
        )


def _init_room_models(df: DataFrame, builder: TreeBuilder) -> DataFrame:
    """Initialize each room's model with the bin edges of every feature and no tree levels.

    Features with at most `max_bins` distinct values get one bin per value; the rest use quantile bins.
    """
    group_keys = ["room_id", "feature"]
    max_bins = builder.max_bins
    values = posexplode(array(*map(quoted, builder.features))).alias("feature", "value")
    counts_df = df.select("room_id", values).groupBy(*group_keys, "value").count()
    ranks_df = with_running_totals(
        counts_df.withColumn("one", lit(1)), group_keys, "value", ["count", "one"]
    )
    quantile_sql = f"(running_count - count) * {max_bins} DIV total_count"
    midpoints_sql = "transform(slice(bins, 2, size(bins)), (bin, at) -> (bins[at].high + bin.low) / 2)"
    return (
        ranks_df.groupBy(
            *group_keys,
            expr(f"IF(total_one > {max_bins}, {quantile_sql}, running_one)"),
        )
        .agg(expr("struct(min(value) AS low, max(value) AS high) AS bin"))
        .groupBy(*group_keys)
        .agg(sort_array(collect_list("bin")).alias("bins"))
        .groupBy("room_id")
        .agg(
            lit(list(builder.features)).alias("features"),
            expr(
                f"sort_array(collect_list(struct(feature, {midpoints_sql} AS cuts))).cuts AS cuts"
            ),
            array().cast("array<array<double>>").alias("levels"),
        )
    )


def _grow_by_level(
    models_df: DataFrame, blocks: _RoomBlocks, builder: TreeBuilder
) -> DataFrame:
    for _ in range(builder.max_depth):
        models_df = materialize(models_df)
        histograms_df = blocks.beside(models_df).applyInArrow(
            lambda block, model: builder.block_histograms(block, model),
            HISTOGRAM_SCHEMA,
        )
        grouped_by_tree = _reduce_histograms(histograms_df, blocks.most).groupBy(
            "room_id", "tree"
        )
        splits_df = grouped_by_tree.applyInArrow(
            lambda histograms: builder.tree_splits(histograms), SPLIT_SCHEMA
        )
        level = flatten(sort_array(collect_list(struct("tree", "nodes")))["nodes"])
        joined_df = models_df.join(
            splits_df.groupBy("room_id").agg(level.alias("level")), "room_id"
        )
        models_df = joined_df.withColumn(
            "levels", expr("array_append(levels, level)")
        ).drop("level")
    return models_df


def _reduce_histograms(histograms_df: DataFrame, histograms_per_tree: int) -> DataFrame:
    """Sum histograms in stages until each tree has at most `FAN_IN` of them."""
    while histograms_per_tree > FAN_IN:
        bucketed_df = histograms_df.withColumn("block", expr(f"block DIV {FAN_IN}"))
        groups = bucketed_df.groupBy("room_id", "block", "tree")
        histograms_df = groups.applyInArrow(added, HISTOGRAM_SCHEMA)
        histograms_per_tree = math.ceil(histograms_per_tree / FAN_IN)
    return histograms_df
