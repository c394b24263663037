"""Helpers for measuring the shuffle and output volume of Spark jobs."""

from collections import Counter
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roomtally.sources.tables import PROBE_SCHEMA
from roomtally.sources.workspace import create_literal_df

NUM_ROWS = 20_000


@contextmanager
def traffic(spark):
    """Yield a counter of `shuffled_bytes`, `shuffled_rows` and `written_rows` per probe."""
    context, metrics = spark.sparkContext, Counter()
    scheduler = context._jsc.sc().dagScheduler()
    status_store = context._jsc.sc().statusStore()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    context._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        range(first_job_id, scheduler.numTotalJobs()),
    )
    for stage in map(
        status_store.lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes() / NUM_ROWS
        metrics["shuffled_rows"] += stage.shuffleWriteRecords() / NUM_ROWS
        metrics["written_rows"] += stage.outputRecords() / NUM_ROWS


def generate_wide_probes(spark) -> DataFrame:
    """Generate synthetic probes that arrive hourly, of which 1% are duplicates.

    The `file_name` and `dot11elt` columns each hold 256 pseudorandom bytes.
    """
    df = spark.range(0, NUM_ROWS, 1, 2).withColumn(
        "n", expr("IF(id % 100 = 1, id - 1, id)")
    )
    timestamp_expr = "TIMESTAMP_NTZ '2024-03-05' + make_dt_interval(0, 0, 0, n * 12)"

    def build_hash_expr(salt: str) -> str:
        return f"sha2('{salt}' || id, 512) || sha2(id || '{salt}', 512)"

    df = df.selectExpr(
        f"{build_hash_expr('name')} AS file_name",
        "id AS line_no",
        "1L AS room_id",
        "TIMESTAMP_NTZ '2024-03-05' + make_dt_interval(0, int(n DIV 300) + 1) AS arrived_at",
        f"string({timestamp_expr}) AS datetime",
        "string(n DIV 200) AS src",
        "1L AS randomized",
        "id % 4096 AS seq_num",
        f"{build_hash_expr('content')} AS dot11elt",
        "-50D - id % 9 AS rssi",
        "double(id DIV 1000) AS occupancy",
    )
    return create_literal_df(spark, [], PROBE_SCHEMA).unionByName(
        df, allowMissingColumns=True
    )


def measure_query_traffic(spark, data_dir, query) -> Counter:
    """Return shuffle and output metrics for a query over `generate_wide_probes` data.

    The input tables include one blocked MAC address and many manual headcounts.
    """
    probes_df = generate_wide_probes(spark)
    headcounts_df = probes_df.filter("line_no % 50 = 0").selectExpr(
        "line_no AS count_id",
        "room_id",
        "CAST(datetime AS TIMESTAMP_NTZ) AS counted_at",
        "arrived_at AS entered_at",
        "3L AS people",
    )
    tables = {
        "probes": probes_df,
        "dense_probes": probes_df,
        "headcounts": headcounts_df,
    }
    for name, df in (tables | {"blocked_macs": spark.sql("SELECT '7' AS mac")}).items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    with traffic(spark) as metrics:
        query(spark, str(data_dir)).write.format("noop").mode("append").save()
    return metrics
