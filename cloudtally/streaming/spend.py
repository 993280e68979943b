"""Running daily spend per tenant and usage day, kept current as line items arrive.

Rows may arrive days or weeks after their usage; there is no watermark, so
none is dropped. Each batch is summed per (tenant, usage day) and merged into
a table partitioned by usage day (see ``merge``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloudtally import schemas, session
from cloudtally.functions.calendar import usage_day
from cloudtally.sources import catalog
from cloudtally.streaming.merge import merge_partial_sums

KEYS = ["modelid", "usage_day"]
SUMS = ["line_count", "unblended_cost", "effective_cost"]
SCHEMA = "modelid string, line_count bigint, unblended_cost double, effective_cost double, usage_day date"
# Input read per micro-batch. Each batch rewrites the days it touches, so a backlog of small files should take few.
BYTES_PER_BATCH = 16 << 30


def partial_spend(rows: DataFrame) -> DataFrame:
    """One row per tenant and usage day with count and sums of the given rows."""
    return rows.groupBy("modelid", usage_day().alias("usage_day")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("lineitem_unblendedcost").alias("unblended_cost"),
        F.sum("effective_cost").alias("effective_cost"),
    )


def create_spend_table(spark: SparkSession, name: str, location: str) -> str:
    from pyspark.sql.types import _parse_datatype_string

    return catalog.create_table(spark, name, _parse_datatype_string(SCHEMA), ["usage_day"], location)


def start(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    bytes_per_batch: int = BYTES_PER_BATCH,
    file_pattern: str = "*.parquet",
) -> StreamingQuery:
    """Start the stream from Parquet files under ``source_path`` into ``table``; progress lives in ``checkpoint``."""
    stream = (
        spark.readStream.schema(schemas.LINE_ITEMS)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("pathGlobFilter", file_pattern)
        .parquet(source_dir)
        .select("modelid", "lineitem_usagestartdate", "lineitem_unblendedcost", "effective_cost")
    )
    staging_root = f"{checkpoint.rstrip('/')}/merge"

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_partial_sums(spark, partial_spend(batch), batch_id, table, KEYS, SUMS, ["usage_day"], staging_root)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_completion(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet") -> DataFrame:
    """Process every line-item file of ``source_dir`` available now into a new job-owned table; return its rows."""
    name = session.unique_name("daily_tenant_spend")
    create_spend_table(spark, name, session.scratch_path(spark, "tables", name))
    query = start(spark, source_dir, name, session.scratch_path(spark, "streams", name), file_pattern=file_pattern)
    query.awaitTermination()
    return spark.table(name).select("modelid", "usage_day", *SUMS)
