"""Stored tables and stream batches are spread evenly, however few row groups hold them."""

import pytest
from pyspark.sql import functions as F

from hustings.sources.tables import deal, read_table
from hustings.streaming.ingest import LINE_SCHEMA, read_line_stream

ROWS = 4000


@pytest.fixture
def one_row_group(spark, tmp_path):
    """A folder whose stream table is a single row group, though its file is planned in many pieces. The lines are made up."""
    rows = spark.range(ROWS).select(F.col("id").alias("arrival_seq"), F.lit(None).cast("timestamp").alias("arrived_at"),
                                    F.sha2(F.col("id").cast("string"), 256).alias("value"))
    rows.coalesce(1).write.parquet(str(tmp_path / "stream_messages.parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_table_of_one_row_group_is_spread(spark, one_row_group):
    assert _largest_part(spark.read.schema(LINE_SCHEMA).parquet(f"{one_row_group}/stream_messages.parquet")) == ROWS
    table = read_table(spark, one_row_group, "stream_messages")
    assert table.count() == ROWS
    assert _largest_part(table) < ROWS / 8


def test_a_batch_of_one_row_group_is_spread(spark, one_row_group):
    largest = []
    lines = read_line_stream(spark, f"{one_row_group}/stream_messages.parquet")
    query = lines.writeStream.foreachBatch(lambda batch, _: largest.append(_largest_part(deal(batch)))).option(
        "checkpointLocation", f"{one_row_group}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert 0 < max(largest) < ROWS / 8
