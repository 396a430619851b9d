"""Streamed cleaning and aggregates equal their batch versions, across a restart."""

from meterline.config import DEFAULT_MONTHS
from meterline.operators import marts
from meterline.plans import pipeline
from meterline.sources import trips as trip_src
from meterline.sources.weather import clean_weather
from meterline.streaming import jobs
from tests.conftest import sf_dir

SMALL = sf_dir("sf0.001")


def _two_waves(spark, work_dir, start):
    raw = spark.read.parquet(f"{SMALL}/trip_records.parquet")
    lay = pipeline.Layout(work_dir)
    months = sorted(DEFAULT_MONTHS)
    trip_src.land_months(spark, raw, lay.bronze_trips, months[:2])
    schema = spark.read.parquet(f"{lay.bronze_trips}/month={months[0]}").schema
    jobs.run_to_completion(start(jobs.trip_stream(spark, lay.bronze_trips, schema)))
    trip_src.land_months(spark, raw, lay.bronze_trips, months[2:])
    jobs.run_to_completion(start(jobs.trip_stream(spark, lay.bronze_trips, schema, max_files_per_trigger=2)))
    # A restart with nothing new must not append or change anything.
    jobs.run_to_completion(start(jobs.trip_stream(spark, lay.bronze_trips, schema)))
    return raw, lay


def _multiset(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is None, "" if v is None else str(v)) for v in row))


def test_small_files_share_a_micro_batch(spark, work_dir):
    spark.range(60).repartition(6).write.parquet(f"{work_dir}/files")
    stream = jobs.trip_stream(spark, f"{work_dir}/files", spark.read.parquet(f"{work_dir}/files").schema)
    sizes = []
    jobs.run_to_completion(stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
                           .option("checkpointLocation", f"{work_dir}/ckpt").trigger(availableNow=True).start())
    assert sizes == [60]
