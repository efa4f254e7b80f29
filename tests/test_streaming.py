import tempfile

from pyspark.sql import functions as F

from gatehouse.sources.tables import read_table
from gatehouse.streaming.request_volume import (read_request_stream, request_volume,
                                                run_request_volume)
from tests.support import spark_rows, table_folder


def test_stream_survives_restart_and_matches_batch(spark):
    work = tempfile.mkdtemp(prefix="gatehouse-stream-")
    log = read_table(spark, table_folder("sf0.001"), "http_requests")
    cut = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    log.where(F.col("seq") <= cut).write.parquet(f"{work}/in/part1")
    source = f"{work}/in"
    result, checkpoint = f"{work}/result", f"{work}/checkpoint"

    def run():
        stream = read_request_stream(spark, source + "/*", max_files_per_trigger=1)
        run_request_volume(stream, result, checkpoint).awaitTermination()
        return spark.read.parquet(result)

    first = run()
    assert spark_rows(first) == spark_rows(request_volume(log.where(F.col("seq") <= cut)))
    log.where(F.col("seq") > cut).write.parquet(f"{work}/in/part2")
    second = run()
    assert spark_rows(second) == spark_rows(request_volume(log))


def test_stream_reads_a_table_folder_too(spark):
    from gatehouse.plans.streams import request_volume_into

    work = tempfile.mkdtemp(prefix="gatehouse-stream-")
    log = read_table(spark, table_folder("sf0.001"), "http_requests")
    log.repartition(3).write.parquet(f"{work}/base/http_requests.parquet")
    result = request_volume_into(spark, f"{work}/base", f"{work}/state")
    assert spark_rows(result) == spark_rows(request_volume(log))


def test_rows_almost_48_hours_late_still_count(spark):
    work = tempfile.mkdtemp(prefix="gatehouse-stream-")
    for n, (seq, ts) in enumerate([(1, "2024-03-05 12:59:00"), (2, "2024-03-05 12:59:10"),
                                   (3, "2024-03-03 12:59:30")]):
        row = spark.createDataFrame([(seq, ts, "GET", "/", None, None)],
                                    "seq long, ts string, method string, path string, auth_header string, "
                                    "query_token string").withColumn("ts", F.to_timestamp("ts"))
        row.write.parquet(f"{work}/in/part{n}")
        stream = read_request_stream(spark, f"{work}/in/*")
        run_request_volume(stream, f"{work}/result", f"{work}/checkpoint").awaitTermination()
    assert sorted(r.requests for r in spark.read.parquet(f"{work}/result").collect()) == [1, 2]


def test_a_replaced_log_is_counted_anew(spark):
    from gatehouse.plans.streams import request_volume_windows_stream

    work = tempfile.mkdtemp(prefix="gatehouse-stream-")
    log = read_table(spark, table_folder("sf0.001"), "http_requests").limit(50).toPandas()
    for rows in (10, 50):
        log.head(rows).to_parquet(f"{work}/http_requests.parquet", coerce_timestamps="us")
        counted = request_volume_windows_stream(spark, work).agg(F.sum("requests")).first()[0]
        assert counted == log.head(rows).seq.nunique()
