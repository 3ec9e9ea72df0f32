"""Jobs: partition replacement, batches and cursor, CSV round trip, upserts, serving appends."""

from datetime import datetime

from pyspark.sql import functions as F

from edflow.plans import batches, ingest, schemas
from edflow.plans.upsert import upsert
from edflow.plans.warehouse import Warehouse
from edflow.plans.workspace import new_run_folder, stored
from edflow.sources import tables


def test_pending_batches_edges(spark):
    raw = spark.createDataFrame([(1_000_000, "a"), (3, "b"), (3, "b")], "record_id bigint, line string")
    assert [(r["batch"], r["n_rows"]) for r in batches.pending_batches(raw).collect()] == [(1, 3)]
    raw2 = raw.union(spark.createDataFrame([(1_000_001, "c")], "record_id bigint, line string"))
    got = sorted((r["batch"], r["n_rows"], r["first_record"]) for r in batches.pending_batches(raw2, cursor=5).collect())
    assert got == [(1, 3, 3), (2, 1, 1_000_001)]
    assert batches.pending_batches(raw.where(F.lit(False))).count() == 0


def test_a_poll_does_not_read_batches_before_the_first_pending_one(spark):
    path = new_run_folder(spark, "t-pending")
    ids = [k for k in range(1, 101) if not 61 <= k <= 70] + [95]
    spark.createDataFrame([(k, "x") for k in ids], schemas.RAW_LOG).write.parquet(path)
    raw = spark.read.parquet(path)
    for cursor in (0, 5, 9, 10, 12):
        listed = [b for b in range(1, 11) if b > cursor or b >= 9]
        held = {b: [k for k in ids if (k - 1) // 10 + 1 == b] for b in listed}
        got = sorted(tuple(r) for r in batches.pending_batches(raw, cursor, 10).collect())
        assert got == [(b, len(x), min(x, default=None), max(x, default=None)) for b, x in held.items()]
    assert "GreaterThan(record_id,80)" in batches.pending_batches(raw, 10, 10)._jdf.queryExecution().toString()


def test_replace_partitions_clears_emptied_month(spark):
    path = new_run_folder(spark, "t-replace")
    df = spark.createDataFrame([(1, "2025-01"), (2, "2025-02")], "x bigint, month string")
    tables.write_partitions(df, path, "month")
    tables.replace_partitions(df.where(F.col("x") == 1), path, "month", ["2025-01", "2025-02"])
    tables.replace_partitions(df.where(F.col("x") == 1), path, "month", ["2025-01"])
    got = sorted((r["x"], r["month"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, "2025-01")]


def test_poll_resumes_from_cursor(spark):
    wh = Warehouse(new_run_folder(spark, "t-poll"))
    raw = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "record_id bigint, line string")
    assert batches.poll(raw.where(F.col("record_id") == 1), wh) == 1
    assert batches.poll(raw, wh) == 1 and batches.read_cursor(spark, wh) == 1
    assert sorted(tuple(r) for r in spark.read.parquet(wh.log_batches).select("record_id", "line").collect()) == [(1, "a"), (2, "b")]


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up registry rows with awkward text.
    data = [("007", ' a,"b" ', "S1", "", None, "é à\nx"), (None, "", "S2", "01/01/2025", "10:00", "  "), ("\\N", "1-1", "S3", None, "", "\\N")]
    df = spark.createDataFrame(data, schemas.REGISTRY)
    path = new_run_folder(spark, "t-csv")
    tables.write_csv(df, path)
    back = tables.read_csv(spark, path, schemas.REGISTRY)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(data, key=str)


def test_rows_per_batch_are_reported(spark):
    wh = Warehouse(new_run_folder(spark, "t-batches"))
    raw = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (1_000_001, "b")], schemas.RAW_LOG)
    ingest.write_log_batches(raw, wh)
    assert sorted(map(tuple, spark.read.parquet(wh.report("log_batch_rows")).collect())) == [("1", 2), ("2", 1)]


def test_upsert_is_idempotent(spark):
    sch = schemas._schema("site string, period timestamp_ntz, n_arrivals bigint, computed_at timestamp_ntz, month string")
    p = datetime(2025, 1, 5, 10)
    a = spark.createDataFrame([("A", p, 1, datetime(2025, 3, 1), "2025-01"), (None, p, 2, datetime(2025, 3, 1), "2025-01")], sch)
    b = spark.createDataFrame([("A", p, 5, datetime(2025, 4, 8), "2025-01")], sch)
    path = new_run_folder(spark, "t-upsert")
    tables.write_partitions(a, path, "month")
    for i in range(2):
        upsert(spark, path, sch, b, ["site", "period"], [F.desc("computed_at")], "month", new_run_folder(spark, "t-stage"))
        got = sorted((r["site"] or "", r["n_arrivals"]) for r in spark.read.schema(sch).parquet(path).collect())
        assert got == [("", 2), ("A", 5)]


def test_serving_append_skips_empty(spark):
    sch = "x bigint"
    path = new_run_folder(spark, "t-serving")
    assert not tables.append_serving(spark.createDataFrame([], sch), path)
    assert tables.read_serving(spark, path, schemas._schema("x bigint")).count() == 0
    tables.append_serving(spark.createDataFrame([(1,)], sch), path)
    tables.append_serving(spark.createDataFrame([(1,)], sch), path)
    assert tables.read_serving(spark, path, schemas._schema("x bigint")).count() == 2


def test_batch_numbers(spark):
    df = spark.createDataFrame([(1,), (1_000_000,), (1_000_001,)], "record_id bigint")
    assert [r[0] for r in df.select(ingest.batch_of("record_id")).collect()] == [1, 1, 2]


def test_files_of_a_batch_do_not_grow_with_the_tasks(spark):
    raw = spark.range(1, 4001).selectExpr("id AS record_id", "concat('line ', id) AS line")
    wh = Warehouse(new_run_folder(spark, "t-few-files"))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        ingest.write_log_batches(raw.union(raw), wh, size=1000)
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    table = spark.read.parquet(wh.log_batches).withColumn("file", F.input_file_name())
    files = table.groupBy("batch").agg(F.count_distinct("file").alias("files"), F.count("*").alias("rows")).collect()
    assert len(files) == 4 and all(r["files"] <= ingest.PIECES_PER_BATCH and r["rows"] == 1000 for r in files)


def test_written_tables_are_compressed_with_zstd(spark):
    table, path = spark.range(3).withColumn("month", F.lit("2025-01")), new_run_folder(spark, "t-compressed")
    tables.write_partitions(table, path, "month")
    files = [*spark.read.parquet(path).inputFiles(), *stored(table, "t-compressed").inputFiles()]
    assert files and all(".zstd." in f for f in files)
