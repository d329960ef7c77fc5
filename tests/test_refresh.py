"""Silver stages, incremental runs and the daily refresh over sample tables."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import stages
from strata.plans import silver as recipes
from strata.sources import schemas
from strata.sources.bronze import BronzeFolder
from strata.sources.warehouse import scratch_warehouse
from strata.streaming.silver import stream_silver_orders

CUT = dt.datetime(2026, 1, 1)


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_incremental_silver_equals_full_recompute(spark, odd):
    bronze = BronzeFolder(spark, odd)
    wh = scratch_warehouse(spark, "incremental_test")
    for table, source in (("orders", bronze.orders), ("order_lines", bronze.order_lines)):
        stages.refresh_silver_table(wh, table, source.where(F.col("_ingested_at") < CUT))
        stages.refresh_silver_table(wh, table, source)
    _same(wh.scan("silver", "orders"), recipes.silver_orders(bronze.orders))
    _same(wh.scan("silver", "order_lines"), recipes.silver_order_lines(bronze.order_lines))
    files = wh.scan("silver", "orders").inputFiles()
    stages.refresh_silver_table(wh, "orders", bronze.orders)
    _same(wh.scan("silver", "orders"), spark.read.parquet(*files))


def test_replay_of_loads_equals_one_pass(spark, odd):
    orders = BronzeFolder(spark, odd).orders
    _same(recipes.replay_loads(orders), recipes.silver_orders(orders))


def test_replay_matches_upserting_each_load_in_turn(spark, small):
    from strata.operators.merge import merge_into
    orders = BronzeFolder(spark, small).orders
    loads = sorted(r[0] for r in orders.select("_ingested_at").distinct().collect())[:25]
    subset = orders.where(F.col("_ingested_at") <= F.lit(loads[-1]))
    wh = scratch_warehouse(spark, "replay_test")
    for load in loads:
        batch = subset.where(F.col("_ingested_at") == F.lit(load))
        src = recipes.derive_order_date(recipes.dedupe_latest(
            recipes.require_not_null(batch, recipes.ORDER_REQUIRED), ["order_id"], ("updated_at", "_source_file")))
        merge_into(wh, src, "silver", "orders", keys=["order_id"])
    _same(wh.scan("silver", "orders"), recipes.replay_loads(subset))


def test_silver_stream_any_batch_order(spark, small, tmp_path):
    orders = BronzeFolder(spark, small).orders
    landing = str(tmp_path / "orders")
    orders.where(F.col("_ingested_at") >= CUT).write.parquet(landing + "/late")
    wh = scratch_warehouse(spark, "silver_stream_test")
    ck = str(tmp_path / "ck")
    schema = schemas.with_lineage(schemas.ORDERS)
    stream_silver_orders(wh, landing, ck, schema, max_files_per_trigger=1)
    orders.where(F.col("_ingested_at") < CUT).write.parquet(landing + "/early")
    stream_silver_orders(wh, landing, ck, schema, max_files_per_trigger=1)
    _same(wh.scan("silver", "orders"), recipes.silver_orders(orders))


def _landing(spark, folder, root):
    bronze = BronzeFolder(spark, folder)
    for feed, (sub, _, _) in stages.LANDING.items():
        bronze.table(feed).drop("_ingested_at", "_source_file").coalesce(2).write.json(f"{root}/{sub}")


def test_rejects_of_an_interrupted_run_stay_single(spark, odd):
    orders = BronzeFolder(spark, odd).orders
    wh = scratch_warehouse(spark, "reject_rerun_test")
    wh.ensure_layer("silver")
    # The first run stops between the quarantine and the merge.
    stages.quarantine_rejects(wh, "orders", orders)
    once = wh.scan("silver", "orders_rejects").count()
    stages.refresh_silver_table(wh, "orders", orders)
    assert wh.scan("silver", "orders_rejects").count() == once > 0


def test_history_of_an_order(spark):
    """Made-up loads: placed, reloaded unchanged, paid, and an old state again."""
    states = ["placed", "placed", "paid", "placed"]
    rows = [("o", "c", "2026-01-01T10:00:00", state, "2026-01-01", dt.datetime(2026, 1, day), f"file-{day}")
            for day, state in enumerate(states, 1)]
    rows.append((None, "c", None, "placed", None, dt.datetime(2026, 1, 1), "file-1"))
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_timestamp string, "
                                         "order_status string, updated_at string, _ingested_at timestamp, "
                                         "_source_file string")
    found = recipes.orders_history(orders).orderBy("valid_from").collect()
    assert [(r.order_status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        ("placed", 1, 3), ("paid", 3, 4), ("placed", 4, None)]


def test_rejected_rows_are_quarantined(spark, odd):
    from strata.operators.refine import rejected_rows
    bronze = BronzeFolder(spark, odd)
    wh = scratch_warehouse(spark, "quarantine_test")
    stages.refresh_silver_table(wh, "orders", bronze.orders)
    _same(wh.scan("silver", "orders_rejects"), rejected_rows(bronze.orders, recipes.ORDER_REQUIRED))
    kept = wh.scan("silver", "orders_rejects").count() + recipes.require_not_null(
        bronze.orders, recipes.ORDER_REQUIRED).count()
    assert kept == bronze.orders.count()


def test_watermark_is_recorded_and_empty_runs_create_the_table(spark, small):
    bronze = BronzeFolder(spark, small)
    wh = scratch_warehouse(spark, "watermark_test")
    nothing = bronze.orders.where("false")
    stages.refresh_silver_table(wh, "orders", nothing)
    assert wh.exists("silver", "orders") and wh.scan("silver", "orders").count() == 0
    stages.refresh_silver_table(wh, "orders", bronze.orders)
    recorded = int(wh.table_property("silver", "orders", stages.WATERMARK_PROPERTY))
    latest = bronze.orders.agg(F.unix_micros(F.max("_ingested_at"))).first()[0]
    assert recorded == latest == stages.silver_watermark(wh, "orders")
    files = wh.scan("silver", "orders").inputFiles()
    stages.refresh_silver_table(wh, "orders", bronze.orders)
    assert files and sorted(wh.scan("silver", "orders").inputFiles()) == sorted(files)
