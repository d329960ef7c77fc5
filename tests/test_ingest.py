"""Batch and streaming ingestion of landing files."""

import json

import pytest
from pyspark.sql import types as T

from strata.sources.ingest import ingest_batch, ingestion_metadata, read_landing
from strata.sources.warehouse import scratch_warehouse

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("qty", T.LongType()),
                       T.StructField("note", T.StringType())])
# Made-up records for the test, with a NULL, an empty string and padding.
RECORDS = [{"id": "a", "qty": 1, "note": "x"}, {"id": "b", "qty": None, "note": ""},
           {"id": "a", "qty": 1, "note": "x"}, {"id": " c ", "qty": 3, "note": None}]


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def _bag(df):
    return sorted((r.id, r.qty, r.note) for r in df.select("id", "qty", "note").collect())


@pytest.fixture
def landings(tmp_path):
    jl = tmp_path / "jsonl" / "day=1"
    _write(jl, "a.json", "\n".join(json.dumps(r) for r in RECORDS[:2]) + "\n")
    _write(jl, "b.json", "\n".join(json.dumps(r) for r in RECORDS[2:]) + "\n")
    arr = tmp_path / "array"
    _write(arr, "a.json", json.dumps(RECORDS[:3], indent=2))
    _write(arr, "b.json", json.dumps(RECORDS[3:], indent=2))

    def csv_line(r):
        return ",".join("" if r[k] is None else (f'"{r[k]}"' if r[k] == "" else str(r[k]))
                        for k in ("id", "qty", "note"))
    _write(tmp_path / "csv", "a.csv", "id,qty,note\n" + "\n".join(csv_line(r) for r in RECORDS) + "\n")
    return tmp_path


def test_layouts_give_the_same_rows_and_reloads_double(spark, landings):
    wh = scratch_warehouse(spark, "ingest_test")
    want = sorted((r["id"], r["qty"], r["note"]) for r in RECORDS)
    assert ingest_batch(wh, str(landings / "jsonl"), "jl", "json", SCHEMA) == 4
    assert ingest_batch(wh, str(landings / "array"), "arr", "json", SCHEMA, multi_line=True) == 4
    assert ingest_batch(wh, str(landings / "csv"), "csv", "csv", SCHEMA) == 4
    for t in ("jl", "arr", "csv"):
        assert _bag(wh.scan("bronze", t)) == want, t
    ingest_batch(wh, str(landings / "jsonl"), "jl", "json", SCHEMA)
    assert wh.scan("bronze", "jl").count() == 8


def test_multiline_on_json_lines_would_lose_records(spark, landings):
    rows = read_landing(spark, str(landings / "jsonl"), "json", SCHEMA, multi_line=True).count()
    assert rows < 4


def test_lineage_columns(spark, landings):
    df = ingestion_metadata(read_landing(spark, str(landings / "jsonl"), "json", SCHEMA))
    rows = df.collect()
    assert len({r._ingested_at for r in rows}) == 1
    assert {r._source_file.rsplit("/", 1)[1] for r in rows} == {"a.json", "b.json"}
    assert all(r._source_file.startswith("file:/") for r in rows)


def test_append_with_unknown_column_fails_and_keeps_table(spark):
    wh = scratch_warehouse(spark, "drift_test")
    df = spark.createDataFrame([("a", 1)], "id string, qty bigint")
    wh.append(df, "bronze", "t")
    with pytest.raises(Exception):
        wh.append(df.selectExpr("*", "CAST(NULL AS DOUBLE) AS discount"), "bronze", "t")
    assert wh.scan("bronze", "t").columns == ["id", "qty"] and wh.scan("bronze", "t").count() == 1


def test_malformed_records_can_be_kept_as_text(spark, tmp_path):
    landing = tmp_path / "bad"
    # Made-up landing file with one truncated record.
    _write(landing, "a.json", json.dumps(RECORDS[0]) + "\n" + '{"id": "x", "qty": ' + "\n")
    df = read_landing(spark, str(landing), "json", SCHEMA, corrupt_record_column="_corrupt_record")
    rows = sorted(df.collect(), key=lambda r: r._corrupt_record or "")
    assert rows[0].id == "a" and rows[0]._corrupt_record is None
    assert rows[1].id is None and rows[1]._corrupt_record.startswith('{"id": "x"')
    with pytest.raises(Exception):
        read_landing(spark, str(landing), "json", SCHEMA, options={"mode": "FAILFAST"}).collect()


def test_landing_folders_are_listed_many_to_a_task(spark):
    from strata.sources.ingest import LISTING_TASKS, listing_many_folders
    kept = spark.conf.get(LISTING_TASKS)
    try:
        spark.conf.set(LISTING_TASKS, "10000")  # what a session has without the pipeline's settings
        with listing_many_folders(spark):
            assert spark.conf.get(LISTING_TASKS) == "256"
        assert spark.conf.get(LISTING_TASKS) == "10000"
    finally:
        spark.conf.set(LISTING_TASKS, kept)
