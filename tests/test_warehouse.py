import os

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.contracts import Contract, ContractViolation
from gatehouse.operators.tables import Layout, Warehouse, upsert
from gatehouse.plans import files_io, warehouse
from oracle import assert_same, duck

CASES = [
    (warehouse.warehouse_write, warehouse.WAREHOUSE_WRITE_SQL),
    (warehouse.first_fill, warehouse.FIRST_FILL_SQL),
    (warehouse.delete_where, warehouse.DELETE_WHERE_SQL),
    (warehouse.query_unload, warehouse.QUERY_UNLOAD_SQL),
    (warehouse.sql_query_logged, warehouse.SQL_QUERY_LOGGED_SQL),
    (warehouse.ticket_layout_write, warehouse.TICKET_LAYOUT_WRITE_SQL),
    (files_io.parquet_chunk_export, files_io.PARQUET_CHUNK_EXPORT_SQL),
    (files_io.csv_export, files_io.CSV_EXPORT_SQL),
    (files_io.xml_export, files_io.XML_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_warehouse_job_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_audit_record_of_contacts_load(spark, sf001):
    rows = warehouse.audit_record(spark, sf001).collect()
    assert len(rows) == 1
    r = rows[0]
    n = spark.read.parquet(f"{sf001}/fan_contacts.parquet").count()
    assert (r["operation"], r["table_schema"], r["table_name"], r["status"], r["is_successful"], r["error"]) == (
        "write", "custom", "fan_contacts", "success", True, None)
    assert r["num_rows"] == n and r["s3_num_files"] >= 1 and r["execution_time_seconds"] >= 0
    assert r["s3_total_file_size_mb"] == round(r["s3_total_file_size_mb"], 2)


def test_failed_write_is_logged_and_leaves_table(spark):
    wh = Warehouse.open(spark)
    wh.replace("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    bad = spark.createDataFrame([(2, "b")], "k int, `order` string")
    with pytest.raises(ContractViolation):
        wh.replace("t", bad)
    assert [r["k"] for r in wh.table("t").collect()] == [1]
    log = wh.log.frame().orderBy("is_successful").collect()
    assert [r["status"] for r in log] == ["failure", "success"] and "order" in log[0]["error"]


def test_upsert_edge_cases(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    staged = spark.createDataFrame([(2, "x"), (2, "y"), (None, "z")], "k int, v string")
    got = sorted(map(tuple, upsert(target, staged, "k").collect()), key=str)
    assert got == sorted([(1, "a"), (None, "c"), (2, "x"), (2, "y"), (None, "z")], key=str)


def test_upsert_with_tombstones(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    staged = spark.createDataFrame([(1, "del"), (2, None), (3, "del")], "k int, v string")
    got = upsert(target, staged, "k", drop_where=F.col("v") == "del").collect()
    assert [tuple(r) for r in got] == [(2, None)]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(i, str(i)) for i in range(50)], "k int, v string")
    staged = spark.createDataFrame([(i, "s") for i in range(40, 60)], "k int, v string")
    once = upsert(target, staged, "k")
    twice = upsert(once, staged, "k")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_layout_rejects_unknown_style():
    with pytest.raises(ValueError):
        Layout(style="diagonal")
    assert Layout(style="even", key="event_code").key == "event_code"


def test_layout_buckets_and_sorts(spark, sf001):
    wh = Warehouse.open(spark)
    wh.attach("s", f"{sf001}/ticket_sales.parquet")
    wh.replace("b", wh.table("s"), layout=Layout(key="event_code", sort_key="transaction_date", buckets=8))
    desc = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('b')}").collect()}
    assert "event_code" in desc.get("Bucket Columns", "") and "transaction_date" in desc.get("Sort Columns", "")
    files = spark.read.parquet(wh.location("b")).select(F.input_file_name().alias("f"), "event_code",
                                                          "transaction_date")
    per_event = files.groupBy("event_code").agg(F.countDistinct(F.regexp_extract("f", r"_(\d{5})", 1)).alias("b"))
    assert per_event.where("b > 1").count() == 0


def test_first_fill_needs_base(spark):
    wh = Warehouse.open(spark)
    with pytest.raises(ValueError):
        wh.first_fill("x", spark.range(1), None)


def test_contract_enforce_counts(spark):
    c = Contract.of("a int, b string", not_null=("a",), unique=("a",))
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "a int, b string")
    with pytest.raises(ContractViolation) as e:
        c.enforce(df)
    assert e.value.counts == {"a_not_null": 1, "a_unique": 1}


def test_violations_are_stored_before_failing(spark):
    from gatehouse.operators.contracts import Check, check_string_sizes

    c = Contract.of("id int, email string", not_null=("id",), checks=(Check("email_format", "email LIKE '%@%'"),))
    df = spark.createDataFrame([(1, "a@b"), (None, "x"), (3, None)], "id int, email string")
    wh = Warehouse.open(spark)

    def store(v):
        from gatehouse.functions.nested import rename_reserved

        wh.replace("violations", rename_reserved(v))
        return wh.table("violations")

    with pytest.raises(ContractViolation) as e:
        c.check_and_store(df, "id", store, value_of={"email_format": "email"})
    assert e.value.counts == {"id_not_null": 1, "email_format": 1}
    assert wh.table("violations").count() == 2
    long_row = spark.createDataFrame([("k", "é" * 200)], "key string, note string")
    with pytest.raises(ContractViolation):
        check_string_sizes(long_row, "key")
    assert check_string_sizes(long_row, "key", long_text=("note",)) is long_row


def test_contacts_check_stores_then_fails(spark, sf001):
    from gatehouse.plans import contacts

    wh = Warehouse.open(spark)
    expected = contacts.enforce_schema(spark, sf001).count()
    if expected:
        with pytest.raises(ContractViolation):
            contacts.check_contacts(spark, sf001, wh)
    else:
        contacts.check_contacts(spark, sf001, wh)
    assert wh.table("fan_contacts_violations").count() == expected


def test_swap_keeps_tables_it_did_not_make(spark):
    wh = Warehouse.open(spark)
    wh.replace("t", spark.createDataFrame([(1,)], "k int"))
    other = Warehouse(spark, wh.database, wh.schema)  # a later run over the same database
    other.replace("t", spark.createDataFrame([(2,)], "k int"))
    other.replace("t", spark.createDataFrame([(3,)], "k int"))
    assert [r["k"] for r in other.table("t").collect()] == [3]
    kept = [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("t__replaced_")]
    assert len(kept) == 1 and [r["k"] for r in spark.table(f"{wh.database}.{kept[0]}").collect()] == [1]
