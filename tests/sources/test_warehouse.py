from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tallyloom.operators.quality import ValidationError
from tallyloom.sources.warehouse import (
    CODEC_SETTING,
    OPEN_FILES_SETTING,
    Table,
    Warehouse,
)
from tests.support.compare import assert_rows

STOCK = Table(
    "stock",
    "item STRING, year INT, grade STRING",
    key=("item",),
    domains={"grade": ("a", "b")},
    partition="year",
)
INITIAL_ROWS = [("bolt", 2020, "a"), ("nut", 2021, "a"), ("pin", None, "b")]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, STOCK.columns)


@pytest.fixture
def stocked(warehouse, rows):
    warehouse.write(STOCK, rows(*INITIAL_ROWS))
    return warehouse


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(STOCK).dtypes == [
        ("item", "string"),
        ("year", "int"),
        ("grade", "string"),
    ]
    assert_rows(warehouse.read(STOCK), [])


def test_overwrites_specified_partitions_even_without_new_rows(stocked, rows):
    stocked.write(STOCK, rows(("cog", 2021, "b")), replaces=[2021, None])
    assert_rows(stocked.read(STOCK), [("bolt", 2020, "a"), ("cog", 2021, "b")])


def test_upsert_rewrites_only_affected_partitions(stocked, rows):
    unaffected_files = set(stocked.read(STOCK, [2020, None]).inputFiles())
    stocked.upsert(STOCK, rows(("nut", 2021, "b"), ("cog", 2021, "a")))
    assert_rows(stocked.read(STOCK, [2021]), [("nut", 2021, "b"), ("cog", 2021, "a")])
    assert set(stocked.read(STOCK, [2020, None]).inputFiles()) == unaffected_files


@pytest.mark.parametrize(
    "invalid",
    [
        [("cog", 2020, "a"), ("cog", 2021, "a")],
        [(None, 2020, "a")],
        [("cog", 2020, "A")],
        [("cog", 2020, None)],
    ],
    ids=["repeated key", "null key", "outside domain", "null in domain"],
)
def test_invalid_rows_are_not_published(stocked, rows, invalid):
    with pytest.raises(ValidationError):
        stocked.write(STOCK, rows(*invalid), marks={"done": True})
    assert_rows(stocked.read(STOCK), INITIAL_ROWS)
    assert stocked.mark("done") is None


def test_rejects_mismatched_column_types(stocked, rows):
    with pytest.raises(TypeError):
        stocked.write(
            STOCK, rows(*INITIAL_ROWS).withColumn("year", col("year").cast("bigint"))
        )


def test_staged_tables_are_published_atomically_to_other_readers(spark, stocked, rows):
    reader = Warehouse(spark, stocked.folder.path)
    archive = replace(STOCK, name="archive", partition=None)
    snapshot = reader.read(STOCK)
    loads = stocked.stage(archive, snapshot, marks={"archived": 1}), stocked.stage(
        STOCK, rows(("cog", 2022, "a"))
    )
    assert_rows(reader.read(archive), [])
    stocked.publish(*loads)
    assert_rows(reader.read(archive), INITIAL_ROWS)
    assert_rows(reader.read(STOCK), [("cog", 2022, "a")])
    assert reader.mark("archived") == 1
    assert_rows(snapshot, INITIAL_ROWS)


def test_staged_step_is_reused_only_until_next_publish(spark, stocked, rows):
    first_load = stocked.stage(STOCK, rows(("cog", 2022, "a")), step="2022")
    restarted = Warehouse(spark, stocked.folder.path)
    assert (
        restarted.stage(STOCK, rows(("cog", 2022, "a")), step="2022").folders
        == first_load.folders
    )
    restarted.publish(marks={"something": "else"})
    assert (
        restarted.stage(STOCK, rows(("cog", 2022, "a")), step="2022").folders
        != first_load.folders
    )


def test_rejects_changed_bucket_count(warehouse, rows):
    bucketed = replace(STOCK, partition="item", buckets=4)
    warehouse.upsert(bucketed, rows(*INITIAL_ROWS))
    warehouse.upsert(bucketed, rows(("nut", 1999, "b")))
    assert_rows(
        warehouse.read(bucketed), [INITIAL_ROWS[0], ("nut", 1999, "b"), INITIAL_ROWS[2]]
    )
    with pytest.raises(ValueError, match="not stored by"):
        warehouse.upsert(replace(bucketed, buckets=5), rows(*INITIAL_ROWS))


def test_write_allows_new_partitions_but_rejects_rows_in_retained_partitions(
    stocked, rows
):
    with pytest.raises(ValidationError, match="outside the partitions"):
        stocked.write(STOCK, rows(*INITIAL_ROWS), replaces=[2020])
    stocked.write(STOCK, rows(("bolt", 2030, "a")), replaces=[2020])
    assert_rows(stocked.read(STOCK), [("bolt", 2030, "a"), *INITIAL_ROWS[1:]])


def test_partition_values_support_special_characters(warehouse, rows):
    by_item = replace(STOCK, partition="item")
    for grade in "ab":
        warehouse.upsert(by_item, rows(("3/4 = 75%", 2020, grade)))
    assert_rows(warehouse.read(by_item), [("3/4 = 75%", 2020, "b")])
    assert warehouse.partitions(by_item) == ["3/4 = 75%"]


def test_version_expiry_bounds_disk_usage_and_retains_live_staged_and_other_writer_loads(
    spark, stocked, rows
):
    other_writer_df = stocked.read(STOCK)
    expiring = Warehouse(spark, stocked.folder.path, keep_versions=2)
    keyless_table = replace(STOCK, key=())
    expiring.write(keyless_table, rows(("bolt", 2020, "b"), ("nut", 2021, "b")))
    staged = expiring.stage(keyless_table, rows(("pin", 2022, "a")), [2022])
    for batch in range(20):
        expiring.write(
            keyless_table,
            spark.sql(f"SELECT 'nut {batch}' AS item, 2021 AS year, 'a' AS grade"),
            [2021],
        )
        assert len(expiring.folder.children(STOCK.name)) <= 5
    expiring.publish(staged)
    assert_rows(
        expiring.read(STOCK),
        [("bolt", 2020, "b"), ("nut 19", 2021, "a"), ("pin", 2022, "a")],
    )
    assert_rows(other_writer_df, INITIAL_ROWS)


@pytest.mark.parametrize(
    ("settings", "codec", "open_files"),
    [
        ({}, "zstd", "32"),
        ({CODEC_SETTING: "snappy", OPEN_FILES_SETTING: "0"}, "snappy", "0"),
    ],
)
def test_writes_use_zstd_and_concurrent_writers_unless_overridden(
    spark, tmp_path, settings, codec, open_files
):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    values = [(f"item {i}", 1980 + i % 40, "a") for i in range(120)]
    stored = Warehouse(session, str(tmp_path)).write(
        STOCK, session.createDataFrame(values, STOCK.columns).coalesce(1)
    )
    assert_rows(stored, values)
    assert [path.split(".")[-2] for path in stored.inputFiles()] == [codec] * 40
    assert session.conf.get(OPEN_FILES_SETTING) == open_files
