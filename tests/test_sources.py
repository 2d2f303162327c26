"""Tests for table publishing, the catalog, CSV ingestion and scratch storage."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from forecourt.plans.housekeeping import compact, find_unreferenced_paths
from forecourt.plans.landing import land_csv
from forecourt.plans.load import begin_load
from forecourt.schema import (
    COLORS,
    COUNTRIES,
    RAW_SALES,
    SALE_FEED,
    QUARANTINE,
    STORED_TABLES,
)
from forecourt.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path
from forecourt.sources.catalog import Catalog
from forecourt.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv, write_csv
from forecourt.sources.warehouse import Warehouse, read_table, open_working_copy
from tests.support import (
    assert_same_rows,
    create_table_df,
    line,
    collect_rows,
    sale,
    write_tables,
)


def add_color(warehouse: Warehouse, color_id: int) -> None:
    warehouse.append(
        COLORS,
        create_table_df(
            warehouse.spark, COLORS, [(color_id, f"color {color_id}", None)]
        ),
    )


def read_color_ids(spark, root: str) -> list[int]:
    return sorted(
        color_id
        for (color_id,) in collect_rows(read_table(spark, root, COLORS), "color_id")
    )


def test_reading_missing_table_raises(spark, out):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, out, COLORS)


def test_transaction_is_visible_to_other_readers_only_after_commit(spark, out):
    warehouse = Warehouse(spark, out)
    warehouse.create(COLORS)
    with warehouse.transaction():
        add_color(warehouse, 1)
        assert warehouse.read(COLORS).count() == 1
        assert read_color_ids(spark, out) == []
    assert read_color_ids(spark, out) == [1]


def test_failed_transaction_rolls_back(spark, out):
    warehouse = Warehouse(spark, out)
    add_color(warehouse, 1)
    with pytest.raises(KeyboardInterrupt), warehouse.transaction():
        warehouse.replace(COLORS, warehouse.read(COLORS).limit(0))
        warehouse.create(COUNTRIES)
        warehouse.progress["step"] = 1
        raise KeyboardInterrupt
    for reader in (warehouse, Warehouse(spark, out)):
        assert (
            reader.read(COLORS).count() == 1
            and not reader.has(COUNTRIES)
            and reader.progress == {}
        )
    assert len(find_unreferenced_paths(warehouse, COLORS)) == 1


def test_conflicting_write_fails_and_preserves_committed_rows(spark, out):
    first_writer = Warehouse(spark, out)
    second_writer = Warehouse(spark, out)
    add_color(first_writer, 1)
    with pytest.raises(FileExistsError):
        add_color(second_writer, 2)
    assert read_color_ids(spark, out) == [1]


def test_working_copy_persists_changes_without_modifying_source(spark, tmp_path, out):
    source = write_tables(tmp_path / "source", {COLORS: [(1, "red", None)]})
    files_before = sorted(Path(source).rglob("*"))
    add_color(open_working_copy(spark, source, out, COLORS), 2)
    add_color(open_working_copy(spark, source, out, COLORS), 3)
    assert read_color_ids(spark, out) == [1, 2, 3]
    assert (
        read_color_ids(spark, source) == [1]
        and sorted(Path(source).rglob("*")) == files_before
    )


def test_compaction_merges_small_folders_and_preserves_rows(spark, out):
    warehouse = Warehouse(spark, out)
    for color_id in range(3):
        add_color(warehouse, color_id)
    old_folders = warehouse.folders(COLORS)
    assert compact(warehouse, COLORS, small_bytes=1) == 0
    assert compact(warehouse, COLORS) == 3
    assert len(warehouse.folders(COLORS)) == 1 and read_color_ids(spark, out) == [
        0,
        1,
        2,
    ]
    assert find_unreferenced_paths(warehouse, COLORS) == old_folders


def test_catalog_tables_match_schema_preserve_data_and_reflect_new_loads(
    spark, tmp_path, out
):
    source = write_tables(tmp_path / "source", {COLORS: [(1, "red", None)]})
    warehouse = open_working_copy(spark, source, out, COLORS)
    catalog = Catalog(warehouse, prefix="follow_")
    catalog.create_tables()
    for table in STORED_TABLES:
        assert spark.table(catalog.name(table)).dtypes == [
            (f.name, f.type) for f in table.fields
        ]
    assert spark.table("follow_raw_data.sales").count() == 0

    stale_warehouse = Warehouse(spark, out)
    add_color(Warehouse(spark, out), 2)
    stale_warehouse.create(COLORS)
    assert sorted(
        collect_rows(spark.sql("SELECT color_id FROM follow_car_shop.colors"))
    ) == [(1,), (2,)]


@pytest.mark.parametrize("table", ["colors", "countries"])
def test_catalog_rejects_sql_writes_to_source_backed_and_empty_tables(
    spark, tmp_path, out, table
):
    source = write_tables(tmp_path / "source", {COLORS: [(1, "red", None)]})
    Catalog(
        open_working_copy(spark, source, out, COLORS), prefix="guarded_"
    ).create_tables()
    files_before = sorted(tmp_path.rglob("*"))
    for command in ("INSERT INTO", "INSERT OVERWRITE"):
        with pytest.raises(AnalysisException, match="EXPECT_TABLE_NOT_VIEW"):
            spark.sql(f"{command} guarded_car_shop.{table} (name) VALUES ('grey')")
    assert sorted(tmp_path.rglob("*")) == files_before


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_materialize_writes_small_result_to_one_file_with_aqe_coalescing_disabled(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    materialized_df = materialize(session.range(1000).groupBy(col("id") % 100).count())
    assert len(materialized_df.inputFiles()) == 1 and materialized_df.count() == 100


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(session, "step")


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic strings: all short combinations of the characters that CSV treats specially.
    chars = ['"', "\\", ",", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "𠬽"]
    texts = [None, "null", r"\N"] + [
        "".join(text) for n in range(5) for text in product(chars, repeat=n)
    ]
    boundary_values = {"date": "0001-01-01", "price": "-0.01"}
    rows = [
        (
            n,
            1,
            "2022-03-27 02:30:00.000001",
            *sale(n, text, brand_origin=text, **boundary_values),
        )
        for n, text in enumerate(texts)
    ]
    feed_df = create_table_df(spark, SALE_FEED, [*rows, line(-1, (None,) * 9)])
    write_csv(feed_df, SALE_FEED, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, SALE_FEED, str(tmp_path / "csv")).drop(CORRUPT_RECORD_COLUMN),
        feed_df,
    )


def test_malformed_and_incomplete_csv_records_are_quarantined(spark, tmp_path, out):
    # Synthetic records: valid, non-numeric price, truncated, and missing phone.
    csv_lines = [
        ",".join(SALE_FEED.columns),
        '1,1,2022-01-16T00:00:00,1,"Aa Bb, red",,9.50,2022-01-15,Ann,"",0,',
        '2,1,2022-01-16T00:00:00,2,"Aa Bb, red",,cheap,2022-01-15,Ann,+1,0,',
        "3,1,2022-01-16T00:00:00,3",
        '4,1,2022-01-16T00:00:00,4,"Aa Bb, red",,9.50,2022-01-15,Ann,,0,',
    ]
    (tmp_path / "delivery.csv").write_text("\n".join(csv_lines) + "\n")
    with begin_load(Warehouse(spark, out)) as load:
        land_csv(load, str(tmp_path / "delivery.csv"))

    assert collect_rows(read_table(spark, out, RAW_SALES), "id", "phone") == [(1, "")]
    quarantined_rows = sorted(
        collect_rows(read_table(spark, out, QUARANTINE), "row_id", "reason", "record")
    )
    reasons = [(row_id, reason) for row_id, reason, _ in quarantined_rows]
    assert reasons == [
        (2, "unreadable line"),
        (3, "unreadable line"),
        (4, "phone: missing"),
    ]
    assert "cheap" in quarantined_rows[0][2]
