"""What loads leave behind: stored rows, ids, rows set aside, and the effect of reruns and crashes."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from forecourt.plans import (
    corrections,
    deliveries,
    dimensions,
    facts,
    inserts,
    landing,
    normalize,
    recovery,
    repairs,
    standardize,
    workflows,
)
from forecourt.plans.housekeeping import find_unreferenced_paths
from forecourt.plans.load import RejectedRowsError, begin_load, read_quarantined_rows
from forecourt.plans.rewrite import delete_rows
from forecourt.quality.checks import check_foreign_key, check_unique
from forecourt.schema import (
    BRAND_LIST,
    BRANDS,
    COLOR_LIST,
    COLORS,
    COUNTRIES,
    COUNTRY_LIST,
    CUSTOMERS,
    FACTS,
    MODELS,
    RAW_SALES,
    RESOLVED_ROWS,
    SALE_FEED,
    SALE_FIXES,
    SALE_TEXTS,
    QUARANTINE,
    SHOP_TABLES,
    STORED_TABLES,
    Table,
)
from forecourt.sources.catalog import Catalog
from forecourt.sources.warehouse import Warehouse, read_table, open_working_copy
from tests.metrics import PADDING_BYTES, generate_padding, measured
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    expected_sql,
    create_table_df,
    line,
    collect_rows,
    run_sql,
    sale,
    write_tables,
)

REPEATABLE_JOBS = (
    workflows.run_flat_reporting,
    normalize.load_warehouse_increment,
    normalize.backfill_unmatched_sales,
    normalize.resume_interrupted_load,
    landing.load_raw_batches_atomic,
    landing.import_text_sales,
    corrections.upsert_sale_corrections,
    corrections.refresh_brand_year_summary,
    repairs.remove_repeated_facts,
    repairs.merge_duplicate_customers,
    repairs.repair_model_names,
    deliveries.load_deliveries_strict,
    deliveries.resend_refused_batches,
    dimensions.seed_warehouse,
    standardize.standardize_car_descriptions,
)
STRICT_JOBS = (
    landing.load_raw_sales,
    landing.import_text_sales,
    dimensions.load_countries,
    dimensions.load_colors,
    dimensions.load_customers,
    dimensions.load_car_models,
    facts.load_sales,
    normalize.normalize_warehouse,
    normalize.load_warehouse_increment,
    inserts.insert_named_columns,
    workflows.run_flat_reporting,
    workflows.run_warehouse_reporting,
)
SINGLE_BRAND_LISTS = {
    COUNTRY_LIST: [(1, "Northia")],
    BRAND_LIST: [(1, "Aa", "Northia")],
    COLOR_LIST: [(1, "red")],
}


def snapshot_warehouse(spark, root: str) -> dict[str, Counter]:
    warehouse = Warehouse(spark, root)
    tables = (*STORED_TABLES, QUARANTINE, corrections.BRAND_YEAR_SUMMARY)
    return {
        table.name: Counter(collect_rows(warehouse.read(table)))
        for table in tables
        if warehouse.has(table)
    }


def crash(*_):
    raise ConnectionError("crash made up for the test")


def test_a_second_run_changes_no_table(spark, awkward_dir, out, check_each):
    def check(job) -> None:
        root = f"{out}/{job.__name__}"
        job(spark, awkward_dir, root)
        after_first = snapshot_warehouse(spark, root)
        job(spark, awkward_dir, root)
        assert snapshot_warehouse(spark, root) == after_first

    check_each(check, REPEATABLE_JOBS)


def test_an_increment_keeps_stored_rows_and_accounts_for_every_landed_sale(
    spark, awkward_dir, out
):
    normalize.load_warehouse_increment(spark, awkward_dir, out)
    before = snapshot_warehouse(spark, awkward_dir)
    after = snapshot_warehouse(spark, out)
    added = {name: list((after[name] - before[name]).elements()) for name in before}
    assert all(before[name] <= after[name] and added[name] for name in before)
    for table in SHOP_TABLES:
        ids = [row[0] for row in added[table.name]]
        assert len(set(ids)) == len(ids) and min(ids) > max(
            row[0] for row in before[table.name]
        )
    assert (
        len({row[-1] for table in SHOP_TABLES for row in added[table.name]} - {None})
        == 1
    )

    not_facts = read_quarantined_rows(Warehouse(spark, out), FACTS, RAW_SALES)
    assert set(collect_rows(not_facts, *RAW_SALES.columns)) <= set(
        added[RAW_SALES.name]
    )
    assert not_facts.count() + len(added[FACTS.name]) == len(added[RAW_SALES.name])


def test_a_rebuild_keeps_dimension_ids_and_does_not_double_the_facts(
    spark, awkward_dir, out
):
    first = normalize.normalize_warehouse(spark, awkward_dir, out)
    after_first = snapshot_warehouse(spark, out)
    assert_same_rows(normalize.normalize_warehouse(spark, awkward_dir, out), first)
    after_second = snapshot_warehouse(spark, out)
    assert after_second.pop(FACTS.name).total() == after_first.pop(FACTS.name).total()
    assert after_second == after_first
    assert (
        check_unique(spark, out).isEmpty() and check_foreign_key(spark, out).isEmpty()
    )


def test_appending_twice_doubles_the_facts_and_removing_repeats_undoes_it(
    spark, awkward_dir, out
):
    facts.load_sales(spark, awkward_dir, out)
    repairs.remove_repeated_facts(spark, out, out)
    loaded_once = read_table(spark, out, FACTS)
    doubles = facts.load_sales(spark, awkward_dir, out).count()
    assert (
        doubles > 0
        and read_table(spark, out, FACTS).count() == loaded_once.count() + doubles
    )
    assert repairs.remove_repeated_facts(spark, out, out).count() == doubles
    assert_same_rows(read_table(spark, out, FACTS), loaded_once)


def test_a_strict_load_raises_and_stores_nothing(spark, awkward_dir, out, check_each):
    def check(job) -> None:
        with pytest.raises(RejectedRowsError):
            job(spark, awkward_dir, f"{out}/{job.__name__}", strict=True)
        warehouse = Warehouse(spark, f"{out}/{job.__name__}")
        assert not any(
            folder.startswith(warehouse.root) for folder in warehouse.all_folders()
        )

    check_each(check, STRICT_JOBS)


def test_unmatched_sales_are_recovered_once_their_color_is_listed(spark, tmp_path):
    tables = {
        RAW_SALES: [sale(1), sale(2, "Aa Bb, teal"), sale(3, "Aa Bb, teal")],
        BRANDS: [(1, "Aa", 1, None)],
        COLOR_LIST: [(1, "red")],
    }
    root = write_tables(tmp_path, tables)
    facts.load_sales(spark, root, root)
    dimensions.load_colors(spark, root, root)
    assert collect_rows(recovery.recover_unmatched_sales(spark, root, root), "id") == [
        (1,)
    ]
    assert recovery.recover_unmatched_sales(spark, root, root).isEmpty()
    assert read_table(spark, root, FACTS).count() == 1
    assert collect_rows(
        recovery.set_aside_summary(spark, root), "reason", "row_count"
    ) == [("unknown color", 2)]
    resolved = collect_rows(read_table(spark, root, RESOLVED_ROWS), "reason")
    assert resolved == [("unknown customer, unknown model, unknown color",)] * 3


def test_facts_and_rows_set_aside_still_add_up_after_a_list_has_grown(
    spark, tmp_path, out
):
    feed = [
        line(1, sale(1)),
        line(2, sale(2, "Aa Bb, teal")),
        line(3, sale(3, price="0")),
    ]
    for run, (color, kept_out) in enumerate([("red", [2, 3]), ("teal", [3])]):
        source = write_tables(
            tmp_path / str(run),
            {**SINGLE_BRAND_LISTS, COLOR_LIST: [(1, color)], SALE_FEED: feed},
        )
        workflows.run_warehouse_reporting(spark, source, out)
        warehouse = Warehouse(spark, out)
        assert (
            sorted(
                n
                for (n,) in collect_rows(
                    read_quarantined_rows(warehouse, FACTS, RAW_SALES), "id"
                )
            )
            == kept_out
        )
        assert warehouse.read(FACTS).count() == len(feed) - len(kept_out)


def test_a_brand_is_no_longer_set_aside_once_its_country_is_loaded(spark, tmp_path):
    root = write_tables(tmp_path, SINGLE_BRAND_LISTS)
    assert dimensions.load_brands(spark, root, root).isEmpty()
    dimensions.seed_warehouse(spark, root, root)
    assert collect_rows(read_table(spark, root, QUARANTINE), "reason") == [
        ("unknown country",)
    ]
    dimensions.load_countries(spark, root, root)
    assert dimensions.load_brands(spark, root, root).count() == 1
    assert read_table(spark, root, QUARANTINE).isEmpty()


def test_a_failing_report_costs_neither_the_tables_nor_the_other_reports(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("forecourt.reports.normalized.cars_by_customer_name", crash)
    source = write_tables(
        tmp_path / "source", {**SINGLE_BRAND_LISTS, SALE_FEED: [line(1, sale(1))]}
    )
    with pytest.raises(ConnectionError, match="customer_cars was not renewed"):
        workflows.run_warehouse_reporting(spark, source, out)
    warehouse = Warehouse(spark, out)
    assert (
        warehouse.read(FACTS).count()
        == warehouse.read(Table("electric_share")).count()
        == 1
    )
    assert not warehouse.has(Table("customer_cars"))


def test_loads_match_the_same_sales_after_models_and_customers_were_merged(
    spark, awkward_dir, out
):
    matched = sorted(collect_rows(facts.load_sales(spark, awkward_dir), "id"))
    open_working_copy(spark, awkward_dir, out, *STORED_TABLES)
    repairs.repair_model_names(spark, out, out)
    repairs.merge_duplicate_customers(spark, out, out)
    assert matched and set(matched) <= set(
        collect_rows(facts.load_sales(spark, out), "id")
    )
    for job, key in (
        (dimensions.load_car_models, "model_name"),
        (dimensions.load_customers, "phone"),
    ):
        assert set(collect_rows(job(spark, out), key)) <= set(
            collect_rows(job(spark, awkward_dir), key)
        )


def test_each_snapshot_has_the_time_of_its_own_run(spark, awkward_dir, out):
    start = datetime.now(UTC).replace(tzinfo=None)
    runs = [landing.snapshot_landing_table(spark, awkward_dir, out) for _ in range(2)]
    [(first,)], [(second,)] = (set(collect_rows(run, "created_at")) for run in runs)
    assert start <= first < second <= datetime.now(UTC).replace(tzinfo=None)


def test_a_new_warehouse_can_be_seeded(spark, out):
    seeded = Counter(
        name
        for (name,) in collect_rows(
            dimensions.seed_warehouse(spark, out, out), "table_name"
        )
    )
    assert seeded == {COUNTRIES.name: 4, COLORS.name: 10, BRANDS.name: 7}


def test_named_columns_are_filled_in_and_checked(spark, tmp_path):
    stored = {
        COUNTRIES: [(1, "Northia", None)],
        BRANDS: [(7, "Aa", 1, None)],
        MODELS: [(1, 7, "Bb,", None, None)],
        COLORS: [(1, "red", None)],
        CUSTOMERS: [(1, "Ann", "+1", None)],
        FACTS: [(50, 1, 1, 1, "5", "2022-05-05", 0, None)],
    }
    warehouse = Warehouse(spark, write_tables(tmp_path, stored))
    now = datetime(2025, 1, 1)

    def insert(table, *shown: str, **columns) -> list[tuple]:
        rows = create_df_from_columns(
            spark, n=list(range(len(next(iter(columns.values()))))), **columns
        )
        with begin_load(warehouse, now) as load:
            return collect_rows(
                inserts.insert_rows(load, table, rows, "n").sort("n"), "outcome", *shown
            )

    names = ["Aa", "New", "New", "b" * 51, None, "Lost"]
    assert insert(BRANDS, "brand_id", country_id=[1, 1, 1, 1, 1, 9], name=names) == [
        *[("conflict", None), ("inserted", 8), ("conflict", None)],
        *[("too_long", None), ("null_value", None), ("no_parent", None)],
    ]
    assert insert(COLORS, name=["a", "b"], color_id=[1, 40]) == [
        ("conflict",),
        ("inserted",),
    ]
    assert insert(COLORS, "color_id", "created_at", name=["c"]) == [
        ("inserted", 41, now)
    ]

    fact = dict(
        customer_id=[1] * 2,
        model_id=[1] * 2,
        color_id=[1] * 2,
        sale_date=["2022-01-01"] * 2,
    )
    assert insert(FACTS, "discount", price=[9, 0], **fact) == [
        ("inserted", 0),
        ("out_of_range", None),
    ]
    assert insert(FACTS, price=[9, 9], discount=[None, 5], **fact) == [
        ("null_value",),
        ("inserted",),
    ]
    oldest, *newer = sorted(collect_rows(warehouse.read(FACTS), "sale_id", "discount"))
    assert (
        oldest == (50, 0)
        and [discount for _, discount in newer] == [0, 5]
        and newer[0][0] < newer[1][0]
    )
    assert warehouse.read(QUARANTINE).count() == 8
    with pytest.raises(ValueError, match="no column shade"):
        insert(COLORS, shade=["a"])


def test_a_batch_waits_until_all_of_its_gaps_are_fixed(spark, tmp_path, out):
    def fix(fix_id: int, line_id: int, **values) -> tuple:
        return fix_id, line_id, *map(values.get, RAW_SALES.columns)

    feed = [
        line(1, sale(1, price=None)),
        line(2, sale(2, phone=None)),
        line(3, sale(3)),
        line(4, sale(3), 2),
    ]
    fixes = [
        fix(9, 1, price="7"),
        fix(8, 1, price="6", person_name=""),
        fix(10, 1),
        fix(11, 4, price="1"),
    ]
    deliveries.resend_refused_batches(
        spark, write_tables(tmp_path / "a", {SALE_FEED: feed, SALE_FIXES: fixes}), out
    )
    assert sorted(
        collect_rows(read_table(spark, out, QUARANTINE), "row_id", "reason")
    ) == [
        (1, "batch refused"),
        (2, "batch refused, phone: missing"),
        (3, "batch refused"),
    ]
    later = write_tables(tmp_path / "b", {SALE_FIXES: [fix(12, 2, phone="")]})
    resent = collect_rows(
        deliveries.resend_refused_batches(spark, later, out), "line_id", "outcome"
    )
    assert sorted(resent) == [(1, "inserted"), (2, "inserted"), (3, "skipped")]
    landed = sorted(
        collect_rows(read_table(spark, out, RAW_SALES), "id", "price", "person_name")
    )
    assert landed == [(1, 7, ""), (2, 100, "Ann Bo"), (3, 100, "Ann Bo")]
    assert read_table(spark, out, QUARANTINE).isEmpty()


def test_descriptions_are_mended_only_where_one_reading_is_nearest(
    spark, tmp_path, out
):
    mended = {
        " abc\tbb  2 ,rde, used": "Abc BB 2, red",
        "Abcx New, Téal": "Abc New, teal",
        "Abd Bb, rod": "Abd Bb, rod",
        "Ab Bb, red": None,
        "Abc Bb, rid": None,
        "Abc, red": None,
        "Abc Bb": None,
        "cbA Bb, red": None,
    }
    tables = {
        RAW_SALES: [sale(n, auto) for n, auto in enumerate(mended)],
        BRANDS: [(1, "Abc", 1, None), (2, "Abd", 1, None), (3, "Abc", 1, None)],
        MODELS: [(5, 1, "Bb 2,", None, None), (4, 3, " BB 2, deep", None, None)],
        COLORS: [(1, "red", None), (2, "rod", None), (3, "teal", None)],
    }
    result = standardize.standardize_car_descriptions(
        spark, write_tables(tmp_path / "source", tables), out
    )
    outcomes = [outcome for (outcome,) in collect_rows(result.sort("id"), "outcome")]
    assert outcomes == ["repaired", "repaired", "unchanged", *["unresolved"] * 5]
    expected = [sale(n, new or old) for n, (old, new) in enumerate(mended.items())]
    assert_same_rows(
        read_table(spark, out, RAW_SALES), create_table_df(spark, RAW_SALES, expected)
    )
    originals = collect_rows(
        read_table(spark, out, standardize.DESCRIPTION_REPAIRS), "id", "auto"
    )
    assert sorted(originals) == list(enumerate(mended))[:2]


def test_a_strict_load_lets_unmatched_sales_pass(spark, tmp_path, out):
    source = write_tables(tmp_path / "source", {RAW_SALES: [sale(1, price="-1")]})
    assert facts.load_sales(spark, source, out, strict=True).isEmpty()
    assert collect_rows(
        read_table(spark, out, QUARANTINE), "row_id", "status", "reason"
    ) == [
        (
            1,
            "unmatched",
            "unknown customer, unknown brand, unknown model, unknown color",
        )
    ]


def test_rejected_texts_are_kept_as_typed_and_a_missing_discount_is_zero(spark, out):
    texts = create_table_df(
        spark, SALE_TEXTS, [(1, *sale(1)), (2, *sale(2, price=" 9,50", phone=None))]
    )
    with begin_load(Warehouse(spark, out)) as load:
        assert collect_rows(
            landing.land_text_sales(load, texts.drop("discount")), "id", "discount"
        ) == [(1, 0)]
    assert collect_rows(
        read_quarantined_rows(load.warehouse, RAW_SALES, SALE_TEXTS), "price", "reason"
    ) == [(" 9,50", "phone: missing, price: format")]


def test_a_null_discount_is_not_defaulted_but_an_omitted_one_is(spark, out):
    feed = create_table_df(spark, SALE_FEED, [line(1, sale(1, discount=None))])
    with begin_load(Warehouse(spark, out)) as load:
        assert landing.land_lines(load, feed).isEmpty()
        assert collect_rows(
            landing.land_lines(load, feed.drop("discount")), "discount"
        ) == [(0,)]


def test_a_refused_batch_can_be_mended_and_resent(spark, out):
    feed = [
        line(1, sale(1), 1),
        line(2, sale(2, phone=None), 1),
        line(3, sale(1, price="7"), 2),
    ]
    warehouse = Warehouse(spark, out)
    with begin_load(warehouse) as load:
        landing.land_complete_batches(load, create_table_df(spark, SALE_FEED, feed))
    refused = read_quarantined_rows(warehouse, RAW_SALES, SALE_FEED).select(
        *SALE_FEED.columns
    )
    assert_same_rows(refused, create_table_df(spark, SALE_FEED, feed[:2]))

    with begin_load(warehouse) as load:
        outcome = landing.land_complete_batches(load, refused.fillna({"phone": "+1"}))
    assert collect_rows(outcome) == [(1, 2, 0, True, 1, 1)]
    assert sorted(collect_rows(warehouse.read(RAW_SALES), "id", "price")) == [
        (1, 7),
        (2, 100),
    ]


def test_a_sound_brand_list_is_loaded_whole(spark, tmp_path, out):
    entries = [(5, "Old", "Northia"), (7, "New", "Northia"), (6, "New", "Southia")]
    tables = {
        COUNTRIES: [(1, "Northia", None), (2, "Southia", None)],
        BRANDS: [(9, "Old", 2, None)],
        BRAND_LIST: entries,
    }
    report = dimensions.load_brands_strict(
        spark, write_tables(tmp_path / "source", tables), out
    )
    assert sorted(collect_rows(report, "entry_no", "inserted")) == [
        (5, False),
        (6, True),
        (7, False),
    ]
    stored = collect_rows(
        read_table(spark, out, BRANDS), "brand_id", "name", "country_id"
    )
    assert sorted(stored) == [(9, "Old", 2), (10, "New", 2)]


def test_ids_follow_the_input_order_however_far_apart_its_numbers_are(spark, out):
    warehouse = Warehouse(spark, out)
    warehouse.create(COLORS)
    for entries in (
        [(2**63 - 1, "b"), (-(2**63), "a")],
        [(2**63 - 1, "d"), (2**63 - 3, "c")],
    ):
        with begin_load(warehouse, datetime(2024, 3, 31, 2, 30)) as load:
            dimensions.insert_lookup_names(
                load, COLORS, create_table_df(spark, COLOR_LIST, entries)
            )
    assert sorted(collect_rows(warehouse.read(COLORS))) == [
        (color_id, name, datetime(2024, 3, 31, 2, 30))
        for color_id, name in enumerate("abcd", 1)
    ]


def test_a_stray_sale_id_does_not_change_the_ids_of_facts(spark, tmp_path):
    def issued(last: int) -> list[tuple]:
        root = write_tables(
            tmp_path / str(last),
            {**SINGLE_BRAND_LISTS, RAW_SALES: map(sale, (-5, 1, last))},
        )
        normalize.normalize_warehouse(spark, root, root)
        return sorted(collect_rows(read_table(spark, root, FACTS), "sale_id"))

    assert issued(2) == issued(2**63 - 1) == [(1,), (2,), (3,)]


def test_the_id_of_a_merged_customer_is_not_issued_again(spark, tmp_path, out):
    tables = {
        CUSTOMERS: [(1, "Ann", "+1-0", None), (2, "Ann", "+1 0", None)],
        RAW_SALES: [sale(1)],
    }
    source = write_tables(tmp_path / "source", tables)
    repairs.merge_duplicate_customers(spark, source, out)
    for root in (open_working_copy(spark, out, None, CUSTOMERS).root, out):
        assert collect_rows(
            dimensions.load_customers(spark, source, root), "customer_id"
        ) == [(3,)]


def test_a_load_survives_a_crash_before_each_step_is_published(
    spark, awkward_dir, out, monkeypatch
):
    warehouse = open_working_copy(spark, awkward_dir, out, *facts.FACT_LOAD_TABLES)
    normalize.register_load(warehouse, "night", Warehouse(spark, awkward_dir))
    customers = None
    for step in (*normalize.RESUMABLE_STEPS, None):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Warehouse, "_publish", crash)
            normalize.resume_load(Warehouse(spark, out), "night")
        normalize.resume_load(Warehouse(spark, out), "night", stop_after=step)
        customers = customers or read_table(spark, out, CUSTOMERS)

    assert_same_rows(read_table(spark, out, CUSTOMERS), customers)
    totals = facts.yearly_totals(
        read_table(spark, out, FACTS), customers="customer_id", models="model_id"
    )
    assert_same_rows(
        totals, run_sql(awkward_dir, expected_sql(normalize.resume_interrupted_load))
    )


def test_a_load_cannot_be_resumed_on_other_sales(spark, awkward_dir, empty_dir, out):
    normalize.register_load(
        Warehouse(spark, out), "night", Warehouse(spark, awkward_dir)
    )
    with pytest.raises(ValueError, match="other sales"):
        normalize.resume_interrupted_load(spark, empty_dir, out, "night")


def test_the_summary_follows_a_sale_through_several_corrections(spark, tmp_path):
    root = write_tables(tmp_path, {RAW_SALES: [sale(1), sale(2, "Zz Yy, red")]})
    warehouse = Warehouse(spark, root)
    corrections.build_summary(warehouse, warehouse)

    def refreshed(*sales: tuple) -> list[tuple]:
        lines = create_table_df(
            spark, SALE_FEED, [line(n, row) for n, row in enumerate(sales)]
        )
        with begin_load(warehouse) as load:
            corrections.upsert_corrections(load, lines)
            return sorted(collect_rows(corrections.refresh_summary(load, lines)))

    assert refreshed(sale(2, price="50")) == [("Aa", 2022, 2, 150, 75)]
    moved_on = refreshed(
        sale(2, date="2021-12-31"), sale(3, price="1"), sale(3, price="0")
    )
    assert moved_on == [("Aa", 2021, 1, 100, 100), ("Aa", 2022, 2, 100, 50)]


def test_a_failed_merge_leaves_the_old_table_readable(
    spark, awkward_dir, out, monkeypatch
):
    open_working_copy(spark, awkward_dir, out, RAW_SALES)
    monkeypatch.setattr(Warehouse, "append", crash)
    with pytest.raises(ConnectionError):
        corrections.upsert_sale_corrections(spark, awkward_dir, out)
    assert_same_rows(
        read_table(spark, out, RAW_SALES), read_table(spark, awkward_dir, RAW_SALES)
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (repairs.merge_duplicate_customers, CUSTOMERS),
        (repairs.repair_model_names, MODELS),
    ],
)
def test_merging_moves_facts_and_changes_nothing_else_about_them(
    spark, awkward_dir, out, job, table
):
    key = table.id_column
    kept = dict(collect_rows(job(spark, awkward_dir, out), key, f"kept_{key}"))
    others = [column for column in FACTS.columns if column != key]
    before, after = (
        collect_rows(read_table(spark, root, FACTS), key, *others)
        for root in (awkward_dir, out)
    )
    assert Counter(after) == Counter(
        (kept.get(old, old), *rest) for old, *rest in before
    )

    before, after = (
        collect_rows(read_table(spark, root, table), key) for root in (awkward_dir, out)
    )
    assert sorted(after) == sorted({(kept.get(old, old),) for (old,) in before})


def test_a_change_rewrites_only_the_folders_that_hold_its_rows(spark, out):
    warehouse = Warehouse(spark, out)
    for ids in ((1, 2), (3, 4)):
        warehouse.append(RAW_SALES, create_table_df(spark, RAW_SALES, map(sale, ids)))
    first, second = warehouse.folders(RAW_SALES)
    cached_by_a_reader = warehouse.read(RAW_SALES).cache()
    assert cached_by_a_reader.count() == 4
    delete_rows(warehouse, RAW_SALES, spark.range(3, 4))
    cached_by_a_reader.unpersist()
    assert first in warehouse.folders(RAW_SALES) and second not in warehouse.folders(
        RAW_SALES
    )
    assert sorted(collect_rows(warehouse.read(RAW_SALES), "id")) == [(1,), (2,), (4,)]


def test_one_correction_rewrites_one_of_twenty_files(spark, tmp_path, out):
    folder = f"{out}/{RAW_SALES.name}/bulk load"
    create_table_df(spark, RAW_SALES, map(sale, range(200))).repartitionByRange(
        20, "id"
    ).write.parquet(folder)
    warehouse = Warehouse(spark, out)
    warehouse.set_folders(RAW_SALES, [warehouse.files.absolute(folder)])
    Catalog(warehouse, "twenty_").create_tables()
    files = set(warehouse.read(RAW_SALES).inputFiles())
    for rewritten, sale_id in enumerate((7, 150), 1):
        with begin_load(warehouse) as load:
            corrections.upsert_corrections(
                load,
                create_table_df(spark, SALE_FEED, [line(1, sale(sale_id, price="1"))]),
            )
        assert len(files - set(warehouse.read(RAW_SALES).inputFiles())) == rewritten
        assert len(find_unreferenced_paths(warehouse, RAW_SALES)) == rewritten
    expected = create_table_df(
        spark,
        RAW_SALES,
        [sale(n, price=1 if n in (7, 150) else 100) for n in range(200)],
    )
    assert_same_rows(spark.table("twenty_raw_data.sales"), expected)


def test_a_correction_shuffles_the_other_sales_only_to_write_them_in_order(
    big_spark, tmp_path, out
):
    sales = [sale(n, brand_origin=generate_padding(n)) for n in range(300)]
    feed = [line(1, sale(7, price="1")), line(2, sale(300)), line(3, sales[8])]
    source = write_tables(tmp_path / "source", {RAW_SALES: sales, SALE_FEED: feed})
    for changed in ({7: "updated", 300: "inserted"}, {}):
        with measured(big_spark) as tasks:
            merged = collect_rows(
                corrections.upsert_sale_corrections(big_spark, source, out),
                "id",
                "outcome",
            )
        assert sorted(merged) == [(n, changed.get(n, "unchanged")) for n in range(301)]
        assert sum(tasks.bytes_sent) < 1.5 * len(sales) * PADDING_BYTES


def test_rebuilding_a_year_touches_no_other_years_folder(spark, awkward_dir, out):
    first = facts.rewrite_sales_year(spark, awkward_dir, out)
    folders = set(Warehouse(spark, out).folders(FACTS))
    assert sorted(folder.rpartition("=")[2] for folder in folders) == [
        str(y) for y in range(2020, 2025)
    ]
    assert_same_rows(facts.rewrite_sales_year(spark, awkward_dir, out), first)
    replaced = folders - set(Warehouse(spark, out).folders(FACTS))
    assert [folder.rpartition("/")[2] for folder in replaced] == ["sale_year=2022"]
    clearable = tuple(find_unreferenced_paths(Warehouse(spark, out), FACTS))
    assert {folder for folder in folders if folder.startswith(clearable)} == replaced


def test_the_catalog_covers_facts_in_folders_of_every_kind(spark, awkward_dir, out):
    warehouse = open_working_copy(spark, awkward_dir, out, *STORED_TABLES)
    facts.partition_facts_by_year(warehouse)
    warehouse.append(FACTS, read_table(spark, awkward_dir, FACTS))
    with begin_load(warehouse) as load:
        facts.add_facts(load, warehouse.read(RAW_SALES))
    catalog = Catalog(warehouse, prefix="mixed_")
    catalog.create_tables()
    assert_same_rows(spark.table(catalog.name(FACTS)), warehouse.read(FACTS))


def test_a_year_without_good_sales_ends_up_empty(spark, tmp_path):
    stored = [
        (1, 1, 1, 1, "5", "2022-05-05", 0, None),
        (2, 1, 1, 1, "6", "2021-05-05", 0, None),
    ]
    source = write_tables(tmp_path, {FACTS: stored, RAW_SALES: [sale(1)]})
    assert collect_rows(facts.rewrite_sales_year(spark, source)) == [
        (2021, 1, 1, Decimal(6))
    ]
