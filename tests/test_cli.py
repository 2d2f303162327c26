"""Test the command-line interface."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from forecourt.cli import build_parser, main
from forecourt.jobs import JOBS
from forecourt.schema import COLORS, RAW_SALES, SALE_FEED
from forecourt.sources.warehouse import Warehouse, read_table
from tests.support import create_table_df, line, collect_rows, sale


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_option_types_and_defaults_match_job_signature():
    parse = build_parser().parse_args
    options = parse(["recommend_models", "tables", "--cutoff", "2022-07-01"])
    assert (options.cutoff, options.places) == (date(2022, 7, 1), 5)
    options = parse(["load_colors", "tables", "--strict"])
    assert (options.strict, options.loaded_at, options.output_dir) == (True, None, None)


def test_report_prints_to_stdout(spark, awkward_dir, capsys):
    main(["raw_monthly_avg_price", awkward_dir, "--year", "2020"])
    assert "|    2|2020|" in capsys.readouterr().out


def test_load_writes_to_warehouse_and_saves_result(spark, awkward_dir, out, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "load_colors",
            awkward_dir,
            "--output-dir",
            out,
            "--loaded-at",
            "2025-05-05",
            "--save-to",
            result_path,
        ]
    )
    inserted_rows = set(collect_rows(spark.read.parquet(result_path)))
    assert {created_at for *_, created_at in inserted_rows} == {datetime(2025, 5, 5)}
    assert inserted_rows < set(collect_rows(read_table(spark, out, COLORS)))


def test_strict_load_exits_with_validation_error(spark, awkward_dir):
    with pytest.raises(
        SystemExit, match="nothing was loaded: shop_colors: row 4000: name: missing"
    ):
        main(["load_colors", awkward_dir, "--strict"])


def test_inbox_is_ingested_incrementally_then_compacted(
    spark, empty_dir, out, tmp_path
):
    inbox_dir = str(tmp_path / "inbox")
    for sale_id in (1, 2):
        create_table_df(spark, SALE_FEED, [line(sale_id, sale(sale_id))]).write.mode(
            "append"
        ).parquet(inbox_dir)
        main(
            ["stream_land_sales", empty_dir, "--output-dir", out, "--inbox", inbox_dir]
        )
    main(["compact_tables", empty_dir, "--output-dir", out])
    assert len(Warehouse(spark, out).folders(RAW_SALES)) == 1
    assert sorted(collect_rows(read_table(spark, out, RAW_SALES), "id")) == [(1,), (2,)]
