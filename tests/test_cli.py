"""End-to-end test of the CLI commands."""

from __future__ import annotations

from tallystar.cli import main
from tests.comparison import rows
from tests.made_up import change, to_csv_bytes, make_report, write_tables


def test_pipeline_imports_csv_applies_changes_and_builds_pages(
    spark, warehouse, tmp_path, capsys
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_bytes(
        to_csv_bytes([make_report(1, n_kills=1), make_report(2, n_kills=2)])
    )
    upsert = change(1, 2, made=0, n_kills=9)
    write_tables(tmp_path, changes=[upsert], selections=[{"selection_id": 1}])

    main(["export", warehouse.root, str(landing_dir)])
    main(["import", warehouse.root, str(landing_dir)])
    main(["build", warehouse.root])
    main(["refresh", warehouse.root, str(tmp_path / "incident_changes.parquet")])
    main(["pages", warehouse.root, str(tmp_path / "slicer_selections.parquet")])
    assert rows(warehouse.read("global_page"), "n_incidents", "n_deaths") == [(2, 10)]

    (landing_dir / "b.csv").write_bytes(to_csv_bytes([make_report(3)]))
    main(["import", warehouse.root, str(landing_dir)])
    assert rows(warehouse.read("raw_reports"), "src_row_id", "last_change_id") == [
        (1, None),
        (2, 1),
        (3, None),
    ]

    capsys.readouterr()
    main(["show", warehouse.root, "country_page"])
    assert "Deadliest Terror Attack in Aland" in capsys.readouterr().out
