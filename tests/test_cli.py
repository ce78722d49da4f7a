import json
from unittest import mock

import pyarrow.parquet as pq
import pytest

from feedloom.cli import main
from feedloom.sources import versions
from feedloom.streaming.catalog import CurrentResources
from tests.samples import (
    MONDAY,
    TOWN_FEED,
    archive_row,
    make_arrow_table,
    document,
    document_row,
    write_tables,
    make_zip,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def dated(tmp_path):
    return ["--data-dir", str(tmp_path), "--date", "2026-06-01"]


@pytest.fixture
def offline_catalog(tmp_path):
    (tmp_path / "catalog.json").write_text(
        json.dumps([document(101, title="Agrégat de Bretagne")])
    )
    return ["--offline", "--catalog-pages", str(tmp_path / "catalog.json")]


def test_run_and_report_on_manually_added_archive(
    tmp_path, dated, offline_catalog, capsys
):
    with pytest.raises(SystemExit, match="Run the main job"):
        main(["report", *dated])
    (tmp_path / "2026-06-01/101").mkdir(parents=True)
    (tmp_path / "2026-06-01/101/gtfs.zip").write_bytes(make_zip(TOWN_FEED))
    main(["run", "--batches", "2", *dated, *offline_catalog])
    main(["report", *dated])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|success|1|6|5|" in output and "1resources" in output
    assert pq.read_table(tmp_path / "consolidated/stop_times").num_rows == 12


def test_expire_lists_obsolete_directories_from_previous_runs(spark, folder, capsys):
    with mock.patch.object(versions, "_made", set()):
        for n_rows in (1, 2):
            folder.save("numbers", MONDAY, spark.range(n_rows))
    obsolete_paths = folder.versions(MONDAY).version(0).paths("numbers")
    main(["expire", "--data-dir", folder.root, "--keep-versions", "1"])
    assert capsys.readouterr().out.splitlines() == obsolete_paths
    assert folder.versions(MONDAY).numbers() == range(1, 2)


def test_release(tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path / "tables",
        {"feed_archives": [archive_row(1, "101", make_zip(TOWN_FEED))]},
    )
    main(["release", "--tables", tables_dir, "--data-dir", str(tmp_path)])
    assert "Version 1 is current" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "releases/stop_times").num_rows == 12


def test_audit(tmp_path, dated, offline_catalog):
    (tmp_path / "registry.csv").write_text(
        "siren,aom_name,region_name,region_code\n001,Ville,Bretagne,53\n"
    )
    main(
        [
            "audit",
            *dated,
            *offline_catalog,
            "--registry",
            str(tmp_path / "registry.csv"),
        ]
    )
    part_files = tmp_path.glob("missing_authorities_csv/*/*/*.csv")
    lines = {
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    }
    assert lines == {
        "aom_manquante,siren,région,agregat",
        "Ville,001,Bretagne,Agrégat de Bretagne",
    }


def test_stream(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("catalog_docs", [document_row(1, document(5, 6))]),
        tmp_path / "inbox/1.parquet",
    )
    main(
        [
            "stream",
            "catalog",
            "--inbox",
            str(tmp_path / "inbox"),
            "--target",
            str(tmp_path / "saved"),
        ]
    )
    assert CurrentResources(spark, str(tmp_path / "saved")).read().count() == 2


def test_query_accepts_date_option(tables_dir, tmp_path):
    for day in ["2026-06-01", "1900-01-01"]:
        main(
            [
                "query",
                "active_services",
                "--tables",
                tables_dir,
                "--date",
                day,
                "--output",
                str(tmp_path / day),
            ]
        )
    assert (
        pq.read_table(tmp_path / "2026-06-01").num_rows
        > pq.read_table(tmp_path / "1900-01-01").num_rows
    )


def test_queries_lists_each_query_with_description(capsys):
    main(["queries"])
    output = capsys.readouterr().out
    assert "national_stops: The national table" in output and ": None" not in output
