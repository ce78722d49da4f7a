"""Tests for downloads, using ``file:`` URLs in place of HTTP endpoints."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from feedloom.operators.catalog import flatten_catalog
from feedloom.plans import outputs
from feedloom.plans.catalog import fetch_catalog
from feedloom.plans.coverage import download_aggregates, export_catalogs
from feedloom.plans.download import download_feeds, land_received
from feedloom.sources.transports import Web
from tests.compare import assert_rows_equal, tuples
from tests.samples import MONDAY, document, document_row, frame, stored

LOCAL_TRANSPORT = Web(schemes=("file",))


@pytest.fixture
def publish(tmp_path):
    def make_file_url(name: str, content: bytes | None = None) -> str:
        if content is not None:
            (tmp_path / name).write_bytes(content)
        return (tmp_path / name).as_uri()

    return make_file_url


def read_files_recursively(path: str) -> dict[str, bytes]:
    root = Path(path.removeprefix("file:"))
    return {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }


def test_download_uses_fallback_url_and_skips_existing_unless_forced(
    spark, folder, publish
):
    resources = [
        {"id": 1, "url": publish("a", b"one"), "original_url": publish("b", b"")},
        {"id": 2, "url": publish("gone"), "original_url": publish("b")},
        {"id": 3, "url": "not an address"},
    ]
    catalog = flatten_catalog(
        stored(
            spark, "catalog_docs", [document_row(1, document(*resources, slug="town"))]
        )
    )

    def download(**options):
        return download_feeds(folder, MONDAY, catalog, LOCAL_TRANSPORT, **options).drop(
            "slug", "destfile"
        )

    failed_row = (3, False, None, None)
    assert_rows_equal(
        download(), [(1, True, "url", 3), (2, True, "original_url", 0), failed_row]
    )
    assert_rows_equal(folder.read(outputs.FAILED_DOWNLOADS, MONDAY), [(3, "town")])

    publish("a", b"newer")
    assert_rows_equal(
        download(), [(1, True, "existing", 3), (2, True, "existing", 0), failed_row]
    )
    assert_rows_equal(
        download(redownload=True),
        [(1, True, "url", 5), (2, True, "original_url", 0), failed_row],
    )
    assert read_files_recursively(f"{folder.root}/{MONDAY}") == {
        "1/gtfs.zip": b"newer",
        "2/gtfs.zip": b"",
    }


def test_file_urls_are_rejected_by_default(spark, publish):
    requests = frame(spark, "url string", [(publish("private", b"x"),)])
    assert_rows_equal(Web().ask(requests).select("answer"), [(None,)])


def test_partitions_per_host_are_capped(spark):
    portal_templates = [
        "https://portal.example/{}",
        "http://PORTAL.example:8080?id={}",
        "https://me@portal.example/a b/{}",
    ]
    urls = [
        (url.format(i),)
        for url in [*portal_templates, "https://town{}.example/gtfs.zip"]
        for i in range(100)
    ]
    requests = frame(spark, "url string", [*urls, *urls, (None,)])
    for transport in [Web(connections=32), Web(per_host=1)]:
        assignments = tuples(
            transport.lanes(requests).select("url", spark_partition_id())
        )
        assert sorted((url,) for url, _ in assignments) == sorted(urls)
        assert (
            len(
                {partition_id for url, partition_id in assignments if "town" not in url}
            )
            <= transport.per_host
        )
        assert (
            len({partition_id for url, partition_id in assignments if "town" in url})
            > 4
        )


def test_aggregate_filenames_are_sanitized_titles(spark, folder, publish):
    first_url = publish("a", b"first")
    second_url = publish("b", b"second")
    missing_url = publish("gone")
    documents = [
        document(
            {"id": 3, "url": first_url},
            {"id": 2, "url": second_url},
            {"id": 1, "url": missing_url},
            title="../Agrégat Sud",
        ),
        document({"id": 4, "url": first_url}, title="Agrégat " + "é" * 300),
        document({"id": 5, "url": first_url}, title="Ville"),
    ]
    catalog_docs = stored(
        spark, "catalog_docs", [document_row(*entry) for entry in enumerate(documents)]
    )
    export_catalogs(folder, MONDAY, catalog_docs, stored(spark, "authorities", []))
    status = download_aggregates(folder, MONDAY, LOCAL_TRANSPORT)

    assert_rows_equal(
        status,
        [("../agrégat_sud.zip", 3, 1, 2, 6), (f"agrégat_{'é' * 300}.zip", 1, 0, 4, 5)],
    )
    downloaded_files = read_files_recursively(folder.path(outputs.AGGREGATES, MONDAY))
    assert (
        len(downloaded_files) == 2
        and downloaded_files["..%2Fagrégat_sud.zip"] == b"second"
    )


def test_fetch_catalog(folder, publish):
    assert fetch_catalog(folder, MONDAY, [publish("gone")], LOCAL_TRANSPORT) is None
    documents = fetch_catalog(
        folder,
        MONDAY,
        [publish("page", json.dumps([document(8)]).encode())],
        LOCAL_TRANSPORT,
    )
    assert_rows_equal(flatten_catalog(documents, MONDAY).select("resources_id"), [(8,)])
