"""Linked archive files against those at hand."""

import io
import os
import zipfile

from wakeline.plans.ingest import archive_download_status


def _zip() -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a.csv", "MMSI\n1\n")
    return out.getvalue()


def test_only_missing_or_damaged_files_are_fetched(spark, scratch):
    # Made-up pages and archives; two of the archives are deliberately damaged.
    links = "".join(f'<a href="{n}.zip">' for n in ("whole", "damaged", "missing", "missing"))
    spark.createDataFrame([("http://a.example/x/index.html", links)], "page_url string, html string") \
        .write.parquet(os.path.join(scratch, "index_pages.parquet"))
    stored = [("/in/whole.zip", _zip()), ("/old/whole.zip", b"PK"), ("/in/damaged.zip", b"PK"), ("/in/unlinked.zip", b"")]
    spark.createDataFrame(stored, "path string, content binary").write.parquet(os.path.join(scratch, "archives.parquet"))
    out = os.path.join(scratch, "urls")
    found = {r.file_name: (r.status, r.urls, r.to_fetch) for r in archive_download_status(spark, scratch, out).collect()}
    url = "http://a.example/x/{}.zip".format
    assert found == {
        "whole.zip": ("stored", [url("whole")], False), "damaged.zip": ("unreadable", [url("damaged")], True),
        "missing.zip": ("missing", [url("missing")], True), "unlinked.zip": ("unreadable", [], False),
    }
    assert sorted(r.value for r in spark.read.text(out).collect()) == [url("damaged"), url("missing")]
