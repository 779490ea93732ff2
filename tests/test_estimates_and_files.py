"""The distinct-brand estimate within its allowed error, and the landing-folder manifest."""

from __future__ import annotations

import hashlib
import json
import os

from larder import jobs
from larder.plans import inventory
from larder.plans.catalog import ProductCatalog


def test_distinct_brand_estimates_stay_within_the_allowed_error(spark, sf_small):
    exact = {r.main_category_en: (r.products_cnt, r.distinct_brands_cnt)
             for r in ProductCatalog.from_folder(spark, sf_small).category_mart.collect()}
    estimates = {r.main_category_en: (r.products_cnt, r.approx_distinct_brands)
                 for r in jobs.approx_distinct_brands_per_category(spark, sf_small).collect()}
    assert set(estimates) == set(exact)
    close = 0
    for key, (products, estimate) in estimates.items():
        true_products, true_brands = exact[key]
        assert products == true_products and 1 <= estimate <= products
        close += abs(estimate - true_brands) <= max(1, 0.05 * true_brands)
    assert close >= 0.95 * len(exact)


def test_manifest_lists_hidden_marker_and_empty_files(spark, scratch):
    root = os.path.join(scratch, "landing")
    files = {
        "full/processing/p000.csv": b"code,name\n1,tea\n",
        "full/processing/_SUCCESS": b"",
        "full/.checksums": b"abc",
        "full/empty.txt": b"",
        "sample/deep/er/x.json.gz": b"\x1f\x8b not really gzip",
    }
    for rel, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as handle:
            handle.write(data)
    os.makedirs(os.path.join(root, "full", "empty_dir"))
    out = os.path.join(scratch, "manifest")
    got = {r.path: (r.size_bytes, r.sha256) for r in inventory.file_manifest(spark, root, checksum=True, output=out).collect()}
    assert got == {rel: (len(data), hashlib.sha256(data).hexdigest()) for rel, data in files.items()}
    plain = {r.path: r.sha256 for r in inventory.file_manifest(spark, root).collect()}
    assert set(plain) == set(files) and all(v is None for v in plain.values())
    records = [json.loads(line) for name in os.listdir(os.path.join(out, "records")) if name.endswith(".json")
               for line in open(os.path.join(out, "records", name))]
    assert {r["path"] for r in records} == set(files)
