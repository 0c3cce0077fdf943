"""Import rules on a few hand-built documents and items.

The documents and translation items below are made up for the test; the declarations
are the real ``field_specs`` table.
"""

import datetime as dt
import json

import pytest

from sparklocale.operators import imports as im
from sparklocale.plans import imports

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _schema(spark, src, table):
    return spark.read.parquet(f"{src}/{table}.parquet").schema


def _post(pid, locale, title, slug, layout=None, content=None):
    return {
        "post_id": pid, "locale": locale, "title": title, "slug": slug, "content": content, "external_url": None,
        "og_image": None, "meta_description": None, "internal_notes": "n", "seo": None, "layout": layout,
        "hero_image": None, "category_id": None, "related_ids": [], "status": "published", "updated_at": T0,
    }


def _product(pid, locale, name, variants=None):
    return {"product_id": pid, "locale": locale, "name": name, "sku": f"SKU{pid}", "brand": "b", "price": 1.0,
            "variants": variants, "specs": None, "updated_at": T0}


def _item(batch, idx, body):
    return {"batch_id": batch, "item_index": idx, "received_at": T0 + dt.timedelta(hours=batch), "body": json.dumps(body)}


@pytest.fixture(scope="module")
def data(spark, data_root, tmp_path_factory):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path_factory.mktemp("import-rules"))
    spark.read.parquet(f"{src}/field_specs.parquet").write.parquet(f"{out}/field_specs.parquet")
    for t in ("categories", "site_globals"):
        spark.read.parquet(f"{src}/{t}.parquet").limit(0).write.parquet(f"{out}/{t}.parquet")
    hero = {"id": "b1", "block_type": "hero", "block_name": None, "heading": "Hello", "subheading": "Sub", "message": None, "cta_label": "Go", "image_id": None}
    posts = [
        _post(1, "en", "First post", "first", layout=[hero], content='{"root":{"children":[{"text":"Body"}]}}'),
        _post(1, "fr", "Premier", "premier"),
        _post(2, "en", "Second post", "second"),
        _post(3, "en", "Third post", "third"),
    ]
    spark.createDataFrame(posts, _schema(spark, src, "posts")).write.parquet(f"{out}/posts.parquet")
    products = [_product(10, "en", "Lamp"), _product(11, "en", "Desk"), _product(12, "en", "Chair"), _product(12, "fr", "Chaise")]
    spark.createDataFrame(products, _schema(spark, src, "products")).write.parquet(f"{out}/products.parquet")
    items = [
        # post 1 to fr: sends only the title, so the layout is seeded from the source
        _item(1, 0, {"type": "posts", "id": "1", "sourceLocale": "en", "targetLocale": "fr", "data": {"title": "Premier article"}}),
        # post 2 to fr twice in one batch: the last write stands
        _item(1, 1, {"type": "posts", "id": 2, "targetLocale": "fr", "data": {"title": "Deuxieme v1", "slug": "deux"}}),
        _item(1, 2, {"type": "posts", "id": "2", "targetLocale": "fr", "data": {"title": "Deuxieme v2"}}),
        # title below its minimum length fails the item
        _item(1, 3, {"type": "posts", "id": "3", "targetLocale": "fr", "data": {"title": "Tr"}}),
        # product 10 and 11 both claim "Lampe" in one batch: the first claim wins
        _item(2, 0, {"type": "products", "id": "10", "targetLocale": "fr", "data": {"name": "Lampe"}}),
        _item(2, 1, {"type": "products", "id": "11", "targetLocale": "fr", "data": {"name": "Lampe"}}),
        # product 10 claims a name stored for product 12 in fr
        _item(3, 0, {"type": "products", "id": "10", "targetLocale": "fr", "data": {"name": "Chaise"}}),
        # odd items: not an object, unknown type, missing document, only unknown fields
        {"batch_id": 4, "item_index": 0, "received_at": T0, "body": "[1, 2]"},
        _item(4, 1, {"type": "tags", "id": "1", "targetLocale": "fr", "data": {"name": "x"}}),
        _item(4, 2, {"type": "posts", "id": "99", "targetLocale": "fr", "data": {"title": "x"}}),
        _item(4, 3, {"type": "posts", "id": "1", "targetLocale": "de", "data": {"internal_notes": "x"}}),
    ]
    spark.createDataFrame(items, "batch_id long, item_index int, received_at timestamp, body string").write.parquet(f"{out}/import_items.parquet")
    return out


def _by_item(df, *cols):
    return {(r["batch_id"], r["item_index"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_report_codes(spark, data):
    got = _by_item(imports.import_report(spark, data), "status", "error_code", "n_accepted", "n_dropped")
    assert got == {
        (1, 0): ("success", None, 1, 0),
        (1, 1): ("success", None, 2, 0),
        (1, 2): ("success", None, 1, 0),
        (1, 3): ("error", "constraint_failed", None, 0),
        (2, 0): ("success", None, 1, 0),
        (2, 1): ("error", "all_fields_collided", None, 1),
        (3, 0): ("error", "all_fields_collided", None, 1),
        (4, 0): ("error", "not_an_object", None, 0),
        (4, 1): ("error", "unknown_type", None, 0),
        (4, 2): ("error", "document_not_found", None, 0),
        (4, 3): ("error", "no_known_fields", None, 0),
    }


def test_seeding_collisions_and_last_write(spark, data):
    seeded = {(r["batch_id"], r["item_index"], r["field"]): r["kind"] for r in imports.seeded_fields(spark, data).collect()}
    assert seeded[(1, 0, "layout")] == "container"
    assert (1, 0, "title") not in seeded
    coll = {(r["batch_id"], r["item_index"], r["field"]): r["holder_id"] for r in imports.unique_collisions(spark, data).collect()}
    assert coll == {(2, 1, "name"): None, (3, 0, "name"): "12"}
    merged = {(r["post_id"], r["locale"]): (r["title"], r["slug"]) for r in imports.merge_scalar_translations(spark, data).collect()}
    assert merged == {(1, "fr"): ("Premier article", "premier"), (2, "fr"): ("Deuxieme v2", "deux")}


def test_diffs_hold_previous_target_values(spark, data):
    diffs = {(r["batch_id"], r["item_index"], r["field"]): r["previous_value"] for r in imports.translation_diffs(spark, data).collect()}
    assert diffs == {(1, 0, "title"): "Premier"}


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sent_pointer_maps_are_parsed_once(spark, data):
    p = imports.prepared(spark, data)
    layout = im.updates_of_type(spark, p.layout, p.spec, p.spec["posts"], p.valid).select("n_layout")
    assert _plan(layout).count("from_json") == 1


def test_outputs_of_a_written_import_share_its_field_rows(spark, data):
    p = imports.prepared(spark, data)
    once, anew = imports.run_import(p, write_all=True), imports.run_import(p)
    for output in ("writes", "diffs"):
        assert "inline(" in _plan(getattr(anew, output))  # one row per field, made from the whole update
        assert "inline(" not in _plan(getattr(once, output))
        assert sorted(getattr(once, output).collect(), key=str) == sorted(getattr(anew, output).collect(), key=str) != []
