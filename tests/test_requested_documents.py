"""Single-resource requests answered with whole documents, against a plain-Python export."""

import json

import pytest

from sparklocale.plans import export

from . import brute


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_requests_get_the_whole_document(spark, data_root, size):
    data_dir = f"{data_root}/{size}"
    stored, contents = brute.latest(data_dir), {}
    expected = []
    for r in brute.rows(data_dir, "api_requests"):
        if r["endpoint"] != "resource":
            continue
        key = (r["resource_type"], r["resource_id"], locale := r["locale"] or "en")
        if locale not in contents:
            contents[locale] = {}
            for t, i, *field in brute.full_export(data_dir, locale):
                contents[locale].setdefault((t, i), []).append(field)
        asked = (r["request_id"], r["resource_type"], r["resource_id"], key in stored)
        fields = contents[locale].get(key[:2]) or [(None, None, None, None)]
        expected += [(*asked, f, v, tag) for f, v, _, tag in fields]

    def plain(value):
        return json.dumps(json.loads(value), sort_keys=True) if value and value.startswith("{") else value

    got = export.export_page_requests_by_key(spark, data_dir).collect()
    rows = [(r["request_id"], r["resource_type"], r["resource_id"], r["found"], r["field"], plain(r["value"]), r["content_type"]) for r in got]
    assert sorted(map(repr, rows)) == sorted(repr((*e[:5], plain(e[5]), e[6])) for e in expected)
    assert all(r["label"] is None for r in got if not r["found"])
