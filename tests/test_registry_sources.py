"""Registry listings over a key-value export read from JSON lines.

The export lines are made up for the test: missing ids, empty ids, numeric
ids, missing flags and a repeated item.
"""

from __future__ import annotations

import os

from cloudtally import session
from cloudtally.sources import registry
from tests.builders import registry as make_registry

LINES = [
    '{"Item": {"model_id": {"S": "t1"}, "is_enrolled": {"BOOL": true}}}',
    '{"Item": {"model_id": {"S": "t1"}, "is_enrolled": {"BOOL": true}}}',
    '{"Item": {"model_id": {"S": "t2"}, "is_enrolled": {"BOOL": false}, "note": {"S": "paused"}}}',
    '{"Item": {"is_enrolled": {"BOOL": true}}}',
    '{"Item": {"model_id": {"S": ""}, "is_enrolled": {"BOOL": true}}}',
    '{"Item": {"model_id": {"N": "22"}, "is_enrolled": {"BOOL": true}}}',
    '{"Item": {"model_id": {"S": "t3 "}}}',
    '{"Item": {"model_id": {"S": "t9"}, "is_enrolled"',  # made up: a line cut off mid-object
]


def _export(spark):
    path = session.scratch_path(spark, "test-export", "registry")
    local = path.removeprefix("file:")
    os.makedirs(local)
    with open(os.path.join(local, "part-0.json"), "w") as f:
        f.write("\n".join(LINES) + "\n")
    return registry.read_kv_export(spark, path)


def test_kv_listings(spark):
    items = _export(spark)
    assert items.count() == len(LINES)
    all_ids = sorted((r.model_id, r.id_count) for r in registry.kv_all_tenants(items).collect())
    assert all_ids == [("t1", 4), ("t1", 4), ("t2", 4), ("t3 ", 4)]  # the broken line yields no id
    enrolled = sorted((r.model_id, r.id_count) for r in registry.kv_enrolled_tenants(items).collect())
    assert enrolled == [("t1", 2), ("t1", 2)]
    assert [r.modelid for r in registry.kv_enrolled_ids(items).collect()] == ["t1"]
    assert registry.peek(items).count() == 1


def test_relational_listing_keeps_duplicates_and_enrolled_ids_do_not(spark):
    reg = make_registry(spark, [("t1", True), ("t1", True), ("t2", False), ("t3", None), ("", True), ("t4 ", True)])
    assert sorted(r.model_id for r in registry.enrolled_tenants(reg).collect()) == ["", "t1", "t1", "t4 "]
    assert sorted(r.modelid for r in registry.enrolled_ids(reg).collect()) == ["t1", "t4 "]
