"""Document collections: scans, filters, projections, sorts and replacement."""

from __future__ import annotations

import json
import os

import pytest

from starflow.sources.documents import DocumentStore, find


def _store(spark, tmp_path):
    # Documents with missing and nested fields.
    docs = [
        {"id": 1, "rate": 35.0, "size": 10, "extra": {"k": 1}},
        {"id": 2, "rate": 10.0, "size": 0},
        {"id": 3, "size": 5, "extra": {"k": 2}},
        {"id": 4, "rate": 50.0, "size": 7, "unemployment": 0.1},
    ]
    src = os.path.join(tmp_path, "in")
    os.makedirs(src)
    with open(os.path.join(src, "docs.json"), "w") as out:
        json.dump(docs, out, indent=2)
    store = DocumentStore(spark, os.path.join(tmp_path, "collections"))
    store.replace_collections({"areas": src})
    return store


def test_each_argument_takes_effect_alone(spark, tmp_path):
    coll = _store(spark, tmp_path).read("areas")
    assert sorted(r.id for r in find(coll, conditions={"rate": {"$gte": 30}}).collect()) == [1, 4]
    assert find(coll, projection={"id": 1, "missing": 1}).columns == ["id", "missing"]
    assert [r.id for r in find(coll, sort=[("rate", -1), ("id", 1)]).collect()] == [4, 1, 2, 3]
    assert [r.id for r in find(coll, sort=[("rate", 1)]).collect()][0] == 3


def test_missing_fields_fail_comparisons_and_match_ne(spark, tmp_path):
    coll = _store(spark, tmp_path).read("areas")
    assert sorted(r.id for r in find(coll, {"rate": {"$lt": 100}}).collect()) == [1, 2, 4]
    assert sorted(r.id for r in find(coll, {"rate": {"$ne": 10.0}}).collect()) == [1, 3, 4]
    assert sorted(r.id for r in find(coll, {"nothing": {"$exists": False}}).collect()) == [1, 2, 3, 4]
    assert sorted(r.id for r in find(coll, {"unemployment": {"$exists": True}}).collect()) == [4]
    assert sorted(r.id for r in find(coll, {"extra.k": 2}).collect()) == [3]
    assert sorted(r.id for r in find(coll, {"$or": [{"id": 1}, {"size": {"$in": [5, 7]}}]}).collect()) == [1, 3, 4]


def test_unknown_operator_raises(spark, tmp_path):
    coll = _store(spark, tmp_path).read("areas")
    with pytest.raises(ValueError):
        find(coll, {"rate": {"$regex": "x"}})


def test_replace_is_idempotent_and_missing_file_changes_nothing(spark, tmp_path):
    store = _store(spark, tmp_path)
    src = os.path.join(tmp_path, "in")
    counts = {r.collection: r.documents for r in store.replace_collections({"areas": src}).collect()}
    assert counts == {"areas": 4}
    with pytest.raises(FileNotFoundError):
        store.replace_collections({"areas": src, "other": os.path.join(tmp_path, "absent.json")})
    assert store.read("areas").count() == 4
    assert store.replace_collections({}).count() == 0
