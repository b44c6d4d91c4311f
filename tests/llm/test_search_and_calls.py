"""Exact vector search, tool-call links and the whole pipeline."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from coursecast.llm import pivot_search, tool_calls


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 7)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 6)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, rows[10][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 6), (304, [9.0])]
    docs = spark.createDataFrame(rows, "vec_id long, v array<double>").select(
        "vec_id", pivot_search.whole_numbers("v", 256).alias("vector"))
    table, width = pivot_search.pivot_table(docs)
    found = sorted(pivot_search.nearest(table, width, F.col("vec_id") % 10 == 0).collect())
    whole = {i: np.floor(256 * np.pad(v, (0, 6 - len(v)))).astype(int)
             for i, v in rows if v and None not in v and not np.isnan(v).any()}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert [tuple(r) for r in found] == sorted(expected)


def test_repeated_queries_keep_all_their_neighbours(spark):
    draw = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.integers(-50, 50, (40, 4)))]
    rows += [rows[0], (1, [9, -9, 9, -9])]
    table, width = pivot_search.pivot_table(spark.createDataFrame(rows, "vec_id long, vector array<long>"))
    found = pivot_search.nearest(table, width, F.col("vec_id") < 2).collect()
    expected = []
    for q, own in (rows[0], rows[1], rows[-1]):
        best = sorted((-int(np.dot(own, v)), i) for i, v in rows if i != q)[:5]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_calls_follow_the_ones_they_need(spark):
    # Calls and results are made up for the test.
    calls = [(1, "b", "a", "add", '{"y": 2, "x": 1}'), (1, "a", None, "add", '{"x": "1"}'),
             (1, "c", "b", "none", "{"), (1, "p", "q", "add", None), (1, "q", "p", "add", None),
             (2, "a", "missing", "add", '{"x":1}'), (2, "a", "missing", "add", '{"x":1}'),
             (None, "z", None, "add", None)]
    results = [(1, "b", "3"), (1, "b", "3"), (2, "lost", "é")]
    schema = json.dumps({"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}})
    rows = tool_calls.linked(
        spark.createDataFrame(calls, "conv_id long, call_id string, after string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame([("add", schema)], "name string, schema string")).collect()
    found = {(r.conv_id, r.call_id): r for r in rows}
    assert len(rows) == len(found) == 8
    assert [found[1, c].depth for c in "abcpq"] == [0, 1, 2, None, None]
    assert found[1, "b"].line == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"3"}'
    assert [found[k].status for k in ((1, "a"), (1, "b"), (1, "c"), (1, "p"), (2, "a"), (2, "lost"))] == [
        "invalid arguments: /x: not integer", "ok", "unknown tool", "cyclic", "no result", "no call"]


def test_schema_keywords():
    def status(value: object, schema: object) -> str:
        row = {"has_result": True, "has_call": True, "cyclic": False, "call_id": "a", "name": "add",
               "content": None, "arguments": json.dumps(value), "schema": json.dumps(schema)}
        return tool_calls._formatted(row)[0]

    either = {"type": ["string", "null"], "maxLength": 3, "pattern": "^[a$]+$"}
    for good, bad, schema in [
            (None, 1, either), ("a$a", "aaaa", either), ("a", "a\n", either), (2, 1, {"minimum": 2}),
            (1, 2, {"exclusiveMaximum": 2}), ([1], [], {"minItems": 1}),
            ("x", 1.5, {"anyOf": [{"type": "string"}, {"type": "integer"}]}),
            ({"x": 1}, {"x": "1"}, {"additionalProperties": {"type": "integer"}})]:
        assert status(good, schema) == "ok"
        assert status(bad, schema).startswith("invalid arguments: /")
    assert status({"x": 1}, {"properties": {"x": {"$ref": "#/x"}}}) == "unchecked arguments: $ref in schema"


def test_no_argument_text_ends_the_job(spark):
    # The arguments are broken on purpose for the test.
    texts = {"surrogate": '{"x": "\\ud800"}', "deep": "[" * 200_000, "deep and closed": "[" * 50_000 + "]" * 50_000,
             "nan": '{"x": NaN}', "huge": '{"x": 1e999}', "cut": '{"x"', "fine": '{"x": "\\ud83d\\ude00"}'}
    calls = spark.createDataFrame([(1, c, None, "any", t) for c, t in texts.items()],
                                  "conv_id long, call_id string, after string, name string, arguments string")
    results = spark.createDataFrame([(1, c, "done") for c in texts], "conv_id long, call_id string, content string")
    found = {r.call_id: r for r in tool_calls.linked(
        calls, results, spark.createDataFrame([("any", "{}")], "name string, schema string")).collect()}
    status = {c: r.status.removeprefix("invalid arguments: ") for c, r in found.items()}
    assert status == {"surrogate": "half a surrogate pair", "deep": "nested too deeply",
                      "deep and closed": "nested too deeply", "nan": "not JSON", "huge": "not JSON",
                      "cut": "not JSON", "fine": "ok"}
    for c, r in found.items():
        assert json.loads(r.line)["arguments"] == ({"x": "\U0001f600"} if c == "fine" else texts[c])


def test_pipeline_keeps_columns_and_odd_rows_do_not_stop_it(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "*", "1 as size", "'x' as score", "2 as virtual_slot", "3 as matches")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.schema.simpleString() == docs.schema.simpleString()
        assert stage(spark, docs.limit(0), folder).count() == 0
    shards = corpus_pipeline.sharded(spark, docs, folder)
    assert shards.count() == docs.count() and shards.where("shard is null").count() == 0


def test_near_duplicates_go_by_row_not_by_id(spark):
    # The documents are made up for the test.
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"}
    rows = [(None, "a"), (None, "b"), (7, "c"), (7, "d"), (7, "d"), (8, "d"),
            (None, "e"), (3, "e"), (2, "e"), (5, "f")]
    docs = spark.createDataFrame([(i, texts[t], t) for i, t in rows], "doc_id long, text string, key string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted((r.key, r.doc_id) for r in kept) == [
        ("a", None), ("b", None), ("c", 7), ("d", 7), ("e", 2), ("f", 5)]
