"""Landed bodies of every layout, split into records and corrupt fragments."""

import datetime as dt
import json

import duckdb
import pyarrow as pa
import pytest

from ingestkit.plans.bodies import field_presence_by_file, file_layout_detect, json_body_scan

LINES = '{"id": "a", "zip": "00501"}\n{"id": "b", "zip": "00501"}\n{"id": "c", "zip": "00501"}'
PRETTY = json.dumps({"id": "a", "zip": "00501"}, indent=2)
ARRAY = json.dumps([{"id": "a"}, {"id": "b"}, {"id": "c"}], indent=2)
SEQUENCE = "\n".join(json.dumps({"id": k, "zip": "00501"}, indent=2) for k in "abc")

# Made-up bodies with deliberate damage for the tests below.
CASES = [
    (LINES, "lines", ["a", "b", "c"], []),
    (PRETTY, "objects", ["a"], []),
    (ARRAY, "array", ["a", "b", "c"], []),
    (SEQUENCE, "objects", ["a", "b", "c"], []),
    ("", "empty", [], []),
    ("﻿  \r\n", "empty", [], []),
    ('﻿{"id": "a"}\r\n{"id": "b"}\r\n\r\n', "lines", ["a", "b"], []),
    ('{"id": "a"}\n{"id": "b", "fi', "lines", ["a"], ['{"id": "b", "fi']),
    ('{"id": "a"}\nnot json\n{"id": "c"}', "lines", ["a", "c"], ["not json"]),
    ('{"id": "a"}\n[1, 2]\n', "lines", ["a"], ["[1, 2]"]),
    ('{\n"id": "a"}\n{"id": "b",, "x": 1}\n{"id": "c"}', "objects", ["a"], ['{"id": "b",, "x": 1}\n{"id": "c"}']),
    ('[{"id": "a"},\n {"id": ', "array", ["a"], ['{"id":']),
    ('{"id": "x}{y"}', "lines", ["x}{y"], []),
    ('{"id": NaN}\n{"id": "b"}', "objects", [], ['{"id": NaN}\n{"id": "b"}']),
]


def _landed(spark, bodies):
    rows = [
        (f"s3://bucket/users/2024-01-0{i + 1}T00:00:00.000Z.json", dt.datetime(2024, 1, i + 1), len(b.encode()), b)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, size_bytes bigint, body string")


def test_jobs_on_dirty_tables(spark, odd_tables):
    scan = json_body_scan(spark, odd_tables)
    layouts = file_layout_detect(spark, odd_tables)
    assert scan.count() == layouts.groupBy().sum("records").first()[0]
    presence = field_presence_by_file(spark, odd_tables)
    assert presence.where("records > file_records").count() == 0
    # Each file's positions are 0..n-1.
    gaps = scan.groupBy("file_path").agg({"position": "max", "*": "count"}).where("`max(position)` + 1 <> `count(1)`")
    assert gaps.count() == 0


def _duck_records(con, path):
    """Records of one valid JSON file read by DuckDB's own JSON reader, or None."""
    for fmt in ("newline_delimited", "array", "unstructured"):
        try:
            got = con.execute(
                f"SELECT json_extract_string(json, '$.id') FROM read_json_objects('{path}', format='{fmt}')"
            ).fetchall()
            return [r[0] for r in got]
        except duckdb.Error:
            continue
    return None
