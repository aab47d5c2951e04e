"""Large JSON files, read in many splits, give the records that a sequential reader finds."""

import json
import os
import random

import pytest

from ingestkit.session import new_work_dir
from ingestkit.sources import large_files
from ingestkit.sources.large_files import balance, file_pieces

#: Made-up field values full of signs that could be taken for structure.
NASTY = ['}{', '"},{"', "\\", "\\\\", '\\"', "[[", "]}", "line\nbreak", "é水", "", "}", '{"id": "no"}', "a" * 300]


def made_up(n, seed=1):
    draw = random.Random(seed)
    return [{"id": f"u{i}", "company": draw.choice(NASTY) + draw.choice(NASTY), "city": draw.choice([None, "Oslo", draw.choice(NASTY)]),
             "tags": [{"deep": [draw.choice(NASTY), {}]}] * draw.randrange(3), "zip": draw.choice(["01", 501])} for i in range(n)]


@pytest.fixture
def small_splits(spark):
    """Cut files into splits of 700 bytes, so that records lie across boundaries."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def write(spark, text):
    folder = new_work_dir(spark, "large").replace("file:", "")
    os.makedirs(folder)
    with open(f"{folder}/2024-01-02T03:04:05.678Z.json", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def read(spark, folder, **options):
    pieces = file_pieces(spark, folder, **options)
    rows = pieces.orderBy("idx").collect()
    return [(r.id, r.company, r.city, r.zip) for r in rows if r.kind == "record"], [r.fragment for r in rows if r.kind == "corrupt"]


LAYOUTS = {
    "array": lambda r: json.dumps(r, indent=2),
    "minified array": lambda r: json.dumps(r, separators=(",", ":"), ensure_ascii=False),
    "objects": lambda r: "\n".join(json.dumps(x, indent=1) for x in r),
    "objects in one line": lambda r: "\n ".join(["{", json.dumps(r[0])[1:]]) + "".join(map(json.dumps, r[1:])),
    "lines": lambda r: "﻿\n" + "\r\n".join(map(json.dumps, r)) + "\r\n\r\n",
}


def test_splits_of_very_many_records(spark, small_splits):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    records, corrupt = read(spark, write(spark, LAYOUTS["array"](made_up(5_000))), large_bytes=1)
    assert [r[0] for r in records] == [f"u{i}" for i in range(5_000)] and corrupt == []


def test_an_array_is_read_once_for_its_brackets_and_once_for_its_records(spark, small_splits, monkeypatch):
    text, read_rows, split_rows = LAYOUTS["array"](made_up(120)), spark.sparkContext.accumulator(0), large_files.split_rows

    def counted(batches):
        for batch in batches:
            read_rows.add(len(batch))
            yield batch

    monkeypatch.setattr(large_files, "split_rows", lambda *args: (rows := split_rows(*args)).mapInArrow(counted, rows.schema))
    records, corrupt = read(spark, write(spark, text), large_bytes=1)
    assert len(records) == 120 and corrupt == []
    assert read_rows.value == 2 * (text.count("}") + 1)


@pytest.mark.parametrize("text,odd,outside,inside", [
    ("", 0, 0, 0), ('{"a": [1', 0, 2, 0), ('"', 1, 0, 0), ('{"[["}]', 0, -1, 2), ('\\"{', 0, 1, 0), ('\\\\"{', 1, 0, 1), ('é""{', 0, 1, 0)])
def test_brackets_count_by_side_of_the_quotes(text, odd, outside, inside):
    assert balance(text) == (odd, outside, inside)


def test_a_large_file_spans_many_tasks(spark, small_splits):
    folder = write(spark, LAYOUTS["lines"](made_up(200)))
    assert file_pieces(spark, folder, layout="lines").rdd.getNumPartitions() > 20


def test_broken_lines_are_kept_and_the_others_count(spark, small_splits):
    # Made-up lines, some broken on purpose.
    lines = [json.dumps(r) for r in made_up(60)]
    lines[7], lines[30], lines[59] = lines[7][:-1], "[1]", lines[59] + "}"
    for options in ({"layout": "lines"}, {"large_bytes": 1}, {}):
        records, corrupt = read(spark, write(spark, "\n".join(lines)), **options)
        assert len(records) == 57 and corrupt == [lines[7], "[1]", lines[59]]


@pytest.mark.parametrize("text,ids,corrupt", [
    ("", [], []), (" \n", [], []), ("[]", [], []), ("[\n]\n", [], []), ('[{"id": "a"}]', ["a"], []), ('[{"id": "a"}, 5, {"id": "b"}]', ["a", "b"], 1),
    ('[{"id": "a"}] [{"id": "b"}]\n', ["a", "b"], []), ('[{"id": "a"}, {"id": ', ["a"], 1), ("nothing", [], 1)])
def test_odd_documents(spark, text, ids, corrupt):
    records, fragments = read(spark, write(spark, text), large_bytes=1)
    assert [r[0] for r in records] == ids and len(fragments) == (corrupt or 0)
