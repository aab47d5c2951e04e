"""Landed JSON files read by path in every layout, and the file loader job."""

import json
import os

import pytest

from ingestkit.plans.ingest import ingest_json_file
from ingestkit.session import new_work_dir

RECS = [{"id": k, "zip": "00501"} for k in "abc"]


@pytest.fixture
def folder(spark):
    path = new_work_dir(spark, "files").replace("file:", "")
    os.makedirs(path)
    # Made-up files; "broken.json" is truncated on purpose.
    files = {
        "lines.json": "\n".join(json.dumps(r) for r in RECS),
        "document.json": json.dumps(RECS[0], indent=2),
        "array.json": json.dumps(RECS, indent=2),
        "objects.json": "\n".join(json.dumps(r, indent=2) for r in RECS),
        "empty.json": "",
        "broken.json": json.dumps(RECS[0]) + "\n{\"id\": \"x\", \"zip\"",
        "2024-01-02T03:04:05.678Z.json": json.dumps(RECS[1]),
    }
    for name, text in files.items():
        with open(os.path.join(path, name), "w", encoding="utf-8") as f:
            f.write(text)
    return path


def test_file_loader_returns_count_and_checks_arguments(spark, folder):
    warehouse = new_work_dir(spark, "warehouse")
    assert ingest_json_file(spark, os.path.join(folder, "array.json"), "Users", warehouse) == 3
    with pytest.raises(ValueError, match="^Invalid arguments$"):
        ingest_json_file(spark, None, None, warehouse)
    assert ingest_json_file(spark, os.path.join(folder, "empty.json"), "Empty", warehouse) == 0
    from ingestkit.operators.keyed import KeyedTable

    assert KeyedTable(spark, f"{warehouse}/Empty").batch_ids() == []


def test_command_line_ingest_prints_count(spark, folder, capsys):
    from ingestkit.cli import main

    warehouse = new_work_dir(spark, "cli-warehouse")
    # The path arrives percent-encoded, as object keys are sent; it is decoded once.
    encoded = os.path.join(folder, "2024-01-02T03%3A04%3A05.678Z.json")
    assert main(["ingest", "--path", encoded, "--table", "Users", "--warehouse", warehouse]) == 0
    assert capsys.readouterr().out.strip() == "1"
