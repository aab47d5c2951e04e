import textwrap

from ingestkit.llm.licences import TEMPLATES, licence_statements


def test_finds_the_licence_by_its_wording(spark):
    # made-up documents
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, "Licensed under the GNU General Public License version 2, see below"), (4, "Licensed under CC BY-NC 4.0."), (5, "Licensed under CC BY 4.0."),
            (6, "You need a license to drive."), (7, None), (8, ""), (9, "x " * 50_000 + "\nLicensed under the Apache License, Version 2.0."), (None, "no statement")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licence_statements(docs).collect()}
    assert found == {1: "MIT", 2: "GPL-3.0", 3: "GPL-2.0", 4: "CC-BY-NC-4.0", 5: "CC-BY-4.0", 6: None, 9: "Apache-2.0"}
    assert licence_statements(docs.limit(0)).count() == 0


def found_in(spark, texts):
    rows = licence_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[r.licence for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i] for i in range(len(texts))]


def test_statements_in_long_lines_and_several_in_one(spark):
    # made-up documents
    words = " ".join(f"word{i * i % 997}" for i in range(4_000))
    texts = [f"{words} Licensed under the Apache License, Version 2.0. {words}", "Use it under the Apache License, Version 2.0 or the MIT License, as you like.",
             f"Released under the MIT License. {words} Licensed under CC BY 4.0. {words} You need a license to drive."]
    assert found_in(spark, texts) == [["Apache-2.0"], ["Apache-2.0", "MIT"], ["MIT", "CC-BY-4.0", None]]


def test_full_texts_notices_and_tags(spark):
    # made-up files that carry real licence wordings
    wrapped = lambda text: "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(text.split()), 60))
    full = {k: TEMPLATES[k][-1] for k in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0")}
    assert found_in(spark, [wrapped(text) for text in full.values()]) == [[k] for k in full]
    texts = ["MIT License", "# SPDX-License-Identifier: MIT", "// SPDX-License-Identifier: (GPL-2.0-only OR EPL-2.0)", "GNU Affero General Public License, version 3",
             wrapped(full["MIT"].replace("AUTHORS OR COPYRIGHT HOLDERS", "CONTRIBUTORS"))]
    assert [sorted(x) for x in found_in(spark, texts)] == [["MIT"], ["MIT"], ["EPL-2.0", "GPL-2.0"], ["AGPL-3.0"], ["MIT"]]


def test_every_statement_in_the_tables_is_known(spark, tables):
    found = licence_statements(spark.read.parquet(f"{tables}/documents.parquet")).collect()
    assert len(found) > 10 and all(r.licence for r in found)
