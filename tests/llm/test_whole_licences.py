"""Documents that are the whole text of a licence."""

from __future__ import annotations

from importlib.resources import files

from shoplens.llm.licences import common_licences, licence_matches

HOLDER = "Copyright (c) 2020, Some One\nAll rights reserved.\n\n"  # made up for this test


def test_each_whole_licence_is_known(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files("shoplens.llm").joinpath("licence_files").iterdir()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only",
            "MPL-2.0"} <= set(texts)
    rows = [(name, HOLDER * name.startswith("BSD") + text.replace("\n", " \n")) for name, text in texts.items()]
    rows += [("Apache-2.0", texts["Apache-2.0"].partition("END OF TERMS")[0]), ("half", texts["MPL-2.0"][:8000])]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = [(r.doc_id, r.licence) for r in licence_matches(docs, common_licences(spark)).where("line IS NULL").collect()]
    assert sorted(found) == sorted((name, name) for name, _ in rows if name != "half")
