"""License notices whole, altered, at the edges, and in odd rows."""

from hustings.llm.licenses import NOTICES, TEXTS, common_licenses, find_notices


def test_places_and_coverage(spark, odd_texts):
    docs = spark.createDataFrame([
        (1, "some text " + NOTICES["GPL-3.0"].upper() + " and more"),
        (2, "This work is hereby licensed under the GNU General Public License, version 2."),
        (3, "All rights reserved."), (4, "the GNU tools"), (5, None), *((10 + i, t) for i, t in enumerate(odd_texts[:40]))], "doc_id long, text string")
    got = {(r.doc_id, r.license): (round(r.coverage, 2), r.first_word, r.end_word) for r in find_notices(docs, NOTICES).collect()}
    assert got == {(1, "GPL-3.0"): (1.0, 2, 14), (2, "GPL-3.0"): (0.92, 0, 12), (3, "Proprietary"): (1.0, 0, 3)}
    assert find_notices(docs.limit(0), NOTICES).collect() == []


def test_texts_headers_and_punctuation(spark):
    texts = sorted(TEXTS.glob("*.txt"))
    rows = [(i, "Copyright 2020 Jo Doe\n" + "".join(f"# {line}\n" for line in f.read_text().splitlines()) + "import os") for i, f in enumerate(texts)]
    short = {"All rights reserved": "Proprietary", "(All rights reserved)": "Proprietary", "licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
             "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "Released under the BSD 3-Clause License": "BSD-3-Clause"}
    docs = spark.createDataFrame(rows + [(100 + i, t) for i, t in enumerate(short)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.coverage) for r in find_notices(docs, common_licenses()).collect())
    assert got == [*((i, f.stem.rpartition(".")[0], 1.0) for i, f in enumerate(texts)), *((100 + i, n, 1.0) for i, n in enumerate(short.values()))]
