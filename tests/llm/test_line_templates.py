"""Lines that recur with changing fields go; copies of documents and single lines stay."""

from hustings.llm.line_templates import drop_boilerplate


def test_variable_fields_and_copies(spark, odd_texts):
    def own(i, j):
        return f"story{i} part{'abcdefgh'[j]} tells of thing{i} and place{i}"

    rows = [(i, "\n".join([own(i, 0), f"Posted by user{i} on page {i} of our forum", "", own(i, 1), "All rights reserved."])) for i in range(30)]
    copies = [(100 + i, own(99, 0) + "\n" + own(99, 1)) for i in range(40)]
    odd = [(200 + i, t) for i, t in enumerate(odd_texts[:8])]
    docs = spark.createDataFrame([(*r, "x") for r in rows + copies + odd], "doc_id long, text string, line string")
    got = drop_boilerplate(docs)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert all(texts[i] == "\n".join([own(i, 0), "", own(i, 1)]) for i in range(30))
    assert all(texts[i] == t for i, t in copies + odd)


def test_shared_lines_longer_than_all_others(spark):
    passages = [" ".join(f"{name}{k}" for k in range(60)) for name in ("terms", "privacy")]
    own = [[f"tale{i} number{j} thing{i} and place{i} of land{i}" for j in range(12)] for i in range(30)]
    rows = [(i, "\n".join([own[i][0], *passages[:1 + i % 2], *own[i][1:]])) for i in range(30)]
    copies = [(100 + i, "\n".join([*own[0][:11], f"seen by guest{i}"]).replace("tale0", "fable")) for i in range(40)]
    texts = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows + copies, "doc_id long, text string")).collect()}
    assert all(texts[i] == "\n".join(own[i]) for i in range(30))
    assert all(texts[i].startswith(t[:t.rindex("\n")]) for i, t in copies)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert len(drop_boilerplate(docs).collect()) == 3
    assert drop_boilerplate(docs.limit(0)).collect() == []
