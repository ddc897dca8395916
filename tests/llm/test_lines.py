from cohortscope.llm.line_templates import drop_template_lines, line_templates, passages


def cleaned(docs, **options):
    return {r.doc_id: r for r in drop_template_lines(docs, **options).collect()}


def test_variable_fields_share_a_template():
    # made-up log lines
    a, b = (set(line_templates(f"Order number {n} was sent to {who} on Monday morning")) for n, who in ((17, "Ann"), (4, "Bo")))
    assert a & b
    assert not a & set(line_templates("Order number 17 was lost by the carrier on some road"))
    assert line_templates("too short 1") == []


def test_recurring_lines_stay_once(make_docs, prose):
    own = [prose(12) for _ in range(12)]
    texts = [f"{own[i]}\nShared by {i} people in this very forum\n{own[i]}" for i in range(12)]
    found = cleaned(make_docs(texts))
    assert found[0].text == texts[0] and found[0].n_dropped == 0
    for i in range(1, 12):
        assert found[i].text == f"{own[i]}\n{own[i]}" and (found[i].n_lines, found[i].n_dropped) == (3, 1)


def test_rare_lines_and_repeats_inside_a_document_stay(make_docs):
    texts = ["a line that nine have in common"] * 9 + ["my own line again and again\n" * 50, None, ""]
    found = cleaned(make_docs(texts))
    assert [found[i].text for i in range(12)] == texts
    assert (found[10].n_lines, found[11].n_lines) == (0, 1)


def test_repeated_rows_null_ids_and_extra_columns(make_docs):
    line = "the same line in all of them"
    docs = make_docs([line] * 12, [1, 1, None, None, *range(2, 10)]).withColumnRenamed("source", "n_lines").withColumnRenamed("lang", "row")
    found = drop_template_lines(docs).collect()
    assert len(found) == 12
    assert sorted(str(r.doc_id) for r in found if r.text == line) == ["1", "1"]
    assert found[0]["row"] == "en"
    assert drop_template_lines(docs.limit(0)).count() == 0


def test_passages_of_two_documents_stay_once(make_docs, prose):
    long, verse = prose(60), "\n".join(prose(4) for _ in range(12))
    own = [prose(30) for _ in range(5)]
    texts = [f"{own[0]}\n{long}", f"{long}\n\n{own[1]}", f"{own[2]}\n\n{verse}\n{own[3]}", f"{verse}\n{own[4]}"]
    texts += [f"Title\n\n{own[0]} and more\n\nThe end\n"] * 2
    found = cleaned(make_docs(texts))
    assert [found[i].text for i in (0, 2, 4)] == [texts[i] for i in (0, 2, 4)]
    assert (found[1].text, found[3].text) == (f"\n{own[1]}", own[4])
    assert found[5].text.strip() == ""


def test_passages_are_short_runs_that_reach_both_ends():
    spans = lambda lines: [p[:2] for p in passages(lines, min_bytes=6)]
    assert spans(["abcdef", "", "abc", "def", "x"]) == [(0, 0), (1, 3), (1, 4)]
    assert spans(["x", "abcdef"]) == [(0, 1), (1, 1)]
    assert spans(["ab", "- -", ""]) == spans([]) == []
    assert spans(["", "äöü"]) == [(0, 1)]


def test_common_short_lines_stay_once(make_docs, prose):
    own = [prose(12) for _ in range(12)]
    texts = [f"Read more\n{own[i]}\n\nPage {i}" + "\nNine only" * (i < 9) for i in range(12)]
    found = cleaned(make_docs(texts))
    assert found[0].text == texts[0]
    assert all(found[i].text == texts[i].removeprefix("Read more\n") for i in range(1, 12))


def test_lines_are_hashed_once(make_docs):
    found = drop_template_lines(make_docs(["a line that some have in common"] * 12))
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
