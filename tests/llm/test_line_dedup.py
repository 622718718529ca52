"""Boilerplate removal against a plain-Python reading of the rule."""

from collections import defaultdict

from ratepanel.llm.line_dedup import without_boilerplate


def test_spread_lines_keep_their_first_occurrence(spark):
    wide, four, many = "a line on many sites of the web", "a line on exactly four sites", "a line repeated on one site"
    rows = [(i, f"own text of number {i} here\n  {wide}\nshort\n", f"s{i % 60}", i) for i in range(300)]
    rows += [(400 + i, f"{four}\n{four}", f"s{i}", 0) for i in range(4)] + [(500 + i, many, "s1", 0) for i in range(40)]
    rows += [(550 + i, f"line with another ending{end}\nnext {i}", f"s{i}", 0) for i, end in enumerate(["", "\r", "\t", " \r"] * 2)]
    rows += [(600, None, "s1", 0), (601, "", None, 0), (None, wide, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines int")
    for min_sites in (4, 5, 60, 62):
        sites, first = defaultdict(set), {}
        for doc_id, text, source, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
            for n, line in enumerate((text or "").split("\n")):
                if line.strip():
                    sites[line.strip(" \t\r")].add(source)
                    first.setdefault(line.strip(" \t\r"), (doc_id, n))
        want = {}
        for doc_id, text, *_ in rows:
            want[doc_id] = None if text is None else "\n".join(
                line for n, line in enumerate(text.split("\n"))
                if len(sites[line.strip(" \t\r")]) < min_sites or first[line.strip(" \t\r")] == (doc_id, n))
        got = {r.doc.doc_id: r.text for r in without_boilerplate(docs, min_sites).collect()}
        assert got == want
    assert without_boilerplate(docs.limit(0)).count() == 0
