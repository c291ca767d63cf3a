"""Recurring templates go, document copies and ordinary lines stay."""

from __future__ import annotations

import random

from branchwise.llm import lines

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, leaf string, key string"


def test_boilerplate_goes_and_copies_stay(spark):
    # Made-up texts: unlike bodies under a notice with a date and a user name.
    names = ["ann", "bob", "cy"]
    body = [f"alpha{i} beta{i * i} runs over the hill\nand w{i} sleeps under a tree today" for i in range(40)]
    body = [b.translate(str.maketrans("0123456789", "qwertyuiop")) for b in body]
    rows = [(i, f"Posted on the {i} of May {i + 1990} by {names[i % 3]}\n{b}\nAll rights reserved.", "en", "s", 1, "own", "own")
            for i, b in enumerate(body)]
    copy = "one line of a copied text\nanother line of this copied text\nits last line is here"
    rows += [(100 + i, copy, "en", "s", len(copy), "own", "own") for i in range(50)]
    odd = [(200, None, None, None, None, None, None), (201, "", None, None, 0, None, None), (None, "\n \n", None, None, 3, None, None),
           (202, "All rights reserved.", None, None, 20, None, None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    out = lines.drop_boilerplate(docs)
    assert out.schema.simpleString() == docs.schema.simpleString()
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(rows) + len(odd)
    for i, b in enumerate(body):
        assert (got[i].text, got[i].n_chars) == (b, len(b))
    assert all(got[100 + i].text == copy for i in range(50))
    assert [got[k].text for k in (200, 201, None, 202)] == [None, "", "\n \n", ""]


def letters(i):
    return str(i).translate(str.maketrans("0123456789", "qwertyuiop"))


def test_notices_go_whatever_stands_next_to_them(spark):
    # Made-up texts: a notice between blank lines and a footer of three lines, always alike.
    body = [f"{letters(i)} went over the hill to look at the {letters(i * 7)} there\n{letters(i + 50)} slept under a tree until the evening" for i in range(60)]
    notice, footer = "This page uses cookies.", "All rights reserved.\nContact us by mail.\nBack to the top"
    rows = [(i, f"{b}\n\n{notice}\n\n{letters(i + 500)} ends the page with a last word\n{footer}", "en", "s", 1, "own", "own") for i, b in enumerate(body)]
    # Copies of one text with a changed line each keep their text.
    copied = [f"the {w} of the copied text is a line that stays" for w in ("start", "middle", "rest", "last part", "end")]
    copies = ["\n".join([*copied, f"{letters(i)} changed this"]) for i in range(60)]
    rows += [(100 + i, c, "en", "s", 1, "own", "own") for i, c in enumerate(copies)]
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: f"{b}\n\n\n{letters(i + 500)} ends the page with a last word" for i, b in enumerate(body)} | {100 + i: c for i, c in enumerate(copies)}


def test_short_lines_go_and_blank_ones_stay(spark):
    body = [f"{letters(i)} went over the hill to look at the {letters(i * 7)} there" for i in range(40)]
    rows = [(i, f"Menu\n\t\r\n{b}\nRead more", "en", "s", 1, "own", "own") for i, b in enumerate(body)]
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: f"\t\r\n{b}" for i, b in enumerate(body)}


def test_source_code_keeps_its_lines(spark):
    # Made-up functions under a licence line, alike but for their names and three lines.
    code = """#include <stdio.h>

int {0}(int n)
{{
    int total = 0;
    char *{0}_names[] = {{"{0}_{1}_first", "{1}_{0}_second", "{0}_and_{1}"}};
    {0}_prepare({0}_names, {1}_size, {0}_{1}_flags, {1}_{0}_limit);
    for (int i = 0; i < n; i++) {{
        if (i == {0}_{1}) {{
            total += {1}_of_{0}(i);
        }}
        else
        {{
            total--;
        }}
    }}
    return 0;
}}"""
    rows = [(i, "Licensed under the Apache License, Version 2.0.\n" + code.format(letters(i), letters(i * 31)), "en", "s", 1, "own", "own") for i in range(60)]
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: code.format(letters(i), letters(i * 31)) for i in range(60)}


def proven(hits, last):
    """The places that go, by plain loops; ``hits`` is the kind of line at each recurring place."""
    gone = set()
    for at in hits:
        if hits[at] == lines.OTHER:
            continue
        low = high = at
        while hits.get(low - 1, lines.OTHER) != lines.OTHER:
            low -= 1
        while hits.get(high + 1, lines.OTHER) != lines.OTHER:
            high += 1
        if low == 0 or high == last or lines.NOTICE in [hits[i] for i in range(low, high + 1)]:
            gone.add(at)
    return gone | {at for at in hits if at - 1 in gone and at + 1 in gone}


def test_proof_equals_plain_loops(spark):
    rng = random.Random(5)
    texts = {}
    for key in range(400):
        size = rng.randrange(1, 14)
        texts[key] = ({i: rng.choice([lines.NOTICE, lines.ENTRY, lines.ENTRY, lines.OTHER]) for i in range(size) if rng.random() < 0.7}, size - 1)
    rows = [(key, at, at, last, kind) for key, (hits, last) in texts.items() for at, kind in hits.items()]
    table = spark.createDataFrame(rows, "key int, number int, place int, last int, kind int")
    got = {(r.key, r.place) for r in lines._proven(table).collect()}
    assert got == {(key, at) for key, (hits, last) in texts.items() for at in proven(hits, last)}


def test_no_documents(spark):
    assert lines.drop_boilerplate(spark.createDataFrame([], DOCS)).count() == 0
