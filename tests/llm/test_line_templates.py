from itertools import combinations

import numpy as np

from voltbill.llm import line_pieces, line_templates

PASSAGE = " ".join(f"shared{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))


def texts(frame):
    return {(r.doc_id, r.text) for r in frame.collect()}


def test_recurring_lines_stay_in_one_document(docs):
    rows = [(k, f"own line of {w}\n\n{PASSAGE}\nlast of {w}") for k, w in enumerate(["ant", "bee", "cat", "dog"])]
    rows += [(10 + k, f"unique {w} here\nPage {k} of 9 was read {k}7 times") for k, w in enumerate(["x", "y", "z"])]
    rows += [(20, None), (21, ""), (22, "seen twice only"), (23, "seen twice only\nmore")]
    frame = docs(*rows)
    found = line_templates.drop_recurring_lines(frame)
    expected = {(k, t.replace(f"\n{PASSAGE}", "") if 0 < k < 10 else t) for k, t in rows}
    expected -= {rows[5], rows[6]}
    expected |= {(11, "unique y here"), (12, "unique z here")}
    assert texts(found) == expected
    assert found.columns == frame.columns


def test_fields_are_found_where_lines_differ(docs):
    line = "the user {} has signed in from the office today at noon"
    rows = [(k, f"only {w} one\n{line.format(w)}") for k, w in enumerate(["ann", "bob", "cem"])]
    found = line_templates.recurring_lines(docs(*rows)).collect()
    assert {r.template for r in found} == {line.format("<*>")} or {r.template for r in found} == set()
    same = "we all saw the user {} who signed in from the office today"
    rows = [(k, f"only {w} one\n{same.format(w)}") for k, w in enumerate(["ann", "bob", "cem"])]
    found = line_templates.recurring_lines(docs(*rows)).collect()
    assert {(r.doc_id, r.template, r.kept) for r in found} == {(k, same.format("<*>"), k == 0) for k in range(3)}


def test_fields_do_not_make_a_template_fit_other_lines():
    ends = ["good idea", "good plan", "bad plan", "wide river", "red house", "<*> <*>"]
    lines = [(7, k, f"this is a {end}".encode().split()) for k, end in enumerate(ends)]
    found = {key: (first, template) for key, first, template in line_templates.merge_lines(iter(lines))}
    assert found[0] == found[1] == (0, b"this is a good <*>")
    assert [found[k] for k in range(2, 6)] == [(k, b" ".join(lines[k][2])) for k in range(2, 6)]


def test_whole_copies_are_left_to_another_step(docs):
    rows = [(k, "first line of it\nsecond line of it") for k in range(5)] + [(0, "first line of it\nsecond line of it")]
    assert texts(line_templates.drop_recurring_lines(docs(*rows))) == set(rows)
    assert line_templates.drop_recurring_lines(docs()).count() == 0


def test_pages_made_of_shared_notices_are_no_copies(docs):
    """Every word of each page recurs, but no other page has them all."""
    notices = [" ".join(f"{w}{chr(97 + k)}" for k in range(12)) for w in ["ant", "bee", "cat", "dog"]]
    rows = [(k, "\n".join(pair)) for k, pair in enumerate(combinations(notices, 2))]
    kept = [rows[0][1], notices[2], notices[3], "", "", ""]
    assert texts(line_templates.drop_recurring_lines(docs(*rows))) == set(enumerate(kept))
    copies = [(10, rows[5][1]), (11, f"{rows[4][1]}\nown")]
    expected = {*enumerate(kept[:4]), rows[4], rows[5], *copies}
    assert texts(line_templates.drop_recurring_lines(docs(*rows, *copies))) == expected


def test_copies_are_found_whoever_else_uses_their_lines(docs):
    """Smaller and larger ids use each line too, one each; the words are made up."""
    words = lambda mark: " ".join(f"{mark}{chr(97 + k)}" for k in range(10))
    shared = [words(f"line{chr(97 + k)}") for k in range(12)]
    users = [(base + k, f"{line}\n{words(f'own{chr(97 + k)}{side}')}") for base, side in ((0, 'low'), (100, 'high')) for k, line in enumerate(shared)]
    copies = [(50, "\n".join(shared)), (51, "\n".join([*shared[:11], words("other")]))]
    found = dict(texts(line_templates.drop_recurring_lines(docs(*users, *copies))))
    assert found[50] == copies[0][1] and found[51] == copies[1][1]
    assert found[0] == users[0][1] and found[100] == users[12][1].split("\n")[1]


def test_a_line_repeated_in_one_document_does_not_recur(docs):
    rows = [(1, "again and again\n" * 9), (2, "something else")]
    assert texts(line_templates.drop_recurring_lines(docs(*rows))) == set(rows)


def test_passages_are_found_inside_of_lines(docs):
    """A passage pasted into long lines, at another place in each; the words are made up."""
    passage = ", ".join(" ".join(f"part{chr(97 + k)}{chr(97 + n)}" for n in range(10)) for k in range(6))
    own = lambda w, n: " ".join(f"{w}{chr(97 + k)}" for k in range(n))
    rows = [
        (k, f"{own(w, 9 + k)}, {passage}, yes, {own(w + 'x', 20 - k)}. {own(w + 'y', 12)}")
        for k, w in enumerate(["ant", "bee", "cat", "dog"])
    ]
    rows += [(9, f"{own('elk', 30)}, parta" + passage[5:70])]
    found = texts(line_templates.drop_recurring_lines(docs(*rows)))
    assert found == {(k, t.replace(f"{passage}, ", "") if 0 < k < 9 else t) for k, t in rows}


def test_passages_without_full_stops_or_commas_are_found_inside_of_lines(docs):
    """The words are made up."""
    names = ["ant", "bee", "cat", "dog"]
    own = lambda w, n: " ".join(f"{w}{chr(97 + k)}" for k in range(n))
    rows = [(k, f"{own(w, 17 + k)} {PASSAGE} {own(w + 'x', 20 - k)}") for k, w in enumerate(names)]
    found = dict(texts(line_templates.drop_recurring_lines(docs(*rows))))
    assert found[0] == rows[0][1]
    for k, w in enumerate(names[1:], 1):
        assert found[k].startswith(own(w, 17 + k)) and found[k].endswith(own(w + "x", 20 - k))
        assert found[k].count("shared") <= 20


def test_pieces_cover_all_words_and_are_cut_alike_anywhere():
    lines = [b"", b" ", b"a, b. c", b", . , " * 30, b"one, two. " * 20, b"five words and a comma, then  more. " * 5, b"no  stop at 1 \t" * 20, b"a " * 9_000]
    pieces = line_pieces.cut_texts(lines)
    found = [pieces.data[a:b].tobytes().split() for a, b in zip(pieces.start, pieces.end)]
    for k, line in enumerate(lines):
        assert [w for words, text in zip(found, pieces.text) if text == k for w in words] == line.split()
    assert [len(words) for words in found] == pieces.words.tolist()
    assert line_pieces.without(pieces, pieces.own & False, pieces.own & False, lines) == lines
    passage = PASSAGE.encode()
    one, other = (set(line_pieces.cut_texts([b"x " * n + passage + b" y" * n]).key.tolist()) for n in (30, 47))
    assert len(one & other) >= 8


def test_cuts_take_the_smallest_rank_first():
    ranks = np.random.default_rng(1).integers(0, 40, 500).astype(np.uint64)
    taken = []
    for i in np.argsort(ranks, kind="stable"):
        if all(abs(i - other) >= line_pieces.CLAUSE_WORDS for other in taken):
            taken.append(i)
    assert np.flatnonzero(line_pieces._cuts(ranks)).tolist() == sorted(taken)
