"""Filter orders against running every order over the documents. All texts are made up for the test."""

import re
from collections import Counter
from itertools import permutations

from fundlake.llm.filter_audit import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_every_order_equals_running_the_filters(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [long, long, long + " #", "A B C", "", None, "same " * 60, long.upper(), long.upper(), "  " * 50, long + "\n", long]
    rows = [(i if i != 11 else None, t, "web" if i % 3 else None, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, toxic string")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, None), (1, 0, 1), (3, 0, 1), (77, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {0, 1}, {1, 3}
    fails = {}
    for n, (doc, text, source, _) in enumerate(rows):
        text = text or ""
        words = WORD.findall(text)
        copy = doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, *_ in rows)
        tests = len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text)), copy
        fails[n] = (doc, source or "", {c for c, failed in zip("ABCDE", tests) if failed})
    expected, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in ("", "web"):
            left = {n for n, (_, source, _) in fails.items() if source == part}
            everyone = set(left)
            for step, letter in enumerate(order, 1):
                failing = {n for n in everyone if letter in fails[n][2]}
                gone = failing & left
                alone = sum(fails[n][2] == {letter} for n in everyone)
                redundant = len(failing - left)
                left -= gone
                shapley[part, letter] += len(gone)
                expected[part, order, step] = len(left), len(gone), redundant, alone, sum(fails[n][0] in good for n in gone), sum(fails[n][0] in toxic for n in gone)
    found = filter_audit(docs, labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == expected and len(found) == 2 * 120 * 5
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert filter_audit(docs.limit(0), labels).count() == 0
