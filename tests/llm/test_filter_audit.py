"""Filter interactions compared with applying every order of the filters, document by document."""

import re
from itertools import permutations

from sharelens.llm.filter_audit import COUNTS, audit_filters

LONG = " ".join(f"word{i}" for i in range(120))
SCHEMA = "doc_id bigint, text string, lang string, quality int"  # labels have a column of that name too
DOCS = [
    (1, LONG, "en", 0), (2, LONG, "en", 0), (3, LONG, "de", 0), (4, LONG.upper(), "en", 0), (5, "short # text", "en", 0),
    (6, None, None, 0), (7, "", "", 0), (8, "  ÉÉÉ same same", "de", 0), (9, LONG + " $5 " * 40, "de", 0),
    (10, "word " * 50_000, "en", 0), (None, LONG, "en", 0), (12, "twice", "en", 0), (12, "twice", "en", 0),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 1, None), (5, None, 1), (6, 1, 0), (8, 1, 1), (8, 0, 0), (99, 1, 1)]


def brute_force(docs, labels):
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    seen, rows = set(), []
    for id, text, lang, _ in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        rows.append((lang or "", "".join(f for f in fails if fails[f]), id in good, id in toxic))
    result, removed_by = {}, {}
    for part in {row[0] for row in rows}:
        for order in permutations("ABCDE"):
            left = [row for row in rows if row[0] == part]
            own = list(left)
            for step, letter in enumerate(order, 1):
                out = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                failing = sum(letter in row[1] for row in own)
                earlier = failing - len(out)
                result[part, "".join(order), step] = (
                    len(left), len(out), earlier, sum(row[1] == letter for row in own), sum(row[2] for row in out), sum(row[3] for row in out)
                )
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(out)
    return {key: (*counts, removed_by[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def test_steps_equal_filters_applied_one_by_one(spark):
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    rows = audit_filters(spark.createDataFrame(DOCS, SCHEMA), labels).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in (*COUNTS, "shapley")) for r in rows}
    assert len(rows) == len(found) == 3 * 600
    assert found == brute_force(DOCS, LABELS)
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).count() == 0
