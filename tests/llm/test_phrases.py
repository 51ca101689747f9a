"""Collocations of small invented texts, compared with a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from starhouse.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words string"


def expected(rows, longest, least, most):
    """All phrases counted and scored one by one."""
    counts, total = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        chosen = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in chosen.items():
            longer = [q for q in chosen if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(found[q] >= a for q in longer):
                continue
            cuts = [(1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, text.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    # Invented texts of a few words with fixed expressions, odd white space, control characters and a word of several kilobytes.
    vocabulary = ["a", "b", "c", "ä", "New", "york", "x\x01", "a\x00", "Ünd", "naïve", "new  york city", "on\tthe other hand", "word" * 1000]
    marks = [" ", " ", " ", " ", ". ", ", ", "\n", "?", "  "]
    texts = ["".join(draw.choice(vocabulary) + draw.choice(marks) for _ in range(draw.randrange(60))) for _ in range(150)]
    made = [(i, text, draw.choice(["en", "fr", None]), "extra") for i, text in enumerate(texts)]
    return made + [made[3]] * 5 + [(None, None, "en", None), (900, "", None, None), (901, " .;\n", "xx", None), (902, "a a a a a a a a a", "fr", None)]


@pytest.mark.parametrize("longest, least, most", [(5, 4, 2000), (3, 6, 7), (2, 4, 50)])
def test_collocations_equal_a_plain_count(spark, rows, longest, least, most, monkeypatch):
    if longest == 3:
        # Cuts even these texts into slices.
        monkeypatch.setattr(phrases, "_CHARS_AT_ONCE", 50)
        monkeypatch.setattr(phrases, "_COPIED", 3)
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), longest, least, most)
    assert sorted(map(tuple, found.collect())) == expected(rows, longest, least, most)


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
