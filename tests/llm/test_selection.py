"""Benchmark passages, languages, grades and personal data."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, language, pii, quality

RNG = random.Random(11)
WORDS = [f"w{i}" for i in range(3000)]


def _text(n: int) -> list[str]:
    return [RNG.choice(WORDS) for _ in range(n)]


def test_benchmark_passages(spark):
    items = [_text(n) for n in (3, 14, 20, 36, 58, 300)]
    docs, expected = [], set()
    for i, item in enumerate(items):
        docs.append((i, " ".join(_text(50) + item + _text(50))))
        changed = item[:-1] + ["other"]  # one word at the end: most shingles stay
        docs.append((100 + i, " ".join(_text(9) + changed + _text(9)).upper().replace(" ", ", ")))
        docs.append((200 + i, " ".join(_text(30) + item[: len(item) // 2] + _text(30))))
        expected |= {(i, i)} | ({(100 + i, i)} if len(item) >= 14 else set())
    docs += [(300, None), (301, ""), (302, "?"), (303, "q" * 100_000)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None), (None, "a b")],
                                      "item_id long, text string")
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    hits = decontaminate.find_benchmark_passages(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in hits} == expected
    first = next(r for r in hits if r.doc_id == 3)
    assert (first.similarity, first.first_word, first.n_words) == (1.0, 50, 36)
    left = decontaminate.drop_contaminated(table, benchmark)
    assert left.columns == table.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _ in docs} - {i for i, _ in expected}
    assert decontaminate.find_benchmark_passages(table, benchmark.limit(0)).count() == 0
    assert decontaminate.find_benchmark_passages(table.limit(0), benchmark).count() == 0


def test_contaminated_rows_go_whatever_their_id(spark, monkeypatch):
    """Invented rows without id or with a repeated one; one item per pass over them."""
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 1)
    first, second, clean = (" ".join(_text(40)) for _ in range(3))
    table = spark.createDataFrame([(None, first), (None, clean), (1, second), (1, clean), (2, None)],
                                  "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, first), (2, second)], "item_id long, text string")
    left = decontaminate.drop_contaminated(table, benchmark).collect()
    assert {tuple(r) for r in left} == {(None, clean), (1, clean), (2, None)} and len(left) == 3
    assert decontaminate.find_benchmark_passages(table, benchmark).count() == 2


def test_documents_shorter_than_an_item(spark):
    """Invented texts: most of an item, and nothing else."""
    items = [_text(n) for n in (20, 51, 120)]
    docs = [(10 * i + k, " ".join(x)) for i, item in enumerate(items)
            for k, x in enumerate((item[:-2], item[2:], item[: len(item) // 2]))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    hits = {(r.doc_id, r.item_id): r for r in decontaminate.find_benchmark_passages(table, benchmark).collect()}
    assert set(hits) == {(10 * i + k, i) for i in range(3) for k in (0, 1)}
    assert hits[10, 1].similarity == 45 / 47 and (hits[10, 1].first_word, hits[10, 1].n_words) == (0, 49)


def test_long_items_with_one_edited_passage(spark):
    """Invented texts: 17 other words in an item leave a similarity of 0.806, 18 leave 0.798."""
    items = [_text(200) for _ in range(60)]
    docs = [(100 * (n - 17) + i, " ".join(_text(40) + x[: 5 + 2 * i] + _text(n) + x[5 + n + 2 * i :] + _text(40)))
            for n in (17, 18) for i, x in enumerate(items)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    hits = decontaminate.find_benchmark_passages(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in hits} == {(i, i) for i in range(60)}
    assert {r.similarity for r in hits} == {175 / 217}


def test_every_fingerprint_within_the_radius_is_found():
    _, words = decontaminate.read_items([(i, " ".join(_text(30))) for i in range(50)])
    prints = decontaminate.build_index(words)[30]
    rng = np.random.default_rng(1)
    for _ in range(300):
        flips = rng.choice(64, decontaminate.RADIUS, replace=False).astype(np.uint64)
        changed = prints.values[7:8] ^ np.bitwise_or.reduce(np.uint64(1) << flips)
        assert 7 in prints.within_radius(changed)[1]


def test_a_window_meets_few_of_many_items():
    """Of 10,000 invented items, a window is compared with less than one in 500."""
    _, words = decontaminate.read_items([(i, " ".join(_text(30))) for i in range(10_000)])
    prints = decontaminate.build_index(words)[30]
    values = np.random.default_rng(2).integers(0, 1 << 16, (1000, decontaminate.BLOCKS))
    met = sum(np.diff(prints.first[b])[values[:, b]].sum() for b in range(decontaminate.BLOCKS))
    assert 0 < met / 1000 < 10_000 / 500


def _similarity(a: list[str], b: list[str]) -> float:
    left, right = (Counter(tuple(x[i : i + 5]) for i in range(len(x) - 4)) for x in (a, b))
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize("size", [20, 59, 110, 200, 400])
def test_fingerprints_find_edited_items(spark, size):
    """Invented items with as many scattered edits as a match can have: 0.9 found at least, with ``exact`` all."""
    items, docs = [_text(size) for _ in range(50)], []
    for i, item in enumerate(items):
        text, tail = list(item), _text(20)
        for at in RNG.sample(range(size), size):
            changed = [*text[:at], *RNG.choice([[], ["x"], ["x", *text[at : at + 1]]]), *text[at + 1 :]]
            if _similarity(item, (changed + tail)[:size]) >= 0.8:
                text = changed
        docs.append((i, " ".join(_text(20) + text + tail)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {exact: {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_passages(
        table, benchmark, exact=exact).collect()} for exact in (False, True)}
    assert found[True] == {(i, i) for i in range(50)}
    assert found[False] <= found[True] and len(found[False]) >= 0.9 * 50


def test_languages(spark):
    """Two invented languages that differ in their syllables."""
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "eng", "ur", "ist"]}
    rows = [(i, " ".join("".join(RNG.choices(syllables[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 40").unionByName(
        spark.createDataFrame([(1000, "x", None), (1001, None, "aa")], docs.schema)))
    odd = spark.createDataFrame([(90, None, "x"), (91, "", "x"), (92, "12 ?!", "x"), (93, "z" * 100_000, "x")], docs.schema)
    got = {r.doc_id: r for r in language.identify_language(
        docs.unionByName(odd).withColumn("lang_score", F.lit("old")), profiles).collect()}
    assert all(got[i].lang_pred == lang and 0 < got[i].lang_score <= 1 for i, _, lang in rows)
    assert all((got[i].lang_pred, got[i].lang_score) == ("und", 0.0) for i in (90, 91, 92))
    assert got[93].lang_pred in ("aa", "bb") and got[93].lang == "x"
    none = language.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, none).collect()} == {"und"}


def test_long_texts_are_ranked_in_parts(monkeypatch):
    texts = pa.array(["".join(RNG.choices("abcdé ?", k=n)) for n in (0, 1, 2, 700, 3, 2500)] + [None, "ab"])
    whole = language._ranked(texts, 50)
    monkeypatch.setattr(language, "_AT_ONCE", 97)
    assert all((a == b).all() for a, b in zip(whole, language._ranked(texts, 50), strict=True))


def test_grades(spark):
    """Invented ratings: the share of good words decides the grade."""
    def text(grade: int) -> str:
        return " ".join(RNG.choice(["fine", "clear", "sound"] if RNG.random() < grade / 2 else ["poor", "vague", "junk"])
                        + str(RNG.randrange(5)) for _ in range(40))
    rows = [(i, text(i % 3), i % 3) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i < 400] + [(None, 1), (900, 2), (5, None)],
                                    "doc_id long, stars int")
    model = quality.learn_grades(docs, ratings, F.col("stars"))
    assert (np.diff(model.thresholds) > 0).all()
    got = {r.doc_id: r for r in quality.grade_documents(docs, model).collect()}
    assert len(got) == 602
    right = [round(got[i].expected_grade) == g for i, _, g in rows if i >= 400]
    assert sum(right) > 0.9 * len(right)
    assert all(r.tails[0] >= r.tails[1] for r in got.values())
    unrated = quality.grade_documents(docs, quality.learn_grades(docs, ratings.limit(0), F.col("stars")))
    assert unrated.where("expected_grade < 1e-9 and element_at(tails, -1) < 1e-9").count() == 602


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19
             and _luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def _base(text: str) -> str:
    spans = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, valid)) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text) if valid(m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


#: Made up for the test; none of these belongs to anyone.
PERSONAL = [
    "mail é.bo@mail.example.com, a@b.c_x@y.z and x@y", "ip 1.2.3.4 1.2.3.4.5 999.1.1.1 0001.0.00.255", "@@ a@b.c.d-e.",
    "4111 1111 1111 1111 or 4111-1111-1111-1112 or 41111111111111111111111", "+1 (456) 555-2186 and +123 +1.2.3.4.5.6.7.8.9",
    "🙂 4111111111111111 é +49 30 1234567-8", "", "1.2.3.4@host.example 5.6.7.8", "a@b" + ".c" * 20_000, "9" * 50_000,
    "x" * 100_000 + "@", "+" + "(" * 50_000, "1.1.1.1.1.1.1.1.256.1.1.1", " a@b.co a@b.co\na@b.co"]


def test_personal_data(spark):
    rng = random.Random(7)
    texts = PERSONAL + ["".join(rng.choices("a@.1 2-+3()4", k=60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, None, 1)],
                                 "doc_id long, text string, email int")
    got = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert got[None].base == "" and got[None].n_email == 0
    for i, text in enumerate(texts):
        assert got[i].base == _base(text), text[:80]
        assert got[i].n_card == got[i].base.count("card:") and set(got[i].base.split(",")) <= set(got[i].spans.split(","))
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_secrets_are_learned_from_weak_votes(spark):
    """Made-up keys and passwords among ordinary words with digits."""
    rng = random.Random(2)
    def digits(n, kind):
        return "".join(rng.choices(kind, k=n))
    secret = [f"so password={digits(20, '0123456789abcdef')} here" for _ in range(60)]
    secret += [f"key AKIA{digits(15, 'ABCDEFGHJKLMNPQR234567')}7 here" for _ in range(60)]
    plain = [f"the chapter-{rng.randrange(99)}-of-{rng.randrange(99)}-pages in version2release{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(secret + plain)], "doc_id long, text string")
    found = {r.doc_id for r in pii.find_personal_data(docs).where("n_secret > 0").collect()}
    assert found == set(range(120))


@pytest.mark.parametrize("votes", [{}, {(1, 1, 1): 5}, {(0, 0, 0): 9, (1, 1, 0): 2}])
def test_estimated_truth_is_a_probability(votes):
    assert all(0 <= p <= 1 for p in pii.estimate_truth(votes).values())
