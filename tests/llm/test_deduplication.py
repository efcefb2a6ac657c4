"""Passages, lines, near duplicates and fingerprints against plain computations on small texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import linking, line_dedup, near_dedup, spotsigs, substring_dedup
from strata.operators import components, staging

SCHEMA = "doc_id long, text string, n_words long, row_a string, copy string, node string, label string, later string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Invented texts with shared passages, repeats, loops, NULL, blank and very long ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    shared = [rng.choice(words) for _ in range(150)]
    docs = []
    for i in range(50):
        at = rng.randrange(100)
        own = [rng.choice(words) for _ in range(rng.randrange(40))]
        docs.append((i, " ".join(own + shared[at : at + rng.randrange(60)] + own[::-1])))
    base = [f"v{rng.randrange(500)}" for _ in range(120)]
    for i in range(50, 70):  # near copies of one text, each with its own small change
        copy = list(base)
        copy[rng.randrange(120)] = f"x{i}"
        docs.append((i, " ".join(copy)))
    return docs + [(80, None), (81, ""), (82, " \n\t "), (83, "ha " * 90), (84, "a b " * 50), (85, "z" * 200_000),
                   (86, docs[0][1]), (87, docs[0][1]), (88, "Ünïcode, text here!"), (89, "?!"), (90, "!?")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, "a", "b", "c", "d", "e") for i, t in texts], SCHEMA)


def test_repeated_passages(docs, texts):
    size = 35
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    seen = Counter(tuple(w[i : i + size]) for w in words.values() for i in range(len(w) - size + 1))
    expected = {}
    for key, own in words.items():
        gone = {j for i in range(len(own) - size + 1) if seen[tuple(own[i : i + size])] > 1 for j in range(i, i + size)}
        expected[key] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got == expected


def _bag(text: str | None) -> Counter:
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0)))


def test_near_duplicate_classes(docs, texts):
    bags = {i: _bag(t) for i, t in texts}
    same = {i: t or "" for i, t in texts}
    label = {i: i for i in bags}
    for _ in bags:  # enough rounds for any chain
        for a in bags:
            for b in bags:
                shared, union = sum((bags[a] & bags[b]).values()), sum((bags[a] | bags[b]).values())
                if same[a] == same[b] or (union and shared >= 0.8 * union):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == label


def _without_repeated_lines(texts: list[tuple[int, str | None]]) -> dict[int, str | None]:
    seen, out = set(), {}
    for key, text in sorted(texts):
        lines, gone = (text or "").split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if window in seen:
                gone.update(range(i, i + 3))
            seen.add(window)
        out[key] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_repeated_lines(spark):
    rng = random.Random(3)
    texts = [(i, "\n".join(rng.choice("abcd") for _ in range(rng.randrange(9)))) for i in range(60)]
    texts += [(70, None), (71, ""), (72, "a\n" * 30), (73, "one\ntwo"), (74, "x\r\ny\n\n"), (75, "x\r\ny\n\n")]
    docs = spark.createDataFrame([(i, t, 1, "p", "q") for i, t in texts],
                                 "doc_id long, text string, n_lines int, later string, doc string")
    got = line_dedup.remove_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == _without_repeated_lines(texts)
    for r in got:
        before = 0 if r.doc_id == 70 else len(dict(texts)[r.doc_id].split("\n"))
        assert r.n_lines == before and (r.later, r.doc) == ("p", "q")
        assert 0 <= r.n_removed <= before and (r.n_removed == 0) == (r.text == dict(texts)[r.doc_id])


def test_fingerprints_of_edited_texts(docs, texts):
    rows = sorted((i, t or "") for i, t in texts)
    got = {r.doc_id: r for r in spotsigs.compare_with_edits(docs).collect()}
    assert len(got) == len(rows)
    for (key, own), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        cut = len(own) // 4
        edited = own[: len(own) - cut] + after[:cut]
        r = got[key]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) <= (r.near_edited == 1) and 0 <= r.near_next <= 1
        if own == edited:
            assert r.fingerprint == r.edited_fingerprint
    assert got[0].fingerprint == got[86].fingerprint == got[87].fingerprint and got[86].near_next == 1


@pytest.mark.parametrize("words", [
    [f"w{i}" for i in range(60)], [x for i in range(30) for x in ("the", f"w{i}")], ["of", "w1", "w2"] + ["to", "the"] * 20,
    ["it", "is", "what", "it", "was"] * 3, "the w1 w2 w3 w4 w5 w6 w7 of".split(), ["is", "it", "on", "the", "that"]])
def test_every_word_counts_in_a_fingerprint(words):
    """Invented word lists, running text and common words: another word anywhere shows."""
    changed = [words[:i] + ["other"] + words[i + 1 :] for i in range(len(words))]
    values, offsets = spotsigs.spots(pa.array([" ".join(x) for x in [words, *changed]]))
    prints = [set(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:], strict=False)]
    assert all(x != prints[0] for x in prints[1:])
    if len(set(words)) == 60:
        assert min(len(x & prints[0]) / len(x | prints[0]) for x in prints[1:]) > 0.85


def test_fingerprint_classes(docs, texts):
    got = {r.doc_id: r.class_id for r in spotsigs.fingerprint_classes(docs, 0.6).collect()}
    assert set(got) == {i for i, _ in texts}
    assert got[0] == got[86] == got[87] == 0 and got[80] == 80 and got[81] == 81


def test_repeated_rows_and_missing_ids(spark):
    """Invented rows: one text three times under one id, and twice without any."""
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text)] * 3 + [(None, text)] * 2 + [(None, None)], "doc_id long, text string")
    kept = substring_dedup.remove_repeated_passages(docs).collect()
    assert len(kept) == 6 and {r.text for r in kept} == {""}
    classes = near_dedup.near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in classes) == [(0, 0), (0, 1), (0, 1), (1, 1), (1, 1), (1, 1)]
    assert line_dedup.remove_repeated_lines(docs).count() == 6
    assert spotsigs.compare_with_edits(docs).count() == 6


@pytest.mark.parametrize("operator", [
    substring_dedup.remove_repeated_passages, near_dedup.near_duplicate_classes, line_dedup.remove_repeated_lines,
    spotsigs.compare_with_edits, spotsigs.fingerprint_classes])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linking_loses_no_pair_over_many_passes(spark, monkeypatch):
    """Sets meet in several buckets; few pivots per pass and short bucket lists force every path."""
    monkeypatch.setattr(linking, "_GROWTH", 5)
    monkeypatch.setattr(linking, "_LISTED", 2)
    rng = random.Random(3)
    sets = {i: frozenset(rng.sample(range(9), 5)) for i in range(24)}
    bags = spark.createDataFrame([(i, x, 1) for i, s in sets.items() for x in s], "node long, item long, n long")
    members = bags.select(F.col("item").alias("bucket"), "node")

    def alike(pairs):
        sides = [bags.groupBy(F.col("node").alias(s)).agg(F.collect_set("item").alias(f"{s}_items")) for s in ("src", "dst")]
        shared, union = F.size(F.array_intersect("src_items", "dst_items")), F.size(F.array_union("src_items", "dst_items"))
        return pairs.join(sides[0], "src").join(sides[1], "dst").where(shared > 0.6 * union)

    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) > 0.6 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = linking.link_members(members, alike, lambda nodes: bags.join(nodes, "node"), 0.6)
    alone = {i for i in sets if list(label.values()).count(label[i]) == 1}
    assert {r.node: r.label for r in got.collect()} == {i: x for i, x in label.items() if i not in alone}


def test_few_links_are_joined_without_a_shuffle(spark, monkeypatch):
    """Rounds over a small graph are not dealt out over all partitions, those over a large one are."""
    def shuffles(labels):
        return labels.groupBy("label").count()._jdf.queryExecution().executedPlan().toString().count("Exchange")

    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "src long, dst long")
    few = components.component_labels(edges)[0]
    monkeypatch.setattr(staging, "FEW_BYTES", 0)
    many = components.component_labels(edges)[0]
    assert sorted(few.collect()) == sorted(many.collect()) == [(i, 0) for i in range(21)]
    assert shuffles(few) == 0 < shuffles(many)


def test_near_duplicates_of_large_tables_are_the_same(docs, monkeypatch):
    few = near_dedup.near_duplicate_classes(docs).collect()
    monkeypatch.setattr(staging, "FEW_BYTES", 0)
    assert sorted(near_dedup.near_duplicate_classes(docs).collect()) == sorted(few)


def test_passages_of_many_equal_rows_without_ids(spark):
    text = " ".join(f"word{i}" for i in range(400))
    table = spark.createDataFrame([(None, text)] * 5000, "doc_id long, text string").repartition(8)
    assert substring_dedup.remove_repeated_passages(table).where("n_removed = 400 and text = ''").count() == 5000
