"""Similar documents against a brute-force join of small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from carelens.llm import jaccard_join
from carelens.llm.components import connected_components
from carelens.llm.jaccard_join import similar_documents

SCHEMA = "doc_id long, text string, n_shingles string, component_id string"


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    links = {i: {j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])} for i in sets}
    found = {}
    for i in sorted(sets):
        if i in found:
            continue
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in found:
                found[j] = i
                todo.extend(links[j])
    return {i: (len(sets[i]), found[i], len(links[i])) for i in sets}


def made_up_texts():
    """Families of edited copies, exact copies, and odd texts."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "One", "one two", "two one", "a b c", "A b\vc", "é\xa0x y", "x" * 5000]
    words = [f"w{i}" for i in range(60)]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([4, 12, 60, 200]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    rng.shuffle(texts)
    return [(i * 3 - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_classes_equal_brute_force(spark, width, percent, monkeypatch):
    monkeypatch.setattr("carelens.llm.jaccard_join.GROUP_SHINGLES", 1500)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs, width=width, percent=percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_empty_table_and_repeated_rows(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "a b c d e f", "", ""), (1, "a b c d e f", "", ""), (2, "a b c d e f", "", ""), (3, "z", "", "")], SCHEMA)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 3)]


def test_unlike_documents_are_not_paired_for_a_common_run(spark, monkeypatch):
    """Made-up texts over eight words: any two have a few runs in common, and none are alike."""
    made, pairs_of = [], jaccard_join._group_pairs

    def counted(grouped, percent):
        pairs = pairs_of(grouped, percent)
        made.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_group_pairs", counted)
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcdefgh", k=60)), "", "") for i in range(200)], SCHEMA)
    assert {r.n_links for r in similar_documents(docs, width=3, percent=90).collect()} == {0}
    assert made[0] < 20


def rows_of(monkeypatch, step):
    """Counts the rows that a step of the join returns and those that it is given."""
    counts, made = [], getattr(jaccard_join, step)

    def counted(given, *settings):
        result = made(given, *settings)
        counts.append((given.count(), result.count()))
        return result

    monkeypatch.setattr(jaccard_join, step, counted)
    return counts


def test_near_copies_cost_no_pairs_of_groups(spark, monkeypatch):
    """Made-up texts: 300 copies of one, each with other words in a few places."""
    rng = random.Random(6)
    base, rows = [f"w{i}" for i in range(200)], []
    for i in range(300):
        copy = list(base)
        for at in rng.sample(range(200), rng.choice([1, 2, 3, 5])):
            copy[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    counts = rows_of(monkeypatch, "_group_pairs")
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs).collect()}
    assert got == brute_force(rows, 5, 80)
    assert counts[0][1] <= 1


def test_a_common_passage_makes_no_family(spark, monkeypatch):
    """Made-up texts: a third of each is the same passage, the rest is its own."""
    rng = random.Random(7)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, f"{passage} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(120)), "", "") for i in range(200)]
    counts = rows_of(monkeypatch, "_grouped")
    assert {r.n_links for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}
    assert counts[0][0] < 20


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(2)
    path = list(range(100, 160))
    rng.shuffle(path)
    edges = list(zip(path, path[1:])) + [(7, i) for i in range(8, 60)] + [(3, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in path}, **{i: 7 for i in range(7, 60)}}
