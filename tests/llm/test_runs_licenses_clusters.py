"""Periodic runs, license scans and clusters against plain versions of the same rules, on made-up rows."""

import hashlib
import random
import re

import numpy as np

from campaignkit.llm import clustering, licenses, repetition
from tests.llm.rows import documents, odd_texts, sentence

# --- periodic runs


def plain_runs(words):
    """Every lag compared over the whole text."""
    found = []
    for lag in range(1, len(words) // 3 + 1):
        equal = [i >= lag and words[i] == words[i - lag] for i in range(len(words))] + [False]
        first = None
        for i, same in enumerate(equal):
            if same and first is None:
                first = i
            elif not same and first is not None:
                start, length = first - lag, i - first + lag
                stretch = words[start : start + length]
                shorter = any(stretch[p:] == stretch[:-p] for p in range(1, lag))
                if length >= max(24, 3 * lag) and not shorter:
                    found.append((start, length, lag))
                first = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_words(rng):
    words = [rng.choice("abcde"[: rng.choice((1, 2, 5))]).encode() for _ in range(rng.randint(0, 150))]
    for _ in range(3):
        lag, start = rng.randint(1, 40), rng.randint(0, 100)
        for i in range(start + lag, min(len(words), start + rng.randint(20, 130))):
            words[i] = words[i - lag]
    return words


def test_runs_equal_a_comparison_at_every_lag():
    rng = random.Random(4)
    cases = [repeating_words(rng) for _ in range(400)]
    runs = [repetition.find_runs(words) for words in cases]
    assert runs == [plain_runs(words) for words in cases]
    assert sum(map(len, runs)) > 200


def test_run_lengths_at_the_limits():
    assert repetition.find_runs([b"a"] * 23) == []
    assert repetition.find_runs([b"a"] * 24) == [(0, 24, 1)]
    words = [str(i).encode() for i in range(9)]
    assert repetition.find_runs((words * 3)[:-1]) == []
    assert repetition.find_runs([b"x", *words * 3, b"y"]) == [(1, 27, 9)]


def test_a_million_equal_words_are_one_run():
    assert repetition.find_runs([b"again"] * 1_000_000) == [(0, 1_000_000, 1)]


def test_runs_report(spark):
    twice = "start " + "one two three " * 9 + "end " + "x " * 30
    rows = repetition.runs_report(documents(spark, [*odd_texts(), twice])).collect()
    last = [r for r in rows if r.doc_id == len(odd_texts())]
    assert len(rows) == len(odd_texts()) + 3 and len(last) == 2 and last[0] == last[1]
    r = last[0]
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (2, 29, 30, 1, 30_000)
    assert r.runs_sha256 == hashlib.sha256(b"1,27,3\n29,30,1\n").hexdigest()
    assert r.collapsed_sha256 == hashlib.sha256(b"start one two three end x").hexdigest()
    nothing = next(r for r in rows if r.doc_id is None)
    assert (nothing.n_runs, nothing.start, nothing.exponent_milli) == (0, None, None)
    assert nothing.runs_sha256 == nothing.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_equal_repeats_go_to_the_first_run(spark):
    text = "a b " * 12 + "stop " + "c d " * 12
    row = repetition.runs_report(documents(spark, [text], repeat=False)).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 24, 2)


# --- licenses


def found(text):
    return [(d["label"], d["first"], d["words"]) for d in licenses.find_licenses(text.encode())[1]]


def test_phrases_are_found_wherever_their_words_stand():
    rng = random.Random(8)
    parts = ["under the", "MIT", "license", "apache", "License,", "version\n2", "cc-by", "nc", "sa", "x", " ", "é"]
    for _ in range(300):
        text = " ".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        want = [
            (i, label)
            for i in range(len(words))
            for phrase, label in licenses.PHRASES.items()
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        n, all_found = licenses.find_licenses(text.encode())
        assert n == len(words)
        assert [(d["first"], d["label"]) for d in all_found if d["rule"] < len(licenses.PHRASES)] == want


def test_names_versions_and_grants():
    assert found("Licensed under the GNU General Public License, version 3.") == [("gpl-3", 0, 9)]
    assert found("GNU General Public License") == [("gpl", 0, 4)]
    assert found("SPDX-License-Identifier: MPL 2.0") == [("mpl-2", 0, 6)]
    assert found("This is free and unencumbered software released into the public domain.") == [("unlicense", 0, 11)]
    assert found("the submit license form, and a mit-gpl-like name") == []


def test_covered_detections_go_but_phrases_stay():
    assert found("CC BY-NC-SA 4.0") == [("cc-by-nc-sa", 0, 6), ("cc-by-nc", 0, 3)]
    assert found("the gnu lesser general public license 3") == [("lgpl-3", 1, 6)]


def test_licenses_report(spark, scratch):
    text = "Under the MIT license. " * 2 + "gpl 3"
    documents(spark, [*odd_texts(), text]).write.parquet(f"{scratch}/documents.parquet")
    rows = licenses.licenses_report(spark, scratch).collect()
    assert len(rows) == len(odd_texts()) + 3
    r = next(r for r in rows if r.doc_id == len(odd_texts()))
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == (10, 2, 0, 4, "mit", "gpl-3,mit", 0.9)
    empty = next(r for r in rows if r.doc_id is None)
    assert (empty.n_words, empty.n_base, empty.first_word, empty.base_labels, empty.labels, empty.score) == (0, 0, None, "", "", 0.0)


# --- clusters


def plain_clusters(ids, points, k, rounds, seed):
    digests = [hashlib.sha256(f"{seed}:{i}".encode()).hexdigest() for i in ids]
    centroids = [list(points[n]) for n in sorted(range(len(ids)), key=lambda n: (digests[n], points[n]))[:k]]

    def assign():
        far = [[sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centroids] for p in points]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        groups = assign()
        for n in range(len(centroids)):
            own = [p for p, (c, _) in zip(points, groups, strict=True) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return assign(), centroids


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(2)
    middles = [[rng.randint(-900, 900) for _ in range(6)] for _ in range(5)]
    points = [[x + rng.randint(-40, 40) for x in rng.choice(middles)] for _ in range(300)]
    points += [points[0]] * 100  # a group of copies
    ids = list(range(len(points)))
    vectors = spark.createDataFrame(list(zip(ids, points, strict=True)), "id long, vector array<long>").repartition(5)
    got, centroids = clustering.cluster_vectors(vectors, k=5, rounds=4, seed=3)
    want, want_centroids = plain_clusters(ids, points, 5, 4, 3)
    assert {r.id: (r.cluster, r.distance) for r in got.collect()} == dict(zip(ids, want, strict=True))
    assert centroids == want_centroids


def test_bounds_rule_out_centroids_but_never_the_nearest():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-5000, 5000, (12, 64))
    points = centroids[rng.integers(0, 12, 2000)] + rng.integers(-300, 300, (2000, 64))
    simplex = clustering.Simplex(centroids)
    able = clustering.possible(simplex.place(points), simplex.place(centroids))
    exact = ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    assert able[np.arange(2000), exact.argmin(axis=1)].all()
    assert able.mean() < 0.25


def test_copies_as_pivots_and_tiny_tables(spark):
    rows = [(1, [3, 4]), (2, [3, 4]), (None, [0, 0]), (1, [3, 4])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    got, centroids = clustering.cluster_vectors(vectors, k=8, rounds=2)
    assert centroids == [[0, 0], [3, 4], [3, 4]] and sorted(r.cluster for r in got.collect()) == [0, 1, 1, 1]
    none, centroids = clustering.cluster_vectors(vectors.limit(0), k=8)
    assert none.count() == 0 and centroids == []


def test_odd_vectors_take_no_part(spark, scratch):
    whole = [0.5] * 64
    rows = [(1, whole, "a"), (2, None, "b"), (3, [0.5] * 63, "c"), (4, [*whole[1:], None], "d"), (5, [*whole[1:], float("nan")], "e"), (6, whole, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").write.parquet(f"{scratch}/embeddings.parquet")
    got = clustering.clusters_report(spark, scratch).collect()
    digest = hashlib.sha256(",".join(["512"] * 64).encode()).hexdigest()
    assert sorted(tuple(r) for r in got) == [(1, 0, 0, 0, 0, digest), (6, 0, 0, 0, 0, digest)]


def test_texts_of_many_sentences_have_no_runs():
    rng = random.Random(1)
    assert repetition.find_runs(sentence(rng, 20_000).encode().split()) == []
