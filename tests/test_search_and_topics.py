"""Keyword search, fused search, exam answers, topics and line splitting against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from sentra.operators import rank_fusion
from sentra.operators import subjects as S
from sentra.operators import topics as T
from sentra.operators.lines import split_long_lines
from sentra.operators.rank_fusion import compare_search_methods


def words(text) -> list[str]:
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def plain_scores(question: str, passages: list[str]) -> list[float]:
    """BM25 of every passage, for texts of plain letters."""
    bags = [Counter(words(p)) for p in passages]
    with_words = [sum(b.values()) for b in bags if b]
    total, mean = len(with_words), sum(with_words) / len(with_words)
    scores = [0.0] * len(passages)
    for word in set(words(question)):
        n = sum(word in b for b in bags)
        for i, bag in enumerate(bags):
            if word in bag:
                f = bag[word]
                scores[i] += math.log(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * sum(bag.values()) / mean)
    return scores


def rank(scores: list[float], i: int) -> int:
    return 1 + sum(s > scores[i] * (1 + 1e-9) for s in scores)


def made_up_texts(n: int, seed: int) -> list[str]:
    """Texts that all hold the word 'the' and share others, some in another order or case."""
    rng = random.Random(seed)
    return sorted({"the " + " ".join(rng.choice([f"w{int(rng.paretovariate(0.7))}", "Heart", "lung"]) for _ in range(rng.randrange(1, 9)))
                   for _ in range(n)})


def test_search_methods_equal_full_rankings(spark):
    rng = np.random.default_rng(3)
    texts = made_up_texts(300, 2)
    vectors = rng.normal(size=(len(texts), 4)).round(1)
    vectors[5:30], vectors[40] = vectors[5], 0
    rows = [(t, v.tolist(), f"row {i % 3}") for i, (t, v) in enumerate(zip(texts, vectors))]
    rows += rows[:20] + [("the narrow one", [1.0], "row 0"), ("...", [1.0, 0.0, 0.0, 1.0], "row 0")]
    near = [(vectors[i] + rng.normal(size=4)).tolist() for i in range(60)]
    asked = [(i, texts[i] + "\r", " ".join(texts[i].split()[-2:]), str(near[i])) for i in range(60)]
    asked += [(70, texts[7], None, str([0.0] * 4)), (71, "not in the corpus", "heart", str(near[0])), (72, texts[1], "heart", "[1.0]")]
    pairs = spark.createDataFrame(asked, "row_index long, sentence string, rewrited_sentence string, rewrited_sentence_embedding string")
    corpus = spark.createDataFrame(rows, "sentence string, embedding_sentence array<double>, metadata string")
    got = {(r.method, r.k): (r.queries, round(r.accuracy, 9)) for r in compare_search_methods(pairs, corpus, width=4).collect()}

    wide = [r for r in rows if len(r[1]) == 4]
    hits, probes = Counter(), [a for a in asked if a[3] != "[1.0]"]
    for _, truth, text, vector in probes:
        probe = np.array(eval(vector))
        norms = [np.linalg.norm(probe) * np.linalg.norm(r[1]) for r in wide]
        by_vector = np.array([probe @ r[1] / n if n else 0 for r, n in zip(wide, norms)])
        by_word = np.array(plain_scores(text, [r[0] for r in wide]))
        places = lambda scores: np.array([1 + np.sum(scores > s + 1e-9 * abs(s)) for s in scores])
        v, w = places(by_vector), places(by_word)
        fused = places(1 / (60 + v) + np.where(by_word > 0, 1 / (60 + w), 0))
        relevant = np.array([r[0] == truth.removesuffix("\r") for r in wide])
        for k in (1, 5, 10):
            hits["vector", k] += any(relevant & (v <= k))
            hits["keyword", k] += any(relevant & (w <= k) & (by_word > 0))
            hits["combined", k] += any(relevant & (fused <= k))
    assert got == {(m, k): (len(probes), round(hits[m, k] / len(probes), 9)) for m in ("vector", "keyword", "combined") for k in (1, 5, 10)}


def test_only_rows_ahead_of_the_original_are_ranked():
    angles = np.linspace(0, 3, 1_000)
    segment = pd.DataFrame({"place": range(1_000), "weight": 2, "embedding": [[3 * np.cos(a), 3 * np.sin(a)] for a in angles], "word": 0, "rarity": np.nan})
    segment = segment.assign(places=None, counts=None, lengths=None)
    probes = pd.DataFrame({"probe_id": [1, 2, 3], "vector": [[1.0, 0.0]] * 3, "words": [np.zeros(0, np.int64)] * 3, "depth": 12,
                           "cosine": np.cos(angles[[0, 5, 700]]), "keyword": 0.0})
    found = rank_fusion._leading_pairs(probes, segment, 1.0)
    assert found.groupby("probe_id")["weight"].agg(["size", "sum"]).to_dict("index") == {2: {"size": 5, "sum": 10}, 3: {"size": 12, "sum": 24}}
    asked = probes.assign(cosines=[np.cos(angles[[0, 5, 700]])] * 3, keywords=[np.zeros(3)] * 3)
    assert rank_fusion._ahead(asked, segment, 1.0)["cosine_ahead"].tolist() == [0, 10, 1_400] * 3


def test_topics_are_settled_and_none_is_empty(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(size=(400, 3)) + 9 * rng.normal(size=3) for _ in range(6)] + [np.full((300, 3), 2.0)])
    corpus = spark.createDataFrame([(f"t{i}", p.tolist()) for i, p in enumerate(points)] + [("wide", [1.0] * 4), ("gap", [None, 1.0, 2.0])],
                                   "sentence string, embedding_sentence array<double>")
    dividing, means = T.fit_topics(corpus, k=8, width=3, sample_rows=50)
    rows = [r for r in T.with_topics(corpus, dividing, means, width=3).collect()]
    assert len(rows) == len(points) + 1 and {r.topic for r in rows} == set(range(8))
    topic_of = {tuple(r.embedding_sentence): r.topic for r in rows if r.sentence != "gap"}
    values, topic = np.array(list(topic_of)), np.array(list(topic_of.values()))
    centres = np.stack([values[topic == t].mean(axis=0) for t in range(8)])
    gaps = np.linalg.norm(values[:, None] - centres, axis=2)
    assert np.mean(gaps[np.arange(len(values)), topic] <= gaps.min(axis=1) + 0.01) >= 0.99
    few, _ = T.fit_topics(corpus.where("sentence in ('t1', 't2', 't2399', 't2400', 't2500')"), k=8, width=3)
    assert len(few) == 4  # two of the five rows have the same vector


def test_passages_join_to_their_line(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab \t\n𝄞é", weights=[9, 9, spaces, 1, 1, 1, 1], k=rng.randrange(60))) for spaces in (0, 1, 9) for _ in range(99)]
    lines = spark.createDataFrame([("p", "f", i, t) for i, t in enumerate([*texts, "", None, "x" * 100_000])],
                                  "file_path string, file_name string, line_no long, value string")
    got = {}
    for row in split_long_lines(lines, limit=10).orderBy("line_no", "passage_no").collect():
        got.setdefault(row.line_no, []).append(row.passage)
        assert row.passage_no == len(got[row.line_no])
    for i, text in enumerate(texts):
        want, rest = [], text
        while len(rest) > 10:
            cut = max(rest[:10].rfind(" "), rest[:10].rfind("\t")) + 1 or 10
            want, rest = [*want, rest[:cut]], rest[cut:]
        assert got.get(i, []) == want + [rest] * bool(rest)
    assert len(got[len(texts) + 2]) == 10_000


def test_question_subjects_match_plain_naive_bayes(spark):
    rng = random.Random(5)
    books = {"a.txt": "Anatomy", "b.txt": "Biology", "c.txt": "Biology", "d.txt": None, "empty.txt": "Zoology"}
    lines = [(name, " ".join(f"{name[0]}{rng.randrange(9)}" if rng.random() < 0.3 else f"W{rng.randrange(30)}" for _ in range(12)))
             for name in ["a.txt", "b.txt", "c.txt", "d.txt", "unlisted.txt"] for _ in range(20)]
    lines += [lines[0], ("empty.txt", " ... ")]
    questions = [" ".join(rng.choice(line.split()) for _ in range(7)) for _, line in lines[:100]] + ["", "unheard?", "d1 w3 w3", None, "W3 w5", "W3 w5"]

    text: dict[str, Counter] = {}
    for name, line in lines:
        if books.get(name) and words(line):
            text.setdefault(books[name], Counter()).update(words(line))
    vocabulary = set().union(*text.values())

    def expected(question):
        known = [w for w in words(question) if w in vocabulary]
        if not known:
            return None, None
        weight = {s: math.prod((c[w] + 1) / (sum(c.values()) + len(vocabulary)) for w in known) for s, c in text.items()}
        best = min(s for s in weight if weight[s] >= max(weight.values()) * (1 - 1e-6))
        return best, weight[best] / sum(weight.values())

    weights = S.learn_word_weights(spark.createDataFrame(lines, "file_name string, value string"),
                                   spark.createDataFrame(list(books.items()), "file_name string, subject string"))
    asked = spark.createDataFrame([(q,) for q in questions], "question string")
    got = {r.question: (r.subject, r.probability) for r in S.label_questions(asked, weights).collect()}
    assert got.keys() == {q for q in questions if q is not None}
    for question, (subject, probability) in got.items():
        want = expected(question)
        assert subject == want[0]
        assert probability == want[1] or math.isclose(probability, want[1], rel_tol=1e-9)
    assert {s for s, _ in got.values()} == {"Anatomy", "Biology", None}


def test_question_subjects_tie_and_missing_textbooks(spark):
    asked = spark.createDataFrame([("heart",)], "question string")
    catalog = spark.createDataFrame([("b", "B"), ("a", "A")], "file_name string, subject string")
    lines = spark.createDataFrame([("a", "Heart"), ("b", "heart")], "file_name string, value string")
    assert S.label_questions(asked, S.learn_word_weights(lines, catalog)).collect() == [("heart", "A", 0.5)]
    assert S.label_questions(asked, S.learn_word_weights(lines.limit(0), catalog)).collect() == [("heart", None, None)]


def test_question_subjects_are_added_up_per_question_only(spark):
    weights = spark.createDataFrame([("heart", "B", -1.0), ("heart", "A", -2.0), ("lung", "B", -3.0), ("skin", "C", -1.0)], S.WEIGHTS)
    asked = spark.createDataFrame([("Heart, heart lung",), ("lung?",), ("skin",), ("toe",), (None,), ("skin",)], "question string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        labels = S.label_questions(asked, weights)
        plan = labels._jdf.queryExecution().executedPlan().toString()
        got = {r.question: (r.subject, r.probability) for r in labels.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    # Subjects that have no weight for any word of a question don't count for it.
    assert got.pop("Heart, heart lung") == ("A", pytest.approx(1 / (1 + math.exp(-1))))
    assert got == {"lung?": ("B", 1.0), "skin": ("C", 1.0), "toe": (None, None)}
    above, below = plan.split("SortMergeJoin [word")
    assert above.rindex("Exchange") > above.rindex("Aggregate")
    assert "count(1)" not in below
