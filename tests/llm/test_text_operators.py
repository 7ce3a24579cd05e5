"""Operators on texts against brute force over small rows built here."""

from __future__ import annotations

import random
import re
import textwrap
import time
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from sentra.llm import (decontamination, license_texts, licenses, line_dedup, near_duplicates, quality, secrets, url_rules)

SHAPE = "doc_id long, text string, lang string, source string, row string, class string, score string"


def words(rng, n):
    return ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def documents(spark, pairs):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y", "z") for i, t in pairs], SHAPE)


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def components(sets, percent):
    group = {k: k for k in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {k: root(k) for k in keys}


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: originals, exact copies and copies with a few words changed."""
    rng, rows = random.Random(3), []
    for _ in range(25):
        base = words(rng, rng.randint(20, 120))
        for _ in range(rng.randint(1, 6)):
            text = list(base)
            for _ in range(rng.randint(0, 6)):
                text[rng.randrange(len(text))] = "changed" + str(rng.randrange(99))
            rows.append((len(rows), " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "é " * 40_000)]
    return rows


def test_near_duplicates_match_all_pairs(spark, copies):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, copies), 2, 80).collect()}
    sets = {i: shingles(t, 2) for i, t in copies}
    want = components(sets, 80)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_versions_of_versions_are_one_group(spark):
    """Made-up texts: every version edits the one before, a little or just as much as two near copies may differ."""
    rng, rows, want = random.Random(1), [], {}
    for first in range(0, 640, 8):
        text = words(rng, 150)
        for version in range(8):
            rows.append((first + version, " ".join(text)))
            for place in rng.sample(range(150), 7 if version % 2 else 2):
                text[place] = "changed" + str(rng.randrange(10_000))
        want |= components({i: shingles(t, 2) for i, t in rows[first:]}, 80)
    assert len(set(want.values())) < 100
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, rows), 2, 80).collect()}
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {}


@pytest.mark.parametrize("task_rows, missed", [(near_duplicates.TASK_NODE, 0), (150, 4)])
def test_near_misses_stay_apart_in_crowded_nodes(spark, monkeypatch, task_rows, missed):
    """Made-up versions of one text, most of them a little too different.

    Where no task may hold their nodes whole, links near the limit meet with high probability only.
    """
    monkeypatch.setattr(near_duplicates, "TASK_NODE", task_rows)
    rng, base, rows = random.Random(6), [f"w{i}" for i in range(250)], []
    for i in range(450):
        text = list(base)
        for place in rng.sample(range(250), rng.randrange(1 if i % 3 else 10, 18)):
            text[place] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    want = components({i: shingles(t, 2) for i, t in rows}, 80)
    assert 20 < len(set(want.values())) < 400
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, rows), 2, 80).collect()}
    wrong = {i: (got[i], want[i]) for i in want if got[i] != want[i]}
    assert len(wrong) <= missed and all(found == i for i, (found, _) in wrong.items())


def test_one_near_duplicate_stays_with_all_its_columns(spark, copies):
    docs = documents(spark, copies + [copies[0], (None, copies[0][1]), (None, "nobody else says this at all")])
    left = near_duplicates.drop_near_duplicates(docs, 2, 80)
    assert left.columns == docs.columns
    want = [i for i, root in components({i: shingles(t, 2) for i, t in copies}, 80).items() if i == root]
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in left.collect()) == sorted([-1, *want])
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_leaks_are_items_in_the_text(spark):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, rng.randint(12, 150))), " ".join(words(rng, 4))) for i in range(30)] + [
        (98, None, None), (99, "too short", "x")]
    plain = [" ".join(words(rng, 300)) for _ in range(20)]
    rows, want = [(i, t) for i, t in enumerate(plain)], set()
    for i, question, answer in items[:30]:
        rows.append((100 + i, f"{plain[i % 20]} {question.upper()}!\n{answer}. {plain[(i + 7) % 20]}"))
        want.add((100 + i, i))
        rows.append((200 + i, f"{plain[i % 20]} {question}"))  # the answer is not there
    docs = documents(spark, rows + [(500, None), (501, "")])
    tests = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, tests).collect()} == want
    left = decontamination.drop_leaks(docs, tests)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _ in rows} - {d for d, _ in want} | {500, 501}
    assert decontamination.find_leaks(docs, tests.limit(0)).count() == 0


def test_short_items_leak_only_as_whole_texts(spark):
    items = spark.createDataFrame([(1, "Capital of Peru?", "Lima"), (2, "Größe", None), (3, "?!", "")], "item_id long, question string, answer string")
    docs = documents(spark, [(1, " capital of peru: LIMA!\n"), (2, "The capital of Peru is Lima, as all know."), (3, "größe"), (4, "?!"),
                             (5, ""), (6, None), (7, "Capital of Peru Lima again"), (8, "größe")])
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2), (8, 2)]
    left = decontamination.drop_leaks(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 6, 7]


def test_leaks_with_a_changed_or_missing_end(spark):
    rng = random.Random(6)
    items = [(i, words(rng, 40), words(rng, 3 + i % 7)) for i in range(14)]
    rows = []
    for i, question, answer in items:
        changed = [*answer[:len(answer) // 2], "changed", *answer[len(answer) // 2 + 1:]]
        around = " ".join(words(rng, 100))
        rows += [(100 + i, f"{around} {' '.join(question)}. {' '.join(changed)}. {around}"), (200 + i, f"{around} {' '.join(question)}.")]
    docs = documents(spark, rows)
    whole = spark.createDataFrame([(i, f"{' '.join(q)}. {' '.join(a)}.") for i, q, a in items], "item_id long, text string")
    found = decontamination.find_leaks(docs, decontamination.as_questions(whole)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d + i, i) for i in range(14) for d in (100, 200)}
    split = spark.createDataFrame([(i, " ".join(q), " ".join(a)) for i, q, a in items], "item_id long, question string, answer string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, split).collect()} == {(100 + i, i) for i in range(14)}


def test_quality_model_knows_unseen_texts(spark):
    """Made-up text: sentences are good, shouted lists of symbols are not."""
    rng, rows, good = random.Random(7), [], set()
    for i in range(600):
        text = words(rng, rng.randint(30, 90))
        if i % 4:
            good.add(i)
            rows.append((i, " ".join(text).capitalize() + "."))
        else:
            rows.append((i, " ".join(w.upper() + "###" for w in text)))
    docs = documents(spark, rows + [(700, None), (701, "")])
    trusted = spark.createDataFrame([(i,) for i in sorted(good) if i < 300], "doc_id long")
    model = quality.train_quality_model(docs, trusted, docs.where("doc_id < 300"))
    assert 0.65 < model.prior < 0.85
    scores = {r.doc_id: r.judged for r in quality.with_quality(docs, model, "judged").collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    assert sum((scores[i] >= 0.5) == (i in good) for i in range(300, 600)) >= 295
    labels = spark.createDataFrame([(i, int(i in good)) for i in range(600)], "doc_id long, quality int")
    kept = quality.keep_good_text(docs, labels)
    assert kept.columns == docs.columns and len(good - {r.doc_id for r in kept.collect()}) <= 5
    assert quality.keep_good_text(docs.limit(0), labels).count() == 0


def test_secret_spans_by_form_and_by_tokens(spark):
    """Invented credentials only."""
    import os
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    random_string = "q9Zx7Kf2Lw8Rt5Vb3Nc6Mh1Jd4"
    rows = [(1, 'é API_KEY: "abc123" and token=short token = x'), (2, "AKIA" + "A1" * 8), (3, "see " + "0a" * 12),
            (4, f"value {random_string} end"), (5, "d41d8cd98f00b204e9800998ecf8427e".upper()), (6, None), (7, ""),
            (8, "an_ordinary_identifier_name internationalisation"), (9, "token=token: abcdefgh")]
    got = {r.doc_id: r for r in secrets.find_secrets(documents(spark, rows), ranks).collect()}
    assert got[1].spans == "assign:2:18" and got[1].n_assign == 1
    assert got[2].spans == "access:0:20" and got[3].spans == "hex:4:28"
    assert got[4].spans == f"random:6:{6 + len(random_string)}"
    assert {i for i in got if got[i].spans == ""} == {5, 6, 7, 8, 9}
    assert len({got[i].base_sha256 for i in (4, 5, 6, 7, 8, 9)}) == 1


def test_random_letters_are_secrets_and_names_are_not():
    """Invented credentials only."""
    import os
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for secret in ("qZxKfwLrTvBnCmHjDpQs", "xkqvjwzpfhgtrmbdnclk", "QXKVJZWPFHGTRMBD", "wqKzXvTjRbNpLmHf42", "kQzXvw/TjRbNpLmHfG"):
        assert secrets.secret_spans(f"see {secret}.", ranks) == [(4, 3, 4 + len(secret))]
    for name in ("getElementsByClassName", "HTTP_REQUEST_HEADER_FIELDS_TOO_LARGE", "LD_LIBRARY_PATH_64", "/usr/local/lib/python3",
                 "Rechtsschutzversicherungsgesellschaften", "----------------------"):
        assert secrets.secret_spans(f"see {name}.", ranks) == []


def test_url_verdicts_match_reference_sql(spark):
    urls = ["http://Example.com/en/1?x", "https://www.example.com/en/", "http://a.net/es/x#y", "net/es/", None, "", "x://net",
            "http://net/fr/", "http://mynet/fr/", "http://example.com", "http://exampleXcom/en/", "a://b.com/://c.net/es/", "http://É.com/"] * 2
    pages = spark.createDataFrame([(i // 2, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    con = duckdb.connect()
    con.register("pages", pages.toPandas())
    got = url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.CRAWL_RULES)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(con.execute(url_rules.PAGE_VERDICTS_SQL).fetchall(), key=repr)
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, url_rules.CRAWL_RULES)).count() == 0


def test_near_equal_lines_match_all_pairs(spark):
    rng, rows = random.Random(11), []
    for _ in range(30):
        base = words(rng, rng.randint(15, 50))
        for _ in range(rng.randint(1, 4)):
            line = list(base)
            line[rng.randrange(len(line))] = "other"
            rows.append(" ".join(line))
    rng.shuffle(rows)
    texts = ["\n".join(rows[i:i + 5]) for i in range(0, len(rows), 5)]
    docs = documents(spark, [*enumerate(texts), (900, None), (901, ""), (902, "ab\nab\n \n ")])
    cut = lambda s: {s[i:i + 5] for i in range(max(1, len(s) - 4))}
    lines = {(i, n): cut(line) for i, t in enumerate(texts) for n, line in enumerate(t.split("\n"))}
    want = components(lines, 80)
    got = {(r.doc_id, r.line_no): r for r in line_dedup.group_lines(docs).collect()}
    assert {k for k in lines if got[k].kept} == {k for k in lines if want[k] == k}
    assert [got[902, n].kept for n in range(4)] == [True, False, True, True] and got[901, 0].kept
    assert line_dedup.group_lines(docs.limit(0)).count() == 0


def test_near_equal_lines_with_a_common_phrase(spark, monkeypatch):
    """Made-up lines that share a long phrase: each finds its other version, though its buckets stay crowded."""
    monkeypatch.setattr(line_dedup, "WIDTHS", line_dedup.WIDTHS[:1])
    monkeypatch.setattr(line_dedup, "BLOCK", 16, raising=False)
    rng, rows = random.Random(11), []
    words = lambda n: " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(n))
    phrase = words(26)
    for i in range(60):
        line = phrase + " " + words(4)
        other = list(line)
        for start in (20, 85):
            other[start + rng.randrange(30)] = "#"
        rows += [(2 * i, line), (2 * i + 1, "".join(other))]
    got = {r.doc_id: (r.component, r.kept) for r in line_dedup.group_lines(documents(spark, rows)).collect()}
    assert all(got[2 * i][0] == got[2 * i + 1][0] and got[2 * i][1] and not got[2 * i + 1][1] for i in range(60))
    assert len({component for component, _ in got.values()}) == 60


def test_lines_of_a_crowded_bucket_are_compared_by_their_digests(spark):
    """Made-up lines with a common phrase: the digests leave all similar pairs, and few others, to the exact comparison."""
    rng, rows = random.Random(14), []
    phrase = " ".join(words(rng, 12))
    for i in range(60):
        line = phrase + " " + " ".join(words(rng, 20))
        place = rng.randrange(len(line))
        rows += [(2 * i, line), (2 * i + 1, line[:place] + "#" + line[place + 1:])]
    rows += [(120, "abcd"), (121, "abcde"), (122, "\U0001F600" * 9 + phrase), (123, "\U0001F600" * 8 + phrase)]
    texts = spark.createDataFrame(rows, "key long, line string")
    cut = {i: {t[n:n + 5] for n in range(max(1, len(t) - 4))} for i, t in rows}
    want = {(a, b) for a in cut for b in cut if a < b and 100 * len(cut[a] & cut[b]) >= 80 * len(cut[a] | cut[b])}
    buckets = texts.select(F.lit(1).cast("long").alias("band"), "key")
    apart = texts.select(F.col("key").alias("node"), F.col("key").alias("root"))
    got = {tuple(r) for r in line_dedup._across_groups(buckets, line_dedup._digests(texts), apart, 80).collect()}
    assert len(want) >= 61 and want <= got and len(got) < len(want) + 20


def test_near_equal_lines_without_spaces(spark):
    """Made-up lines: a changed character anywhere, also among the first, leaves them near-equal."""
    rng, rows = random.Random(12), []
    for i in range(200):
        line = [chr(rng.randrange(0x4E00, 0x9000)) if i % 2 else rng.choice("abcdefghijklmnopqrstuvwxyz/\t") for _ in range(rng.randint(60, 120))]
        rows.append((2 * i, "".join(line)))
        line[rng.randrange(16)] = "#"
        rows.append((2 * i + 1, "".join(line)))
    got = {r.doc_id: r.kept for r in line_dedup.group_lines(documents(spark, rows)).collect()}
    assert [i for i in got if got[i] != (i % 2 == 0)] == []


def test_near_equal_lines_of_code_and_tables(spark):
    """Made-up indented code, JSON, table rows and addresses, each twice with one character changed."""
    rng, rows = random.Random(13), []
    name = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz_") for _ in range(n))
    for i in range(240):
        line = [" " * 24 + f"{name(30)}({name(20)})", f'{{"{name(12)}": "{name(40)}",     "{name(9)}": {i}}}',
                f"|  {name(20)}  |      {name(25)}  |  {i}  |", f"https://{name(12)}.example/{name(20)}/{name(30)}"][i % 4]
        place = rng.choice([n for n, c in enumerate(line) if c != " "])
        rows += [(2 * i, line), (2 * i + 1, line[:place] + "#" + line[place + 1:])]
    sets = {i: {t[n:n + 5] for n in range(len(t) - 4)} for i, t in rows}
    want = components(sets, 80)
    got = {r.doc_id: r.kept for r in line_dedup.group_lines(documents(spark, rows)).collect()}
    assert sum(got.values()) < 260 and [i for i in got if got[i] != (want[i] == i)] == []


def test_licenses_from_notices_and_directories(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "code"), (3, "a/b/COPYING", "x\nLicensed under CC BY 4.0."),
            (4, "a/d.py", None), (5, "e/f.py", "Some text.\nLicensed under the Apache License, version 2.0"), (6, None, "text"), (7, "top.py", ""),
            (8, "a/b/d/e/f.py", "this license is not a notice of any kind at all")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    got = {r.doc_id: (r.license, r.inherited_from) for r in licenses.scan_licenses(files).collect()}
    assert got == {1: ("MIT", None), 2: ("CC-BY-4.0", "a/b"), 3: ("CC-BY-4.0", None), 4: ("MIT", "a"), 5: ("Apache-2.0", None),
                   6: (None, None), 7: (None, None), 8: ("CC-BY-4.0", "a/b")}
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_held_out_third_is_by_checksum(spark, data_root):
    rows = quality.quality_scores(spark, f"{data_root}/sf0.01").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()}
    judged = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert sum(judged) >= 0.95 * len(judged)


def test_standard_licenses_are_recognised(spark):
    wrap = lambda text, mark="": "\n".join(mark + line for line in textwrap.wrap(text, 68))
    head = "Copyright (c) 2021 Some Body\n\n"
    texts = {
        "MIT": ["MIT License\n\n" + head + wrap(license_texts.MIT_TEXT), head + wrap(license_texts.MIT_TEXT), "# SPDX-License-Identifier: MIT\nimport os"],
        "Apache-2.0": [head + wrap(license_texts.APACHE_HEADER, "// ") + "\n\nint main() { return 0; }", "SPDX-License-Identifier: Apache-2.0"],
        "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble", wrap(license_texts.GPL_HEADER.format(3), " * ") + "\ncode();"],
        "BSD-3-Clause": ["BSD 3-Clause License\n\n" + head + wrap(" ".join([license_texts.BSD_START, license_texts.BSD_THIRD, license_texts.BSD_END]))],
        "MPL-2.0": [wrap(license_texts.MPL_HEADER, "# ") + "\nprint(1)"],
        None: ["We compared how a license such as the MIT one spreads among projects, and what the law says about software.",
               "The committee gave the restaurant a license to sell drinks in the garden until midnight.", "free software\nfor everybody"],
    }
    rows = [(name, text) for name, some in texts.items() for text in some]
    files = spark.createDataFrame([(i, f"d{i}/file", text) for i, (_, text) in enumerate(rows)], "doc_id long, path string, text string")
    plenty = spark.range(1000, 3000).select("id", F.lit("x/y"), F.lit("an ordinary text of the corpus, and not a licence"))
    got = {r.doc_id: r.license for r in licenses.scan_licenses(files.union(plenty)).where("doc_id < 1000").collect()}
    assert {i: (got[i], name) for i, (name, _) in enumerate(rows) if got[i] != name} == {}


def test_many_secrets_in_one_text_take_linear_time():
    text = " ".join(f"token={i:032x} x" for i in range(40_000))
    start = time.perf_counter()
    assert len(secrets.secret_spans(text, "no vocabulary is needed where every long string is a secret already")) >= 40_000
    assert time.perf_counter() - start < 10
