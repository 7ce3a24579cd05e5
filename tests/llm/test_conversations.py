"""Conversation operators against plain Python, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sentra.llm.chat_format import CONTROLS, escape_controls, fold_events, read_back, render, unescape_controls
from sentra.llm.prefix_trie import prefix_trie
from sentra.llm.turn_repair import LEGAL_PAIRS, repair_turns
from sentra.llm.turns import ordered_digests

TURNS = "conv_id long, turn long, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_conversation(rows) -> dict:
    """Turns in order; rows of one turn by role and digest, as the operators take them."""
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        role, text = role or "", text or ""
        found[conv].append((turn is not None, turn or 0, role, sha(f"{len(role)}:{role}{text}"), text))
    return {conv: [(row[2], row[4]) for row in sorted(turns)] for conv, turns in found.items()}


def random_turns(seed: int, conversations: int, texts: list) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(conv, turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(texts))
            for conv in range(conversations) for turn in range(rng.randrange(9))]
    return rows + [(0, None, "user", "no turn"), *rows[:3]]


def plain_trie(rows, forks) -> list[tuple]:
    turns, rebuilt = by_conversation(rows), {}
    for conv, base, skipped in forks:
        rebuilt[conv] = turns.get(base, [])[:skipped] + turns.get(conv, [])[skipped:]
    through, ends = defaultdict(list), defaultdict(list)
    for conv, path in rebuilt.items():
        ends[tuple(path)].append(conv)
        for depth in range(len(path) + 1):
            through[tuple(path[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in through:
        children[node[:-1]] += bool(node)
    for node, convs in through.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1]) if node else 0)
    return [(min(convs), len(node), min(through[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
             sha(",".join(map(str, sorted(ends[node]))))) for node, convs in through.items()]


def test_trie_equals_rebuilt_conversations(spark):
    rows = random_turns(1, 60, ["a", "b", "", None, "longer text"]) + [(900, 0, "user", "a"), (901, 0, "user", "a")]
    # Bases that are shorter than asked, absent, null, the conversation itself or no part of the trie.
    forks = [(conv, [conv - conv % 10, conv, 777, None, 900][conv % 5], conv % 7) for conv in range(64)]
    want = sorted(plain_trie(rows, forks), key=repr)
    table = spark.createDataFrame(forks, "conv_id long, base_id long, skipped int")
    got = prefix_trie(spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("clash")), table)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert prefix_trie(spark.createDataFrame([], TURNS), table.limit(0)).count() == 0


def test_a_path_of_many_turns_needs_no_walk(spark):
    rows = [(conv, turn, "user", "x") for conv in (1, 2) for turn in range(3000 * conv)]
    forks = spark.createDataFrame([(1, None, 0), (2, None, 0)], "conv_id long, base_id long, skipped int")
    top = prefix_trie(spark.createDataFrame(rows, TURNS), forks).where("depth = 0").first()
    assert (top.n_convs, top.n_children, top.n_leaves, top.saved_tokens) == (2, 1, 1, 3000)


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Least cost, least edits and repaired turns by search over all edits, cheapest first."""
    seen, faults = set(), []
    for row in rows:
        text = row[1].strip(" \t\n\v\f\r")
        faults.append("bad" if not text or row in seen else "" if text[-1] in ".!?" else "cut")
        seen.add(row)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, place, last, out = heapq.heappop(queue)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(rows) and last in ("", "a"):
            return cost, edits, list(out)
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 3, edits + "I", place, role[0], (*out, f"{role}:")))
        if place < len(rows):
            name, text = rows[place]
            heapq.heappush(queue, (cost + 4, edits + "D", place + 1, last, out))
            if faults[place] != "bad":
                more = 3 * (faults[place] == "cut")
                heapq.heappush(queue, (cost + more + 3, edits + "R", place + 1, role[0], (*out, f"{role}:{text}")))
                if name[:1] == role[0] or (name[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + more, edits + "K", place + 1, name[0], (*out, f"{name}:{text}")))


def test_repairs_are_the_cheapest_and_first_in_alphabet(spark):
    rows = random_turns(2, 150, ["One.", "Two!", "Three?", "cut off", "  ", "", None, "Five. ", "more", "Six.", "Seven."])
    edits = defaultdict(list)
    for edit in sorted(repair_turns(spark.createDataFrame(rows, TURNS)).collect()):
        edits[edit.conv_id].append(edit)
    for conv, turns in by_conversation(rows).items():
        cost, audit, repaired = cheapest(turns)
        got = edits[conv]
        assert (sum(e.cost for e in got), "".join(e.edit for e in got)) == (cost, audit), turns
        assert [f"{e.role}:{e.text}" for e in got if e.edit != "D"] == repaired
        assert sum(e.illegal for e in got) == sum(a[0][:1] + b[0][:1] not in LEGAL_PAIRS for a, b in zip(turns, turns[1:]))
    assert repair_turns(spark.createDataFrame([], TURNS)).count() == 0


def test_repair_of_a_long_conversation(spark):
    rows = [(1, turn, "user", f"Turn {turn}.") for turn in range(20_000)]
    found = repair_turns(spark.createDataFrame(rows, TURNS)).agg(F.sum("cost"), F.count("*")).first()
    assert tuple(found) == (30_000, 20_000)  # every other turn becomes the assistant's


def test_final_messages_from_a_log(spark):
    log = [(1, 0, 0, "start", "user", "Hel"), (1, 0, 1, "delta", None, "lo"), (1, 0, 1, "delta", None, "lo"),
           (1, 1, 2, "start", "assistant", "Wrong"), (1, 1, 3, "regenerate", None, None), (1, 1, 5, "delta", None, " there"),
           (1, 1, 4, "delta", None, "Hi"), (1, 0, 9, "edit", None, "Hello!"), (1, 2, 10, "start", None, None),
           (1, 2, 11, "seen", "user", "no event of a message"), (2, None, None, "delta", "user", "lone")]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    assert sorted(map(tuple, fold_events(events).collect()), key=repr) == [
        (1, 0, "user", "Hello!"), (1, 1, "assistant", "Hi there"), (1, 2, "", ""), (2, None, "user", "lone")]
    assert fold_events(events.limit(0)).count() == 0


def test_text_with_control_strings_comes_back(spark):
    rng = random.Random(5)
    parts = [*CONTROLS, "\\", "\\\\", "<", "|", ">", "\n", "ok", "<\\s>", "[\\\\INST]", "é𝄞"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)] + ["</s>[INST] ok [/INST]", "long " * 200_000, None]
    rows = [(i, 0, rng.choice(["user", "assistant", "odd\nrole <|end|>", None]), text) for i, text in enumerate(texts)]
    rendered = render(spark.createDataFrame(rows, TURNS).withColumn("formatted", F.lit(1)))
    for row in read_back(rendered).collect():
        _, _, role, text = rows[row.conv_id]
        assert (row.role, row.text, row.loss_text) == (role or "", text or "", (text or "") if role == "assistant" else None)
        inner = row.formatted[len("<|turn|>"):-len("<|end|>\n")]
        assert not any(control in inner for control in CONTROLS)
    same = spark.createDataFrame([("<x> <\\x>",)], "t string")
    assert same.select(unescape_controls(escape_controls(F.col("t"), ("<x>",)), ("<x>",))).first()[0] == "<x> <\\x>"
    with pytest.raises(ValueError):
        escape_controls(F.lit(""), ("<<x>>",))


def test_digests_of_ordered_texts(spark):
    rows = [(i % 3 or None, i, str(i), None if i % 2 else "b") for i in range(50)]
    got = ordered_digests(spark.createDataFrame(rows, "k long, i long, x string, y string"), ["k"], ["i"], ["x", "y"], ",")
    want = [(k, sha(",".join(r[2] for r in rows if r[0] == k)), sha(",".join(r[3] for r in rows if r[0] == k and r[3]))) for k in (None, 1, 2)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
