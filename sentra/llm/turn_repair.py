"""Cheapest repair of a conversation's structure.

A conversation should be an optional system turn, then user and assistant in
turn. Every row may be kept, given another role or deleted, and empty turns may
be inserted, each at a cost. A repair is a path through a lattice whose nodes are
(rows done, last role written). An auction finds the shortest one: every node has
a price, at most the cost of any step plus the price behind it. A path grows along
the step that fits its price. Where none fits, the last node raises its price to
the cheapest step and the path draws back by one node. Prices end as exact
distances, so a shortest path has only tight steps (price = cost + price behind),
and of these the first in alphabet is followed.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentra.llm.turns import turn_digest, turn_order

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: The last role written: none, system, user, assistant; and the role that must or may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Edits leave a task in batches of about so many characters.
BATCH_CHARS = 1 << 22

EDITS = """conv_id long, step long, edit string, cost long, turn long, fault string, illegal boolean,
           role string, text string"""


def _steps(row: tuple[str, str | None] | None, role: int) -> list[tuple[str, int, int, bool]]:
    """Edits possible at a node: initial, cost, next role, and whether the row is done."""
    steps = [("I", INSERT, FOLLOWS[role], False)]
    if row is None:
        return steps
    initial, fault = row
    steps.append(("D", DELETE, role, True))
    if fault in (None, "truncated"):
        penalty = TRUNCATED if fault else 0
        kept = ROLE_OF.get(initial)
        if kept == FOLLOWS[role] or (kept == SYSTEM and role == START):
            steps.append(("K", penalty, kept, True))
        steps.append(("R", penalty + REROLE, FOLLOWS[role], True))
    return steps


@lru_cache(maxsize=1 << 16)
def settle(row: tuple[str, str | None] | None, behind: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Final prices of the four nodes before ``row``, and the first tight edit of each.

    ``behind`` has the final prices after the row. After the last row (``row`` is
    None) they are what ending with each role costs, and the edit ``.`` ends.
    """
    prices, settled = [min(behind)] * 4, [False] * 4

    def price(step) -> int:
        _, cost, role, done = step
        return cost + (behind[role] if done else prices[role])

    def steps(role: int) -> list:
        return _steps(row, role) + ([(".", 0, role, True)] if row is None else [])

    for origin in range(4):
        path = [origin]
        while not settled[origin]:
            tip = path[-1]
            best = min(steps(tip), key=price)
            if prices[tip] < price(best):
                prices[tip] = price(best)
                if len(path) > 1:
                    path.pop()
            elif best[3] or settled[best[2]]:
                for role in path:
                    settled[role] = True
            else:
                path.append(best[2])
    tight = [min(s[0] for s in steps(role) if price(s) == prices[role]) for role in range(4)]
    return tuple(prices), "".join(tight)


def cheapest_edits(rows: list[tuple[str, str | None]]) -> list[str]:
    """For each row, and once more for the end, the first edit at each of its four nodes.

    Prices are kept relative to the least one, so that rows alike share their result.
    """
    never = DELETE * 4
    behind, edits = (0, never, never, 0), []
    for row in (None, *reversed(rows)):
        prices, tight = settle(row, behind)
        behind = tuple(p - min(prices) for p in prices)
        edits.append(tight)
    return edits[::-1]


def _mended(batches):
    """Edits of whole conversations; each comes as short rows first and then with its texts."""
    out, chars = [], 0
    current, rows, plan, place, role, step = None, [], None, 0, START, 0

    def follow(turn=None, name=None, text=None):
        """Edits from here until one row is done, or the conversation ends."""
        nonlocal role, step, chars
        while True:
            edit = plan[place][role]
            if edit == ".":
                return
            row = rows[place] if place < len(rows) else None
            step += 1
            if edit == "I":
                role = FOLLOWS[role]
                out.append((current, step, edit, INSERT, None, None, False, ROLE_NAMES[role], ""))
                continue
            cost = next(s[1] for s in _steps(row, role) if s[0] == edit)
            if edit != "D":
                role = FOLLOWS[role] if edit == "R" else ROLE_OF[row[0]]
                name = ROLE_NAMES[role] if edit == "R" else name
                chars += len(text)
            pair = rows[place - 1][0] + row[0] if place else None
            out.append((current, step, edit, cost, turn, row[1], place > 0 and pair not in LEGAL_PAIRS,
                        None if edit == "D" else name, None if edit == "D" else text))
            return

    def batch():
        nonlocal out, chars
        columns = list(zip(*out)) or [()] * len(SCHEMA)
        out, chars = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], names=SCHEMA.names)

    for part in batches:
        for conv_id, with_text, turn, name, text, initial, fault in zip(*(c.to_pylist() for c in part.columns)):
            if conv_id != current or (plan is not None and not with_text):
                if plan is not None:
                    follow()
                current, rows, plan, place, role, step = conv_id, [], None, 0, START, 0
            if not with_text:
                rows.append((initial, fault))
                continue
            plan = plan or cheapest_edits(rows)
            follow(turn, name, text)
            place += 1
            if chars > BATCH_CHARS or len(out) > 10_000:
                yield batch()
    if plan is not None:
        follow()
    yield batch()


SCHEMA = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                    ("turn", pa.int64()), ("fault", pa.string()), ("illegal", pa.bool_()), ("role", pa.string()), ("text", pa.string())])


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a legal order of roles.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null turns come
    first, null roles and texts are empty. A row's ``fault`` is ``blank`` (white
    space only), ``duplicate`` (role and text came before) or ``truncated`` (no
    closing ``.``, ``!`` or ``?``); the first two must go, the third costs extra
    unless it goes. Equally cheap repairs are told apart by their edits' initials,
    the least string first.

    Returns one row per edit, in order of ``step`` (from 1): ``edit`` (K keep,
    R new role, D delete, I insert), its ``cost``, the row's ``turn``, ``fault``
    and whether its role is ``illegal`` after the row before, and the ``role`` and
    ``text`` that remain (null if deleted). Roles count by their first letter.
    A task holds a few bytes for every row of a conversation, and no texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), turn_digest(role, text).alias("digest"))
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    seen = Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())
    short = rows.select("conv_id", "turn", "role", "digest", ending.alias("ending"), F.substring("role", 1, 1).alias("initial"))
    fault = F.when(F.col("ending") == "", "blank").when(F.row_number().over(seen) > 1, "duplicate").when(
        ~F.col("ending").isin(".", "!", "?"), "truncated")
    nothing = F.lit(None).cast("string")
    both = short.select("conv_id", F.lit(False).alias("with_text"), "turn", "role", "digest", nothing.alias("text"), "initial",
                        fault.alias("fault")).unionByName(
        rows.select("conv_id", F.lit(True).alias("with_text"), "turn", "role", "digest", "text", nothing.alias("initial"),
                    nothing.alias("fault")))
    # Copies of one row differ only in their fault; the one without comes first.
    ready = both.repartition("conv_id").sortWithinPartitions("conv_id", "with_text", *turn_order(), F.col("fault") == "duplicate")
    return ready.select("conv_id", "with_text", "turn", "role", "text", "initial", "fault").mapInArrow(_mended, EDITS)
