"""Chat repair: the cheapest set of changes that gives a conversation a legal order of roles.

A conversation may open with a system message, then user and assistant take
turns, and it ends with the assistant. Turns that break the order are merged
with the message before, given another role, or preceded by an empty message.
Dynamic programming over the automaton of legal turns finds the cheapest mix.

A stretch of turns acts on the automaton as a small table: the least cost from
each state before it to each state after it. Such tables combine, so a very
long conversation is cut into stretches that are worked on apart, once to get
their tables and once to choose the changes between the states found for them.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.ranking import asc, rank_within
from lendscope.session import materialise

ROLES = ("system", "user", "assistant")
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)  # the role of the last message so far
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL = 1, 2, 3  # costs
STRETCH_TURNS = 1_024
TASK_TURNS = 50_000
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
MARKER = re.compile(r"<(\|im_(?:start|end)\|>)")


def _insertions() -> dict[tuple[int, int], tuple[int, ...]]:
    """The shortest run of empty messages between two states, for states that a run connects."""
    found = {(s, s): () for s in LEGAL}
    for _ in LEGAL:
        for (s, t), path in list(found.items()):
            for after in LEGAL[t]:
                if len(found.get((s, after), (0,) * 9)) > len(path) + 1:
                    found[s, after] = (*path, after)
    return found


EMPTY = _insertions()


def _options(role: int | None) -> list[tuple[int, int, int, str, tuple[int, ...]]]:
    """``(cost, state before, state after, change, empty messages)``: the cheapest way for each two states."""
    best: dict[tuple[int, int], tuple] = {}
    for s in LEGAL:
        for t in (SYSTEM, USER, ASSISTANT):
            other = 0 if role == t else RELABEL
            ways = [(MERGE + other, s, t, "merge", ())] if s == t else []
            for (a, b), path in EMPTY.items():
                if a == s and t in LEGAL[b]:
                    ways.append((other + INSERT * len(path), s, t, "relabel" if other else "insert" if path else "keep", path))
            if ways:
                best[s, t] = min(ways)
    return list(best.values())


OPTIONS = {role: _options(role) for role in (None, SYSTEM, USER, ASSISTANT)}
TABLES = {role: np.full((4, 4), np.inf) for role in OPTIONS}
for _role, _ways in OPTIONS.items():
    for _cost, _s, _t, _, _ in _ways:
        TABLES[_role][_s, _t] = _cost
FINISH = np.array([INSERT * len(EMPTY[s, ASSISTANT]) for s in LEGAL], dtype=float)


def role_state(role: str | None) -> int | None:
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else None


def stretch_table(roles: list[int | None]) -> np.ndarray:
    """Least cost from each state before these turns to each state after them."""
    table = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        table = (table[:, :, None] + TABLES[role][None]).min(1)
    return table


def repair(roles: list[int | None], before: int = START, after: int | None = None) -> list[tuple[int, str, tuple[int, ...]]]:
    """The cheapest ``(role, change, empty messages before)`` of each turn, from one state to another.

    Without ``after`` the conversation ends here, and the cost of closing it
    with empty messages counts.
    """
    cost, came = {before: 0}, []
    for role in roles:
        step: dict[int, tuple] = {}
        for price, s, t, change, path in OPTIONS[role]:
            if s in cost and (t not in step or (cost[s] + price, s) < step[t][:2]):
                step[t] = (cost[s] + price, s, change, path)
        came.append(step)
        cost = {t: x[0] for t, x in step.items()}
    state = min(cost, key=lambda t: (cost[t] + FINISH[t], t)) if after is None else after
    out = []
    for step in reversed(came):
        _, s, change, path = step[state]
        out.append((state, change, path))
        state = s
    return out[::-1]


def _stretches(rows: pd.DataFrame):
    rows = rows.sort_values(["conversation", "stretch", "place"], kind="stable")
    return rows.groupby(["conversation", "stretch"], sort=False)


def _tables(rows: pd.DataFrame) -> pd.DataFrame:
    found = [(*key, stretch_table([role_state(r) for r in own["role"]]).ravel().tolist()) for key, own in _stretches(rows)]
    return pd.DataFrame(found, columns=["conversation", "stretch", "costs"])


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    """States before and after each stretch of a conversation, by the same search over the stretches' tables."""
    tables = [np.array(c).reshape(4, 4) for c in rows.sort_values("stretch")["costs"]]
    cost, came = np.where(np.arange(4) == START, 0.0, np.inf), []
    for table in tables:
        total = cost[:, None] + table
        came.append(total.argmin(0))
        cost = total.min(0)
    state, states = int((cost + FINISH).argmin()), []
    for step in reversed(came):
        states.append((int(step[state]), state))
        state = int(step[state])
    before, after = zip(*states[::-1])
    return pd.DataFrame({"conversation": rows["conversation"].iloc[0], "stretch": range(len(tables)), "before": before, "after": after})


def _repaired(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, own in _stretches(rows):
        before, after = own["before"].iloc[0], own["after"].iloc[0]
        known = before == before and before is not None
        steps = repair([role_state(r) for r in own["role"]], int(before) if known else START, int(after) if known else None)
        for row, (state, change, path) in zip(own.itertuples(index=False), steps):
            head = "\n" if change == "merge" else (CLOSE if row.place > 1 else "")
            head += "".join(f"{OPEN}{ROLES[s - 1]}\n{CLOSE}" for s in path)
            head += "" if change == "merge" else f"{OPEN}{ROLES[state - 1]}\n"
            tail = ""
            if row.place == row.turns:
                tail = CLOSE + "".join(f"{OPEN}{ROLES[s - 1]}\n{CLOSE}" for s in EMPTY[state, ASSISTANT])
            out.append((row.conv_id, row.turn, row.place, row.role, ROLES[state - 1], change, len(path), head + MARKER.sub(r"< \1", row.text or "") + tail))
    return pd.DataFrame(out, columns=["conv_id", "turn", "place", "role", "new_role", "change", "empties", "rendered"]).astype(
        {"conv_id": "Int64", "turn": "Int64"}
    )


def repair_conversations(df: DataFrame) -> DataFrame:
    """Every turn of ``df(conv_id, turn, role, text)`` with its repaired role and its part of the rendered conversation.

    Returns ``conv_id, turn, place, role, new_role, change, empties,
    rendered``. The parts of a conversation, in order of ``place``, are its
    whole text. Turns are ordered by ``turn`` (null last), then by role and
    text, so repeated turns stand next to each other and merge. Unknown and
    null roles take whatever role is cheapest; null texts are empty; turns
    without a conversation id are one conversation. A blank parts message markers within
    a text, so that no text can open or close a message.
    """
    turns = df.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    order = [asc("turn", nulls_last=True), asc("role"), asc("text")]
    placed = rank_within(turns, ["conv_id"], order, "place", size_col="turns")
    # a number for the conversation that null has too
    number = F.xxhash64(F.col("conv_id").isNull(), "conv_id")
    placed = placed.withColumns({"conversation": number, "stretch": F.floor((F.col("place") - 1) / STRETCH_TURNS)})
    tasks = max(1, -(-placed.count() // TASK_TURNS))
    task = F.pmod(F.xxhash64("conversation", "stretch"), F.lit(tasks)).alias("task")

    long_ones = placed.where(F.col("turns") > STRETCH_TURNS).select("conversation", "stretch", "place", "role", task)
    tables = long_ones.groupBy("task").applyInPandas(_tables, "conversation long, stretch long, costs array<double>")
    states = tables.groupBy("conversation").applyInPandas(_chain, "conversation long, stretch long, before int, after int")
    known = placed.join(materialise(states, purpose="states"), ["conversation", "stretch"], "left")
    return known.withColumn("task", task).groupBy("task").applyInPandas(
        _repaired, "conv_id long, turn long, place long, role string, new_role string, change string, empties int, rendered string"
    )


def conversations_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation's turns, put into a legal order of roles and rendered."""
    return repair_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
