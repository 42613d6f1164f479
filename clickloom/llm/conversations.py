"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A good conversation is an optional system turn, then user and assistant
turns in pairs. Its repair is the cheapest list of edits that leads there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.storage import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# Faults of a turn, of which the first that applies counts.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

# What a repaired conversation holds so far: nothing, a system turn, a user turn without answer, or whole pairs.
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
_AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): ASKED, (SYSTEM, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
_NEEDED = {NOTHING: "u", SYSTEM: "u", ASKED: "a", ANSWERED: "u"}
_ROLES = {"u": "user", "a": "assistant"}

PIECE_TURNS = 8  # searches grow faster than their length
CHUNK_TURNS = 1024
_FIRST = -(2**63)  # the place of turns without a number
_WHITE = " \t\n\x0b\x0c\r"


def _search(faults: str, initials: str, entry: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest ``(cost, edits)`` from ``entry`` over these turns, for each state they can end in.

    Depth-first branch and bound with an explicit stack, the cheapest edit
    first. A branch is left if another way to the same turn and state was no
    worse, or if its cost and the least that the remaining turns must cost
    exceed the best solution found. Equal costs are decided by the edits'
    letters. With ``last`` only the best good end is sought; otherwise all ends
    are, so a branch must be worse than both common ones to be left."""
    n = len(faults)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (COST[DELETE] if faults[i] != SOUND else 0 if initials[i] in "sua" else COST[REROLE])
    ends: dict[int, tuple[int, str]] = {}
    seen = {(0, entry): (0, "")}
    stack = [(0, entry, 0, "")]
    best = None
    while stack:
        i, state, cost, edits = stack.pop()
        if seen[i, state] != (cost, edits) or (
            best and (last or state >= ASKED) and (cost + least[i], edits) > best
        ):
            continue
        steps = [(i, _AFTER[state, _NEEDED[state]], cost + COST[INSERT], edits + INSERT)]
        if i == n:
            ends[state] = (cost, edits)
            if last:
                best = min((ends[s] for s in (NOTHING, ANSWERED) if s in ends), default=None)
            elif ASKED in ends and ANSWERED in ends:
                best = max(ends[ASKED], ends[ANSWERED])
        else:
            steps.append((i + 1, state, cost + COST[DELETE], edits + DELETE))
            if faults[i] not in (BLANK, DUPLICATE):
                kept = cost + (TRUNCATED_COST if faults[i] == TRUNCATED else 0)
                steps.append((i + 1, _AFTER[state, _NEEDED[state]], kept + COST[REROLE], edits + REROLE))
                if (state, initials[i]) in _AFTER:
                    steps.append((i + 1, _AFTER[state, initials[i]], kept + COST[KEEP], edits + KEEP))
        for step in steps:
            place, value = step[:2], step[2:]
            if place not in seen or value < seen[place]:
                seen[place] = value
                stack.append(step)
    return ends


def cheapest_edits(faults: str, initials: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that repair a conversation; of several, the first in ASCII order.

    Long conversations are searched in pieces. Only the state between two
    pieces matters to what follows, so the best way to each state, carried
    from piece to piece, gives the best whole."""
    ways = {NOTHING: (0, "")}
    for at in range(0, len(faults), PIECE_TURNS):
        end = at + PIECE_TURNS
        reached: dict[int, tuple[int, str]] = {}
        for entry, (cost, edits) in ways.items():
            for state, (more, further) in _search(faults[at:end], initials[at:end], entry, end >= len(faults)).items():
                way = (cost + more, edits + further)
                reached[state] = min(reached.get(state, way), way)
        ways = reached
    return min(ways[state] for state in (NOTHING, ANSWERED) if state in ways)


def _applied(edits: str, initials: str) -> Iterator[tuple[int, str | None]]:
    """The turns that the edits leave: each one's number (-1 if inserted) and its new role (None if kept)."""
    state, at = NOTHING, 0
    for edit in edits:
        if edit != DELETE:
            role = initials[at] if edit == KEEP else _NEEDED[state]
            state = _AFTER[state, role]
            yield (-1 if edit == INSERT else at), (None if edit == KEEP else _ROLES[role])
        at += edit != INSERT


_PLAN = pa.schema(
    [
        ("conv_id", pa.int64()),
        *[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("chunk", pa.int64()), ("row", pa.int32()), ("role", pa.string())]))),
    ]
)
_PLAN_SCHEMA = (
    "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<chunk: long, row: int, role: string>>"
)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plans = []
        for conversation, chunks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            faults = "".join(chunk["faults"] for chunk in chunks)
            initials = "".join(chunk["initials"] for chunk in chunks)
            cost, audit = cheapest_edits(faults, initials)
            places = [(chunk["chunk"], row) for chunk in chunks for row in range(len(chunk["faults"]))]
            turns = [
                {"chunk": places[at][0] if at >= 0 else None, "row": places[at][1] if at >= 0 else None, "role": role}
                for at, role in _applied(audit, initials)
            ]
            illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))
            counts = [faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            plans.append(dict(zip(_PLAN.names, (conversation, *counts, illegal, cost, audit, turns))))
        yield pa.RecordBatch.from_pylist(plans, _PLAN)


def _rows(conversations: DataFrame) -> DataFrame:
    """Turns with their place in order, and a hash that stands for the text until it is needed."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST)).alias("place"),
        F.coalesce(F.col("role"), F.lit(" ")).alias("role"),
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )


def plan_repairs(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(plans, turns)``: what is wrong with each conversation and its cheapest repair, and the turns that the repair leaves.

    ``plans`` has one row for each ``conv_id`` with rows: ``gaps`` (missing turn numbers), the counts
    ``blank``, ``duplicate`` and ``truncated``, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit`` (the edits' letters in order). ``turns`` has ``conv_id``, ``position``,
    ``role`` and ``text``.

    Turns are taken by ``turn``, those without a number first, ties by role and the hash of the text. A null
    role or text counts as one space. Repeated rows are duplicates of the first. Other columns are ignored; an
    empty table gives no rows. Texts stay where they are while the edits are sought: two letters stand for
    each turn, so a conversation with very many turns fits into one task."""
    rows = _rows(conversations)
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    marked = rows.select(
        "conv_id", "place", "role", "digest",
        F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"),
    )
    identity = ["conv_id", "role", "digest"]
    first_places = marked.groupBy(*identity).agg(F.min("place").alias("first_place"))
    entry = F.struct("place", "role", "digest", "fault", (F.col("place") > F.col("first_place")).alias("seen"))
    chunk = F.floor(F.col("place") / CHUNK_TURNS)
    chunks = written(
        marked.join(first_places, identity)
        .groupBy("conv_id", chunk.alias("chunk"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries")),
        "conversations",
    )

    def is_copy(turn, at):
        before = F.get("entries", at - 1)
        same = (before["place"] == turn["place"]) & (before["role"] == turn["role"]) & (before["digest"] == turn["digest"])
        return turn["seen"] | F.coalesce(same, F.lit(False))

    def fault(turn, at):
        return F.when((turn["fault"] != BLANK) & is_copy(turn, at), DUPLICATE).otherwise(turn["fault"])

    def initial(turn):
        letter = F.substring(turn["role"], 1, 1)
        return F.when(letter.isin("s", "u", "a"), letter).otherwise("-")

    numbered = F.array_distinct(F.filter(F.transform("entries", lambda turn: turn["place"]), lambda place: place > _FIRST))
    letters = chunks.select(
        "conv_id",
        F.struct(
            "chunk",
            F.array_join(F.transform("entries", fault), "").alias("faults"),
            F.array_join(F.transform("entries", initial), "").alias("initials"),
        ).alias("letters"),
        F.size(numbered).alias("numbers"), F.array_min(numbered).alias("lowest"), F.array_max(numbered).alias("highest"),
    )
    grouped = letters.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("letters")).alias("letters"),
        F.coalesce(F.max("highest") - F.min("lowest") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    )
    plans = written(grouped.select("conv_id", "letters").mapInArrow(_plans, _PLAN_SCHEMA), "repairs")

    left = plans.select("conv_id", F.posexplode("turns").alias("position", "turn")).select("conv_id", "position", "turn.*")
    sources = chunks.select("conv_id", "chunk", F.posexplode("entries").alias("row", "entry")).select(
        "conv_id", "chunk", "row", "entry.place", F.col("entry.role").alias("own_role"), "entry.digest"
    )
    wanted = left.where("row IS NOT NULL").join(sources, ["conv_id", "chunk", "row"])
    texts = rows.withColumnRenamed("role", "own_role").dropDuplicates(["conv_id", "place", "own_role", "digest"])
    kept = wanted.join(texts, ["conv_id", "place", "own_role", "digest"]).select(
        "conv_id", "position", F.coalesce("role", "own_role").alias("role"), "text"
    )
    inserted = left.where("row IS NULL").select("conv_id", "position", "role", F.lit("").alias("text"))
    return plans.drop("turns").join(grouped.select("conv_id", "gaps"), "conv_id"), kept.union(inserted)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order; no more than a batch of them is held."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1)):
            if conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_py().encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*done)], names=["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame) -> DataFrame:
    """The plans of :func:`plan_repairs` with ``repaired_sha256``, the hash of the repaired ``role:text`` lines."""
    plans, turns = plan_repairs(conversations)
    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    hashes = in_order.mapInArrow(_hashes, "conv_id long, repaired_sha256 string")
    return plans.join(hashes, "conv_id", "left").fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"])
