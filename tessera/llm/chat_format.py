"""Repair the roles of chat turns at the lowest cost, and render them.

A legal conversation is an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Dynamic programming over this
automaton keeps each turn, gives it another role, joins it to the turn before it,
or puts empty turns in front of it, whichever is cheapest for the conversation
as a whole.

Turns stream through in order. As soon as all open alternatives agree on how a
turn is handled it is written out, so long conversations are never held whole.
The result has one row per repaired turn; joining ``rendered`` in order of
``position`` gives the text of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stages import read_input

RELABEL, MERGE, INSERT = 2, 1, 3
ROLES = ("system", "user", "assistant")
# Turns put in between to go legally from one turn (None: the start) to another.
STEPS = {
    (None, "system"): (), (None, "user"): (), (None, "assistant"): ("user",),
    ("system", "user"): (), ("system", "assistant"): ("user",),
    ("user", "assistant"): (), ("user", "user"): ("assistant",),
    ("assistant", "user"): (), ("assistant", "assistant"): ("user",),
}
SCHEMA = "position long, role string, text string, rendered string"


class RoleRepair:
    """The cheapest legal handling of the turns of one conversation so far."""

    def __init__(self):
        # For each last role: cost and the handling of the turns not yet settled.
        self.open: dict[str | None, tuple[int, tuple]] = {None: (0, ())}

    def add(self, role: str | None, text: str) -> list[tuple]:
        """Take the next turn; returns the turns whose handling is settled."""
        following: dict[str | None, tuple[int, tuple]] = {}
        for last, (cost, path) in self.open.items():
            for chosen in ROLES:
                price = cost + (0 if chosen == role else RELABEL)
                ways = []
                if last == chosen:
                    ways.append((price + MERGE, (chosen, (), True, text)))
                if (last, chosen) in STEPS:
                    inserted = STEPS[last, chosen]
                    ways.append((price + INSERT * len(inserted), (chosen, inserted, False, text)))
                for total, step in ways:
                    if chosen not in following or total < following[chosen][0]:
                        following[chosen] = (total, (path, step))
        self.open = following
        return self._settled()

    def _settled(self) -> list[tuple]:
        chains = []
        for cost, path in self.open.values():
            steps = []
            while path:
                path, step = path
                steps.append(step)
            chains.append(steps[::-1])
        agreed = 0
        while all(len(c) > agreed for c in chains) and len({c[agreed][:3] for c in chains}) == 1:
            agreed += 1
        for last, chain in zip(list(self.open), chains):
            path = ()
            for step in chain[agreed:]:
                path = (path, step)
            self.open[last] = (self.open[last][0], path)
        return chains[0][:agreed]

    def finish(self) -> list[tuple]:
        """The remaining turns; an empty assistant turn is added if none comes last."""
        last, (_, path) = min(self.open.items(), key=lambda x: (x[1][0] + INSERT * (x[0] != "assistant")
                                                                + INSERT * (x[0] == "system"), str(x[0])))
        steps = []
        while path:
            path, step = path
            steps.append(step)
        steps.reverse()
        if last == "system":
            steps.append(("user", (), False, ""))
        if last != "assistant":
            steps.append(("assistant", (), False, ""))
        return steps


def render(role: str, text: str) -> str:
    return f"<|{role}|>\n{text}\n<|end|>\n"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[dict] = []
    current, repair, pending, position = None, None, None, 0

    def write(steps):
        nonlocal pending, position
        for role, inserted, merged, text in steps:
            if merged:
                pending = (pending[0], [*pending[1], text])
                continue
            for turn in [*((r, [""]) for r in inserted), (role, [text])]:
                flush()
                pending = turn

    def flush():
        nonlocal pending, position
        if pending:
            text = "\n".join(t for t in pending[1] if t)
            out.append({"conv_id": current[0], "position": position, "role": pending[0], "text": text,
                        "rendered": render(pending[0], text)})
            position += 1
        pending = None

    schema = None
    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("position", pa.int64()),
                                      ("role", pa.string()), ("text", pa.string()), ("rendered", pa.string())])
        for row in batch.to_pylist():
            key = (row["conv_id"], row["alone"])
            if key != current:
                if repair:
                    write(repair.finish())
                    flush()
                current, repair, position = key, RoleRepair(), 0
            write(repair.add(row["role"], row["text"] or ""))
        yield pa.RecordBatch.from_pylist(out, schema)
        out.clear()
    if repair:
        write(repair.finish())
        flush()
        yield pa.RecordBatch.from_pylist(out, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn of the repaired conversations.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Roles are
    compared in lower case without spaces around them; others, null included,
    cost the same to relabel. Rows that are equal in all four columns are one
    turn. Turns with one number follow each other by role and text, and those
    without a number come first. A turn without conversation is one by itself.
    """
    rows = turns.select("conv_id", "turn", F.lower(F.trim("role")).alias("role"), "text").distinct()
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    rows = (rows.withColumn("alone", alone).repartition("conv_id", "alone")
            .sortWithinPartitions("conv_id", "alone", "turn", "role", "text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_repair, f"conv_id {kind}, {SCHEMA}")


def formatted_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation with legal roles, turn by turn, ready to join."""
    return repair_conversations(read_input(spark, base_dir, "conversations", "conv_id", "turn", "role", "text"))
