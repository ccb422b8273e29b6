"""Repair of the turn order of conversations, at the least cost.

A whole conversation alternates between user and assistant, starts with the user
after at most one system turn and ends with the assistant.  Turns are kept, given
another role, deleted or inserted to get there.  The edits' initials in order are
the conversation's audit; of the cheapest ones the least in ASCII order is taken.

Turns are placed by one distributed sort and handled in fragments of a few hundred
turns, so that no task holds a whole conversation.  Of every fragment only its
least costs from role to role go on to its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.joins import lookup
from faresight.session import fresh_dir, materialize

FRAGMENT = 512  # turns
BLOCK = 100_000  # turns whose paths are ranked at once
WHITE_SPACE = " \t\n\x0b\x0c\r"

RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# What the conversation so far ends with: nothing, a system, a user or an assistant turn.
ENDS = " sua"
USER, ASSISTANT = 2, 3
NEXT = np.array([USER, USER, ASSISTANT, USER])  # the turn that may be inserted then
LETTERS = "DIKR"  # delete, insert, keep, give another role: in ASCII order
NEVER = 1 << 40
# Cheapest way to a whole conversation from its last turn's role: up to two insertions.
FINISH = np.array([0, 2 * INSERT, INSERT, 0])
FINISH_STEPS = ["", "IuIa", "Ia", ""]
# KEPT[role, end]: whether a turn of that role (0: any other) may follow.
KEPT = np.zeros((4, 4), bool)
KEPT[1, 0] = KEPT[2, [0, 1, 3]] = KEPT[3, 2] = True


class Fragments:
    """Some fragments of conversations, given by a character for each turn's fault and role.

    A node is a turn's place and what the conversation ends with before it; the
    nodes after a fragment's last turn lead on to the next fragment.
    """

    def __init__(self, faults: pa.Array, roles: pa.Array):
        self.n = len(faults)
        self.size = np.array([len(f) for f in faults.to_pylist()], np.int64)
        self.start = np.cumsum(self.size + 1) - self.size - 1
        self.turn = np.delete(np.arange(self.start[-1] + self.size[-1] + 1), self.start + self.size)
        self.fault = np.frombuffer("".join(faults.to_pylist()).encode(), np.uint8)
        self.initial = np.frombuffer("".join(roles.to_pylist()).encode(), np.uint8)
        total = len(self.turn) + self.n
        self.must_go, self.cut_off, self.role = np.zeros(total, bool), np.zeros(total, np.int64), np.zeros(total, np.int64)
        self.must_go[self.turn] = (self.fault == ord("b")) | (self.fault == ord("d"))
        self.cut_off[self.turn] = np.where(self.fault == ord("t"), CUT_OFF, 0)
        for i, r in enumerate(ENDS[1:], 1):
            self.role[self.turn[self.initial == ord(r)]] = i

    def steps(self, at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Cost of each way (delete, keep, other role) past the turns ``at``, on to the costs ``after`` them."""
        gone = np.where(self.must_go[at], NEVER, self.cut_off[at])[:, None, None]
        keep = np.where(KEPT[self.role[at]], 0, NEVER)[:, :, None] + after[np.arange(len(at)), self.role[at]][:, None]
        return np.stack([DELETE + after, gone + keep, gone + RETYPE + after[:, NEXT]])

    def costs(self, after: np.ndarray) -> np.ndarray:
        """Least cost from every node to each target; ``after`` has the costs past each fragment's end."""
        cost = np.empty((len(self.role), *after.shape[1:]), np.int64)
        cost[self.start + self.size] = after
        longest = np.argsort(-self.size, kind="stable")
        sizes = self.size[longest]
        for back in range(1, int(sizes[0]) + 1):
            which = longest[:np.searchsorted(-sizes, -back, "right")]
            at = self.start[which] + self.size[which] - back
            best = self.steps(at, cost[at + 1]).min(0)
            pair = best[:, [ASSISTANT, USER]] + INSERT
            best[:, USER:] = np.minimum(best[:, USER:], pair)
            best[:, :USER] = np.minimum(best[:, :USER], best[:, USER:USER + 1] + INSERT)
            cost[at] = best
        return cost

    def rank_paths(self, cost: np.ndarray) -> None:
        """Rank the cheapest edits out of all nodes by the audits that start with them.

        An edit's rank covers an audit of length 1 first, then 2, 4 and so on: its own
        rank and that of the edit as many steps on.  An initial leads from a node to
        one other node only, so the least audit of a length ends at one edit.
        """
        nodes = 4 * len(self.role)
        at, flat = self.turn, cost.reshape(-1)
        ways = self.steps(at, cost[at + 1][:, :, None])[..., 0]
        inserted = INSERT + cost[at][:, NEXT]
        node = 4 * at[:, None] + np.arange(4)
        kept = np.broadcast_to(4 * (at + 1)[:, None] + self.role[at][:, None], node.shape)
        targets = np.stack([node + 4, 4 * at[:, None] + NEXT, kept, 4 * (at + 1)[:, None] + NEXT])
        cheapest = np.stack([ways[0], inserted, ways[1], ways[2]]) == cost[at]
        letter, turn, end = np.nonzero(cheapest)
        ends = (4 * (self.start + self.size)[:, None] + np.arange(4)).ravel()
        source = np.concatenate([ends, node[turn, end]])
        target = np.concatenate([ends, targets[letter, turn, end]])
        self.letter = np.concatenate([np.full(len(ends), -1), letter])
        self.target = target
        rank, length = self.letter + 1, (self.letter >= 0).astype(np.int64)
        on, self.jumps = _least(rank, source, nodes)[target], []
        while True:
            self.jumps.append(on)
            if (self.letter[on] < 0).all():
                break
            rank = np.unique(rank * (len(rank) + len(LETTERS) + 1) + rank[on], return_inverse=True)[1]
            length = length + length[on]
            on = on[on]
        self.first, self.length = _least(rank, source, nodes), length
        entries = self.first[4 * self.start[:, None] + np.arange(4)]
        self.exits = target[on[entries]] % 4

    def paths(self, entry: np.ndarray) -> list[str]:
        """The least audit of each fragment from its entry, every initial followed by the role it leads to."""
        edit = self.first[4 * self.start + entry]
        length = self.length[edit]
        edit = np.repeat(edit, length)
        step = np.arange(len(edit)) - np.repeat(np.cumsum(length) - length, length)
        for k, on in enumerate(self.jumps):
            far = step >> k & 1 == 1
            edit[far] = on[edit[far]]
        roles = np.frombuffer(ENDS.encode(), np.uint8)[self.target[edit] % 4]
        letters = np.frombuffer(LETTERS.encode(), np.uint8)[self.letter[edit]]
        text = np.stack([letters, np.where(letters == ord("D"), ord("-"), roles)], 1).astype(np.uint8).tobytes().decode()
        cuts = np.append(0, 2 * np.cumsum(length)).tolist()
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _least(rank: np.ndarray, source: np.ndarray, nodes: int) -> np.ndarray:
    """The edit of least rank out of each node."""
    order = np.lexsort((rank, source))[::-1]
    first = np.full(nodes, -1)
    first[source[order]] = order
    return first


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Fragments, list]]:
    for batch in batches:
        ends, done, before = np.cumsum(pc.binary_length(batch["faults"]).to_numpy(), dtype=np.int64), 0, 0
        while done < batch.num_rows:
            upto = max(done + 1, int(np.searchsorted(ends, before + BLOCK, "right")))
            part = batch.slice(done, upto - done)
            yield part, Fragments(part["faults"], part["roles"]), part["conv_id"].to_pylist()
            done, before = upto, int(ends[upto - 1])


def _costs_to_finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``after``, the least costs past each fragment's end; fragments come last one first."""
    later, after = object(), FINISH
    for batch, fragments, ids in _blocks(batches):
        to_end = np.where(np.eye(4, dtype=bool), 0, NEVER)
        ways = fragments.costs(np.broadcast_to(to_end, (fragments.n, 4, 4)))[fragments.start]
        column = []
        for conversation, way in zip(ids, ways):
            after = after if conversation == later else FINISH
            column.append(after)
            later, after = conversation, np.minimum((way + after).min(1), NEVER)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(column), pa.array([a is FINISH for a in column])],
                                         [*batch.schema.names, "after", "last"])


def _cheapest_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps of each fragment and its counts; fragments come in order."""
    earlier, end, role = object(), 0, ""
    legal = ("su", "ua", "au")
    for batch, fragments, ids in _blocks(batches):
        after = np.array(batch["after"].to_pylist(), np.int64)
        cost = fragments.costs(after[:, :, None])[..., 0]
        fragments.rank_paths(cost)
        entry, illegal = np.zeros(fragments.n, np.int64), []
        for i, (conversation, roles) in enumerate(zip(ids, batch["roles"].to_pylist())):
            if conversation != earlier:
                end, role = 0, ""
            entry[i] = end
            row = role + roles
            illegal.append(sum(row[j:j + 2] not in legal for j in range(len(row) - 1)))
            earlier, end, role = conversation, int(fragments.exits[i, end]), roles[-1]
        exits = fragments.exits[np.arange(fragments.n), entry]
        spent = cost[fragments.start, entry] - np.where(batch["last"], 0, after[np.arange(fragments.n), exits])
        steps = [s + FINISH_STEPS[e] if last else s
                 for s, e, last in zip(fragments.paths(entry), exits.tolist(), batch["last"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["place"], pa.array(steps), pa.array(spent), pa.array(illegal, pa.int64()), batch["faults"]],
            ["conv_id", "place", "steps", "cost", "illegal", "faults"])


def _fault(first: Column) -> Column:
    """b: blank, d: the same role and text stood earlier, t: cut off before its end, -: none."""
    return (F.when(F.col("last_char") == "", "b").when(~first, "d")
            .when(~F.col("last_char").isin(".", "!", "?"), "t").otherwise("-"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given by conv_id, turn, role and text; other columns are ignored.

    Turns are taken in the order of turn (nulls first), role and text.  Null roles
    and texts count as empty, and null conv_ids as one conversation.  A turn's role
    is known by its first letter: s, u or a.  Blank turns and repeats of an earlier
    turn are deleted.  An empty table gives two empty ones.

    Returns the conversations (conv_id, gaps, blank, duplicate, truncated, illegal,
    cost, audit) and their repaired turns (conv_id, place, step, role, text), which
    follow place and step.
    """
    spark, path = turns.sparkSession, fresh_dir(turns.sparkSession, "turns")
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
                  F.monotonically_increasing_id().alias("row")).write.option("compression", "zstd").parquet(path))
    turns = spark.read.parquet(path)
    initial = F.substring("role", 1, 1)
    short = turns.select(
        "conv_id", "turn", "role", F.substring("text", 1, 32).alias("head"), F.unhex(F.sha2("text", 256)).alias("text_key"), "row",
        F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("last_char"))
    # Sorted rows are numbered in order: the part in the upper bits, the place in it in the lower 33.
    placed = materialize(short.orderBy("conv_id", "turn", "role", "head", "text_key", "row")
                         .drop("head").withColumn("place", F.monotonically_increasing_id()))
    firsts = placed.groupBy("conv_id", "role", "text_key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    marked = placed.join(firsts, "place", "left").select(
        "conv_id", "place", _fault(F.col("first").isNotNull()).alias("fault"),
        F.when(initial.isin(*ENDS[1:]), initial).otherwise("-").alias("role"))
    inside = F.sort_array(F.collect_list(F.struct("place", "fault", "role")))  # at most FRAGMENT turns
    fragments = marked.groupBy("conv_id", F.floor(F.col("place") / FRAGMENT)).agg(inside.alias("t")).select(
        "conv_id", F.col("t")[0]["place"].alias("place"), F.array_join("t.fault", "").alias("faults"), F.array_join("t.role", "").alias("roles"))
    key = dict(turns.dtypes)["conv_id"]
    given = f"conv_id {key}, place bigint, faults string, roles string"
    # One short row for each fragment passes through its conversation's task, none is kept there.
    costed = (fragments.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place"))
              .mapInArrow(_costs_to_finish, given + ", after array<bigint>, last boolean"))
    solved = materialize(costed.sortWithinPartitions("conv_id", "place").mapInArrow(
        _cheapest_steps, f"conv_id {key}, place bigint, steps string, cost bigint, illegal bigint, faults string"))

    count = lambda fault: F.sum(F.length(F.regexp_replace("faults", f"[^{fault}]", "")))
    audits = F.sort_array(F.collect_list(F.struct("place", F.regexp_replace("steps", "(.).", "$1").alias("audit"))))
    repaired = solved.groupBy("conv_id").agg(count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
                                             F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                             F.array_join(audits["audit"], "").alias("audit"))
    span = placed.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id"))
    conversations = span.alias("a").join(repaired.alias("b"), same).select("a.*", *[f"b.{c}" for c in repaired.columns[1:]])

    # The steps up to and with each turn; those after the last turn belong to it too.
    each = F.expr("regexp_extract_all(steps, '(?:I.)*[DKR].(?:(?:I.)+$)?', 0)")
    edits = solved.select("place", F.posexplode(each).alias("i", "steps")).select((F.col("place") + F.col("i")).alias("place"), "steps")
    edits = materialize(placed.select("place", "row").join(edits, "place"))
    steps = lookup(turns.select("conv_id", "row", "role", "text"), edits, ["row"], "inner").select(
        "conv_id", "place", "role", "text", F.posexplode(F.expr("regexp_extract_all(steps, '..', 0)")).alias("step", "edit"))
    new_role = F.when(F.right("edit", F.lit(1)) == "u", "user").otherwise("assistant")
    edit = F.left("edit", F.lit(1))
    return conversations, steps.where(edit != "D").select(
        "conv_id", "place", "step", F.when(edit == "K", F.col("role")).otherwise(new_role).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))
