"""Chat transcripts repaired into legal turn order and rendered.

A legal conversation has an optional system turn first and then user and
assistant turns in alternation, beginning with the user.  Each given turn can
be kept, merged into the turn before it, or relabelled, and an empty turn can
be inserted before it; dynamic programming finds the cheapest repair.

Conversations of any length are dealt with in blocks of turns.  A block first
yields the cost of getting from each role to each other one; these small
tables decide the roles at which the blocks meet, and every block then repairs
its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table, staged
from slotcast.session import ship_by_value

ship_by_value(__name__)

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {number: name for name, number in ROLES.items()}
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

MERGE_COST = 1
INSERT_COST = 3
RELABEL_COST = 4
UNKNOWN_COST = 2
BLOCK_TURNS = 512
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"
IMPOSSIBLE = 1 << 40

# (role before, role after) -> roles of the empty turns inserted, whether merged
MOVES = {(role, role): ((), True) for role in NAMES}
MOVES |= {(a, b): ((), False) for a, following in NEXT.items() for b in following}
MOVES |= {(a, c): ((b,), False) for a, following in NEXT.items() for b in following for c in NEXT[b] if (a, c) not in MOVES}


def _price(before: int, after: int, given: int | None) -> int:
    inserted, merged = MOVES[before, after]
    label = UNKNOWN_COST if given is None else RELABEL_COST * (given != after)
    return label + INSERT_COST * len(inserted) + MERGE_COST * merged


def repair(given: list[int | None], entry: int) -> tuple[list[int], list[list[int]]]:
    """Cheapest cost of ending in each role, and for each turn and role the role before."""
    costs = [0 if role == entry else IMPOSSIBLE for role in range(4)]
    before = []
    for role in given:
        options = [min(((costs[a] + _price(a, b, role), a) for a in range(4) if (a, b) in MOVES), default=(IMPOSSIBLE, START)) for b in range(4)]
        costs = [min(cost, IMPOSSIBLE) for cost, _ in options]
        before.append([role for _, role in options])
    return costs, before


def roles_between(given: list[int | None], entry: int, leave: int) -> list[int]:
    """Role of each turn on the cheapest way from one role to another."""
    path, role = [], leave
    for before in reversed(repair(given, entry)[1]):
        path.append(role)
        role = before[role]
    return path[::-1]


def _each(columns: dict[str, pa.DataType], work):
    """Adds columns made from each row's values; the others stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [work(row) for row in batch.drop_columns([c for c in ("turns",) if c in batch.schema.names]).to_pylist()]
            added = [pa.array([row[i] for row in made], kind) for i, kind in enumerate(columns.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *columns])

    return run


def _meetings(row: dict) -> tuple[list[dict]]:
    """The roles before and after each block on the cheapest way through all of them."""
    blocks = sorted(row["blocks"], key=lambda block: block["block"])
    costs, before = [0, IMPOSSIBLE, IMPOSSIBLE, IMPOSSIBLE], []
    for block in blocks:
        options = [min((costs[a] + block["costs"][4 * a + b], a) for a in range(4)) for b in range(4)]
        costs = [min(cost, IMPOSSIBLE) for cost, _ in options]
        before.append([role for _, role in options])
    role, out = costs.index(min(costs)), []
    for block, back in zip(reversed(blocks), reversed(before), strict=True):
        out.append({"block": block["block"], "entry": back[role], "leave": role, "last": block is blocks[-1]})
        role = back[role]
    return (out,)


def _numbered(turns: DataFrame) -> DataFrame:
    """The rows with `number`, their place in their conversation from 0, in the order of `given`.

    Rows are sorted over all partitions, so a conversation of any size is
    spread; each partition's rows follow those that earlier ones have of it.
    The row id keeps equal rows from meeting in one partition.
    """
    spread = turns.withColumn("row", F.monotonically_increasing_id())
    order = ["conv_id", "given", "row"]
    ids = spread.repartitionByRange(*order).sortWithinPartitions(*order).drop("row").withColumn("id", F.monotonically_increasing_id())
    ids = staged(ids.withColumn("part", F.shiftright("id", 33)), "sorted-turns")
    parts = ids.groupBy("conv_id", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("n")
    parts = parts.select(F.col("conv_id").alias("of_conv"), F.col("part").alias("of_part"), (earlier - F.col("first")).alias("shift"))
    return ids.join(parts, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("part") == F.col("of_part"))).select("conv_id", "given", (F.col("id") + F.col("shift")).alias("number"))


def format_chats(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every turn with its repaired role and text: conv_id, turn, role, merged, inserted, rendered, position.

    turns has conv_id, turn, role and text.  Joining `rendered` in the order of
    `position` gives the whole conversation: it holds the empty turns that are
    inserted before this one, the turn's header unless it is merged into the one
    before, its text (null counts as empty), and the end marker of the last turn.  Roles are compared
    in lower case without outer white space; others, and null, are unknown and
    take the cheapest label.  Turns without a number come last; repeated rows
    are turns like any other.  Rows without conv_id make up one conversation.
    Other columns are ignored.
    """
    known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").cast("bigint").alias("turn"), F.coalesce("text", F.lit("")).alias("text"), known[F.lower(F.trim("role"))].alias("given"))
    numbered = _numbered(turns.select("conv_id", turn.alias("given")))
    placed = F.struct("number", "given.turn", "given.text", "given.given")
    blocks = numbered.groupBy("conv_id", F.floor(F.col("number") / block_turns).alias("block")).agg(F.array_sort(F.collect_list(placed)).alias("turns"))
    blocks = staged(blocks.withColumn("given", F.col("turns.given")), "turn-blocks")

    priced = blocks.select("conv_id", "block", "given").mapInArrow(
        _each({"costs": pa.list_(pa.int64())}, lambda row: ([cost for entry in range(4) for cost in repair(row["given"], entry)[0]],)),
        f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, block bigint, given array<int>, costs array<bigint>",
    )
    met = priced.groupBy("conv_id").agg(F.collect_list(F.struct("block", "costs")).alias("blocks"))
    place = pa.struct([("block", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32()), ("last", pa.bool_())])
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in met.schema)
    met = met.mapInArrow(_each({"met": pa.list_(place)}, _meetings), f"{kinds}, met array<struct<block:bigint,entry:int,leave:int,last:boolean>>")
    met = met.select(F.col("conv_id").alias("of_conv"), F.explode("met").alias("met")).select("of_conv", F.col("met.block").alias("of_block"), "met.entry", "met.leave", "met.last")

    joined = blocks.join(met, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("block") == F.col("of_block"))).select("conv_id", "turns", "given", "entry", "leave", "last")
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in joined.schema)
    solved = joined.mapInArrow(_each({"roles": pa.list_(pa.int32())}, lambda row: (roles_between(row["given"], row["entry"], row["leave"]),)), f"{kinds}, roles array<int>")

    each = solved.select("conv_id", "turns", "roles", "last", F.concat(F.array("entry"), "roles").alias("before"), F.posexplode("roles").alias("at", "to"))
    each = each.select("conv_id", F.col("turns")[F.col("at")].alias("given"), F.col("before")[F.col("at")].alias("from"), "to", (F.col("last") & (F.col("at") == F.size("roles") - 1)).alias("final"))
    names = F.create_map(*(F.lit(x) for pair in NAMES.items() for x in pair))
    moves = F.create_map(*(x for (a, b), (inserted, _) in MOVES.items() if inserted for x in (F.lit(4 * a + b), F.lit(NAMES[inserted[0]]))))
    inserted, role, merged = moves[F.col("from") * 4 + F.col("to")], names[F.col("to")], F.col("from") == F.col("to")
    opened, closed = OPEN.split("{}"), F.lit(CLOSE)

    def header(name: Column) -> Column:
        return F.concat(F.lit(opened[0]), name, F.lit(opened[1]))

    lead = F.when(merged, F.lit("\n")).otherwise(F.concat(F.when(F.col("from") != START, closed).otherwise(""), F.coalesce(F.concat(header(inserted), closed), F.lit("")), header(role)))
    rendered = F.concat(lead, "given.text", F.when(F.col("final"), closed).otherwise(""))
    return each.select("conv_id", "given.turn", role.alias("role"), merged.alias("merged"), inserted.alias("inserted"), rendered.alias("rendered"), F.col("given.number").alias("position"))


def chat_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations in legal turn order, ready to be joined into training text."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
