"""Repair of the turn structure of conversations, with the cheapest list of edits.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in
turn.  Each turn is kept, given another role, or deleted, and empty turns can be inserted.  Blank turns
and turns that repeat an earlier one must go; a turn that breaks off costs extra if it stays.  Of all
lists of edits with the least cost, the one that is first in the alphabet is taken.

The best edits are a path through four states (nothing yet, after a system, user or assistant turn),
found by a Viterbi search from the end to the beginning.  The search runs in parallel: the ordered
turns are cut into pieces, each piece starts from a guessed vector of costs, and pieces run again from
the vector of their right neighbour until it differs from the earlier one only by a constant.  This
happens on two levels: among the pieces of a conversation, which are partitions of the sorted table,
and among the lanes into which a task deals its turns.  The stitched costs then lead a forward pass to
the least edits.  No task needs a whole conversation; only ``summarize_repairs``, which puts a
conversation's text into one hash, does.

Defined cases: turns follow their number, NULL first, and rows with the same number follow an order
that depends on role and text alone.  NULL roles and texts count as empty.  Rows with a NULL
conversation belong to one conversation.  A role whose first letter is not s, u or a fits nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.operators.components import stored

SPACE = " \t\n\x0b\f\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua?"
FAULTS = [None, "truncated", "blank", "duplicate"]
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
COSTS = (2, 5, 0, 1)
BROKEN = 5  # extra cost of a truncated turn that stays
NEVER = 1e9
#: The state after a turn that is made to fit, and the state that keeping a turn of each initial leads to.
FITTING = np.array([USER, USER, ASSISTANT, USER])
KEPT = {(NOTHING, 0): SYSTEM, (NOTHING, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}
#: What completing a conversation costs from each state.
ENDING = np.array([0, 2, 1, 0]) * float(COSTS[INSERT])


def _edit_table() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state by initial and fault (4 x 4), edit and state, for the edits of a turn itself."""
    costs, following = np.full((16, 4, 4), NEVER), np.zeros((16, 4, 4), int)
    for code in range(16):
        initial, fault = divmod(code, 4)
        for state in range(4):
            costs[code, DELETE, state], following[code, DELETE, state] = COSTS[DELETE], state
            if fault < 2:
                extra = BROKEN * (fault == 1)
                costs[code, REROLE, state], following[code, REROLE, state] = COSTS[REROLE] + extra, FITTING[state]
                if (state, initial) in KEPT:
                    costs[code, KEEP, state], following[code, KEEP, state] = extra, KEPT[state, initial]
    return costs, following


EDIT_COSTS, FOLLOWING = _edit_table()


def costs_before(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least cost from each state before a turn to the end, given the costs ``after`` it."""
    rows = np.arange(len(codes))[:, None, None]
    direct = (EDIT_COSTS[codes] + after[rows, FOLLOWING[codes]]).min(1)
    for _ in range(2):  # an empty turn before this one, or two
        direct = np.minimum(direct, direct[:, FITTING] + COSTS[INSERT])
    return direct


def costs_after(codes: np.ndarray, last: np.ndarray, right: np.ndarray, lanes: int = 1024) -> np.ndarray:
    """Costs to the end from each state after every turn, up to a constant for each turn.

    ``right`` holds them after the turns that are ``last`` in their piece.  The turns are dealt to lanes that
    run side by side from guessed costs.  A lane runs again while the costs of its right neighbour differ
    from what it started with, as far as that changes anything."""
    count = len(codes)
    length = -(-count // min(lanes, max(1, int(count**0.5))))
    begins = np.arange(0, count, length)
    ends = np.minimum(begins + length, count)
    found = np.full((count, 4), np.nan)
    border = np.full((count, 4), np.nan)
    border[last] = right - right.min(1, keepdims=True)
    first = np.full((len(begins), 4), np.nan)  # costs before the first turn of each lane
    start, running = np.zeros((len(begins), 4)), np.arange(len(begins))
    while len(running):
        live, costs = running, start[running]
        for step in range(1, length + 1):
            at = ends[live] - step
            inside = at >= begins[live]
            live, costs, at = live[inside], costs[inside], at[inside]
            costs = np.where(last[at, None], border[at], costs)
            new = (found[at] != costs).any(1)
            live, costs, at = live[new], costs[new], at[new]
            if not len(live):
                break
            found[at] = costs
            costs = costs_before(codes[at], costs)
            costs -= costs.min(1, keepdims=True)
            whole = at == begins[live]
            first[live[whole]] = costs[whole]
        actual = first[1:]
        running = np.flatnonzero((actual != start[:-1]).any(1))
        start[running] = actual[running]
    return found


def least_edits(codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each turn and state: empty turns to insert first, the turn's own edit, and the state after it."""
    before, rows = costs_before(codes, after), np.arange(len(codes))[:, None, None]
    edits = EDIT_COSTS[codes] + after[rows, FOLLOWING[codes]]
    edits[:, INSERT] = before[:, FITTING] + COSTS[INSERT]
    choice = (edits == before[:, None]).argmax(1)  # the first that is cheapest
    state, inserted = np.tile(np.arange(4), (len(codes), 1)), np.zeros((len(codes), 4), int)
    turn = rows[:, :, 0]
    for _ in range(2):
        more = choice[turn, state] == INSERT
        state, inserted = np.where(more, FITTING[state], state), inserted + more
    own = choice[turn, state]
    return inserted, own, FOLLOWING[codes][turn, own, state]


def _walk(following: np.ndarray, pieces: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state before each turn, and after each piece.  ``pieces``: where they begin, and the end."""
    table, states, exits = following.ravel().tolist(), [], []
    for begin, end, state in zip(pieces[:-1].tolist(), pieces[1:].tolist(), entries.tolist(), strict=True):
        for at in range(4 * begin, 4 * end, 4):
            states.append(state)
            state = table[at + state]
        exits.append(state)
    return np.array(states, int), np.array(exits, int)


def turn_keys(role: Column, text: Column) -> Column:
    return F.xxhash64(F.coalesce(role, F.lit("")), F.lit("\n"), F.coalesce(text, F.lit("")))


def _flat(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The entries of a list column, and where each list begins in them."""
    sizes = np.array([0 if n is None else n for n in pa.compute.list_value_length(column).to_pylist()], int)
    return column.flatten(), np.r_[0, sizes.cumsum()]


def _coded(turns: DataFrame, piece_turns: int) -> tuple[DataFrame, DataFrame | None]:
    """Pieces of ordered turns (``id``, ``piece``, ``turns``, ``codes``), and the ids of conversations in several."""
    spark = turns.sparkSession
    text = F.coalesce("text", F.lit(""))
    rest = F.rtrim(text, F.lit(SPACE))
    fault = F.when(rest == "", 2).when(F.substring(rest, -1, 1).isin(".", "!", "?"), 0).otherwise(1)
    initial = F.position(F.substring(F.coalesce("role", F.lit("")), 1, 1), F.lit(INITIALS[:3]))
    initial = F.when((initial == 0) | (F.coalesce("role", F.lit("")) == ""), 3).otherwise(initial - 1)
    narrow = turns.select("id", "turn", turn_keys(F.col("role"), F.col("text")).alias("key"), (initial * 4 + fault).alias("code"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns.select("id").count() // piece_turns))
    # Equal rows can be very many, so chance deals them out as well.
    ranged = narrow.withColumn("chance", F.rand(1)).repartitionByRange(parts, "id", "turn", "key", "chance")
    pieces = stored(ranged.groupBy("id", F.spark_partition_id().alias("piece")).agg(F.sort_array(F.collect_list(F.struct("turn", "key", "code"))).alias("turns")), "turn-pieces")
    # Each border between partitions cuts one conversation, so there are fewer of these than partitions.
    cut = stored(pieces.groupBy("id").count().where("count > 1").select(F.col("id").alias("cut_id")), "cut-conversations")
    if cut.isEmpty():
        cut = None
        pieces = pieces.withColumn("seen", F.lit(None).cast("array<bigint>"))
    else:
        keys = pieces.join(F.broadcast(cut), F.col("id").eqNullSafe(F.col("cut_id"))).select("cut_id", F.col("piece").alias("cut_piece"), F.explode(F.array_distinct("turns.key")).alias("key"))
        earlier = keys.withColumn("first", F.min("cut_piece").over(Window.partitionBy("cut_id", "key"))).where("cut_piece > first")
        seen = earlier.groupBy("cut_id", "cut_piece").agg(F.collect_list("key").alias("seen"))
        pieces = pieces.join(seen, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("piece") == F.col("cut_piece")), "left").drop("cut_id", "cut_piece")

    @F.pandas_udf("binary")
    def mark_repeats(keys: pd.Series, codes: pd.Series, seen: pd.Series) -> pd.Series:
        def mark(own: np.ndarray, code: np.ndarray, known: np.ndarray | None) -> bytes:
            first = np.zeros(len(own), bool)
            first[np.unique(own, return_index=True)[1]] = True
            if known is not None:
                first &= ~np.isin(own, known)
            return np.where(first | (code % 4 == 2), code, code // 4 * 4 + 3).astype(np.uint8).tobytes()

        return pd.Series([mark(*x) for x in zip(keys, codes, seen, strict=True)], dtype=object)

    return stored(pieces.select("id", "piece", "turns", mark_repeats("turns.key", "turns.code", "seen").alias("codes")), "turn-codes"), cut


def _piece_table(codes: pd.Series, right: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns of a batch of pieces in a row: codes, costs after them, and where pieces begin."""
    begins = np.r_[0, codes.map(len).cumsum()]
    flat = np.frombuffer(b"".join(codes), np.uint8)
    last = np.zeros(len(flat), bool)
    last[begins[1:] - 1] = True
    return flat, costs_after(flat, last, np.stack(right)), begins


def _stitched(pieces: DataFrame, cut: DataFrame) -> DataFrame:
    """``right`` (costs after the piece) and ``entry`` (state before it) for the pieces of ``cut`` conversations."""
    order = Window.partitionBy("id").orderBy("piece")

    @F.pandas_udf("array<double>")
    def left_costs(codes: pd.Series, right: pd.Series) -> pd.Series:
        flat, after, begins = _piece_table(codes, right)
        first = costs_before(flat[begins[:-1]], after[begins[:-1]])
        # Turns that all must go change nothing: the costs behind them count.
        idle = [not (np.frombuffer(c, np.uint8) % 4 < 2).any() for c in codes]
        return pd.Series([None if i else (f - f.min()).tolist() for i, f in zip(idle, first, strict=True)], dtype=object)

    @F.pandas_udf("array<int>")
    def exit_states(codes: pd.Series, right: pd.Series) -> pd.Series:
        flat, after, begins = _piece_table(codes, right)
        following = least_edits(flat, after)[2]
        exits = [_walk(following, begins, np.full(len(codes), s))[1] for s in range(4)]
        return pd.Series(np.stack(exits, 1).tolist(), dtype=object)

    @F.pandas_udf("array<struct<piece:int,entry:int>>")
    def entry_states(chains: pd.Series) -> pd.Series:
        def chain(own: np.ndarray) -> list[dict[str, int]]:
            out, state = [], NOTHING
            for link in own:
                out.append({"piece": link["piece"], "entry": state})
                state = int(link["exits"][state])
            return out

        return chains.map(chain)

    ending = F.array(*map(F.lit, ENDING.tolist()))
    state = pieces.join(F.broadcast(cut), F.col("id").eqNullSafe(F.col("cut_id"))).select("id", "piece", "codes")
    state = state.withColumn("right", F.when(F.lead("piece").over(order).isNull(), ending).otherwise(F.array(*[F.lit(0.0)] * 4)))
    while True:
        state = stored(state.withColumn("left", left_costs("codes", "right")), "turn-costs")
        behind = F.first("left", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
        actual = state.withColumn("actual", F.coalesce(behind, ending))
        if actual.where("actual != right").isEmpty():
            break
        state = actual.select("id", "piece", "codes", F.col("actual").alias("right"))
    # A conversation has at most one piece for each partition.
    chains = state.withColumn("exits", exit_states("codes", "right")).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("piece", "exits"))).alias("chain"))
    entries = chains.select(F.col("id").alias("own_id"), F.inline(entry_states("chain"))).withColumnRenamed("piece", "own_piece")
    last = F.lead("piece").over(order).isNull()
    joined = state.withColumn("last", last).join(entries, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("piece") == F.col("own_piece")))
    return stored(joined.select(F.col("id").alias("cut_id"), F.col("piece").alias("cut_piece"), "right", "entry", "last"), "turn-states")


def repair_edits(turns: DataFrame, conversation_col: str = "conv_id", piece_turns: int = 1_000_000) -> DataFrame:
    """The edits of all conversations, one row each, without texts.

    ``piece`` and ``place`` order the edits of a conversation (``id``).  ``edit`` is keep, rerole, delete or insert by its
    first letter, ``role`` the new role where there is one.  ``turn``, ``key``, ``initial`` and ``fault`` describe the turn."""
    rows = turns.select(F.col(conversation_col).alias("id"), "turn", "role", "text")
    pieces, cut = _coded(rows, piece_turns)
    ending = F.array(*map(F.lit, ENDING.tolist()))
    if cut is None:
        pieces = pieces.select("*", ending.alias("right"), F.lit(NOTHING).alias("entry"), F.lit(True).alias("last"))
    else:
        joined = pieces.join(_stitched(pieces, cut), F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("piece") == F.col("cut_piece")), "left")
        pieces = joined.select(*pieces.columns, F.coalesce("right", ending).alias("right"), F.coalesce("entry", F.lit(NOTHING)).alias("entry"), F.coalesce("last", F.lit(True)).alias("last"))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = dict(zip(batch.schema.names, batch.columns, strict=True))
            codes, after, begins = _piece_table(column["codes"].to_pandas(), column["right"].to_pandas())
            inserted, own, following = least_edits(codes, after)
            state, exits = _walk(following, begins, column["entry"].to_numpy())
            at = np.arange(len(codes))
            # Empty turns go before a turn, or behind the last one of a conversation.
            closing = np.where(column["last"].to_numpy(zero_copy_only=False), (ENDING[exits] / COSTS[INSERT]).astype(int), 0)
            counts = inserted[at, state] + 1
            counts[begins[1:] - 1] += closing
            holder = np.repeat(at, counts)
            place = np.arange(len(holder)) - np.repeat(counts.cumsum() - counts, counts)
            before = inserted[at, state][holder]
            real = place == before
            edit = np.where(real, own[at, state][holder], INSERT)
            # Roles alternate from the state before the turn, or after it.
            begun = np.where(place <= before, state[holder], following[at, state][holder])
            for _ in range(2):
                begun = np.where(np.where(place <= before, place, place - before - 1) > _, FITTING[begun], begun)
            role = np.where(FITTING[begun] == USER, "user", "assistant")
            piece = np.repeat(np.arange(batch.num_rows), np.diff(begins))[holder]
            held = pa.array(holder, mask=~real)
            values = column["turns"].flatten()
            offsets = np.r_[0, counts.cumsum()][begins[:-1]]
            yield pa.RecordBatch.from_arrays([
                column["id"].take(pa.array(piece)), column["piece"].take(pa.array(piece)), pa.array(np.arange(len(holder)) - offsets[piece]),
                values.field("turn").take(held), values.field("key").take(held),
                pa.array(np.array(list(INITIALS))[codes[holder] // 4], mask=~real), pa.array(np.array(FAULTS, object)[codes[holder] % 4], pa.string(), mask=~real),
                pa.array(np.array(list(LETTERS))[edit]), pa.array(role, mask=(edit == KEEP) | (edit == DELETE))],
                ["id", "piece", "place", "turn", "key", "initial", "fault", "edit", "role"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return pieces.mapInArrow(trace, f"id {kinds['id']}, piece int, place long, turn {kinds['turn']}, key long, initial string, fault string, edit string, role string")


def repair_conversations(turns: DataFrame, conversation_col: str = "conv_id", piece_turns: int = 1_000_000) -> DataFrame:
    """``repair_edits`` with the ``role`` and ``text`` that each turn has afterwards; both are NULL for deleted turns.

    Reads the columns ``turn``, ``role`` and ``text`` beside the conversation; others may have any name."""
    edits = stored(repair_edits(turns, conversation_col, piece_turns), "turn-edits")
    place = lambda own, turn: F.xxhash64(F.isnull(own), own, F.isnull(turn), turn)
    texts = turns.select(place(F.col(conversation_col), F.col("turn")).alias("at"), turn_keys(F.col("role"), F.col("text")).alias("text_key"), F.coalesce("role", F.lit("")).alias("old_role"), F.coalesce("text", F.lit("")).alias("text"))
    stays = edits.where("edit in ('K', 'R')").withColumn("turn_at", place(F.col("id"), F.col("turn")))
    # Only the first of equal turns can stay, so one text is enough for all of them.
    kept = stays.join(texts.dropDuplicates(["at", "text_key"]), (F.col("turn_at") == F.col("at")) & (F.col("key") == F.col("text_key")))
    kept = kept.withColumn("role", F.coalesce("role", "old_role")).select(*edits.columns, "text")
    rest = edits.where("edit in ('D', 'I')").withColumn("text", F.when(F.col("edit") == "I", ""))
    return kept.unionByName(rest)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation (``id``): its faults, the cost and initials of its edits, and a hash of what it says now."""
    count = lambda condition: F.count_if(condition).alias
    order = F.sort_array(F.collect_list(F.struct("piece", "place", "edit", "initial", F.concat("role", F.lit(":"), "text").alias("line"))))
    grouped = repaired.groupBy("id").agg(
        order.alias("edits"), (F.max("turn") - F.min("turn") + 1).alias("span"), F.size(F.collect_set("turn")).alias("turns"),
        *(count(F.col("fault") == fault)(fault) for fault in ("blank", "duplicate", "truncated")),
        count((F.col("fault") == "truncated") & (F.col("edit") != "D"))("broken"))
    initials = F.array_join("edits.initial", "")
    # Each turn but the first, seen with the one before it.
    illegal = F.length(initials) - F.lit(1) - F.size(F.regexp_extract_all(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"), F.lit(0)))
    audit = F.array_join("edits.edit", "")
    price = sum((F.length(audit) - F.length(F.replace(audit, F.lit(letter)))) * cost for letter, cost in zip(LETTERS, COSTS, strict=True))
    return grouped.select(
        "id", F.coalesce(F.col("span") - F.col("turns"), F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.greatest(illegal, F.lit(0)).cast("long").alias("illegal"), (price + BROKEN * F.col("broken")).cast("long").alias("cost"),
        audit.alias("audit"), F.sha2(F.array_join("edits.line", "\n"), 256).alias("repaired_sha256"))
