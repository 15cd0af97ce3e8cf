"""Repairs conversations whose turns were lost, emptied, cut short, repeated or given the wrong role.

A repaired conversation has an optional system turn, then user and assistant turns in pairs. Keeping a
turn costs nothing, changing its role to user or assistant 1, deleting it 2, and inserting an empty
turn 5. A turn that is blank or repeats an earlier one must be deleted. One that breaks off costs 5
more if it stays. The cheapest edits win, and among equals those whose initials come first in ASCII order.

The edits are found as the lightest derivation of a weighted hypergraph. An item says how many turns are
done and which role came last; its weight is the cost so far and the initials of the edits. Each edit is
a deduction that only makes an item heavier, so an item is final once it leaves the agenda
(Knuth, "A generalization of Dijkstra's algorithm", 1977).

Long conversations are cut into pieces of ``PIECE`` turns. Tasks first derive the lightest way through
each piece from each role to each other, then these are the deductions for the whole conversation. Two
ways through the same turns at the same cost never begin with one another, so joined pieces keep their order.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import work_path

#: Turns are cut into pieces by the low bits of their place.
PIECE_BITS = 10
PIECE = 1 << PIECE_BITS
#: Which role's initial may follow which; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
KEEP, CHANGE_ROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
_SPACES = " \t\n\x0b\f\r"

Deduction = tuple[int, str, int, str]


def lightest(deductions: Callable[[int, str], Iterable[Deduction]], start: str,
             is_goal: Callable[[int, str], bool]) -> Iterator[tuple[str, int, str]]:
    """Last role, cost and edits of each goal item, lightest first.

    ``deductions`` gives, for an item (turns done, last role), the items that follow from it with their
    added cost and edits. Items of equal cost leave the agenda in the order of the turns done.
    """
    agenda, final = [(0, 0, "", start)], set()
    while agenda:
        cost, done, edits, last = heapq.heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if is_goal(done, last):
            yield last, cost, edits
        for then, role, price, edit in deductions(done, last):
            if (then, role) not in final:
                heapq.heappush(agenda, (cost + price, then, edits + edit, role))


@functools.lru_cache(maxsize=20_000)
def ways_through(codes: str) -> tuple[tuple[str, str, int, str], ...]:
    """The lightest edits from each role to each other: first role, last role, cost, initials of the edits.

    ``codes`` has two characters a turn: the role's initial, and the first letter of its fault or "-".
    """
    turns = len(codes) // 2

    def deductions(done: int, last: str) -> Iterator[Deduction]:
        for role in FOLLOWS[last]:
            if role != "s":
                yield done, role, INSERT, "I"
        if done == turns:
            return
        initial, fault = codes[2 * done:2 * done + 2]
        yield done + 1, last, DELETE, "D"
        if fault in "bd":
            return
        extra = BROKEN_OFF if fault == "t" else 0
        for role in FOLLOWS[last]:
            if role == initial:
                yield done + 1, role, KEEP + extra, "K"
            elif role != "s":
                yield done + 1, role, CHANGE_ROLE + extra, "R"

    return tuple((start, *way) for start in FOLLOWS for way in lightest(deductions, start, lambda done, _: done == turns))


def _cheapest(pieces: list[dict[str, list[tuple[str, int, str]]]]) -> tuple[int, str]:
    """Cost and edits of a whole conversation, given the ways through its pieces by first role."""
    def deductions(done: int, last: str) -> Iterator[Deduction]:
        return ((done + 1, role, cost, edits) for role, cost, edits in
                (pieces[done].get(last, ()) if done < len(pieces) else ()))

    _, cost, edits = next(lightest(deductions, "", lambda done, last: done == len(pieces) and last in ENDS))
    return cost, edits


def _new_turns(codes: str, places: Iterable[int], edits: str) -> Iterator[dict]:
    """The turns of the repaired conversation: the place of the old turn, and the role if it is new."""
    rows, last = iter(zip(codes[::2], places)), ""
    for edit in edits:
        initial, place = next(rows) if edit != "I" else (None, None)
        if edit == "D":
            continue
        last = initial if edit == "K" else "a" if last == "u" else "u"
        yield {"place": place, "role": None if edit == "K" else ROLES[last]}


def _piece_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(ways=[[dict(zip(("first", "last", "cost", "edits"), way)) for way in ways_through(codes)]
                                 for codes in batch["codes"]])


def _edit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, pieces in zip(batch["conv_id"], batch["pieces"]):
            ways: list[dict[str, list]] = []
            for piece in pieces:
                ways.append({})
                for way in piece["ways"]:
                    ways[-1].setdefault(way["first"], []).append((way["last"], int(way["cost"]), way["edits"]))
            codes = "".join(piece["codes"] for piece in pieces)
            places = (int(place) for piece in pieces for place in piece["places"])
            cost, edits = _cheapest(ways)
            initials, faults = codes[::2], codes[1::2]
            rows.append((conv_id, *map(faults.count, "bdt"),
                         sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:])),
                         cost, edits, list(_new_turns(codes, places, edits))))
        yield pd.DataFrame(rows, columns=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


class Repair:
    """The repair of ``turns`` (conv_id, turn, role, text).

    A conversation's turns are taken by number, nulls first, then by role and text. A null role or text
    counts as one space. Turns without a conv_id are left out, other columns are ignored, and an
    empty table gives empty results. Rows that are equal count as repeated turns.
    """

    def __init__(self, turns: DataFrame):
        self._spark = turns.sparkSession
        text = F.coalesce("text", F.lit(" "))
        ordered = (turns.where("conv_id is not null")
                   .select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
                   .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
                   .withColumn("place", F.monotonically_increasing_id())
                   .withColumn("content", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))))
        self._turns = self._saved(ordered, "conversation-turns")
        self._edits = self._saved(self._find_edits(), "conversation-edits")

    def _saved(self, frame: DataFrame, name: str) -> DataFrame:
        path = work_path(self._spark, name)
        frame.write.parquet(path)
        return self._spark.read.parquet(path)

    def _find_edits(self) -> DataFrame:
        spoken = F.rtrim("text", F.lit(_SPACES))
        fault = (F.when(spoken == "", "b").when(F.col("place") > F.col("first_place"), "d")
                 .when(~F.right(spoken, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))
        initial = F.left("role", F.lit(1))
        code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault)
        repeated = self._turns.groupBy("conv_id", "content").agg(
            F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1").drop("n")
        coded = self._turns.join(repeated, ["conv_id", "content"], "left").select("conv_id", "place", code.alias("code"))
        pieces = coded.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
            F.array_sort(F.collect_list(F.struct("place", "code"))).alias("found")).select(
            "conv_id", "piece", F.col("found.place").alias("places"), F.array_join("found.code", "").alias("codes"))
        ways = pieces.mapInPandas(_piece_batches, "conv_id long, piece long, places array<long>, codes string, "
                                  "ways array<struct<first:string, last:string, cost:long, edits:string>>")
        return ways.groupBy("conv_id").agg(
            F.array_sort(F.collect_list(F.struct("piece", "places", "codes", "ways"))).alias("pieces")).mapInPandas(
            _edit_batches, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, turns array<struct<place:long, role:string>>")

    def turns(self) -> DataFrame:
        """The repaired conversations: ``conv_id``, ``number`` from 0, the old ``turn`` (null if inserted),
        ``role`` and ``text``."""
        new = self._edits.select("conv_id", F.posexplode("turns").alias("number", "new")).select(
            "conv_id", "number", "new.place", F.col("new.role").alias("new_role"))
        old = self._turns.select("conv_id", "place", "turn", "role", "text")
        return new.join(old, ["conv_id", "place"], "left").select(
            "conv_id", "number", "turn", F.coalesce("new_role", "role").alias("role"),
            F.coalesce("text", F.lit("")).alias("text"))

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """Per conversation: missing turn numbers (``gaps``), faults, the ``cost`` of the repair, the
        initials of its edits (``audit``: Keep, Rerole, Delete, Insert) and a digest of the repaired turns.

        Conversations (conv_id) that have no turns left are listed if ``conversations`` names them.
        """
        turn = F.col("turn").cast("long")
        gaps = self._turns.groupBy("conv_id").agg(F.coalesce(
            F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"))
        digests = (self.turns().select("conv_id", "number", "role", "text").repartition("conv_id")
                   .sortWithinPartitions("conv_id", "number").mapInArrow(_digest_batches, "conv_id long, repaired_sha256 string"))
        found = gaps.join(self._edits.drop("turns"), "conv_id").join(digests, "conv_id", "left")
        if conversations is not None:
            ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
            found = ids.join(found, "conv_id", "left")
        counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        return found.select("conv_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
                            F.coalesce("audit", F.lit("")).alias("audit"),
                            F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines. Turns come in order and are never held together."""
    now, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
            if conv_id != now:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(now, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ((), ())
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
