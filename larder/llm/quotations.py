"""Conversations from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, with deeper quotes nested inside.
Quotes are parsed into passages by level, and each is looked up among the paragraphs and
runs of lines of earlier messages, so a reply may quote a part, answer in between or
quote several messages.  The links order every thread from its first message to its last
reply, and the quotes are left out.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import scratch_path, ship_package

_MARKS = re.compile(r"\s*((?:>\s?)+)")
_GAPS = re.compile(rf"[\s{re.escape(string.punctuation)}]+")
#: A looked-up part of a quote: all keys of one ``unit`` must be in the same message.
_ASK = "struct<level: int, unit: int, weight: bigint, key: bigint>"


def quoted_lines(text: str | None) -> list[tuple[int, str]]:
    """Every line with its number of leading ``>`` marks."""
    found = [(_MARKS.match(line), line) for line in re.split(r"\r?\n", text or "")]
    return [(marks[1].count(">"), line[marks.end() :]) if marks else (0, line) for marks, line in found]


def _plain(text: str) -> str:
    return _GAPS.sub(" ", text.lower()).strip()


def _key(kind: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{kind}|{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _paragraphs(lines: list[str]) -> list[list[str]]:
    return [list(run) for filled, run in groupby(lines, bool) if filled]


def _runs(lines: list[str]) -> list[list[int]]:
    """Keys of all runs of 1, 2, 4, 8... lines.  Two of them cover a run of any length."""
    rows = [[_key("text", line) for line in lines]]
    while 2 * (width := 1 << (len(rows) - 1)) <= len(lines):
        rows.append([_key("run", f"{a}|{b}") for a, b in zip(rows[-1], rows[-1][width:])])
    return rows


def own_keys(lines: list[str]) -> list[int]:
    """Keys of a message's own words: the whole, its paragraphs and its runs of lines (``lines`` in plain words)."""
    filled = [line for line in lines if line]
    keys = {key for row in _runs(filled) for key in row} | {_key("text", " ".join(p)) for p in _paragraphs(lines)}
    return sorted(keys | {_key("whole", " ".join(filled))}) if filled else []


def quote_keys(lines: list[tuple[int, str]]) -> list[dict[str, int]]:
    """What to look up for the quotes of a message, by level (``lines`` in plain words).

    Longer parts weigh more: everything at one level, then passages, then single lines.
    """
    asks, unit = [], 0

    def ask(level: int, weight: int, *keys: int) -> None:
        nonlocal unit
        unit += 1
        asks.extend({"level": level, "unit": unit, "weight": weight, "key": key} for key in sorted(set(keys)))

    for level in sorted({level for level, line in lines if level and line}):
        whole = " ".join(line for at, line in lines if at == level and line)
        ask(level, 8 * len(whole), _key("whole", whole))
        for passage in _paragraphs([line if at == level else "" for at, line in lines]):
            text, runs = " ".join(passage), _runs(passage)
            ask(level, 2 * len(text), _key("text", text))
            if len(passage) > 1:
                ask(level, 2 * len(text), runs[-1][0], runs[-1][-1])
                for line, key in zip(passage, runs[0]):
                    ask(level, len(line), key)
    return asks


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _parsed(messages: DataFrame) -> DataFrame:
    """(mailbox, message_id, text, own, asks, block): own words, their keys, what the quotes ask for, and a number that grows with the id."""
    ship_package(messages.sparkSession)
    kinds = {f.name: f.dataType.simpleString() for f in messages.schema}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ask = pa.struct([("level", pa.int32()), ("unit", pa.int32()), ("weight", pa.int64()), ("key", pa.int64())])
        for batch in batches:
            texts, own, asks = [], [], []
            for text in batch.column("text").to_pylist():
                lines = quoted_lines(text)
                plain = [(level, _plain(line)) for level, line in lines]
                texts.append("\n".join(line for level, line in lines if not level).strip(" "))
                own.append(own_keys([line for level, line in plain if not level]))
                asks.append(quote_keys(plain))
            columns = [batch.column("mailbox"), batch.column("message_id"), pa.array(texts, pa.string())]
            columns += [pa.array(own, pa.list_(pa.int64())), pa.array(asks, pa.list_(ask))]
            yield pa.RecordBatch.from_arrays(columns, ["mailbox", "message_id", "text", "own", "asks"])

    schema = f"mailbox {kinds['mailbox']}, message_id {kinds['message_id']}, text string, own array<bigint>, asks array<{_ASK}>"
    rows = messages.select("mailbox", "message_id", "text").dropDuplicates(["mailbox", "message_id"])
    blocks = rows.repartitionByRange("message_id").mapInArrow(parse, schema)
    return _stored(blocks.withColumn("block", F.spark_partition_id()), "parsed-messages")


def _answered(parsed: DataFrame) -> DataFrame:
    """(mailbox, message_id, reply_to) of the messages whose quotes are found in earlier ones.

    Each key is searched block by block, so that a line which very many messages share is no
    single task's work.
    """
    said = parsed.select("mailbox", "block", F.col("message_id").alias("at"), F.explode("own").alias("key"), F.lit(None).cast(_ASK).alias("ask"))
    asks = parsed.select("mailbox", "block", F.col("message_id").alias("at"), F.explode("asks").alias("ask"))
    events = said.unionByName(asks.withColumn("key", F.col("ask.key")))
    original = F.when(F.col("ask").isNull(), F.col("at"))
    before = Window.partitionBy("mailbox", "key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("mailbox", "key", "block").agg(F.max(original).alias("last")).withColumn("at", F.max("last").over(before))
    carried = carried.where("at IS NOT NULL").select("mailbox", "block", "at", "key", F.lit(None).cast(_ASK).alias("ask"))
    earlier = Window.partitionBy("mailbox", "key", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = events.unionByName(carried).withColumn("source", F.max(original).over(earlier)).where("ask IS NOT NULL")
    units = found.select("mailbox", F.col("at").alias("message_id"), "ask.level", "ask.unit", "ask.weight", "source").repartition("mailbox", "message_id")
    # The latest message with both ends of a passage is no later than the latest with either.
    units = units.groupBy("mailbox", "message_id", "level", "unit").agg(
        F.max("weight").alias("weight"), F.min("source").alias("source"), F.bool_and(F.col("source").isNotNull()).alias("whole")
    ).where("whole")
    sources = units.groupBy("mailbox", "message_id", "level", "source").agg(F.sum("weight").alias("weight"))
    best = F.max_by("source", F.struct(-F.col("level"), "weight", "source"))
    return sources.groupBy("mailbox", "message_id").agg(best.alias("reply_to"))


def thread_messages(messages: DataFrame) -> DataFrame:
    """(mailbox, message_id, reply_to, thread_id, position, text) of every message, without quotes.

    ``messages`` has (mailbox, message_id, text); ids are unique within a mailbox and grow
    with time.  A message answers the earlier message of its mailbox from which it quotes most
    at the outermost level that is known, the latest if several fit.  ``thread_id`` is the first message of the thread and
    ``position`` the number of replies between them.  Messages that quote nothing known,
    and those with null or empty text, start threads of their own.
    """
    parsed = _parsed(messages)
    answered = _answered(parsed)
    links = _stored(
        parsed.select("mailbox", "message_id").join(answered, ["mailbox", "message_id"], "left").select(
            "mailbox", "message_id", "reply_to", F.coalesce("reply_to", "message_id").alias("top"),
            F.when(F.col("reply_to").isNull(), 0).otherwise(1).cast("bigint").alias("position"),
            F.col("reply_to").isNull().alias("done"),
        ), "message-links",
    )
    links, climbing = links.where("done"), links.where("NOT done")
    while not climbing.isEmpty():  # each pass doubles the distance looked back, for those that have not reached their first message
        above = links.unionByName(climbing).select(
            "mailbox", F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("position").alias("more"), F.col("done").alias("ends")
        )
        further = climbing.join(above, ["mailbox", "top"]).select(
            "mailbox", "message_id", "reply_to", F.col("next").alias("top"), (F.col("position") + F.col("more")).alias("position"), F.col("ends").alias("done")
        )
        further = _stored(further, "message-links")
        links, climbing = links.unionByName(further.where("done")), further.where("NOT done")
    return parsed.select("mailbox", "message_id", "text").join(links, ["mailbox", "message_id"]).select(
        "mailbox", "message_id", "reply_to", F.col("top").alias("thread_id"), "position", "text"
    )
