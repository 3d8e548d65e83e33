"""Rebuild who answers whom from the quotations in messages, using only built-in functions.

A message answers the one that it quotes most directly (see :mod:`~pubweave.llm.quote_links`), and
is then given without its quotations, in reply order.

A conversation of a checked, small size is gathered once and ordered within a row. A larger one
stays spread over the cluster and gets the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.expressions import let
from pubweave.llm.quote_links import MESSAGE_KEY, link_quotes
from pubweave.llm.reply_order import order_short_thread, order_replies
from pubweave.operators.joins import broadcast_if_small, lookup_join
from pubweave.operators.ordering import number_rows
from pubweave.operators.records import union_by_name
from pubweave.workspace import materialize

_THREADED_COLUMNS = [
    "conv_id",
    "position",
    "turn",
    "role",
    "reply_to",
    "depth",
    "text",
    "quotes",
]
_SHORT_THREAD_MAX_MESSAGES = 512
_SHORT_THREAD_MAX_BYTES = 1 << 20


def build_chat_transcripts(
    messages: DataFrame,
    part_messages: int = 256,
    short_thread: int = _SHORT_THREAD_MAX_MESSAGES,
) -> DataFrame:
    """:func:`thread_messages`, then :func:`format_conversations`, with one shuffle for both."""
    threaded = _thread_by_size(messages, short_thread)
    return union_by_name(
        *(format_conversations(rows, part_messages) for rows in threaded)
    )


def thread_messages(
    messages: DataFrame, short_thread: int = _SHORT_THREAD_MAX_MESSAGES
) -> DataFrame:
    """One row per message of ``conv_id``, ``turn``, ``role`` and ``text``, placed in its thread.

    ``position`` numbers a conversation from 1 so that each message is followed by its replies,
    earliest first; ``depth`` counts the messages above it. ``quotes`` has the ``level`` of each
    quoted passage, the ``turn`` that wrote it, and the lines ``removed`` for it; both may be null.

    ``text`` loses a passage, and the line that introduces it, only if earlier messages have all its
    words. Code, altered quotations and those from elsewhere stay. A text that loses nothing is
    unchanged; in any other, lines end in a line feed, and empty ones don't repeat or stand outside.

    ``reply_to`` is the turn quoted at the lowest level, then at the greatest length, then last.
    A message with no recognised quotation answers the one before it. Messages count in order of
    turn (nulls last), role and a digest. Repeated rows count once, all rows without a ``conv_id``
    are one conversation, a null text stays null, a long one is read whole, and other columns are
    ignored. No more than ``short_thread`` messages are put into one row; that changes no result.
    """
    return union_by_name(*_thread_by_size(messages, short_thread))


def format_conversations(threaded: DataFrame, part_messages: int = 256) -> DataFrame:
    """Render the result of :func:`thread_messages` as chat transcripts.

    One row per ``conv_id`` and ``part``, from 0, of at most ``part_messages`` messages, so that no
    conversation has to fit one task. ``messages`` lists them in order. ``transcript`` has each
    non-empty text under a ``<|role|>`` line; a null role is ``unknown``. So that no text can pose
    as another turn, it gets one more backslash between ``<`` and ``|`` than it has, which can be
    undone. In a role, those signs and line breaks become underscores.
    """

    def render(message: Column) -> Column:
        role = F.regexp_replace(
            F.coalesce(message["role"], F.lit("unknown")), r"[<|>\v]", "_"
        )
        text = F.regexp_replace(message["text"], r"(<\\*+)\|", r"$1\\|")
        return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n"))

    message = F.struct(
        "position", "turn", "role", "reply_to", "depth", "text", "quotes"
    )
    parts = threaded.groupBy(
        "conv_id", F.floor((F.col("position") - 1) / part_messages).alias("part")
    ).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    rendered = F.transform(
        F.filter("messages", lambda each: each["text"] != ""), render
    )
    return parts.withColumn("transcript", F.array_join(rendered, ""))


def _thread_by_size(messages: DataFrame, short_thread: int) -> list[DataFrame]:
    """The threaded messages of the short conversations and, if there are any, of the long ones."""
    digest = F.unhex(F.md5("text")).alias("digest")
    named = messages.select(
        F.struct("conv_id").alias("thread"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", digest).alias(
            "message"
        ),
        "text",
    )
    linked = link_quotes(named)
    is_long = (F.count("*") > short_thread) | (
        F.sum(F.octet_length("text")) > _SHORT_THREAD_MAX_BYTES
    )
    sized = named.groupBy("thread").agg(is_long.alias("is_long"))
    long_threads = materialize(sized.filter("is_long").select("thread"), "long-threads")
    if long_threads.isEmpty():
        return [_thread_short_conversations(linked)]
    long_threads = broadcast_if_small(long_threads)
    return [
        _thread_short_conversations(
            lookup_join(linked, long_threads, ["thread"], "left_anti")
        ),
        _thread_long_conversations(
            lookup_join(linked, long_threads, ["thread"], "left_semi")
        ),
    ]


def _thread_short_conversations(linked: DataFrame) -> DataFrame:
    """Thread conversations of bounded size. The result stays partitioned by ``conv_id``."""
    listed = F.col("listed")
    whole = F.struct("message", "text", "quoted", "quotes")

    def is_new(each: Column, at: Column) -> Column:
        return ~each["message"].eqNullSafe(F.get(listed, at - 1)["message"])

    def parents(keys: Column) -> Column:
        return F.transform(
            listed,
            lambda each, at: F.coalesce(F.array_position(keys, each["quoted"]), at),
        )

    def place(step: Column, at: Column) -> Column:
        return F.struct(
            (at + 1).cast("long").alias("position"),
            F.get(listed, step["parent"] - 1)["message"]["turn"].alias("reply_to"),
            step["depth"].alias("depth"),
            F.get(listed, step["seq"] - 1).alias("own"),
        )

    placed = (
        linked.select("thread.conv_id", whole.alias("whole"))
        .repartition("conv_id")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("whole")).alias("listed"))
        .withColumn("listed", F.filter(listed, is_new))
        .withColumn("steps", order_short_thread(let(listed["message"], parents)))
        .select("conv_id", F.inline(F.transform("steps", place)))
    )
    return _select_threaded_columns(placed.select("*", "own.*"))


def _thread_long_conversations(linked: DataFrame) -> DataFrame:
    """Thread conversations of any size, without ever bringing one of them together."""
    distinct = linked.select(*MESSAGE_KEY, "quoted").distinct()
    headers = materialize(
        number_rows(distinct, ["thread"], ["message"], "seq"), "headers"
    )
    originals = headers.select(*MESSAGE_KEY, "seq").toDF("thread", "quoted", "source")
    parent = F.coalesce("source", F.col("seq") - 1).alias("parent")
    sourced = lookup_join(
        headers, originals, ["thread", "quoted"], scatter_nulls_by="seq"
    )
    replies = materialize(sourced.select(*MESSAGE_KEY, "seq", parent), "replies")

    ordered = order_replies(replies.select("thread", "seq", "parent"))
    answered = headers.select("thread", "seq", "message.turn").toDF(
        "thread", "parent", "reply_to"
    )
    placed = (
        lookup_join(ordered, answered, ["thread", "parent"])
        .join(replies.drop("parent"), ["thread", "seq"])
        .join(linked.drop("quoted").distinct(), MESSAGE_KEY)
    )
    return _select_threaded_columns(placed.select("*", "thread.conv_id"))


def _select_threaded_columns(placed: DataFrame) -> DataFrame:
    spelt_out = placed.select("*", "message.turn", "message.role")
    return spelt_out.withColumn("quotes", F.coalesce("quotes", F.array())).select(
        *_THREADED_COLUMNS
    )
