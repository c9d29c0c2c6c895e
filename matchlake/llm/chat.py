"""Format chat logs as training text, dropping conversations that are a prefix of another.

A service that logs every request stores a conversation again after each turn, and training on that
log would repeat the early turns. Each turn therefore gets a rolling hash of the turns before it. A
conversation whose full hash matches one of these prefix hashes is removed with an anti-join.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

- Rows with a null ``conv_id`` are dropped.
- A null role becomes ``unknown`` and a null text becomes empty. Duplicate rows count once.
- Turns are ordered by ``turn``, nulls first, with ties broken by role and the text's SHA-256.
- Conversations are compared by their sequence of roles and texts, regardless of turn numbering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.corpus import digest
from matchlake.llm.expressions import bind_once, running_totals
from matchlake.operators.joins import lookup_join
from matchlake.operators.sequences import Sequences
from matchlake.sources.workspace import store

# Longer conversations are split across output rows, so that none has to fit in a single task.
TURNS_PER_PART = 1000

# The rolling hash is four sums of 32-bit terms, which cannot overflow.
_HASH_LANES = [f"lane{index}" for index in range(4)]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn (ChatML by default) and the role to train on."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    replying_role: str = "assistant"


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations, dropping prefixes of others and keeping the lowest id among duplicates.

    Returns ``conv_id``, ``part`` (zero-based), ``copies`` (identical conversations, including this
    one), ``n_turns``, ``text`` and ``reply_spans``. Spans are the end-exclusive code point offsets
    of each reply and its end marker. They are computed from the turns, so a marker embedded in a
    text cannot inject a span.
    """
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    sort_key = F.struct("turn", role.alias("role"), digest(text).alias("digest"))
    turns = chat_log.select(
        "conv_id", sort_key.alias("key"), text.alias("text")
    ).dropna(subset="conv_id")

    part = F.expr(f"int((place - 1) div {turns_per_part})")
    hashed_turns = store(
        _with_prefix_hashes(turns.drop("text").distinct()).withColumn("part", part)
    )
    last_part = F.expr(f"int((n_turns - 1) div {turns_per_part})")
    retained_parts = _drop_prefix_conversations(hashed_turns).select(
        "conv_id", F.explode(F.sequence(F.lit(0), last_part)).alias("part"), "copies"
    )

    later_parts = hashed_turns.filter("part > 0").select("conv_id", "key", "part")
    parts = (
        lookup_join(turns, later_parts, ["conv_id", "key"], "left")
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(F.sort_array(F.collect_set(_turn_struct())).alias("turns"))
    )
    return parts.join(retained_parts, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        "copies",
        F.size("turns").alias("n_turns"),
        *_render_turns(template),
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's position (``place``) and the prefix hashes ``before`` and ``after`` it."""
    terms = {
        lane: F.shiftright(
            F.xxhash64(F.lit(lane), "place", "key.role", "key.digest"), 32
        )
        for lane in _HASH_LANES
    }
    prefix_sums = (
        Sequences.of(turns, ["conv_id"], ["key"])
        .numbered("place")
        .running_sums(**terms)
    )
    before = F.struct(
        *((F.col(lane) - term).alias(lane) for lane, term in terms.items())
    )
    hashes = before.alias("before"), F.struct(*_HASH_LANES).alias("after")
    return prefix_sums.rows.select("conv_id", "key", "place", *hashes)


def _drop_prefix_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of another.

    Both sides of the anti-join are deduplicated first, so common prefixes do not cause skew.
    """
    conversations = hashed_turns.groupBy("conv_id").agg(
        F.max_by("after", "place").alias("hash"), F.max("place").alias("n_turns")
    )
    deduplicated = conversations.groupBy("hash", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    prefixes = hashed_turns.filter("place > 1").selectExpr(
        "before AS hash", "place - 1 AS n_turns"
    )
    return deduplicated.join(prefixes.distinct(), ["hash", "n_turns"], "left_anti")


def _turn_struct() -> Column:
    return F.struct("key.turn", "key.role", F.hex("key.digest"), "text")


def _render_turns(template: ChatTemplate) -> list[Column]:
    turns = F.col("turns")

    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.before_text)
        )

    def build_reply_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + F.length(render_header(turn))
            span = F.struct(start.alias("start"), offsets[index + 1].alias("end"))
            return F.when(turn["role"] == template.replying_role, span)

        return F.array_compact(F.transform(turns, build_span))

    texts = F.transform(
        turns,
        lambda turn: F.concat(
            render_header(turn), turn["text"], F.lit(template.after_text)
        ),
    )
    offsets = running_totals(F.transform(texts, lambda text: F.length(text)))
    return [
        F.array_join(texts, "").alias("text"),
        bind_once(offsets, build_reply_spans).alias("reply_spans"),
    ]
