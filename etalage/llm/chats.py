"""Convert chat logs into training texts using only Spark built-in functions.

Services often log the full conversation after every turn, so most log entries are prefixes of longer ones.
Each turn gets a rolling hash of the conversation up to that turn. An anti-join then keeps the conversations whose
final hash is not a proper-prefix hash of another, and only those are rendered. Both join sides are pre-aggregated by
hash, so a greeting or full conversation shared by many entries becomes a single row and does not skew the join.

Turns are grouped into *parts* with a bounded number of turns, so even a very long conversation is distributed across
tasks, regardless of how its turns are numbered. Only hashes are exchanged between its parts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    floor,
    lead,
    length,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from etalage.llm.arrays import bind_once, prefix_sums
from etalage.llm.frames import materialize_table
from etalage.operators.keys import is_small, join_on
from etalage.operators.ordering import number_rows

TURNS_PER_PART = 1024

_PART_KEY = ["conv_id", "part"]
_TURN_KEY = ["conv_id", "turn", "digest"]
_TURN_ORDER = ["is_unnumbered", "turn", "role", "digest"]
_HASH_COLUMNS = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn, ChatML by default. The model is trained on the turns of ``trained_role``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, the rendered ``text``, and its ``trained_spans``: the
    ``start`` and ``end`` offsets of each trained-role message, including its end-of-turn token. See
    ``maximal_conversations`` for deduplication rules and edge cases. A null role is rendered as the template's unknown
    role, and a null text as empty. Messages are neither truncated nor escaped; ``has_marks`` flags rows in which a
    message contains the template's special tokens.
    """

    def render_header(message: Column) -> Column:
        role = coalesce(message["role"], lit(template.unknown_role))
        return concat(lit(template.before_role), role, lit(template.after_role))

    def render_message(message: Column) -> Column:
        return concat_ws(
            "",
            render_header(message),
            message["text"],
            lit(template.end_of_turn + template.after_turn),
        )

    def build_trained_spans(offsets: Column) -> Column:
        def build_span(message: Column, index: Column) -> Column:
            start = offsets[index] + length(render_header(message))
            end = offsets[index + 1] - len(template.after_turn)
            return when(
                message["role"] == template.trained_role,
                struct(start.alias("start"), end.alias("end")),
            )

        return array_compact(transform("messages", build_span))

    def has_special_token(message: Column) -> Column:
        tokens = array_remove(
            lit([template.before_role.strip(), template.end_of_turn.strip()]), ""
        )
        return exists(
            tokens,
            lambda token: concat_ws(" ", message["role"], message["text"]).contains(
                token
            ),
        )

    lengths = transform("messages", lambda message: length(render_message(message)))
    return maximal_conversations(turns, turns_per_part).select(
        *_PART_KEY,
        size("messages").cast("long").alias("n_turns"),
        "n_copies",
        array_join(transform("messages", render_message), "").alias("text"),
        bind_once(prefix_sums(lengths), build_trained_spans).alias("trained_spans"),
        exists("messages", has_special_token).alias("has_marks"),
    )


def maximal_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Drop conversations that are prefixes of longer ones. Returns ``conv_id``, ``part``, ``messages``, ``n_copies``.

    Full conversations are compared by role and text, not by turn number; null and empty are distinct. Among duplicates
    the smallest id is kept, and ``n_copies`` counts them. A conversation of up to ``turns_per_part`` turns produces
    one row of ordered messages, part 0; each additional ``turns_per_part`` turns produce another row.

    Duplicate rows count once. Turns with the same number are ordered by role and then by a digest of their text, and
    null turn numbers sort last. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input
    produces empty output.
    """
    digest = unhex(md5(to_json(array("role", "text")))).alias("digest")
    turns = turns.select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        "role",
        digest,
        "text",
    )
    turns = _assign_parts(turns.filter(col("conv_id").isNotNull()), turns_per_part)
    # Deduplicate on digests so that the full texts are aggregated only once.
    digests = materialize_table(
        _aggregate_messages(turns).select(
            *_PART_KEY, col("messages.digest").alias("digests")
        ),
        "digests",
    )
    prefixes = materialize_table(_prefix_hashes(digests, turns_per_part), "prefixes")
    final_hashes = (
        prefixes.filter("is_last")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n"))
    )
    proper_prefixes = prefixes.filter(~col("is_last")).select(*_HASH_COLUMNS).distinct()
    maximal = final_hashes.join(proper_prefixes, _HASH_COLUMNS, "left_anti").select(
        "conv_id", col("n").alias("n_copies")
    )
    return _aggregate_messages(turns, "text").join(
        digests.select(*_PART_KEY).join(maximal, "conv_id"), _PART_KEY
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column to ``turns``. Only long conversations are ranked, using a range sort that excludes text."""
    long_convs = turns.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    long_convs = _materialize_with_join_hint(
        long_convs.select("conv_id"), "long-conversations"
    )
    distinct_turns = join_on(
        turns.drop("text"), long_convs, ["conv_id"], "left_semi"
    ).distinct()
    ranked = number_rows(distinct_turns, ["conv_id", *_TURN_ORDER], "number").rows
    first_turns = _materialize_with_join_hint(
        ranked.groupBy("conv_id").agg(F.min("number").alias("first")), "first-turns"
    )
    part = floor((col("number") - col("first")) / turns_per_part).alias("part")
    later_turns = (
        join_on(ranked, first_turns, ["conv_id"])
        .select(*_TURN_KEY, part)
        .filter(col("part") > 0)
    )
    return join_on(
        turns,
        _materialize_with_join_hint(later_turns, "later-turns"),
        _TURN_KEY,
        "left",
    ).fillna(0, "part")


def _materialize_with_join_hint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it is small, otherwise a sort-merge join."""
    df = materialize_table(df, label)
    return df.hint("broadcast" if is_small(df) else "merge")


def _aggregate_messages(turns: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each part's distinct ``messages`` in order, with ``turn``, ``role``, ``digest`` and ``extra_cols``."""
    return turns.groupBy(*_PART_KEY).agg(
        sort_array(collect_set(struct(*_TURN_ORDER, *extra_cols))).alias("messages")
    )


def _prefix_hashes(digests: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute a 128-bit rolling hash of the conversation up to each turn, and flag the final turn with ``is_last``.

    Each turn is hashed together with its position, so the cumulative XOR of the hashes is order-sensitive.
    """
    position = col("part") * turns_per_part + col("pos")
    hashes = [
        xxhash64(lit(name), position, "digest").alias(name) for name in _HASH_COLUMNS
    ]
    turns = digests.select(
        *_PART_KEY,
        size("digests").alias("n_turns"),
        posexplode("digests").alias("pos", "digest"),
    )
    turns = turns.select(
        *_PART_KEY,
        "pos",
        (col("pos") == col("n_turns") - 1).alias("ends_part"),
        *hashes,
    )

    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_parts = part_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_hash = struct(
        *[
            zeroifnull(bit_xor(name).over(preceding_parts)).alias(name)
            for name in _HASH_COLUMNS
        ]
    )
    part_hashes = turns.groupBy(*_PART_KEY).agg(
        *[bit_xor(name).alias(name) for name in _HASH_COLUMNS]
    )
    parts = part_hashes.select(
        *_PART_KEY,
        preceding_hash.alias("before"),
        lead("part").over(part_window).isNull().alias("is_last_part"),
    )

    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_hashes = [
        bit_xor(name).over(running_window).bitwiseXOR(col("before")[name]).alias(name)
        for name in _HASH_COLUMNS
    ]
    is_last = (col("ends_part") & col("is_last_part")).alias("is_last")
    return turns.join(parts, _PART_KEY).select("conv_id", is_last, *rolling_hashes)
