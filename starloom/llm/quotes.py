"""Thread email and forum messages into chats by matching quotes, using only Spark expressions.

A reply quotes earlier messages with one ">" prefix per nesting level. The quoted passages are
hashed and joined to the message they originated in, which identifies each message's parent. The
conversation is then ordered depth-first, with the quotes removed.

Only short conversations have their ids collected into a single row, so a conversation can be as
large as a whole mailing list.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import strip
from starloom.llm.rows import let, null_safe_key, row_key, to_sortable_bytes, stored
from starloom.operators.frames import explode_records
from starloom.operators.joins import lookup_join, salted_join
from starloom.operators.ranking import row_number_per_key

# Matches the end of an attribution line directly above a quote, such as "On Monday, Sam wrote:".
_ATTRIBUTION_LINE = r".*:(?<=wrote:|writes:)[ \t\r]*\n"
_QUOTED_LINES = rf"(?md)^(?:[ \t]*>.*\n?|{_ATTRIBUTION_LINE}(?:[ \t\r]*\n)?(?=[ \t]*>))"
_QUOTED_ATTRIBUTION = (
    rf"(?md)^((?>[ \t>]*>)){_ATTRIBUTION_LINE}(?:\1[ \t\r]*\n)?(?=\1[ \t]*>)"
)
_QUOTE_MARKS = " \t>"
_THREAD_ORDER_COLUMNS = ("position", "depth", "thread")


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines and their attribution lines. Null becomes an empty string."""
    return strip(F.regexp_replace(F.coalesce(text, F.lit("")), _QUOTED_LINES, ""))


def extract_quotes(text: Column) -> Column:
    """Return an array of (level, text) with the quoted text at each nesting level, starting at 1.

    As in `strip_quotes`, each level excludes the attribution lines that introduce a deeper quote.
    """

    def parse_line(line: Column) -> Column:
        def add_level(body: Column) -> Column:
            prefix = F.left(line, F.octet_length(line) - F.octet_length(body))
            level = F.length(prefix) - F.length(_replace_all(prefix, {">": ""}))
            return F.struct(level.alias("level"), body.alias("text"))

        return let(F.ltrim(line, F.lit(_QUOTE_MARKS)), add_level)

    def extract_level(lines: Column, level: Column) -> Column:
        texts = F.transform(
            lines, lambda line: F.when(line.level == level, line.text).otherwise("")
        )
        return F.struct(level.alias("level"), F.array_join(texts, "\n").alias("text"))

    def group_by_level(lines: Column) -> Column:
        levels = F.sort_array(F.array_remove(F.array_distinct(lines.level), 0))
        return F.transform(levels, lambda level: extract_level(lines, level))

    lines = F.split(F.regexp_replace(text, _QUOTED_ATTRIBUTION, ""), "\n")
    return let(F.transform(lines, parse_line), group_by_level)


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order. Unlike a regex, they work on bytes without decoding."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _passages(text: Column, min_letters: int) -> Column:
    """Return an array of (passage, letters) for the full text, then for its lines and sentences.

    `passage` is a hash of the normalized text. Lines and sentences shorter than `min_letters` are
    skipped. Lines still match when a reply quotes only part of a message, and sentences still
    match when it rewraps the lines.
    """

    def hash_segment(segment: Column) -> Column:
        return F.struct(
            F.xxhash64(segment).alias("passage"), F.length(segment).alias("letters")
        )

    def split_and_hash(normalized: Column) -> Column:
        lines = F.split(_replace_all(normalized, {".": ""}), "\n")
        sentences = F.split(_replace_all(normalized, {"\n\n": ".", "\n": ""}), r"\.")
        full_text = F.array(_replace_all(normalized, {".": "", "\n": ""}))
        segments = F.filter(
            F.concat(lines, sentences), lambda segment: F.length(segment) >= min_letters
        )
        return F.transform(
            F.array_remove(F.array_union(full_text, segments), ""), hash_segment
        )

    cleaned = F.regexp_replace(
        F.lower(_replace_all(text, {" ": ""})), r"[^\p{L}\p{N}.!?\n]+", ""
    )
    # Normalize sigma: its lowercase form depends on word boundaries, which rewrapping would change.
    return let(_replace_all(cleaned, {"!": ".", "?": ".", "ς": "σ"}), split_and_hash)


def thread_messages(
    messages: DataFrame, *, min_letters: int = 12, gather_limit: int = 1024
) -> DataFrame:
    """Deduplicate `messages` (conv_id, turn, role, text), link replies and compute thread order.

    The result contains conv_id, turn and role; `text` without quotes; `parent_turn` and the
    `quote_level` that matched it; and `thread`, `depth` and `position`, all zero-based within the
    conversation. Each message is followed by its replies, ordered by turn.

    The parent is the earlier message in the conversation that fully matches the outermost quote.
    Otherwise, it is the message that contributed most to the outermost quote that has a match,
    with ties going to the later message. A passage found in several messages has a lower weight
    and is attributed to the message whose own quotes fully match the quotes nested below the
    passage to the greatest depth, with ties going to the earliest message. A message with no
    matching quote starts a new thread, so a chat without quotes keeps its order.

    Null ids form one conversation, null turns sort last, equal turns are ordered by a hash, a null
    role stays null, and null text becomes an empty string.

    Conversations of up to `gather_limit` messages are ordered within a single row, and longer ones
    with a distributed algorithm. Both produce the same order. The input is scanned once.
    """
    parsed = stored(
        _parse_messages(messages.select("conv_id", "turn", "role", "text"), min_letters)
    )
    nodes = (
        parsed.select("id", "root")
        .dropDuplicates(["id"])
        .join(_find_reply_links(parsed), "id", "left")
    )
    tree = stored(nodes.withColumn("parent", F.coalesce("parent", "root")))
    positions = _order_depth_first(tree.select("id", "parent", "root"), gather_limit)
    deduplicated = parsed.select(
        "id", "conv_id", "turn", "role", "text"
    ).dropDuplicates(["id"])
    threaded = deduplicated.join(tree, "id").join(positions, "id")
    return threaded.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "parent_turn",
        "quote_level",
        *reversed(_THREAD_ORDER_COLUMNS),
    )


def chat_records(threaded: DataFrame, *, messages_per_row: int = 256) -> DataFrame:
    """Group the output of `thread_messages` into chat records (conv_id, part, messages).

    Conversations longer than `messages_per_row` are split into parts to bound the row size.
    """
    content = F.col("text").alias("content")
    message = F.struct(
        "position", "role", content, "turn", "parent_turn", "thread", "depth"
    )
    part = F.expr(f"position div {int(messages_per_row)}").alias("part")
    sorted_messages = F.sort_array(F.collect_list(message)).alias("messages")
    return threaded.groupBy("conv_id", part).agg(sorted_messages)


def _parse_messages(messages: DataFrame, min_letters: int) -> DataFrame:
    """Parse each message into its unquoted `text`, that text's passages (`written`) and `quotes`.

    `quotes` holds the quoted passages per level, and `context` the hashes of the full quotes that
    the message replies to.
    """

    def hash_quote(quote: Column) -> Column:
        passages = _passages(quote.text, min_letters).alias("passages")
        return F.struct(quote.level.alias("level"), passages)

    text = F.col("text")
    return messages.select(
        # Binary keys that uniquely identify the message and its conversation. Ids sort by turn.
        F.concat(to_sortable_bytes(F.col("turn")), row_key(messages)).alias("id"),
        null_safe_key(F.col("conv_id")).cast("binary").alias("root"),
        "conv_id",
        "turn",
        "role",
        strip_quotes(text).alias("text"),
        F.when(text.contains(">"), F.transform(extract_quotes(text), hash_quote)).alias(
            "quotes"
        ),
    ).withColumns(
        {"written": _passages(text, min_letters), "context": _context_hashes(F.lit(0))}
    )


def _context_hashes(level: Column) -> Column:
    """Return the full-text hashes of the `quotes` nested deeper than `level`, outermost first."""
    nested = F.filter(
        "quotes", lambda quote: (quote.level > level) & (F.size(quote.passages) > 0)
    )
    return F.coalesce(
        F.transform(nested, lambda quote: quote.passages[0].passage), F.array()
    )


def _explode_context_hashes() -> Column:
    """Explode to (nesting, passage): the passage hash alone, then with each prefix of `context`."""

    def append_hash(hashes: Column, quote_hash: Column) -> Column:
        return F.array_append(hashes, F.xxhash64(F.element_at(hashes, -1), quote_hash))

    hashes = F.aggregate("context", F.array("passage"), append_hash)
    return F.posexplode(hashes).alias("nesting", "passage")


def _find_reply_links(parsed: DataFrame) -> DataFrame:
    """Return (id, parent, parent_turn, quote_level) for each message with a matching quote.

    Email clients quote whole messages, which can be matched with one hash per level. Lines and
    sentences are joined only for the remaining replies, and only within their conversations.
    """

    def inline_first(array_col: str) -> Column:
        return F.inline(F.slice(array_col, 1, 1))

    candidates = parsed.select("id", "root", "turn", "written", "context")
    replies = parsed.filter(F.size("quotes") > 0).select("id", "root", "quotes")
    full_matches = stored(_match_parents(candidates, replies, inline_first))
    replies = stored(
        replies.dropDuplicates(["id"]).join(full_matches, "id", "left_anti")
    )
    candidates = lookup_join(
        candidates, replies.select("root").distinct(), ["root"], "left_semi"
    )
    return full_matches.union(
        _match_parents(candidates.dropDuplicates(["id"]), replies, F.inline)
    )


def _match_parents(
    candidates: DataFrame, replies: DataFrame, explode_fn: Callable[[str], Column]
) -> DataFrame:
    """Match replies to parents on the quotes and passages that `explode_fn` emits from each array."""
    passages = candidates.select("root", "id", "turn", "context", explode_fn("written"))
    passages = passages.select("root", "id", "turn", _explode_context_hashes())
    origins = passages.groupBy("passage", "root").agg(
        F.min("id").alias("parent"),
        F.min("turn").alias("parent_turn"),
        F.count("*").alias("writers"),
    )
    quotes = replies.select("root", "id", "quotes", explode_fn("quotes"))
    quotes = quotes.withColumn("context", _context_hashes(F.col("level")))
    quoted_passages = quotes.select(
        "root", "id", "level", "context", explode_fn("passages")
    )
    quoted_passages = quoted_passages.select(
        "root",
        "id",
        "level",
        "letters",
        F.col("passage").alias("bare"),
        _explode_context_hashes(),
    )
    matches = salted_join(
        quoted_passages, origins, ["passage", "root"], "inner", spread_by=["id"]
    )
    # Repartition by reply id so that all three aggregations share one shuffle.
    earlier_matches = (
        matches.filter("parent < id").drop("passage", "root").repartition("id")
    )
    deepest_match = F.max(
        F.struct("nesting", "parent", "parent_turn", "writers", "letters")
    )
    sources = earlier_matches.groupBy("id", "level", "bare").agg(
        deepest_match.alias("source")
    )
    sources = sources.select("id", "level", "source.*")
    scores = sources.groupBy("id", "level", "parent", "parent_turn")
    scores = scores.agg(F.expr("sum(letters * 1000L div writers)").alias("weight"))
    best_match = F.expr(
        "max(struct(-level AS outwards, weight, parent, parent_turn))"
    ).alias("best")
    parents = scores.groupBy("id").agg(best_match)
    return parents.selectExpr(
        "id", "best.parent", "best.parent_turn", "-best.outwards quote_level"
    )


def _order_depth_first(tree: DataFrame, gather_limit: int) -> DataFrame:
    """Return the depth-first order (id, position, depth, thread) of a forest (id, parent, root)."""
    long_chats = stored(
        tree.groupBy("root")
        .count()
        .filter(F.col("count") > gather_limit)
        .select("root")
    )
    if long_chats.isEmpty():
        return _order_by_paths(tree)
    euler_order = _order_by_euler_tour(
        stored(tree.join(long_chats, "root", "left_semi"))
    )
    return _order_by_paths(tree.join(long_chats, "root", "left_anti")).unionByName(
        euler_order
    )


def _order_by_paths(tree: DataFrame) -> DataFrame:
    """Order each short conversation within a single row by sorting its message paths.

    A path is the thread index followed by the index of each reply leading to the message.
    """

    def append_path(paths: Column, parent: Column) -> Column:
        parent_path = F.get(paths, F.array_position("ids", parent).cast("int") - 1)
        new_thread = F.array(F.size(F.filter(paths, lambda path: F.size(path) == 1)))
        return F.array_append(
            paths, F.coalesce(F.array_append(parent_path, F.size(paths)), new_thread)
        )

    members = F.sort_array(F.collect_list(F.struct("id", "parent"))).alias("members")
    chats = (
        tree.groupBy("root")
        .agg(members)
        .selectExpr("members.id ids", "members.parent parents")
    )
    paths = F.aggregate("parents", F.array().cast("array<array<int>>"), append_path)
    sorted_paths = F.sort_array(
        F.zip_with(paths, "ids", lambda path, node: F.struct(path, node))
    )
    exploded = chats.select(
        F.posexplode(sorted_paths.cast("array<struct<path: array<int>, id: binary>>"))
    )
    order_cols = _bigint_literals(
        F.col("pos"), F.size("col.path") - 1, F.col("col.path")[0]
    )
    return exploded.select("col.id", *order_cols).toDF("id", *_THREAD_ORDER_COLUMNS)


def _order_by_euler_tour(tree: DataFrame) -> DataFrame:
    """Order conversations of any length by list-ranking their Euler tours with pointer jumping.

    The tour reaches step (node, n) after visiting the node's first n children. Each step starts
    with its counter increments and a pointer to its predecessor. Each iteration adds the
    predecessor's counters and copies its pointer, doubling the distance covered.
    """
    ranked = row_number_per_key(tree, ["parent"], ["id"]).withColumnRenamed(
        "position", "place"
    )
    child_counts = tree.groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("children")
    )
    nodes = ranked.join(child_counts, "id", "left").fillna(0, ["children"])

    def make_step_key(node_col: str, n_visited: Column) -> Column:
        return F.concat(node_col, to_sortable_bytes(n_visited))

    starts_thread = F.col("parent") == F.col("root")
    sibling_rank = F.col("place")
    enter_step = {
        "id": F.col("id"),
        "stop": make_step_key("id", F.lit(0)),
        "before": F.when(
            ~starts_thread | (sibling_rank > 1),
            make_step_key("parent", sibling_rank - 1),
        ),
        **dict(zip(_THREAD_ORDER_COLUMNS, _bigint_literals(1, 1, starts_thread))),
    }
    exit_step = {
        "id": F.lit(None).cast("binary"),
        "stop": make_step_key("parent", sibling_rank),
        "before": make_step_key("id", F.col("children")),
        **dict(zip(_THREAD_ORDER_COLUMNS, _bigint_literals(0, -1, 0))),
    }
    steps = stored(nodes.select(explode_records([enter_step, exit_step])))
    while not (pending := steps.filter(F.isnotnull("before"))).isEmpty():
        predecessors = steps.select(
            F.col("stop"), F.struct("before", *_THREAD_ORDER_COLUMNS)
        ).toDF("before", "far")
        sum_exprs = [f"{name} + far.{name} AS {name}" for name in _THREAD_ORDER_COLUMNS]
        updated = pending.join(predecessors, "before").selectExpr(
            "id", "stop", "far.before", *sum_exprs
        )
        steps = stored(steps.filter(F.isnull("before")).union(updated))
    zero_based_exprs = [f"{name} - 1 AS {name}" for name in _THREAD_ORDER_COLUMNS]
    return steps.filter(F.isnotnull("id")).selectExpr("id", *zero_based_exprs)


def _bigint_literals(*values: int | Column) -> list[Column]:
    return [F.lit(value).cast("bigint") for value in values]
