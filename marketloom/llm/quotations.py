"""Reconstruct conversations in reply order from threads with quoted replies, and strip the quotes.

1. Parse each line's quote level from its ``>`` markers. Rejoin lines of the same level and split them into
   sentences (passages), which are normalised and hashed so that partial or rewrapped quotes still match.
2. Join each quoted passage to the first message in its conversation that contains it unquoted. Short passages can
   recur by chance, so they match only if exactly one earlier message contains the passage or its whole paragraph.
3. Set each message's parent to the message it quotes at the shallowest level, producing a reply forest.
4. Traverse the forest depth first: a reply and its descendants come before its next sibling.

Only built-in functions are used. Each text is read and parsed once, and shuffled once with its quotes stripped. No
step collects a whole conversation, or all replies to a message, in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.reply_order import with_reply_order
from marketloom.llm.spans import let
from marketloom.operators.combine import lookup_join, union_by_name
from marketloom.operators.ordered import OrderedGroups
from marketloom.runtime import stage

MIN_PASSAGE_CHARS = 12
TEMPLATE = "<|%s|>\n%s<|end|>\n"

# Matches a quote's attribution line in English, German, French and Spanish.
_ATTRIBUTION = r"(?:wrote|writes|said|schrieb[^:]{0,80}|a écrit ?|escribió):\s*$"
_SENTENCE_END = r"[.!?]\s|[。！？]"
_MESSAGE_KEY = ["conv_id", "message_no"]
_PASSAGE_KEY = ["conv_id", "hash"]


def link_quotations(
    messages: DataFrame,
    follow_turns: bool = True,
    min_passage_chars: int = MIN_PASSAGE_CHARS,
    template: str = TEMPLATE,
) -> DataFrame:
    """Link messages to their parents, deduplicating on ``conv_id``, ``turn``, ``role`` and ``text``.

    Sort by ``conv_id``, ``thread_no`` and ``position`` to get the conversations in reply order. Other output columns:

    - ``message_no``: 1-based index in the conversation, ordered by turn with nulls last and a hash as tiebreaker.
    - ``parent_no``, ``depth``: the parent message and the distance from the thread root, ``thread_no``.
    - ``linked_by``: ``quote``, or ``turn`` if the message quotes no earlier one and falls back to the previous
      message. With ``follow_turns`` disabled it starts a new thread instead, which suits unsorted mail archives.
    - ``quote_depth``, ``n_quoted``, ``n_linked``: the maximum quote level, the number of quoted passages, and the
      number of those matched to an earlier message.
    - ``text``, ``formatted``: the text without quotes or attribution lines, and ``template`` filled with role and text.

    A passage with fewer than ``min_passage_chars`` alphanumeric characters matches only if exactly one earlier message
    contains it. Paragraphs with only short passages, or only symbols, are also matched as a whole under the same rule.

    If several messages are quoted at the same level, the parent is the most quoted, then the latest. Null text is
    treated as empty, a null role is formatted as ``unknown``, and a null ``conv_id`` is treated as a regular key.
    """
    parsed = stage(_parse_messages(messages, min_passage_chars))
    keys = parsed.select("key.*").distinct()
    by_turn = OrderedGroups.of(
        keys, ["conv_id"], [F.asc_nulls_last("turn"), "digest"]
    ).with_position("message_no")
    numbered = stage(
        by_turn.rows.select(F.struct(*keys.columns).alias("key"), *_MESSAGE_KEY)
    )

    quotes = _resolve_quoted_messages(
        parsed.select("key", "passages").dropDuplicates(["key"]).join(numbered, "key")
    )
    previous_no = F.when(
        F.lit(follow_turns) & (F.col("message_no") > 1), F.col("message_no") - 1
    )
    linked = lookup_join(
        numbered, quotes, _MESSAGE_KEY, "left", match_nulls=True
    ).select(
        *numbered.columns,
        F.coalesce("quoted_no", previous_no).alias("parent_no"),
        F.when(F.col("quoted_no").isNotNull(), "quote")
        .when(previous_no.isNotNull(), "turn")
        .alias("linked_by"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("quote_depth", "n_quoted", "n_linked")
        ),
    )

    unquoted_texts = parsed.select("key", "role", "text").dropDuplicates(["key"])
    return unquoted_texts.join(with_reply_order(linked), "key").select(
        *(
            "conv_id",
            "thread_no",
            "position",
            "key.turn",
            "role",
            "message_no",
            "parent_no",
            "depth",
            "linked_by",
        ),
        *("quote_depth", "n_quoted", "n_linked", "text"),
        F.format_string(template, F.coalesce("role", F.lit("unknown")), "text").alias(
            "formatted"
        ),
    )


def _parse_messages(messages: DataFrame, min_passage_chars: int) -> DataFrame:
    """Parse each row into a deduplication ``key``, ``role``, unquoted ``text`` and ``passages``.

    The key is a struct, so null fields compare as equal and the deduplication and join can share one shuffle.
    """
    role = F.col("role").cast("string")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def extract_content(lines: Column) -> Column:
        return F.struct(
            _extract_unquoted_text(lines).alias("text"),
            _extract_passages(lines, min_passage_chars).alias("passages"),
        )

    key = F.struct("conv_id", "turn", F.xxhash64(text, role).alias("digest"))
    return messages.select(
        key.alias("key"),
        role.alias("role"),
        F.inline(F.transform(F.array(_parse_lines(text)), extract_content)),
    )


def _extract_unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, trimming leading and trailing empty lines."""
    return F.btrim(
        F.array_join(F.filter(lines, lambda line: line.level == 0).line, "\n"),
        F.lit("\n"),
    )


def _parse_lines(text: Column) -> Column:
    """Return each ``line`` with its quote ``level`` and its ``body`` after the markers, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        body = F.ltrim(line, F.lit(" \t>"))
        prefix = F.left(line, F.octet_length(line) - F.octet_length(body))
        level = F.length(F.translate(prefix, " \t", ""))
        return F.struct(line.alias("line"), level.alias("level"), body.alias("body"))

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = F.get(
                lines,
                index + F.when(F.get(lines, index + 1).body == "", 2).otherwise(1),
            )
            return (F.zeroifnull(next_line.level) <= line.level) | ~line.body.rlike(
                _ATTRIBUTION
            )

        return F.filter(lines, should_keep)

    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return let(F.transform(lines, parse_line), drop_attributions)


def _extract_passages(lines: Column, min_chars: int) -> Column:
    """Split lines into sentences, each with its quote ``level`` and the ``hash`` of its alphanumeric characters.

    A paragraph of multiple sentences that are all short gets an extra entry, with the sentence count in ``covers``.
    That entry and its sentences all store the paragraph hash in ``paragraph``.
    """

    def prefix_line(line: Column, index: Column) -> Column:
        is_continuation = (F.get(lines, index - 1).level == line.level) & (
            line.body != ""
        )
        paragraph_prefix = F.concat(F.lit("\n"), line.level.cast("string"), F.lit(" "))
        return F.concat(
            F.when(is_continuation, " ").otherwise(paragraph_prefix), line.body
        )

    def parse_paragraph(paragraph: Column) -> Column:
        def hash_sentences(level_and_body: Column) -> Column:
            level = level_and_body[0].cast("int")
            body = level_and_body[1]
            normalised = F.transform(
                F.split(F.lower(body), _SENTENCE_END),
                lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", ""),
            )
            return let(
                F.array_remove(normalised, ""),
                lambda sentences: _extract_paragraph_passages(
                    level, body, sentences, min_chars
                ),
            )

        return let(F.split(paragraph, " ", 2), hash_sentences)

    paragraphs = F.array_remove(
        F.split(F.array_join(F.transform(lines, prefix_line), ""), "\n"), ""
    )
    return F.flatten(F.transform(paragraphs, parse_paragraph))


def _extract_paragraph_passages(
    level: Column, body: Column, sentences: Column, min_chars: int
) -> Column:
    """Build one paragraph's entries for :func:`_extract_passages`. A symbol-only paragraph is one short passage."""
    null_hash = F.lit(None).cast("long")

    def make_entry(
        text: Column, short_flag: Column, paragraph_hash: Column, n_covered: Column
    ) -> Column:
        fields = {
            "level": level,
            "hash": F.xxhash64(text),
            "is_short": short_flag,
            "paragraph": paragraph_hash,
            "covers": n_covered,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def is_short(sentence: Column) -> Column:
        return F.length(sentence) < min_chars

    def make_sentence_entries(paragraph_hash: Column) -> Column:
        return F.transform(
            sentences,
            lambda sentence: make_entry(
                sentence, is_short(sentence), paragraph_hash, F.lit(0)
            ),
        )

    def with_paragraph_entry(paragraph_hash: Column) -> Column:
        return F.concat(
            make_sentence_entries(paragraph_hash),
            F.array(
                make_entry(
                    paragraph_text, F.lit(True), paragraph_hash, F.size(sentences)
                )
            ),
        )

    paragraph_text = F.array_join(sentences, " ")
    symbols = F.array_remove(F.array(F.regexp_replace(body, r"(?U)\s+", "")), "")
    return (
        F.when(
            F.size(sentences) == 0,
            F.transform(
                symbols, lambda text: make_entry(text, F.lit(True), null_hash, F.lit(0))
            ),
        )
        .when(
            (F.size(sentences) > 1) & F.forall(sentences, is_short),
            let(F.xxhash64(paragraph_text), with_paragraph_entry),
        )
        .otherwise(make_sentence_entries(null_hash))
    )


def _find_passage_origins(unquoted: DataFrame) -> DataFrame:
    """Find the first message containing each passage (``origin``) and, for short passages, the second (``rival``)."""
    short_passages = unquoted.filter("is_short").select(*_PASSAGE_KEY, "message_no")
    bounds = short_passages.groupBy(*_PASSAGE_KEY).agg(
        F.min("message_no").alias("earliest"), F.max("message_no").alias("latest")
    )
    repeats = lookup_join(
        short_passages,
        bounds.filter("earliest < latest"),
        _PASSAGE_KEY,
        match_nulls=True,
    ).filter("message_no > earliest")
    message_no = F.col("message_no")
    candidates = union_by_name(
        [
            unquoted.select(*_PASSAGE_KEY, message_no.alias("origin")),
            repeats.select(*_PASSAGE_KEY, message_no.alias("rival")),
        ]
    )
    return candidates.groupBy(*_PASSAGE_KEY).agg(
        F.min("origin").alias("origin"), F.min("rival").alias("rival")
    )


def _resolve_quoted_messages(parsed: DataFrame) -> DataFrame:
    """Return the parent message (``quoted_no``) and quote statistics for each message that contains quotes."""
    passages = parsed.select(*_MESSAGE_KEY, F.inline("passages"))
    origins = _find_passage_origins(passages.filter("level = 0"))
    quotes = lookup_join(
        passages.filter("level > 0"), origins, _PASSAGE_KEY, "left", match_nulls=True
    )
    is_unambiguous = F.col("rival").isNull() | (F.col("rival") >= F.col("message_no"))
    valid_origin = F.when(
        (F.col("origin") < F.col("message_no")) & is_unambiguous, F.col("origin")
    ).alias("origin")
    is_linked = F.col("origin").isNotNull()
    n_sentences = F.count_if(F.col("covers") == 0)
    return (
        quotes.select(*_MESSAGE_KEY, "level", valid_origin, "paragraph", "covers")
        .repartition(*_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY, "level", "origin", "paragraph")
        # A whole-paragraph match counts all its sentences, whether or not they matched individually.
        .agg(
            n_sentences.alias("quoted"),
            F.greatest(n_sentences, F.sum("covers")).alias("traced"),
        )
        .groupBy(*_MESSAGE_KEY, "level", "origin")
        .agg(F.sum("quoted").alias("quoted"), F.sum("traced").alias("traced"))
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.max(
                F.when(is_linked, F.struct(-F.col("level"), "traced", "origin"))
            ).origin.alias("quoted_no"),
            F.max("level").alias("quote_depth"),
            F.sum("quoted").alias("n_quoted"),
            F.sum(F.when(is_linked, F.col("traced"))).alias("n_linked"),
        )
    )
