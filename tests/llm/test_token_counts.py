"""Test the token counting automaton against a quadratic greedy tokenizer and Hugging Face WordPiece."""

from random import Random

import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from marketloom.llm import queries
from marketloom.llm.token_counts import (
    UNKNOWN_STATE,
    PieceAutomaton,
    count_tokens,
    vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, records


def count_tokens_greedy(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int:
    count, pieces = 0, initial_pieces
    while word:
        length = next(
            (length for length in range(len(word), -1, -1) if word[:length] in pieces),
            None,
        )
        if length is None:
            return UNKNOWN_STATE
        count, word, pieces = count + 1, word[length:], continuation_pieces
    return count


def test_automaton_matches_greedy_count_on_random_vocabularies():
    rng = Random(1)

    def make_word(min_length: int, max_length: int) -> bytes:
        return bytes(rng.choices(b"abc", k=rng.randint(min_length, max_length)))

    for size in range(300):
        initial_pieces = {make_word(0, 5) for _ in range(size % 25)}
        continuation_pieces = {make_word(1, 4) for _ in range(size % 31)}
        automaton = PieceAutomaton(initial_pieces, continuation_pieces)
        for text in (make_word(1, 14) for _ in range(40)):
            assert automaton.count(text) == count_tokens_greedy(
                text, initial_pieces, continuation_pieces
            )


def test_token_counts_match_wordpiece_tokenizer(spark, tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "é", "la", "##b", "##c", "##cdy", "##dz", "##é"]
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(pieces)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/pieces.json")
    texts = [
        "abcdz abcz\nabcdx  éé",
        "abcdz abcz\nabcdx  éé",
        "abcd abcdy",
        "la " * 30_000,
    ]
    automaton = PieceAutomaton.from_file(f"{tmp_path}/pieces.json")
    counts_df = count_tokens(documents(spark, texts, [1, 1, 2, None]), automaton)
    for text, row in zip(texts, records(counts_df), strict=True):
        ids = tokenizer.encode(text).ids
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == (
            len(text.split()),
            len(ids),
            ids.count(0),
        )


def test_count_tokens_handles_edge_cases_and_empty_input(spark):
    automaton = PieceAutomaton.from_word_pieces(["x", "##x", "##" + "x" * 50 + "y"])
    actual = records(count_tokens(documents(spark, EDGE_CASE_TEXTS), automaton))
    assert [row["n_tokens"] for row in actual] == [0, 0, 0, 1, 4, 200_000, 30_000]
    assert records(count_tokens(documents(spark, []), automaton)) == []


def test_sample_data_matches_greedy_count_with_sentencepiece_vocabulary(
    spark, small_dir
):
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(queries.COUNTING_VOCABULARY))
    )
    pieces = [
        model.id_to_piece(token_id)
        for token_id in range(3, len(model))
        if not model.is_byte(token_id)
    ]
    initial_pieces = {piece[1:].encode() for piece in pieces if piece[0] == "▁"}
    continuation_pieces = {piece.encode() for piece in pieces if piece[0] != "▁"} | {
        bytes([byte]) for byte in range(256)
    }
    docs = records(queries.read_table(spark, small_dir, "documents"))
    expected = [
        sum(
            count_tokens_greedy(word, initial_pieces, continuation_pieces)
            for word in doc["text"].encode().split()
        )
        for doc in docs
    ]
    assert [
        row["n_tokens"] for row in records(queries.run_token_counts(spark, small_dir))
    ] == expected
