"""Count WordPiece tokens in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

Words are tokenized left to right by greedy longest match against a trie of vocabulary pieces. On a mismatch, a
failure link points to the node for the suffix that remains after popping the matched pieces, and stores how many
were popped. This avoids backtracking over the input and never materialises the pieces.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.frames import select_id_and_text, make_sliced_udf
from marketloom.llm.words import WordCache, encode_utf8

UNKNOWN_STATE = 0

_WORD_START, _WORD_MIDDLE = 0, 1
_CONTINUES, _BEGINS = "##", "\N{LOWER ONE EIGHTH BLOCK}"


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class PieceAutomaton:
    """Byte-level automaton that counts word pieces. An empty initial piece lets a word start with a continuation."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ) -> None:
        children, terminal_nodes = [{}, {}], set()
        for root, pieces in (
            (_WORD_START, initial_pieces),
            (_WORD_MIDDLE, filter(None, continuation_pieces)),
        ):
            for piece in pieces:
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        self._steps = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links = [
            _WORD_MIDDLE if node in terminal_nodes else None
            for node in range(len(children))
        ]
        self._popped = [int(node in terminal_nodes) for node in range(len(children))]
        queue = deque([_WORD_MIDDLE, _WORD_START])
        while queue:
            node = queue.popleft()
            queue.extend(children[node].values())
            for byte, child in children[node].items():
                if child in terminal_nodes:
                    continue
                failure_node = self._links[node]
                n_popped = self._popped[node]
                while failure_node is not None and byte not in children[failure_node]:
                    failure_node, n_popped = (
                        self._links[failure_node],
                        n_popped + self._popped[failure_node],
                    )
                if failure_node is not None:
                    self._links[child], self._popped[child] = (
                        children[failure_node][byte],
                        n_popped,
                    )

    @classmethod
    def from_file(cls, path: str | Path) -> PieceAutomaton:
        """Load a SentencePiece ``.model``, or a WordPiece vocabulary as tokenizer JSON or one piece per line."""
        path = Path(path)
        if path.suffix == ".model":
            return cls._from_sentencepiece(
                sentencepiece.SentencePieceProcessor(model_file=str(path))
            )
        content = path.read_text(encoding="utf-8")
        if path.suffix != ".json":
            return cls.from_word_pieces(content.split())
        model = json.loads(content)["model"]
        if model.get("continuing_subword_prefix") != _CONTINUES:
            raise ValueError(
                f"{path} does not mark the pieces that continue a word with {_CONTINUES}"
            )
        return cls.from_word_pieces(list(model["vocab"]))

    @classmethod
    def from_word_pieces(cls, pieces: list[str]) -> PieceAutomaton:
        """Build an automaton from a vocabulary whose continuation pieces are prefixed with ``##``."""
        initial_pieces = [
            piece.encode() for piece in pieces if not piece.startswith(_CONTINUES)
        ]
        return cls(
            initial_pieces,
            [
                piece.removeprefix(_CONTINUES).encode()
                for piece in pieces
                if piece.startswith(_CONTINUES)
            ],
        )

    @classmethod
    def _from_sentencepiece(
        cls, model: sentencepiece.SentencePieceProcessor
    ) -> PieceAutomaton:
        initial_pieces, continuation_pieces = [], []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                continuation_pieces.append(bytes([int(piece.strip("<>"), 16)]))
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                (
                    initial_pieces if piece.startswith(_BEGINS) else continuation_pieces
                ).append(piece.removeprefix(_BEGINS).encode())
        return cls(initial_pieces, continuation_pieces)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or ``UNKNOWN_STATE`` if greedy tokenization fails."""
        transitions = self._steps
        failure_links = self._links
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while (child := transitions.get(node << 8 | byte)) is None:
                node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
                if node is None:
                    return UNKNOWN_STATE
            node = child
        while node != _WORD_MIDDLE:
            node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
            if node is None:
                return UNKNOWN_STATE
        return n_pieces


def piece_counts(text: Column, automaton: PieceAutomaton) -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown``; all are 0 for null or blank text.

    Words are split on ASCII whitespace, with no length limit. An untokenizable word counts as one unknown token.
    """
    cache = WordCache(automaton.count)

    def process_batch(texts: pa.Array) -> list[tuple[int, int, int]]:
        rows = []
        for encoded in encode_utf8(texts):
            counts = list(map(cache.__getitem__, encoded.split()))
            n_unknown = counts.count(UNKNOWN_STATE)
            rows.append((len(counts), sum(counts) + n_unknown, n_unknown))
        return rows

    return make_sliced_udf(
        process_batch, "struct<n_words: long, n_tokens: long, n_unknown: long>"
    )(text.cast("string"))


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id`` and :func:`piece_counts` for every row, including duplicates. No shuffle is required."""
    with_counts = select_id_and_text(docs).select(
        "doc_id", piece_counts(F.col("text"), automaton).alias("counts")
    )
    return with_counts.select("doc_id", "counts.*")
