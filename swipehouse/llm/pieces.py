"""Vectorized SentencePiece byte-pair encoding (BPE) and decoding.

The distinct words of a batch are stored in one flat symbol array. Each round finds every word's best-ranked pair, merges
its leftmost occurrence in all words at once, and compacts the array. Words with no merges left skip later rounds. Token
ids match the ``sentencepiece`` library, which is used only when loading the model file. No shuffle is required.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from swipehouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_code_points,
    lengths_to_offsets,
    concat_ranges,
)
from swipehouse.llm.documents import sanitize_text
from swipehouse.llm.tasks import Columns, map_batches

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_NO_RANK = 2**30
_MAX_BATCH_BYTES = 4 << 20
# Vectorized merging takes one round per merge, so its cost is quadratic in word length. Longer words use a heap.
_MAX_VECTORIZED_WORD_LENGTH = 256
_PROBE_TEXT = "  Unbelievable ﬁne\tＴokens,   12½ é́ \U0001fae0\n"


@dataclass(frozen=True)
class MergeTable:
    """Maps symbol pairs to their merge rank and merged piece. The arrays end with a sentinel for unmergeable pairs."""

    pairs: pd.Index
    ranks: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, vocab: dict[str, int], scores: np.ndarray) -> MergeTable:
        pair_to_piece = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        pieces = np.array(list(pair_to_piece.values()), np.int64)
        ranks = np.unique(-scores, return_inverse=True)[1]
        return cls(
            pd.Index(list(pair_to_piece), np.int64),
            np.append(ranks[pieces], _NO_RANK),
            np.append(pieces, -1),
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left << 32 | right)

    def merge_in_rounds(
        self, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place to the given word spans of ``result``. Removed symbols are set to -1."""
        positions = concat_ranges(starts, lengths)
        symbols = result[positions]
        merges = self._find(symbols, np.roll(symbols, -1))
        merges[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                self.ranks[merges] << 32 | np.arange(len(merges)), offsets[:-1]
            )
            has_merge = best >> 32 < _NO_RANK
            merge_pos = best[has_merge] & 0xFFFFFFFF
            symbols[merge_pos] = result[positions[merge_pos]] = self.pieces[
                merges[merge_pos]
            ]
            result[positions[merge_pos + 1]] = merges[merge_pos] = -1

            pos_with_prev = merge_pos[merge_pos > offsets[:-1][has_merge]]
            pos_with_next = merge_pos[merge_pos + 2 < offsets[1:][has_merge]]
            merges[pos_with_prev - 1] = self._find(
                symbols[pos_with_prev - 1], symbols[pos_with_prev]
            )
            merges[pos_with_next] = self._find(
                symbols[pos_with_next], symbols[pos_with_next + 2]
            )

            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_pos + 1] = False
            symbols = symbols[keep_mask]
            positions = positions[keep_mask]
            merges = merges[keep_mask]
            lengths = lengths[has_merge] - 1

    def merge_long_word(self, word: np.ndarray) -> None:
        """Merge one word in place in near-linear time using a heap. Merge order matches ``merge_in_rounds``."""
        symbols = [*word.tolist(), -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap: list[tuple[int, ...]] = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in self.pairs
            ):
                merge = self.pairs.get_loc(pair)
                heapq.heappush(
                    heap, (int(self.ranks[merge]), pos, pair, int(self.pieces[merge]))
                )

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            _, pos, pair, piece = heapq.heappop(heap)
            if symbols[pos] << 32 | symbols[next_pos[pos]] == pair:
                symbols[pos], symbols[next_pos[pos]] = piece, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        word[:] = symbols[:-1]


@dataclass(frozen=True)
class PieceModel:
    """A BPE tokenizer with byte fallback that prepends a space and applies no other normalisation.

    An out-of-vocabulary character maps to the symbol ``len(surfaces)`` plus its code point, which is never merged.
    """

    merges: MergeTable
    characters: pd.Index
    character_ids: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    surfaces: pa.LargeBinaryArray

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, by default from ``TOKENIZER_DIR``. Raise ``ValueError`` for unsupported model types."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        processor = SentencePieceProcessor(model_file=path)
        piece_ids = list(range(processor.get_piece_size()))
        vocab, byte_ids, surfaces = {}, {}, []
        for piece_id, piece in zip(
            piece_ids, processor.id_to_piece(piece_ids), strict=True
        ):
            if processor.is_byte(piece_id):
                byte_ids[value := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([value]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                vocab[surface := piece.replace(_SPACE_MARK, " ")] = piece_id
                surfaces.append(surface.encode())
        characters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        if len(byte_ids) != 256 or not set("".join(vocab)) <= vocab.keys():
            raise ValueError(
                "The model needs byte fallback, and a piece for every character of its pieces"
            )
        model = cls(
            MergeTable.of(
                vocab,
                np.array([processor.get_score(piece_id) for piece_id in piece_ids]),
            ),
            pd.Index(list(characters), np.int64),
            np.array(list(characters.values())),
            np.array([byte_ids[value] for value in range(256)]),
            processor.unk_id(),
            pa.array(surfaces, pa.large_binary()),
        )
        if model.encode(pa.array([_PROBE_TEXT])).to_pylist() != processor.encode(
            [_PROBE_TEXT]
        ):
            raise ValueError(
                "Only byte-pair models that add a leading space and normalise nothing are supported"
            )
        return model

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets, code_points = flatten_code_points(words)
        code_points = code_points.astype(np.int64)
        vocab_size = len(self.surfaces)
        char_indices = self.characters.get_indexer(code_points)
        symbols = np.where(
            char_indices >= 0,
            self.character_ids[char_indices],
            vocab_size + code_points,
        )

        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_WORD_LENGTH
        self.merges.merge_in_rounds(symbols, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            self.merges.merge_long_word(symbols[start : start + length])

        id_counts = (symbols >= 0).astype(np.int64)
        is_unknown = symbols >= vocab_size
        id_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], side="right"
        )
        ids = np.repeat(symbols, id_counts)
        fallback_bytes = (
            code_points[is_unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids[ids >= vocab_size] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return to_list_array(
            lengths_to_offsets(id_counts)[offsets], ids.astype(np.int32)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. A word is a run of spaces plus the characters up to the next space."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        offsets, data = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(boundaries, data).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            ids_by_word.values.to_numpy(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Each byte piece outside a valid UTF-8 sequence becomes U+FFFD."""
        ids = id_lists.flatten().to_numpy()
        list_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        offsets, data = flatten_bytes(self.surfaces.take(ids))
        texts = []
        for list_start, list_end in zip(
            list_offsets[:-1], list_offsets[1:], strict=True
        ):
            piece_offsets = offsets[list_start : list_end + 1]
            # Control pieces decode to no text, but a multi-byte character cannot span one.
            boundaries = [
                piece_offsets[0],
                *piece_offsets[:-1][piece_offsets[:-1] == piece_offsets[1:]],
                piece_offsets[-1],
            ]
            text = "".join(
                _decode_bytes(data[start:end].tobytes())
                for start, end in zip(boundaries, boundaries[1:], strict=False)
            )
            first_nonempty = (
                list_start
                + np.searchsorted(piece_offsets, piece_offsets[0], side="right")
                - 1
            )
            starts_with_mark = text and ids[first_nonempty] not in (
                self.byte_ids[0x20],
                self.unknown_id,
            )
            texts.append(text.removeprefix(" ") if starts_with_mark else text)
        return pa.array(texts, pa.string())


def _decode_bytes(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), "�")
        )


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row and return ``(doc_id, ids)``, without BOS or EOS tokens.

    Null or empty text yields an empty list, and long text is not truncated. Among equally ranked pairs, the leftmost
    merges first. Rows with a null or duplicate ``doc_id`` are encoded normally. Other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": broadcast_model.value.encode(batch["text"]),
        }

    return map_batches(
        documents.select("doc_id", sanitize_text()),
        encode_batch,
        "doc_id long, ids array<int>",
        _MAX_BATCH_BYTES,
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row and return ``(doc_id, ids, text)``.

    A null list is treated as empty, and null elements are skipped. An out-of-vocabulary id fails the job.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        texts = broadcast_model.value.decode(_drop_null_elements(batch["ids"]))
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": texts}

    ids = F.col("ids").cast("array<int>")
    return map_batches(
        encoded.select("doc_id", ids),
        decode_batch,
        "doc_id long, ids array<int>, text string",
    )


def _drop_null_elements(lists: pa.ListArray) -> pa.ListArray:
    values = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    null_indices = np.flatnonzero(values.is_null().to_numpy(zero_copy_only=False))
    return to_list_array(
        offsets - np.searchsorted(null_indices, offsets), values.drop_null().to_numpy()
    )
