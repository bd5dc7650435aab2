"""Toxicity scoring with a subsequence-kernel support vector machine (SVM), robust to gaps and inserted characters.

A text's score is the maximum over its words. Labels only say that a toxic text contains an insult somewhere, so
training uses multiple-instance learning: it alternates between fitting the SVM and selecting each toxic text's
*witness* (Andrews et al., 2002). Since spaces can split an insult, adjacent words are also concatenated and scored as
one *join*. Every word and join of a clean text is a negative example, and training uses hard negative mining.
"""

from __future__ import annotations

import string
from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    split_by_budget,
)
from swipehouse.llm.documents import sanitize_text
from swipehouse.llm.sampling import SampleLimit
from swipehouse.llm.string_kernel import KernelMachine, SubsequenceKernel, concat_parts
from swipehouse.llm.tasks import Columns, map_batches

_MIN_SPACED_LETTERS = 3
_MAX_WORD_LENGTH = 32
_WINDOW, _WINDOW_STEP = 12, 3
_WITNESS_SCORE_RATIO = 0.85
_LETTERS_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-4
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``sample`` caps the labelled rows collected per class; ``cost`` is the SVM's C parameter."""

    sample: SampleLimit = SampleLimit(rows=10_000, text_bytes=8 << 20)
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    cost: float = 2.0
    steps: int = 5
    words_per_step: int = 700
    seed: int = 0
    join_steps: int = 2


def _is_in(words: pa.Array, value_set: Collection[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(value_set, pa.string())).to_numpy(
        zero_copy_only=False
    )


@dataclass(frozen=True)
class _BagsOfWords:
    """The ``words`` each text contains, stored as (text index, word index) pairs in ``texts`` and ``members``.

    ``running`` holds the indices of the non-empty words in text order, and ``text_ends`` each text's end offset in it.
    """

    words: pa.Array
    texts: np.ndarray
    members: np.ndarray
    running: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _BagsOfWords:
        """Tokenize into lowercase, letter-only words, adding spaced-out words and sliding windows over long words."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", ""
        ).dictionary_encode()
        words = normalized.dictionary
        word_ids = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
        text_ids = lengths_to_segment_ids(tokens.value_lengths().to_numpy())
        lengths = pc.utf8_length(words).to_numpy()[word_ids]

        single_letters = np.flatnonzero(lengths == 1)
        runs = run_offsets(
            single_letters - np.arange(len(single_letters)), text_ids[single_letters]
        )
        is_long_run = np.diff(runs) >= _MIN_SPACED_LETTERS
        starts = single_letters[runs[:-1][is_long_run]]
        counts = np.diff(runs)[is_long_run]
        spaced_words = concat_parts(
            words.take(word_ids[concat_ranges(starts, counts)]),
            lengths_to_offsets(counts)[:-1],
            counts,
        )

        long_tokens = np.flatnonzero(lengths > _MAX_WORD_LENGTH)
        windows = [
            [
                word[pos : pos + _WINDOW]
                for pos in range(0, len(word) - _WINDOW // 2, _WINDOW_STEP)
            ]
            for word in words.take(word_ids[long_tokens]).to_pylist()
        ]
        windows = pa.array(windows, pa.list_(pa.string()))
        extra_words = pa.concat_arrays([spaced_words, windows.flatten()])
        extra_text_ids = [
            text_ids[starts],
            np.repeat(text_ids[long_tokens], windows.value_lengths().to_numpy()),
        ]
        return cls(
            pa.concat_arrays([words, extra_words]),
            np.concatenate([text_ids, *extra_text_ids]),
            np.append(word_ids, len(words) + np.arange(len(extra_words))),
            word_ids[lengths > 0],
            np.cumsum(np.bincount(text_ids[lengths > 0], minlength=len(texts))),
        )

    def without_repeats(self) -> _BagsOfWords:
        text_ids, word_ids = np.divmod(
            np.unique_counts(self.texts << 32 | self.members).values, 1 << 32
        )
        return replace(self, texts=text_ids, members=word_ids)

    def worst(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum word margin and that word's index. An empty text contains the empty word."""
        member_margins = margins[self.members]
        max_margins = np.full(self.texts.max(initial=-1) + 1, -np.inf)
        np.maximum.at(max_margins, self.texts, member_margins)
        top_word_ids = np.zeros(len(max_margins), np.int64)
        positions = np.flatnonzero(member_margins == max_margins[self.texts])
        top_word_ids[self.texts[positions]] = self.members[positions]
        return max_margins, top_word_ids


@dataclass(frozen=True)
class _WordJoins:
    """Spans of ``counts`` adjacent words starting at ``firsts``, each with its joined string, margin and text index."""

    firsts: np.ndarray
    counts: np.ndarray
    strings: pa.Array
    margins: np.ndarray
    texts: np.ndarray

    @classmethod
    def above(
        cls, thresholds: np.ndarray, bags: _BagsOfWords, machine: KernelMachine
    ) -> _WordJoins:
        """Score every join up to the maximum word length, and keep those above their text's threshold."""
        lengths = pc.utf8_length(bags.words).to_numpy()[bags.running]
        candidates = [np.zeros((3, 0), np.int64)]
        for chunk in split_by_budget(lengths, _LETTERS_PER_BATCH):
            positions = np.arange(chunk.stop - chunk.start)
            with_lookahead = slice(chunk.start, chunk.stop + _MAX_WORD_LENGTH)
            text_ids = np.searchsorted(bags.text_ends, chunk.start + positions, "right")
            offsets = lengths_to_offsets(lengths[with_lookahead])
            if np.isposinf(thresholds[text_ids]).all():
                continue
            ends = (
                np.searchsorted(offsets, offsets[positions] + _MAX_WORD_LENGTH, "right")
                - 1
            )
            joins_per_start = np.maximum(
                np.minimum(ends, bags.text_ends[text_ids] - chunk.start)
                - positions
                - 1,
                0,
            )
            starts = lengths_to_segment_ids(joins_per_start)
            counts = concat_ranges(2, joins_per_start)
            margins = machine.join_margins(
                bags.words.take(bags.running[with_lookahead]), starts, counts
            )
            selected = np.flatnonzero(
                margins > (thresholds[text_ids] - _ROUNDING_TOLERANCE)[starts]
            )
            candidates.append(
                [
                    chunk.start + starts[selected],
                    counts[selected],
                    text_ids[starts[selected]],
                ]
            )
        # Rescore the few remaining candidates as strings, so that even rounding is independent of the other texts.
        starts, counts, text_ids = np.hstack(candidates)
        strings = concat_parts(
            bags.words.take(bags.running[concat_ranges(starts, counts)]),
            lengths_to_offsets(counts)[:-1],
            counts,
        )
        margins = machine.margins(strings, cut=True)
        selected = margins > thresholds[text_ids]
        return cls(
            starts[selected],
            counts[selected],
            strings.filter(selected),
            margins[selected],
            text_ids[selected],
        )

    def raised(self, margins: np.ndarray, harmless: Collection[str]) -> np.ndarray:
        """Return the maximum of each text's margin and the margins of its joins.

        Joins in the ``harmless`` allowlist are ignored, as are overlapping joins that score no higher.
        """
        positions = np.unique_inverse(
            concat_ranges(self.firsts, self.counts)
        ).inverse_indices
        join_ids = lengths_to_segment_ids(self.counts)
        harmless_margins = np.full(len(positions), -np.inf)
        np.maximum.at(
            harmless_margins,
            positions,
            np.where(_is_in(self.strings, harmless), self.margins, -np.inf)[join_ids],
        )
        is_eligible = (
            np.bincount(
                join_ids,
                harmless_margins[positions] >= self.margins[join_ids],
                len(self.margins),
            )
            == 0
        )
        margins = margins.copy()
        np.maximum.at(margins, self.texts[is_eligible], self.margins[is_eligible])
        return margins


def _initial_toxicity_scores(
    words: pa.Array,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    kernel: SubsequenceKernel,
) -> np.ndarray:
    """Score each word by its toxic-to-clean log frequency ratio, plus that of its most discriminative subsequence."""
    expected = clean_counts * toxic_counts.sum() / clean_counts.sum()
    kernel = replace(kernel, max_gaps=0)
    word_ids, codes, _ = kernel.features(words)
    codes = np.unique_inverse(codes).inverse_indices
    log_ratios = np.log(
        (np.bincount(codes, toxic_counts[word_ids]) + 3)
        / (np.bincount(codes, expected[word_ids]) + 3)
    )
    max_log_ratios = np.zeros(len(words))
    np.maximum.at(max_log_ratios, word_ids, log_ratios[codes])
    return max_log_ratios + np.log((toxic_counts + 2) / (expected + 2))


def _count_witnesses(
    bags: _BagsOfWords,
    is_toxic: np.ndarray,
    margins: np.ndarray,
    prior_scores: np.ndarray,
) -> np.ndarray:
    """Count the toxic texts where each word is a witness: the top-scoring word, or one with nearly as high a prior."""
    top_word_ids = bags.worst(margins + prior_scores)[1]
    thresholds = _WITNESS_SCORE_RATIO * np.maximum(
        prior_scores[top_word_ids], np.median(prior_scores[top_word_ids[is_toxic]])
    )
    is_witness = (bags.members == top_word_ids[bags.texts]) | (
        prior_scores[bags.members] > thresholds[bags.texts]
    )
    return np.bincount(
        bags.members[is_witness & is_toxic[bags.texts]], minlength=len(bags.words)
    )


def _insert_random_letters(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert a random letter into each word. This augmentation trains the SVM to rely on gapped subsequences."""
    letters = rng.choice(list(string.ascii_lowercase), len(words)).tolist()
    positions = rng.integers(pc.utf8_length(words).to_numpy() + 1)
    edits = zip(words.to_pylist(), positions, letters, strict=True)
    return pa.array(
        [word[:pos] + letter + word[pos:] for word, pos, letter in edits], pa.string()
    )


def _top_k_indices(values: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _find_hard_negative_joins(
    bags: _BagsOfWords,
    is_toxic: np.ndarray,
    machine: KernelMachine,
    margins: np.ndarray,
    known_joins: pa.Array,
) -> tuple[pa.Array, np.ndarray]:
    """Return the joins that outscore every word of their clean text, with their counts, excluding ``known_joins``."""
    joins = _WordJoins.above(
        np.where(is_toxic, np.inf, bags.worst(margins)[0]), bags, machine
    ).strings
    strings, counts = (
        joins.filter(pc.invert(pc.is_in(joins, known_joins))).value_counts().flatten()
    )
    return strings, counts.to_numpy()


def _fit_kernel_machines(
    bags: _BagsOfWords, is_toxic: np.ndarray, config: TrainingConfig
) -> tuple[KernelMachine, KernelMachine]:
    """Fit the word SVM, then continue training with joins from clean texts as extra negatives to get the join SVM."""
    words = bags.words
    rng = np.random.default_rng(config.seed)
    toxic_counts = np.bincount(bags.members, is_toxic[bags.texts], len(words))
    clean_counts = np.bincount(bags.members, ~is_toxic[bags.texts], len(words))
    prior_scores = margins = _initial_toxicity_scores(
        words, toxic_counts, clean_counts, config.kernel
    )
    clean_word_ids = np.flatnonzero(clean_counts)
    negatives = _top_k_indices(clean_counts, clean_word_ids, config.words_per_step)
    excess_counts = toxic_counts - clean_counts
    machines = []
    for step in range(config.steps + config.join_steps):
        if step >= config.steps:
            machine = machines[-1]
            joins, counts = _find_hard_negative_joins(
                bags, is_toxic, machine, margins, words[len(bags.words) :]
            )
            hard_negatives = _top_k_indices(
                machine.margins(joins, cut=True),
                np.arange(len(joins)),
                config.words_per_step,
            )
            negatives = np.append(
                negatives, len(words) + np.arange(len(hard_negatives))
            )
            words = pa.concat_arrays([words, joins.take(hard_negatives)])
            clean_counts = np.append(clean_counts, counts[hard_negatives])
            margins = np.append(
                margins, machine.margins(joins.take(hard_negatives), cut=True)
            )
        witness_counts = _count_witnesses(
            bags, is_toxic, margins[: len(bags.words)], prior_scores
        )
        witnesses = _top_k_indices(
            witness_counts, np.flatnonzero(witness_counts), config.words_per_step
        )
        unused_word_ids = np.setdiff1d(clean_word_ids, negatives)
        negatives = np.append(
            negatives, _top_k_indices(margins, unused_word_ids, config.words_per_step)
        )
        landmarks = witnesses[: config.landmarks // 2]
        landmarks = np.union1d(
            landmarks,
            _top_k_indices(margins, negatives, config.landmarks - len(landmarks)),
        )

        witness_weights = np.maximum(witness_counts, excess_counts)[witnesses]
        sampled = rng.choice(
            witnesses,
            2 * config.words_per_step,
            p=witness_weights / witness_weights.sum(),
        )
        augmented = _insert_random_letters(words.take(sampled), rng)
        strings = pa.concat_arrays(
            [words.take(negatives), words.take(witnesses), augmented]
        )
        weights = np.concatenate(
            [
                -clean_counts[negatives],
                witness_weights,
                np.full(len(sampled), witness_weights.sum() / len(sampled)),
            ]
        )
        costs = config.cost * np.abs(weights)
        is_join = np.pad(
            negatives >= len(bags.words), (0, len(strings) - len(negatives))
        )
        machine = KernelMachine.fit(
            config.kernel,
            words.take(landmarks),
            strings,
            np.sign(weights),
            costs,
            is_join,
        )
        margins = machine.margins(words, cut=np.arange(len(words)) >= len(bags.words))
        machines.append(replace(machine))
    return replace(machines[config.steps - 1]), machines[-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling. Smoothed targets keep them finite on separable data."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    design = np.column_stack([margins.clip(-1, 1), np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (weights * probabilities * (1 - probabilities))[:, None]
        ) + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (weights * (targets - probabilities))
        )
    return float(coefficients[0]), float(coefficients[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that scores a text as ``sigmoid(slope * max_margin + intercept)``.

    ``join_machine`` scores a join as the word it spells, treating the split as a gap. It is a separate model so that
    harmless neighbours do not lower the score of a whole word. ``harmless`` is an allowlist of joins that score as
    toxic but occur in clean examples; they count only when written as one word.
    """

    machine: KernelMachine
    join_machine: KernelMachine
    slope: float
    intercept: float
    harmless: tuple[str, ...] = ()

    @classmethod
    def train(
        cls, labelled: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> ToxicityModel:
        """Fit on a bounded sample of ``(doc_id, text, toxic)``, where the texts are sentences or longer.

        Rows whose label is neither 0 nor 1 are ignored. If either class is missing, the model predicts a constant
        score: high if there are only toxic examples, low otherwise.
        """
        clean_texts, toxic_texts = (
            config.sample.draw(
                labelled.where(F.col("toxic").cast("int") == label).select(
                    "doc_id", "text"
                )
            )
            .select(sanitize_text())
            .distinct()
            .toArrow()["text"]
            .combine_chunks()
            .sort()
            for label in (0, 1)
        )
        return cls._fit(clean_texts, toxic_texts, config)

    @classmethod
    def _fit(
        cls, clean_texts: pa.Array, toxic_texts: pa.Array, config: TrainingConfig
    ) -> ToxicityModel:
        if not len(clean_texts) or not len(toxic_texts):
            untrained = KernelMachine(config.kernel)
            return cls(untrained, untrained, 0.0, 3.0 if len(toxic_texts) else -3.0)
        is_toxic = np.repeat([False, True], [len(clean_texts), len(toxic_texts)])
        bags = _BagsOfWords.of(
            pa.concat_arrays([clean_texts, toxic_texts])
        ).without_repeats()
        machine, join_machine = _fit_kernel_machines(bags, is_toxic, config)
        balanced_weights = (
            len(is_toxic) / 2 / np.where(is_toxic, len(toxic_texts), len(clean_texts))
        )
        margins, _ = bags.worst(machine.margins(bags.words))
        joins = _WordJoins.above(margins, bags, join_machine)
        slope, intercept = _fit_platt_scaling(
            joins.raised(margins, harmless=()), is_toxic, balanced_weights
        )
        harmless = joins.strings.filter(
            ~is_toxic[joins.texts] & (slope * joins.margins + intercept >= 0)
        )
        return cls(
            replace(machine),
            replace(join_machine),
            slope,
            intercept,
            tuple(harmless.unique().to_pylist()),
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        bags = _BagsOfWords.of(texts)
        margins, _ = bags.worst(self.machine.margins(bags.words))
        if self.join_machine.landmarks:
            margins = _WordJoins.above(margins, bags, self.join_machine).raised(
                margins, self.harmless
            )
        return _sigmoid(self.slope * margins + self.intercept)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, predicted)`` for each row, where ``predicted`` is 1 if the score is at least 0.5.

        A score depends only on the row's full text, so identical texts score the same regardless of id. A null or empty
        text scores like a word with no subsequences. Other columns are ignored. No shuffle is required.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return {
                "doc_id": batch["doc_id"],
                "score": broadcast_model.value._scores(batch["text"]),
            }

        texts = documents.select("doc_id", sanitize_text())
        scored = map_batches(
            texts, score_batch, "doc_id long, score double", _BATCH_BYTES
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
