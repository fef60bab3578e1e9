"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

A sentence is scored by its most toxic word, so the SVM is trained with multiple-instance learning
(Andrews et al., 2002): at least one word in each toxic sentence must be classified as toxic, and
every word in each clean sentence as clean. The kernel generalises to misspellings with inserted
characters. Punctuation inside a word is ignored, and s p a c e d out words are rejoined.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmart.llm.corpus import sample_documents, limit_by_bytes
from sparkmart.llm.fitting import (
    fit_linear,
    logistic_loss,
    compute_margins,
    sigmoid,
    squared_hinge_loss,
)
from sparkmart.llm.sentences import (
    TokenizedTexts,
    LabelledSentences,
    label_sentences,
    read,
    deduplicate_texts,
)
from sparkmart.llm.string_kernel import KernelFunction, NystromApproximation
from sparkmart.llm.text_arrays import (
    unique_pairs,
    make_text_udf,
    expand_ranges,
    release_memory,
    use_system_memory_pool,
)

# Hard negative mining: each pass adds the highest-scoring clean words and retrains.
_PASSES, _CLEAN_WORDS_PER_PASS = 4, 1000
_MAX_TOXIC_WORDS = 4000
_MISSPELLED_SHARE, _LONGEST_MISSPELLED = 0.2, 20
_SLACK_PENALTY = 4.0
# A text is scored on its top K most toxic words and its toxic word density.
_TOP_K_WORDS = 2
# Words repeat within a block, and each distinct word is scored only once.
_BLOCK_BYTES = 2**22
_PARAMETERS_SCHEMA = (
    "slots array<long>, weights array<float>, bias double, calibration array<double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM that computes word margins, with a logistic calibration that maps them to a score."""

    machine: KernelFunction
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a score from 0 to 1 for each text. Higher means more likely to be toxic."""
        return pa.array(
            sigmoid(
                compute_margins(
                    _compute_toxicity_features(read(texts), self.machine),
                    self.calibration,
                )
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 2**23,
    n_landmarks: int = 512,
) -> ToxicityModel:
    """Train a model on `docs` (sentences or whole documents) using `labels` (doc_id, toxic).

    Samples at most `max_rows` whole texts and `max_bytes` per class, deduplicates them and fits the
    model in a single task. Null labels are ignored. If either class has no words, there is nothing
    to learn and the model scores every text close to 0.
    """

    def sample_class(label: int) -> DataFrame:
        ids_df = labels.where(col("toxic").cast("int") == label)
        sample_df = limit_by_bytes(sample_documents(docs, ids_df, max_rows), max_bytes)
        return sample_df.withColumn("label", lit(label))

    def fit(table: pa.Table) -> pa.Table:
        use_system_memory_pool()
        toxic_texts, clean_texts = (
            deduplicate_texts(
                table.filter(pc.field("label") == label)["text"].combine_chunks().sort()
            )
            for label in (1, 0)
        )
        model = _fit_model(toxic_texts, clean_texts, n_landmarks)
        release_memory()
        parameters = {**vars(model.machine), "calibration": model.calibration}
        return pa.table({name: [value] for name, value in parameters.items()}).cast(
            arrow_schema
        )

    schema = StructType.fromDDL(_PARAMETERS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    model_rows = (
        sample_class(1)
        .union(sample_class(0))
        .groupBy()
        .applyInArrow(fit, schema)
        .collect()
    )
    if not model_rows:
        return _build_untrained_model()
    slots, weights, bias, calibration = model_rows[0]
    svm = KernelFunction(np.array(slots, np.int64), np.array(weights), bias)
    return ToxicityModel(svm, np.array(calibration))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column to `docs`. Each score depends only on that row's text.

    Null and empty texts get the same score as a text with no toxic words.
    """
    return docs.withColumn("score", _score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs.where(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    return make_text_udf(model.scores, "double", _BLOCK_BYTES)("text")


def _build_untrained_model() -> ToxicityModel:
    constant_svm = KernelFunction(np.empty(0, np.int64), np.empty(0), -1.0)
    return ToxicityModel(constant_svm, np.append(np.zeros(_TOP_K_WORDS + 1), -10.0))


def _fit_model(
    toxic_texts: pa.Array, clean_texts: pa.Array, n_landmarks: int
) -> ToxicityModel:
    if not len(toxic_texts) or not len(clean_texts):
        return _build_untrained_model()
    tokens = read(pa.concat_arrays([toxic_texts, clean_texts]))
    is_toxic = np.arange(tokens.n_texts) < len(toxic_texts)
    svm = _fit_multi_instance_svm(
        tokens.vocabulary, label_sentences(tokens, is_toxic), n_landmarks
    )
    sample_weights = np.full(tokens.n_texts, 10.0)
    calibration = fit_linear(
        _compute_toxicity_features(tokens, svm), is_toxic, sample_weights, logistic_loss
    )
    return ToxicityModel(svm, calibration)


def _fit_multi_instance_svm(
    vocabulary: pa.Array, sentences: LabelledSentences, n_landmarks: int
) -> KernelFunction:
    """Alternate between selecting each toxic sentence's witness (top-scoring word) and training."""
    margins = sentences.suspicion
    candidates = np.flatnonzero(sentences.clean_uses)
    negatives = candidates[:0]
    for _ in range(_PASSES):
        witnesses, counts = _augment_with_misspellings(
            vocabulary, sentences.worst_words(margins)
        )
        candidates = candidates[np.argsort(-margins[candidates], kind="stable")]
        negatives = np.concatenate([negatives, candidates[:_CLEAN_WORDS_PER_PASS]])
        candidates = candidates[_CLEAN_WORDS_PER_PASS:]

        # Interleave the passes so that each contributes its hardest negatives to the landmarks.
        hard_negatives = negatives[
            np.argsort(np.arange(len(negatives)) % _CLEAN_WORDS_PER_PASS, kind="stable")
        ]
        landmarks = pa.concat_arrays(
            [witnesses[: n_landmarks // 2], vocabulary.take(hard_negatives)]
        )
        costs = _SLACK_PENALTY * np.concatenate(
            [counts, sentences.clean_uses[negatives]]
        )
        svm = _fit_svm(
            witnesses, vocabulary.take(negatives), costs, landmarks[:n_landmarks]
        )
        margins = svm(vocabulary)
    return svm


def _fit_svm(
    toxic_words: pa.Array, clean_words: pa.Array, costs: np.ndarray, landmarks: pa.Array
) -> KernelFunction:
    nystrom = NystromApproximation(landmarks)
    features = nystrom.features(pa.concat_arrays([toxic_words, clean_words]))
    is_toxic = np.arange(len(features)) < len(toxic_words)
    return nystrom.function(fit_linear(features, is_toxic, costs, squared_hinge_loss))


def _augment_with_misspellings(
    vocabulary: pa.Array, witness_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return witness words and synthetic misspellings with weighted counts, most frequent first.

    Each misspelling has one inserted character, which makes the SVM rely on subsequences that are
    robust to insertions.
    """
    word_counts = Counter()
    for word, count in Counter(vocabulary.take(witness_idx).to_pylist()).items():
        word_counts[word] += count
        for pos in range(1, min(len(word), _LONGEST_MISSPELLED)):
            word_counts[f"{word[:pos]}_{word[pos:]}"] += (
                _MISSPELLED_SHARE * count / len(word)
            )
    words, counts = zip(*word_counts.most_common(_MAX_TOXIC_WORDS))
    return pa.array(words, vocabulary.type), np.array(counts)


def _compute_toxicity_features(
    tokens: TokenizedTexts, svm: KernelFunction
) -> np.ndarray:
    """Return each text's top K word scores and toxic word density, all between 0 and 1."""
    word_scores = np.clip((svm(tokens.vocabulary) + 1) / 2, 0, 1)
    is_candidate = word_scores[tokens.word] > 0
    text_idx = tokens.text[is_candidate]
    word_idx = tokens.word[is_candidate]
    n_words = np.bincount(tokens.text, minlength=tokens.n_texts)
    density = (
        100
        * np.bincount(text_idx, word_scores[word_idx] ** 4, tokens.n_texts)
        / (n_words + 100)
    )

    # Deduplicate words within each sentence.
    sentence_idx, word_idx = unique_pairs(tokens.sentence[is_candidate], word_idx)
    text_idx = tokens.text[np.searchsorted(tokens.sentence, sentence_idx)]
    scores = word_scores[word_idx]
    scores = scores[np.lexsort((-scores, text_idx))]
    _, rank = expand_ranges(np.bincount(text_idx, minlength=tokens.n_texts))
    top_scores = np.zeros((tokens.n_texts, _TOP_K_WORDS))
    is_top_k = rank < _TOP_K_WORDS
    top_scores[text_idx[is_top_k], rank[is_top_k]] = scores[is_top_k]
    return np.column_stack([top_scores, np.tanh(density)])
