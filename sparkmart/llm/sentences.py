"""Sentence splitting, word normalisation and sentence-level toxicity labelling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkmart.llm.string_kernel import pattern_hashes, iter_window_batches
from sparkmart.llm.text_arrays import (
    Parts,
    iter_text_blocks,
    strings_to_bytes,
    unique_pairs,
    hash_strings,
    splitmix64,
    bytes_to_strings,
    split_words,
)

_CUE_CHARS = 5
# Assumed fraction of a predictive cue's occurrences that are in toxic texts.
_CUE_PRECISION = 0.95
_COPY_SHINGLE_WORDS, _COPY_PROBES = 5, 3


@dataclass(frozen=True)
class TokenizedTexts:
    """Parallel arrays holding each token's `vocabulary` index, `text` index and `sentence` id."""

    vocabulary: pa.Array
    word: np.ndarray
    text: np.ndarray
    sentence: np.ndarray
    n_texts: int


@dataclass(frozen=True)
class LabelledSentences:
    """Tokens of the toxic sentences, with statistics for each vocabulary word."""

    sentence: np.ndarray
    word: np.ndarray
    clean_uses: np.ndarray
    """Number of clean texts that contain the word."""
    suspicion: np.ndarray
    """Initial estimate of the word's toxicity."""

    def worst_words(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring word in each toxic sentence."""
        return self.word[_argmax_per_group(self.sentence, scores[self.word])]


def read(texts: pa.Array) -> TokenizedTexts:
    """Split texts into sentences and tokenize them into lowercase alphanumeric words."""
    token_blocks = []
    text_id_blocks = []
    sentence_start_masks = []
    for block_start, block in iter_text_blocks(texts):
        words = _merge_single_char_runs(split_words(block))
        data, offsets = strings_to_bytes(words.strings)
        is_sentence_start = np.ones(len(words.owner), bool)
        is_sentence_start[1:] = np.isin(data[offsets[1:-1] - 1], list(b".!?")) | (
            np.diff(words.owner) > 0
        )
        token_blocks.append(words.strings.dictionary_encode())
        text_id_blocks.append((block_start + words.owner).astype(np.int32))
        sentence_start_masks.append(is_sentence_start)
    raw_tokens = pa.concat_arrays(token_blocks)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens.dictionary), r"[^\pL\pM\pN]+", ""
    )
    normalised = normalised.dictionary_encode()
    word_ids = normalised.indices.take(raw_tokens.indices).to_numpy()
    sentence_ids = np.cumsum(np.concatenate(sentence_start_masks), dtype=np.int32)
    return TokenizedTexts(
        normalised.dictionary,
        word_ids,
        np.concatenate(text_id_blocks),
        sentence_ids,
        len(texts),
    )


def label_sentences(tokens: TokenizedTexts, is_toxic: np.ndarray) -> LabelledSentences:
    """Propagate text-level labels to sentences.

    All sentences in a clean text are clean. A sentence in a toxic text is toxic if it contains a
    statistically significant cue, or if it is the text's highest-scoring sentence and the text
    scores in the top half of toxic texts. The rest stay unlabelled to avoid training on label noise.
    """
    text_ids, word_ids = unique_pairs(tokens.text, tokens.word)
    toxic_counts, clean_counts = (
        np.bincount(word_ids[label_mask[text_ids]], minlength=len(tokens.vocabulary))
        for label_mask in (is_toxic, ~is_toxic)
    )
    word_log_odds = _toxicity_log_odds(tokens.vocabulary, toxic_counts, clean_counts)
    candidate_idx = np.flatnonzero(is_toxic[tokens.text])
    scores = word_log_odds[tokens.word[candidate_idx]]
    is_cue = scores > 0
    best_idx = _argmax_per_group(tokens.text[candidate_idx], scores)
    is_cue[best_idx] |= scores[best_idx] >= np.median(scores[best_idx])
    toxic_mask = np.isin(tokens.sentence, tokens.sentence[candidate_idx[is_cue]])
    return LabelledSentences(
        tokens.sentence[toxic_mask],
        tokens.word[toxic_mask],
        clean_counts,
        word_log_odds,
    )


def deduplicate_texts(texts: pa.Array) -> pa.Array:
    """Drop texts that have no words or share a MinHash value with an earlier text.

    Without deduplication, every word in a heavily duplicated toxic text would look like a cue.
    """
    seen, kept_ids = set(), []
    for block_start, block in iter_text_blocks(texts):
        words = split_words(block)
        text_ids, starts = np.unique(words.owner, return_index=True)
        shingles = hash_strings(words.strings)
        for _ in range(_COPY_SHINGLE_WORDS - 1):
            shingles[:-1] += splitmix64(shingles[1:]) * (np.diff(words.owner) == 0)
        hashes = splitmix64(
            shingles[:, None] + np.arange(_COPY_PROBES, dtype=np.uint64)
        )
        for text_id, signature in zip(
            block_start + text_ids, np.minimum.reduceat(hashes, starts).tolist()
        ):
            if seen.isdisjoint(signature):
                kept_ids.append(text_id)
            seen.update(signature)
    return texts.take(np.array(kept_ids, np.int64))


def _toxicity_log_odds(
    vocabulary: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return each word's maximum toxicity log odds over the word and its character n-grams."""
    word_id_batches, hash_batches = [], []
    for word_ids, windows in iter_window_batches(vocabulary):
        ngram_hashes = np.hstack(
            [pattern_hashes(windows, range(n)) for n in (_CUE_CHARS, windows.shape[1])]
        )
        word_ids, ngram_hashes = unique_pairs(
            word_ids.repeat(ngram_hashes.shape[1]), ngram_hashes.ravel()
        )
        word_id_batches.append(word_ids)
        hash_batches.append(ngram_hashes)
    cues = pa.array(np.concatenate(hash_batches)).dictionary_encode()
    word_ids = np.concatenate(word_id_batches)
    cue_ids = cues.indices.to_numpy()
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    cue_precision = max(_CUE_PRECISION, (1 + base_rate) / 2)
    cue_log_odds = (
        np.bincount(cue_ids, toxic_counts[word_ids]) * np.log(cue_precision / base_rate)
        + np.bincount(cue_ids, clean_counts[word_ids])
        * np.log((1 - cue_precision) / (1 - base_rate))
        - np.log(len(cues.dictionary))
    )
    word_log_odds = np.full(len(vocabulary), -np.inf)
    np.maximum.at(word_log_odds, word_ids, cue_log_odds[cue_ids])
    return word_log_odds


def _merge_single_char_runs(words: Parts) -> Parts:
    """Join each run of three or more single characters into one word."""
    data, offsets = strings_to_bytes(words.strings)
    is_single = pc.utf8_length(pc.ascii_rtrim(words.strings, ".,;:!?")).to_numpy() == 1
    follows_single = np.zeros(len(is_single) + 2, bool)
    follows_single[2:-1] = is_single[1:] & is_single[:-1] & (np.diff(words.owner) == 0)
    starts = np.flatnonzero(
        ~(follows_single[1:-1] & (follows_single[:-2] | follows_single[2:]))
    )
    joined = bytes_to_strings(data, np.append(offsets[starts], len(data)))
    return Parts(joined, words.owner[starts], words.n_texts)


def _argmax_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each group, taking the first on ties."""
    order = np.lexsort((-values, group_ids))
    return order[np.unique(group_ids[order], return_index=True)[1]]
