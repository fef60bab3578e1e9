"""Tokenize texts with a word cache, so each distinct word is encoded only once."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from sparkmart.llm.text_arrays import (
    byte_lookup_table,
    strings_to_bytes,
    bytes_to_strings,
)

_WORD_CACHE_SIZE = 2**20
_ENCODE_BATCH_SIZE = 2**12
# ASCII control characters, plus the leading bytes of all other whitespace in UTF-8.
_MAY_START_WHITESPACE = byte_lookup_table(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_LETTER = byte_lookup_table(bytes(byte for byte in range(128) if chr(byte).isalpha()))
_ENDS_WORD = byte_lookup_table(b".,;:!?\n")


class Encoder:
    """Caching encoder that matches a `tokenizers` model's output, without adding special tokens.

    Byte-level models never merge across word boundaries, so texts are split at those boundaries and
    the token ids of each piece are cached. For all other models, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        self._by_word = self._keeps_words_apart()
        self._token_bytes = self._token_lengths()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the offsets that delimit them."""
        data, offsets = strings_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[:-1] = self._word_edges(data)
        if not self._by_word or len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._look_up(bytes_to_strings(data, boundaries))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word boundary bytes: a space before a word or punctuation after one."""
        starts_added_token = byte_lookup_table(
            bytes(token.content.encode()[0] for token in self._added)
        )
        mask = np.zeros(len(data), bool)
        mask[:-1] = (data[:-1] == ord(" ")) & ~(
            _MAY_START_WHITESPACE | starts_added_token
        )[data[1:]]
        mask[1:] |= _LETTER[data[:-1]] & _ENDS_WORD[data[1:]]
        return mask

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_token_bytes = (
            np.frombuffer(f"{t.content}a".encode(), np.uint8) for t in self._added
        )
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in self._added
            )
            and not any(self._word_edges(data).any() for data in added_token_bytes)
        )

    def _token_lengths(self) -> np.ndarray:
        """Return token lengths indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _look_up(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, id_batches = dict_array.dictionary, [self._ids]
        for start in range(n_cached, len(self._words), _ENCODE_BATCH_SIZE):
            id_batches.append(
                self._ids_of(self._words[start : start + _ENCODE_BATCH_SIZE])
            )
        self._ids = pa.concat_arrays(id_batches)
        return self._ids.take(dict_array.indices[n_cached:])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, concatenating words where safe to halve encoding time."""
        if self._by_word:
            data, offsets = strings_to_bytes(words)
            needs_split = ~np.append(self._word_edges(data), False)[offsets]
            needs_split[0] = True
            ids = self._encoded(bytes_to_strings(data, offsets[needs_split])).values
            token_offsets = np.append(0, np.cumsum(self._token_bytes[ids.to_numpy()]))
            # Tokens can't be aligned to words if the model drops bytes or adds markers.
            if token_offsets[-1] == len(data):
                return pa.LargeListArray.from_arrays(
                    np.searchsorted(token_offsets, offsets), ids
                )
        return self._encoded(words)

    def _encoded(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
