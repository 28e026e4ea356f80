"""Batch tokenization that encodes each distinct word only once."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from matinee.llm.kernels.texts import Words, chunk_slices, split_words

REMEMBERED_WORDS = 2**20

_ID_LISTS = pa.large_list(pa.uint32())
_BYTES_AT_ONCE = 2**16
_WORDS_PER_LINE = 128
# Letters followed by punctuation. Excludes rarer final letters, as some lowercase to end in a mark.
_PUNCTUATED = r"^(\pL*[A-Za-zß-öø-ÿ])([[:punct:]])"
_PROBE = " One  word,\n\tand\r\v\fanother... it's café-$1 "


class Encoder:
    """Encodes texts with a tokenizer loaded from ``tokenizer_json``, adding no special tokens.

    Word-level encoding is only correct if the tokenizer lowercases, drops whitespace and splits
    letters from punctuation. A probe checks this up front; if it fails, whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model_only = Tokenizer(self._tokenizer.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LISTS)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocab = self._tokenizer.get_vocab().items()
            self._ends_word[[idx for token, idx in vocab if token.endswith(suffix)]] = (
                True
            )
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE, *added], pa.large_string())
        self._by_word = self._encode_by_word(probe) == _encode_each(
            self._tokenizer, probe
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text. Nulls are treated as empty strings."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self._by_word:
            return self._encode_by_word(texts)
        return _encode_each(self._tokenizer, texts)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        parts = split_words(
            pc.replace_substring_regex(words.vocabulary, _PUNCTUATED, r"\1 \2")
        )
        return _concat_word_token_ids(
            words, _concat_word_token_ids(parts, self._recall(parts.vocabulary))
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct ``words``, encoding only the cache misses."""
        self._words, self._ids = (
            self._words[:REMEMBERED_WORDS],
            self._ids[:REMEMBERED_WORDS],
        )
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        is_ascii_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_ascii_alpha, self._encode_plain),
            (
                is_alpha & ~is_ascii_alpha,
                partial(self._encode_in_lines, self._tokenizer),
            ),
            (~is_alpha, partial(_encode_each, self._tokenizer)),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays([self._ids, encode(words.take(misses))])
        return self._ids.take(cache_indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode words of ASCII letters, skipping normalisation and splitting to halve the cost."""
        return self._encode_in_lines(self._model_only, pc.ascii_lower(words))

    def _encode_in_lines(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Encode words in space-joined batches, which is twice as fast as one at a time.

        Falls back to encoding words individually if the end-of-word token count does not match.
        """
        line_offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        space = pa.scalar(" ", words.type)
        lines = pc.binary_join(
            pa.LargeListArray.from_arrays(line_offsets, words), space
        )
        token_ids = _encode_each(tokenizer, lines)
        word_ends = np.flatnonzero(self._ends_word[token_ids.values.to_numpy()]) + 1
        if len(word_ends) != len(words):
            return _encode_each(tokenizer, words)
        return pa.LargeListArray.from_arrays(np.append(0, word_ends), token_ids.values)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    id_lists = [pa.array([], _ID_LISTS)]
    for chunk in chunk_slices(texts, _BYTES_AT_ONCE):
        strings = texts[chunk].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        id_lists.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
    return pa.concat_arrays(id_lists)


def _concat_word_token_ids(words: Words, vocab_token_ids: pa.Array) -> pa.Array:
    """Concatenate the token IDs of each text's words into one list per text."""
    id_lists = vocab_token_ids.take(words.ids)
    return pa.LargeListArray.from_arrays(
        id_lists.offsets.take(words.offsets), id_lists.values
    )
