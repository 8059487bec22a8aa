"""Broadcast a Hugging Face `tokenizers` tokenizer to the executors."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from duebook.llm.words import WordBuffer, to_python_strings

# Approximate limit on the words in each worker's token cache. An entry takes about 50 bytes.
REMEMBERED_WORDS = 2_000_000

# The library returns a large object per text, so texts are encoded in small batches.
TEXTS_PER_CALL = 256

IDS = pa.list_(pa.uint32())
PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,;:!?]*)")
PROBE = " One  two,\tit's\n\nthReeFold?! 45. X. "


class SharedTokenizer:
    """A broadcast tokenizer loaded from a JSON file, which only needs to exist on the driver.

    Set `wordwise` if the tokenizer drops whitespace and encodes each word independently. Workers then encode each
    distinct word once and cache the result, which produces the same token ids several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, *, wordwise: bool = False):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if (
            wordwise
            and _encode(tokenizer, [PROBE]).flatten()
            != _encode(tokenizer, PROBE.split()).flatten()
        ):
            raise ValueError(
                f"the ids of {path} depend on the white space between words"
            )
        self.highest_id = max(tokenizer.get_vocab().values())
        self._wordwise = wordwise
        self._state = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text bounds. Adds no special tokens and treats null as empty."""
        # Workers reuse the broadcast value across tasks, so anything added to it here is cached too.
        state = self._state.value
        if "tokenizer" not in state:
            # Each task has one core, so threads would only add overhead and per-thread caches.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["memory"] = _WordTokenCache(state["tokenizer"])
        if not self._wordwise:
            encoded = _encode(state["tokenizer"], to_python_strings(texts))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        words = WordBuffer(texts)
        codes, vocabulary = words.encode()
        encoded = state["memory"].ids_of(vocabulary).take(codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)


class _WordTokenCache:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], IDS)
        # Many tokenizers just lowercase a plain word and split off its punctuation, which is faster to do here.
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe_matches = _encode_words(tokenizer, PROBE.split()) == _encode(
            tokenizer, PROBE.split()
        )
        use_fast_path = probe_matches and not any(
            PLAIN_WORD.fullmatch(f"a{content}") for content in added_tokens
        )
        self._encode = _encode_words if use_fast_path else _encode

    def ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._ids[: REMEMBERED_WORDS // 2],
            )
        vocabulary = vocabulary.cast(pa.binary())
        vocab_indices = pc.index_in(self._words, value_set=vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        token_ids = pa.concat_arrays(
            [self._ids, self._encode(self._tokenizer, to_python_strings(new_words))]
        )
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), token_ids
        pa.default_memory_pool().release_unused()
        return token_ids.take(cache_indices)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode like `_encode`, but pass the letters and punctuation of plain words directly to the tokenizer's model."""
    tokenize = tokenizer.model.tokenize
    matches = list(map(PLAIN_WORD.fullmatch, words))
    plain_ids = [
        [token.id for token in tokenize(match[1].lower()) + tokenize(match[2])]
        for match in matches
        if match
    ]
    fallback_ids = _encode(
        tokenizer,
        [word for word, match in zip(words, matches, strict=True) if not match],
    )
    plain_first_order = np.argsort([not match for match in matches], kind="stable")
    return pa.concat_arrays([pa.array(plain_ids, IDS), fallback_ids]).take(
        np.argsort(plain_first_order)
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encoded = [pa.array([], IDS)]
    for start in range(0, len(texts), TEXTS_PER_CALL):
        batch = tokenizer.encode_batch_fast(
            texts[start : start + TEXTS_PER_CALL], add_special_tokens=False
        )
        encoded.append(pa.array([encoding.ids for encoding in batch], IDS))
    return pa.concat_arrays(encoded)
