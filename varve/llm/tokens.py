"""Tokenization with a word-level cache, so repeated words are not tokenized again."""

import os
import string
from functools import cache, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from varve.llm.words import between_spaces

# Size limit of each worker's cache of words and token ids. Exceeding it clears the cache.
MEMORY_BYTES = 48 * 2**20

_WORDS_PER_CALL = 4096
_IDS = pa.list_(pa.uint32())

# A byte-level tokenizer always splits before these whitespace characters unless they follow other
# whitespace, and before these punctuation marks when they follow a letter or digit.
_WHITESPACE = b" \n"
_PUNCTUATION = b".,;:!?"


class WordwiseTokenizer:
    """A caching tokenizer whose ids match ``tokenizers`` with ``add_special_tokens=False``.

    Byte-level tokens never cross word boundaries, so a text's ids are the concatenated ids of its
    words. For any other kind of tokenizer, each text is treated as a single word.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_on_word_boundaries(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        words, word_offsets = self._split(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _split(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Return a zero-copy view of the texts as words, and each text's first word index."""
        _, offsets, data = texts.buffers()
        text_starts = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        content = np.frombuffer(data or b"", np.uint8)[text_starts[0] : text_starts[-1]]
        text_starts = text_starts - text_starts[0]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_starts] = True
        if self._cuts_words:
            is_boundary[_find_word_boundaries(content)] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, content))
        )
        return words, np.searchsorted(bounds, text_starts)

    def _ids_of(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        # Build the hash table on the requested words (the small side) and probe it with the cache.
        request_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[request_idx[request_idx >= 0]] = np.flatnonzero(request_idx >= 0)

        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = map(self._tokenize, batched(new_words.to_pylist(), _WORDS_PER_CALL))
        self._ids, self._words = (
            pa.concat_arrays([self._ids, *new_ids]),
            pa.concat_arrays([self._words, new_words]),
        )
        return self._ids.take(cache_idx)

    def _tokenize(self, words: tuple[str, ...]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _IDS)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _IDS)


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordwiseTokenizer:
    """Return the per-process tokenizer, which is reused across tasks along with its word cache."""
    return WordwiseTokenizer(definition)


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or set(token.content.encode()) & set(_WHITESPACE + _PUNCTUATION)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(_isin_bytes(content[2:], _WHITESPACE)) + 2
    prev_bytes = content[spaces - 2].astype(np.uint16) << 8 | content[spaces - 1]
    punct = np.flatnonzero(_isin_bytes(content[1:], _PUNCTUATION)) + 1
    follows_word = _isin_bytes(
        content[punct - 1], (string.ascii_letters + string.digits).encode()
    )
    return np.concatenate(
        [spaces[~_whitespace_suffix_table()[prev_bytes]], punct[follows_word]]
    )


def _isin_bytes(content: np.ndarray, characters: bytes) -> np.ndarray:
    """Test membership with ``bytes.translate``; NumPy indexing would widen each byte to 64 bits."""
    table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(content.tobytes().translate(table), bool)


@cache
def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for code_point in np.flatnonzero(between_spaces() == 0):
        *leading, last = chr(code_point).encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table.ravel()
