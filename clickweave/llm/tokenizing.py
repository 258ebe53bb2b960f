"""Encode texts as token ids using a ``tokenizers`` file. Ids are packed into binary values as little-endian uint32."""

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickweave.llm.batches import (
    to_binary_array,
    byte_view,
    chunk_ranges,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

# Per-worker size limit for cached words and token ids. Once exceeded, the least frequently used half is evicted.
CACHE_BYTES = 32 << 20

_ENCODED_AT_ONCE = 1 << 14


def _byte_class(*byte_groups: range | bytes) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in byte_groups for byte in group])


_LETTERS = _byte_class(range(0x41, 0x5B), range(0x61, 0x7B))
_ENDS_WORD = _byte_class(range(0x80)) & ~_LETTERS
# Possible leading bytes of a UTF-8 whitespace character.
_MAYBE_SPACE = _byte_class(range(0x21), b"\xc2\xe1\xe2\xe3")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder`` (default ``$TOKENIZER_DIR``). Executors must see the same path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> "Encoder":
    """Load an encoder from a tokenizer file, caching it across the tasks of a Python worker."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """Encodes whole texts without adding special tokens. Special-token strings in the input are treated as plain text.

    A plain byte-level tokenizer never merges across the start of a word or the end of its letters. For such tokenizers,
    texts are split at these boundaries and only uncached segments are passed to the library.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        self.id_count = tokenizer.get_vocab_size()
        self._splits_at_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as flattened token ids and per-text offsets, appending ``end_id`` to each if given."""
        data, offsets = byte_view(texts)
        if self._splits_at_words:
            boundaries = _word_boundaries(data, offsets)
            words = to_binary_array(data, boundaries).dictionary_encode()
            ids, id_offsets = byte_view(
                self._recall(words.dictionary).take(words.indices)
            )
            id_offsets = id_offsets[boundaries.searchsorted(offsets)]
        else:
            ids, id_offsets = byte_view(self._encode_each(texts))
        ids = ids.view(ID_TYPE)
        id_offsets = id_offsets // ID_TYPE.itemsize
        if end_id is None:
            return ids, id_offsets
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            frequent = np.sort(
                self._uses.argsort(kind="stable")[(len(self._uses) + 1) // 2 :]
            )
            self._words, self._ids, self._uses = (
                self._words.take(frequent),
                self._ids.take(frequent),
                self._uses[frequent],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids, lengths = [], []
        for start, end in chunk_ranges(byte_view(texts)[1], _ENCODED_AT_ONCE):
            chunk = (
                texts[start:end]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return to_binary_array(np.array(ids, ID_TYPE), lengths_to_offsets(lengths))


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: between texts, before a word's leading space, and after ASCII letters."""
    is_letter, ends_word, maybe_space = (
        np.frombuffer(data.tobytes().translate(table.tobytes()), bool)
        for table in (_LETTERS, _ENDS_WORD, _MAYBE_SPACE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ends_word[1:]
    is_boundary[:-2] |= (data[:-1] == 0x20) & ~maybe_space[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
