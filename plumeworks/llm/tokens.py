"""Encode a task's texts as token IDs using a `tokenizers` file."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

TOKEN_ID = np.dtype("<u4")

_MAX_KNOWN_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_TEXTS_PER_STEP = 64
# Lookup tables indexed by byte. "|" is excluded from punctuation because special tokens contain it.
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_lowercase.encode()))
_IS_PUNCTUATION = np.isin(
    np.arange(256), list(string.punctuation.replace("|", "").encode())
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file readable by every executor, and the end-of-document token ID.

    Set `by_word` for a BPE model with end-of-word suffixes whose tokenizer lowercases, discards
    whitespace and splits letters from punctuation. A text's token IDs are then the concatenation
    of its words' IDs, and each distinct word is encoded only once per task.
    """

    path: str
    end_id: int
    by_word: bool = False


class Encoder:
    """Document encoder backed by the tokenizer loaded from a `Vocabulary`."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lexicon = _WordTokenCache(self._tokenizer) if vocabulary.by_word else None
        self._end = np.array([vocabulary.end_id], TOKEN_ID)

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token IDs plus the end-of-document ID, treating null text as empty."""
        texts = pc.fill_null(texts, "")
        full_text_ids = (_encode(self._tokenizer, text.as_py()) for text in texts)
        for ids in self._lexicon.encode(texts) if self._lexicon else full_text_ids:
            yield np.concatenate([ids, self._end])


class _WordTokenCache:
    """Per-task cache mapping words to their token IDs."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # No word is encoded twice, so the model's own cache would only add overhead.
        tokenizer.model._resize_cache(0)
        # Words containing only a-z need no normalisation and are passed directly to the model.
        self._bare_tokenizer = Tokenizer(tokenizer.model)
        self._bare_tokenizer.pre_tokenizer = WhitespaceSplit()
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._is_word_end = np.zeros(max(vocab.values()) + 1, bool)
        self._is_word_end[
            [vocab[token] for token in vocab if token.endswith(suffix)]
        ] = True
        self._forget_words()

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        # The word at index w has `_lengths[w]` token IDs in `_ids`, starting at `_starts[w]`.
        self._ids = np.empty(0, TOKEN_ID)
        self._starts = self._lengths = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token IDs by concatenating the cached IDs of its words."""
        batch_starts = range(0, len(texts), _TEXTS_PER_STEP)
        batches = [
            _split_words(texts.slice(batch_start, _TEXTS_PER_STEP))
            for batch_start in batch_starts
        ]
        word_indices = self._number_words([batch.values for batch in batches])
        for batch in batches:
            batch_indices = word_indices[: len(batch.values)].to_numpy()
            word_indices = word_indices[len(batch.values) :]
            lengths = self._lengths.take(batch_indices)
            output_offsets = np.concatenate([[0], np.cumsum(lengths)])
            shifts = np.repeat(
                self._starts.take(batch_indices) - output_offsets[:-1], lengths
            )
            ids = self._ids.take(shifts + np.arange(len(shifts)))
            yield from (
                ids[start:end] for start, end in pairwise(output_offsets[batch.offsets])
            )

    def _number_words(self, words: list[pa.Array]) -> pa.ChunkedArray:
        """Return each word's cache index, encoding and caching any new words."""
        if len(self._words) > _MAX_KNOWN_WORDS:
            self._forget_words()
        n_cached = len(self._words)
        encoded_chunks = (
            pa.chunked_array([self._words, *words]).dictionary_encode().chunks
        )
        self._words = encoded_chunks[-1].dictionary if encoded_chunks else self._words
        self._learn(self._words[n_cached:])
        indices = pa.chunked_array(
            [chunk.indices for chunk in encoded_chunks], pa.int32()
        )
        return indices[n_cached:]

    def _learn(self, words: pa.Array) -> None:
        is_ascii_alpha, is_alpha = (
            predicate(words).to_numpy(zero_copy_only=False)
            for predicate in (pc.ascii_is_alpha, pc.utf8_is_alpha)
        )
        strategies = [
            (is_ascii_alpha, partial(self._encode_together, self._bare_tokenizer)),
            (
                is_alpha & ~is_ascii_alpha,
                partial(self._encode_together, self._tokenizer),
            ),
            (~is_alpha, self._encode_apart),
        ]
        starts, lengths = np.empty((2, len(words)), np.int32)
        id_chunks, n_ids = [self._ids], len(self._ids)
        for mask, encode in strategies:
            indices = np.flatnonzero(mask)
            for batch_start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[batch_start : batch_start + _WORDS_PER_CALL]
                new_ids, ends = encode(
                    words.take(batch_indices).to_numpy(zero_copy_only=False).tolist()
                )
                lengths[batch_indices] = np.diff(ends, prepend=0)
                starts[batch_indices] = n_ids + ends - lengths[batch_indices]
                id_chunks.append(new_ids)
                n_ids += len(new_ids)
        self._ids = np.concatenate(id_chunks)
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def _encode_together(
        self, tokenizer: Tokenizer, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one string, using `_encode_apart` if the word boundary count differs."""
        ids = _encode(tokenizer, " ".join(words))
        ends = np.flatnonzero(self._is_word_end[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._encode_apart(words)

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words individually and return their concatenated token IDs and end offsets."""
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        return ids, np.cumsum([len(encoding) for encoding in encodings])


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_ID)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, separate them from trailing punctuation and split on whitespace."""
    _, offsets, data = pc.ascii_lower(texts.cast(pa.string())).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    punctuation_positions = np.flatnonzero(_IS_PUNCTUATION.take(data[1:])) + 1
    split_positions = punctuation_positions[_IS_LETTER[data[punctuation_positions - 1]]]
    shifted_offsets = (offsets + np.searchsorted(split_positions, offsets)).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(shifted_offsets),
        pa.py_buffer(np.insert(data, split_positions, ord(" "))),
    ]
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.string(), len(texts), buffers)
    )
