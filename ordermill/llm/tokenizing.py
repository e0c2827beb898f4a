"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ordermill.llm.texts import cache_per_worker, or_empty, use_small_batches

# Size of each worker's token id cache, in bytes of cached words. The oldest are evicted first.
REMEMBERED_BYTES = 4 * 1024**2

# Possible leading bytes of a UTF-8 whitespace character.
_WHITE_SPACE_STARTS = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_DELIMITERS = ".,!?;:\n"
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS.encode()))
_WORDS_PER_CALL = 256
_ID_LIST = pa.large_list(pa.uint32())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    *,
    narrow: bool = False,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`) into `doc_id`, `piece`, `start`, `length` and `ids`.

    `eos_id` is appended to each document. Only documents longer than `max_length` are split; the
    first piece may be shorter and the rest are full length. `ids` holds little-endian uint32
    values. The tokenizer file is read on the driver and broadcast to the executors.

    With `narrow`, each piece uses the smallest byte width that fits its largest id. Use this
    format for storage and shuffles, and `widen_token_ids` to convert back to uint32.

    Null or empty text produces one piece containing only `eos_id`. Duplicate rows and rows with
    null ids are processed normally. Other columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    tokenizer_bc = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    get_encoder = cache_per_worker(
        spark, lambda: _Encoder(Tokenizer.from_buffer(tokenizer_bc.value))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = get_encoder().encode(batch["text"].cast(pa.large_string()))
            yield _build_piece_batch(
                batch["doc_id"], encoded, eos_id, max_length, narrow
            )
        pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(
        "doc_id", F.make_valid_utf8(or_empty("text")).alias("text")
    ).mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def widen_token_ids(ids: Column | str, length: Column | str) -> Column:
    """Convert a piece's narrow `ids` to little-endian uint32, given its token count `length`."""

    @F.arrow_udf("binary")
    def widen_ids(pieces: pa.Array, token_counts: pa.Array) -> pa.Array:
        data, byte_offsets = _to_byte_buffers(pieces.cast(pa.large_binary()))
        lengths = token_counts.to_numpy()
        wide_bytes = np.zeros(lengths.sum(), "<u4").view(np.uint8)
        wide_bytes[_low_byte_mask(np.diff(byte_offsets) // lengths, lengths)] = data
        return _to_binary_array(wide_bytes, 4 * lengths)

    return widen_ids(ids, length)


class _Encoder:
    """Batch text encoder with a word-level cache.

    A byte-level tokenizer always starts a new token at a space before a non-whitespace character
    and at a delimiter after a letter. Splitting there and encoding only uncached words produces
    the same ids much faster.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_bytes = _token_bytes(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        unsafe = [
            *_WHITE_SPACE_STARTS,
            *(token.content.encode()[0] for token in added_tokens),
        ]
        self._begins_word = ~np.isin(np.arange(256), unsafe)
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _ID_LIST)

    def encode(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        """Return the token ids of each text."""
        if self._token_bytes is None:
            return pa.array([self._ids_of(text) for text in texts], _ID_LIST)
        data, byte_offsets = _to_byte_buffers(texts)
        splits = self._word_starts(data)
        # A trailing space must not start a word in the next text.
        splits[byte_offsets - 1] = False
        delimiter_idx = 1 + np.flatnonzero(_IS_DELIMITER[data[1:]])
        splits[delimiter_idx] = _IS_LETTER[data[delimiter_idx - 1]]
        splits[byte_offsets] = True
        splits = np.flatnonzero(splits)
        words = _to_string_array(data, splits).dictionary_encode()
        ids_by_word = self._look_up(words.dictionary).take(words.indices)
        offsets = ids_by_word.offsets.take(np.searchsorted(splits, byte_offsets))
        return pa.LargeListArray.from_arrays(offsets, ids_by_word.values)

    def _look_up(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Return token ids for distinct `words`, caching new words and evicting the oldest."""
        cache_hits = pc.index_in(self._known_words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[cache_hits.drop_null()] = np.flatnonzero(cache_hits.is_valid())
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        cached_words = pa.concat_arrays([self._known_words, new_words])
        _, byte_offsets = _to_byte_buffers(cached_words)
        num_evicted = int(
            np.searchsorted(byte_offsets, byte_offsets[-1] - REMEMBERED_BYTES)
        )
        self._known_words, self._known_ids = (
            cached_words[num_evicted:],
            ids[num_evicted:],
        )
        return ids.take(cache_idx)

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, byte_offsets = _to_byte_buffers(words)
        is_chunk_start = ~self._word_starts(data)[byte_offsets]
        is_chunk_start[:-1] |= np.diff(byte_offsets) == 1
        is_chunk_start[::_WORDS_PER_CALL] = True
        encoded_chunks = map(
            self._ids_of, _to_string_array(data, byte_offsets[is_chunk_start])
        )
        ids = np.concatenate([np.empty(0, np.uint32), *encoded_chunks])
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _ids_of(self, text: pa.Scalar) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.as_py()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts over all byte offsets, including the end offset.

        A space starts a word unless the next byte could begin whitespace or a special token.
        """
        is_word_start = np.zeros(data.size + 1, bool)
        space_idx = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[space_idx] = self._begins_word[data[space_idx + 1]]
        return is_word_start


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if the tokenizer is not plain byte-level."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
        or any(
            set(token.content) & {" ", *_DELIMITERS} for token in added_tokens.values()
        )
    ):
        return None
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _to_byte_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the strings' concatenated bytes and their zero-based offsets."""
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(offsets.size - 1, *buffers)


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), sizes.size, buffers).cast(
        pa.binary()
    )


def _low_byte_mask(widths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask selecting the low bytes of each uint32 id, up to its piece's byte width."""
    return np.repeat(np.arange(4) < widths[:, None], lengths, axis=0).ravel()


def _narrow_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split uint32 ids into pieces, dropping high bytes that are zero for every id in a piece."""
    max_ids = np.maximum.reduceat(ids, np.cumsum(lengths) - lengths)
    widths = 1 + np.digitize(max_ids, [2**8, 2**16, 2**24])
    return _to_binary_array(
        ids.view(np.uint8)[_low_byte_mask(widths, lengths)], widths * lengths
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, eos_id: int, max_length: int, narrow: bool
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(doc_lengths.size), piece_counts)
    remaining_pieces = np.cumsum(piece_counts)[doc_idx] - 1 - np.arange(doc_idx.size)
    end = doc_lengths[doc_idx] - remaining_pieces * max_length
    start = np.maximum(end - max_length, 0)
    lengths = end - start
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": (piece_counts[doc_idx] - 1 - remaining_pieces).astype(np.int32),
            "start": start,
            "length": lengths,
            "ids": (
                _narrow_token_ids(ids, lengths)
                if narrow
                else _to_binary_array(ids, 4 * lengths)
            ),
        }
    )
