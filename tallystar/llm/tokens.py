"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tallystar.llm.arrays import sizes_to_offsets, flatten_to_bytes, concat_ranges
from tallystar.llm.batches import ColumnBatch, map_text_partitions
from tallystar.llm.documents import select_texts
from tallystar.llm.words import TokenizedTexts

# Maximum number of distinct words whose token ids are cached per task.
WORD_CACHE_SIZE = 600_000

# Uncached words are encoded in batches, joined by this separator so their ids can be split again.
_WORD_SEPARATOR = "^"
_WORDS_PER_CALL = 200

# A plain word is a run of these Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '!"#$%&()*+,./:;=?@'

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    id_type: str = "<u4",
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result every ``max_length`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` offset in its document,
    its ``length`` and its ``ids`` as the bytes of a numpy array of ``id_type``. A null or empty text
    yields one piece containing only ``eos_id``. The tokenizer file, in the ``tokenizers`` library
    format, is read on the driver and broadcast to the executors.

    Use ``by_word`` only with tokenizers that drop whitespace and never merge across it. Each task
    then encodes a distinct word only once, which produces the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if (
        max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, eos_id)
        > np.iinfo(id_type).max
    ):
        raise ValueError(f"the ids of this tokenizer do not fit {id_type}")
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        encoder = None
        for chunk in chunks:
            encoder = encoder or (_CachedWordEncoder if by_word else _TextEncoder)(
                broadcast_json.value, id_type
            )
            ids, offsets = encoder.encode(chunk["text"])
            yield _split_into_pieces(
                chunk,
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_length,
            )

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return map_text_partitions(texts, tokenize_partition, _PIECE_SCHEMA)


def _split_into_pieces(
    chunk: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> ColumnBatch:
    counts = -(-doc_lengths // max_length)
    rows = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(doc_lengths[rows] - piece_indices * max_length, max_length)
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "piece": piece_indices,
        "start": piece_indices * max_length,
        "length": lengths,
        "ids": [
            ids[start:end].tobytes()
            for start, end in itertools.pairwise(sizes_to_offsets(lengths))
        ],
    }


class _TextEncoder:
    """Encodes whole texts."""

    def __init__(self, tokenizer_json: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = np.dtype(id_type)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and their offsets."""
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(encoded), sizes_to_offsets([len(ids) for ids in encoded])

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self._id_type)


class _CachedWordEncoder(_TextEncoder):
    """Encodes distinct words and assembles each text from the cached token ids.

    Normalisation and pre-tokenization dominate a tokenizer's run time. If a probe shows that, for
    plain words, they only lowercase, normalise each letter and split off punctuation, those steps
    are applied in bulk and the tokenizer's model is called directly.
    """

    def __init__(self, tokenizer_json: str, id_type: str):
        super().__init__(tokenizer_json, id_type)
        self._known: dict[str, bytes] = {}
        self._divider_ids = self._ids(_WORD_SEPARATOR)
        self._respelling = {
            ord(letter): "".join(self._split(letter)) for letter in _LETTERS
        }
        probe = _LETTERS + _PUNCTUATION
        expected = [_LETTERS.lower().translate(self._respelling), _PUNCTUATION]
        self._knows_plain_words = self._split(f"{probe} {probe}") == expected * 2

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.split(texts)
        is_plain = pc.match_substring_regex(
            words.vocabulary, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        is_plain = pc.and_(is_plain, self._knows_plain_words)
        plain_words = pc.utf8_lower(pc.if_else(is_plain, words.vocabulary, ""))
        stem_ids = self._recall(
            pc.ascii_rtrim(plain_words, _PUNCTUATION), self._encode_stems
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(plain_words, _LETTERS), words.vocabulary
        )
        encoded = pc.binary_join_element_wise(
            stem_ids, self._recall(remainders, self._encode_words), b""
        )

        data, word_offsets = flatten_to_bytes(
            encoded.cast(pa.large_binary()).take(words.codes)
        )
        return (
            data.view(self._id_type),
            word_offsets[words.bounds] // self._id_type.itemsize,
        )

    def _recall(
        self, words: pa.Array, encode_fn: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return each word's token ids as bytes, calling ``encode_fn`` only for cache misses."""
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch = misses[start : start + _WORDS_PER_CALL]
            encoded[batch] = np.fromiter(
                encode_fn(distinct_words[batch].tolist()), object
            )
        to_cache = misses[: WORD_CACHE_SIZE - len(self._known)]
        self._known.update(zip(distinct_words[to_cache], encoded[to_cache]))
        return pa.array(encoded, pa.binary()).take(dict_array.indices)

    def _split(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into the inputs of the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for stem in " ".join(stems).translate(self._respelling).split(" "):
            ids += [token.id for token in tokenize(stem)]
            offsets.append(len(ids))
        data = np.array(ids, self._id_type).tobytes()
        itemsize = self._id_type.itemsize
        return [
            data[start * itemsize : end * itemsize]
            for start, end in itertools.pairwise(offsets)
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = self._ids(f" {_WORD_SEPARATOR} ".join(words))
        if len(words) == 1:
            return [ids.tobytes()]
        separator_indices = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(separator_indices) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        data, itemsize = ids.tobytes(), ids.itemsize
        boundaries = [-itemsize, *(separator_indices * itemsize).tolist(), len(data)]
        return [
            data[left + itemsize : right]
            for left, right in itertools.pairwise(boundaries)
        ]
