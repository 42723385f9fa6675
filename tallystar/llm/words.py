"""Dictionary-encoded words for a chunk of texts, so per-word work runs once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallystar.llm.arrays import sizes_to_offsets

LETTERS_AND_DIGITS = r"\p{L}\p{N}"


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split non-null texts on ASCII whitespace (space, and tab through carriage return)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def folded(
        cls, texts: pa.Array, allowed_chars: str = LETTERS_AND_DIGITS
    ) -> TokenizedTexts:
        """Split non-null texts on Unicode whitespace and normalise the words with ``fold``."""
        return cls.of_lists(pc.utf8_split_whitespace(texts)).fold(allowed_chars)

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build an instance from texts already split into words, dropping empty words."""
        encoded = word_lists.flatten().dictionary_encode()
        offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        return _drop_empty_words(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def fold(self, allowed_chars: str = LETTERS_AND_DIGITS) -> TokenizedTexts:
        """Lowercase words, keep only the ``allowed_chars`` regex classes and drop words left empty."""
        lowercased = pc.utf8_lower(self.vocabulary)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
        stripped = pc.replace_substring_regex(
            lowercased.filter(has_non_alpha), f"[^{allowed_chars}]+", ""
        )
        encoded = pc.replace_with_mask(
            lowercased, has_non_alpha, stripped
        ).dictionary_encode()
        return _drop_empty_words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return vocab_hashes[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one entry or row per word occurrence."""
        sums = np.zeros((len(self.counts), *values.shape[1:]))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return sums


def _drop_empty_words(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    empty_indices = np.flatnonzero(codes == vocabulary.index("").as_py())
    return TokenizedTexts(
        vocabulary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )
