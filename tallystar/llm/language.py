"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character n-grams, and its membership in each
language's lexicon of frequent words. Corpora only have document-level labels, so code-switched
training text is synthesised by concatenating short excerpts of documents in different languages.
"""

from __future__ import annotations

import functools
import random
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from tallystar.llm.arrays import (
    sizes_to_offsets,
    flatten_to_bytes,
    odd_multipliers,
    offsets_to_segment_ids,
    sorted_unique,
)
from tallystar.llm.batches import ColumnBatch, map_text_chunks
from tallystar.llm.crf import LinearChainCRF, SparseFeatures
from tallystar.llm.documents import (
    join_findings,
    deduplicate_by_doc_id,
    text_or_empty,
    exclude_documents,
)
from tallystar.llm.words import TokenizedTexts
from tallystar.operators.groups import top_n_per_group
from tallystar.operators.joins import lookup
from tallystar.sources.scratch import scratch_scope

UNDETERMINED = "und"

LEXICON_WORDS = 200
EXCERPT_WORDS = 12
EXCERPTS_PER_DOCUMENT = 4
SAMPLED_LETTERS = 64

_EXCERPTS_PER_SEQUENCE = 3
_MAX_NGRAM_SIZE = 3
_AFFIX_SIZES = (3, 4)
_HASH_BITS = 17

# Each word has dozens of features, so distinct words are scored in batches to bound memory.
_SCORING_BATCH_SIZE = 4096

# Forward-backward stores several values per word and language, so chunks are smaller than usual.
_CHUNK_BYTES = 1 << 20

_PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, "
    "segments array<struct<lang: string, first_word: int, n_words: int>>"
)


class LanguageModel(NamedTuple):
    """A trained model: its ``languages``, one lexicon per language, and the CRF."""

    languages: list[str]
    lexicons: list[list[str]]
    chain: LinearChainCRF | None


def fit_language_model(
    docs: DataFrame, documents_per_language: int = 500
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring documents with no language or no letters.

    The training sample is bounded: ``documents_per_language`` documents are selected by hash, and
    each contributes up to ``EXCERPTS_PER_DOCUMENT`` random excerpts of ``EXCERPT_WORDS`` words.
    Words are truncated to ``SAMPLED_LETTERS`` characters.
    """
    labelled = deduplicate_by_doc_id(docs).filter("lang IS NOT NULL")
    with scratch_scope():
        sampled_labels = _sample_documents(
            labelled.select("doc_id", "lang"), documents_per_language
        )
        sampled_docs = join_findings(
            labelled.select("doc_id", _valid_utf8_text()), sampled_labels, "inner"
        )
        excerpt_rows = map_text_chunks(
            sampled_docs, _sample_excerpts, "lang string, words array<string>"
        ).collect()
    excerpts = sorted(map(tuple, excerpt_rows))
    if not excerpts:
        return LanguageModel([], [], None)

    frequencies = {lang: Counter() for lang, _ in excerpts}
    for lang, excerpt in excerpts:
        frequencies[lang].update(excerpt)
    languages = list(frequencies)
    lexicons = [
        list(dict(counts.most_common(LEXICON_WORDS))) for counts in frequencies.values()
    ]

    random.Random(0).shuffle(excerpts)
    words = TokenizedTexts.of_lists(pa.array([excerpt for _, excerpt in excerpts]))
    labels = np.repeat([languages.index(lang) for lang, _ in excerpts], words.counts)
    sequence_offsets = np.append(
        words.bounds[:-1:_EXCERPTS_PER_SEQUENCE], words.bounds[-1]
    )
    shape = len(languages), (1 << _HASH_BITS) + len(languages)
    crf = LinearChainCRF.fit(
        _extract_features(words.vocabulary, lexicons),
        words.codes,
        sequence_offsets,
        labels,
        shape,
    )
    return LanguageModel(languages, lexicons, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each word from the text alone, including duplicate and null ids.

    Returns ``doc_id``; ``lang_pred``, the language with the highest expected word count (ties are
    broken alphabetically); ``score``, its expected fraction of the words; and ``segments``, runs of
    words with the same most likely language. Only words containing a letter are counted. A text
    that is null or has no letters gets ``und`` with score 0, as does every text if the model is
    empty.
    """
    texts = docs.select(col("doc_id").cast("bigint"), _valid_utf8_text())
    return map_text_chunks(
        texts,
        lambda chunk: _predict_chunk(chunk, model),
        _PREDICTION_SCHEMA,
        _CHUNK_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents whose main language is in ``languages`` (None for any), with all columns.

    Documents with a null text, no letters or a score below ``min_score`` are dropped. An empty
    model drops only the texts with no letters.
    """
    if not model.languages:
        return deduplicate_by_doc_id(docs).filter(col("text").rlike(r"\p{L}"))
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted = (
        is_target_language
        & (col("lang_pred") != UNDETERMINED)
        & (col("score") >= min_score)
    )
    return exclude_documents(
        docs,
        identify_languages(deduplicate_by_doc_id(docs), model).filter(~is_accepted),
    )


def _sample_documents(labels: DataFrame, per_language: int) -> DataFrame:
    """Sample up to ``per_language`` documents of each language by hash.

    Each language is first downsampled to about twice that size, so no task sorts a whole language.
    """
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    with_counts = lookup(labels, labels.groupBy("lang").count(), ["lang"], "inner")
    downsampled = with_counts.filter(
        uniform_hash * col("count") <= 2 * per_language + 20
    ).drop("count")
    return top_n_per_group(
        downsampled, ["lang"], [uniform_hash, "doc_id"], per_language
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.folded(texts, r"\p{L}")


def _sample_excerpts(chunk: pa.RecordBatch) -> ColumnBatch:
    words = _tokenize_words(chunk["text"])
    langs = []
    excerpts = []
    truncated_words = pc.utf8_slice_codeunits(words.vocabulary, 0, SAMPLED_LETTERS)
    for lang, text, offset, count in zip(
        chunk["lang"], chunk["text"], words.bounds, words.counts
    ):
        codes = words.codes[offset : offset + count]
        starts = range(0, count, EXCERPT_WORDS)
        rng = random.Random(xxhash.xxh3_64_intdigest(text.as_buffer()))
        for start in rng.sample(starts, min(EXCERPTS_PER_DOCUMENT, len(starts))):
            langs.append(lang.as_py())
            excerpts.append(
                truncated_words.take(codes[start : start + EXCERPT_WORDS]).to_pylist()
            )
    return {"lang": langs, "words": excerpts}


def _extract_features(
    vocabulary: pa.Array, lexicons: list[list[str]]
) -> SparseFeatures:
    """Extract hashed n-grams and affixes of each space-padded word, and one feature per lexicon."""
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    utf32_bytes = flatten_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
    offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    char_word_ids = offsets_to_segment_ids(offsets)
    remaining_chars = offsets[char_word_ids + 1] - np.arange(len(code_points))

    word_ids, feature_ids, ngram_hashes, [multiplier] = (
        [],
        [],
        np.zeros_like(code_points),
        odd_multipliers(1),
    )
    for size in range(1, max(_AFFIX_SIZES) + 2):
        ngram_hashes = (ngram_hashes + np.roll(code_points, 1 - size)) * multiplier
        if size <= _MAX_NGRAM_SIZE:
            starts = np.flatnonzero(remaining_chars >= size)
        else:
            long_words = np.flatnonzero(np.diff(offsets) > size)
            starts = np.concatenate(
                [offsets[long_words], offsets[long_words + 1] - size]
            )
        word_ids.append(char_word_ids[starts])
        feature_ids.append((ngram_hashes[starts] >> (64 - _HASH_BITS)).view(np.int64))
    for index, lexicon in enumerate(lexicons):
        in_lexicon = pc.is_in(vocabulary, pa.array(lexicon, vocabulary.type))
        word_ids.append(pc.indices_nonzero(in_lexicon).to_numpy().view(np.int64))
        feature_ids.append(np.full(len(word_ids[-1]), (1 << _HASH_BITS) + index))
    return SparseFeatures(
        np.concatenate(word_ids), np.concatenate(feature_ids), len(vocabulary)
    )


def _predict_chunk(chunk: pa.RecordBatch, model: LanguageModel) -> ColumnBatch:
    words = _tokenize_words(chunk["text"])
    if model.chain is None or not len(words.codes):
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "segments": []}
        return {"doc_id": chunk["doc_id"]} | {
            k: [v] * len(chunk) for k, v in defaults.items()
        }

    scores = []
    for start in range(0, len(words.vocabulary), _SCORING_BATCH_SIZE):
        features = _extract_features(
            words.vocabulary.slice(start, _SCORING_BATCH_SIZE), model.lexicons
        )
        scores.append(features.scores(model.chain.weights))
    marginals, _ = model.chain.expectations(
        np.concatenate(scores), words.codes, words.bounds
    )
    lang_fractions = words.totals(marginals) / np.maximum(words.counts, 1)[:, None]
    lang_names = pa.array([*model.languages, UNDETERMINED])
    return {
        "doc_id": chunk["doc_id"],
        "lang_pred": lang_names.take(
            np.where(words.counts, lang_fractions.argmax(axis=1), len(lang_names) - 1)
        ),
        "score": np.minimum(lang_fractions.max(axis=1), 1.0),
        "segments": _build_segments(marginals.argmax(axis=1), words.bounds, lang_names),
    }


def _build_segments(
    labels: np.ndarray, offsets: np.ndarray, lang_names: pa.Array
) -> pa.ListArray:
    boundaries = sorted_unique(
        np.concatenate([offsets, np.flatnonzero(np.diff(labels)) + 1])
    )
    starts = boundaries[:-1]
    list_offsets = np.searchsorted(boundaries, offsets)
    to_int32 = functools.partial(pa.array, type=pa.int32())
    fields = {
        "lang": lang_names.take(labels[starts]),
        "first_word": to_int32(starts - offsets[offsets_to_segment_ids(list_offsets)]),
        "n_words": to_int32(np.diff(boundaries)),
    }
    segments = pa.StructArray.from_arrays(fields.values(), list(fields))
    return pa.ListArray.from_arrays(to_int32(list_offsets), segments)
