"""Language identification using error-correcting output codes.

Each language has a codeword. One naive Bayes classifier over byte n-grams predicts each bit, and a
text is assigned the language with the nearest codeword, which tolerates a few bit errors
(Dietterich and Bakiri, 1995). The distance is a loss that weights each bit by its accuracy for that
language (Escalera, Pujol and Radeva, "Loss-Weighted Decoding for Error-Correcting Output Coding",
2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tocsin.llm.arrays import to_list_array
from tocsin.llm.batches import Batches, batch_udf, map_batches
from tocsin.llm.texts import text_or_empty
from tocsin.scratch import materialize

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# Each byte bigram has its own bucket. Longer n-grams are hashed into a second range of equal size.
_N_BYTE_PAIRS = 1 << 16
_N_BUCKETS = 2 * _N_BYTE_PAIRS
_BLOCK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Add this fraction of the mean distribution to each class to bound an n-gram's log-likelihood ratio.
_SMOOTHING = 0.02
# Overlapping n-grams are highly correlated, so their votes are discounted.
_EVIDENCE_PER_VOTE = 0.5
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def _iter_ngram_buckets(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte bigrams and 2- to 4-gram buckets for each block of the normalized text."""
    words = text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    for start in range(0, len(data), _BLOCK_BYTES):
        block = data[start : start + _BLOCK_BYTES + 3].astype(np.uint32)
        bigrams = block[:-1] << 8 | block[1:]
        trigrams = bigrams[:-1] << 8 | block[2:]
        fourgrams = trigrams[:-1] << 8 | block[3:]
        hashed = (
            np.concatenate([trigrams[:_BLOCK_BYTES], fourgrams]) * _HASH_MULTIPLIER
            >> 16
        )
        yield bigrams[:_BLOCK_BYTES], np.concatenate(
            [bigrams[:_BLOCK_BYTES], _N_BYTE_PAIRS + hashed]
        )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language and one column per binary split.

    Small language sets use an exhaustive code. Larger ones use the best-separated of many random
    codes with balanced splits, 10 log2(n) bits long.
    """
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return ((splits >> np.arange(n_languages)[:, None]) & 1) * 2 - 1
    n_bits = round(10 * np.log2(n_languages))
    balanced_splits = np.tile((np.arange(n_languages) % 2 * 2 - 1)[:, None], n_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: its ``code`` matrix, per-bit n-gram ``votes`` and decoding weights."""

    languages: list[str]
    code: np.ndarray
    votes: np.ndarray
    is_known_pair: np.ndarray
    bit_weights: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return the log odds that each bit is +1.

        Margins scale with the square root of the text length and with the fraction of its byte
        bigrams seen in training, so an unseen script contributes no evidence.
        """
        vote_sum = np.zeros(self.code.shape[1])
        n_bigrams = 0
        n_known = 0
        for bigrams, buckets in _iter_ngram_buckets(text):
            vote_sum += np.ones(len(buckets), np.float32) @ self.votes.take(
                buckets, axis=0
            )
            n_bigrams += len(bigrams)
            n_known += np.count_nonzero(self.is_known_pair.take(bigrams))
        return vote_sum * _EVIDENCE_PER_VOTE * n_known / max(n_bigrams, 1) ** 1.5

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the nearest codeword's language, its score, and its lead over the runner-up.

        The score is the weighted geometric mean of the codeword's bit probabilities.
        """
        losses = (self.bit_weights * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        second_best, best = np.sort(np.append(np.exp(-losses), 0))[-2:]
        return self.languages[losses.argmin()], float(best), float(best - second_best)


def _sample_training_texts(
    labelled_df: DataFrame, texts_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and a hash sample of about ``texts_per_language`` distinct texts each."""
    language_counts = (
        labelled_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(f"a model can hold at most {_MAX_LANGUAGES} languages")
    fractions = {
        language: texts_per_language / count
        for language, count in sorted(language_counts)
    }
    label = array_position(lit(list(fractions)).cast("array<string>"), col("lang")) - 1
    fraction = get(lit(list(fractions.values())).cast("array<double>"), "label")
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    sample_df = labelled_df.select(label.cast("int").alias("label"), "text").filter(
        uniform_hash < fraction
    )
    return list(fractions), materialize(sample_df.distinct(), "language-sample")


def _count_ngrams(sample_df: DataFrame, n_languages: int) -> np.ndarray:
    """Count n-gram occurrences by language and bucket."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((n_languages, _N_BUCKETS), np.int64)
        for batch in batches:
            for label, text in zip(
                batch["label"].to_pylist(), batch["text"].to_pylist()
            ):
                for _, buckets in _iter_ngram_buckets(text):
                    np.add.at(counts[label], buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    partial_counts = map_batches(sample_df, count_partition, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((n_languages, _N_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_votes(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood ratio for each bucket and bit. Unseen buckets get 0."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothing = _SMOOTHING * (
        frequencies.sum(axis=0) / max(len(code), 1) + 1 / _N_BUCKETS
    )

    def compute_log_likelihoods(class_mask: np.ndarray) -> np.ndarray:
        return np.log(
            frequencies.T @ (class_mask / class_mask.sum(axis=0)) + smoothing[:, None]
        )

    return (
        compute_log_likelihoods(code > 0) - compute_log_likelihoods(code < 0)
    ).astype(np.float32)


def _fit_bit_weights(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Fit weights proportional to each bit's accuracy, normalized to sum to 1 per language."""

    def find_correct_bits(labels: pa.Array, texts: pa.Array) -> pa.Array:
        margins = np.array([model.margins(text) for text in texts.to_pylist()])
        is_correct = model.code[labels.to_numpy()] * margins > 0
        return to_list_array(is_correct.nonzero()[1], is_correct.sum(axis=1))

    correct_bits = batch_udf(sample_df.sparkSession, find_correct_bits, "array<long>")(
        "label", "text"
    )
    evaluated_df = sample_df.select("label", correct_bits.alias("bits"))
    counts_df = (
        evaluated_df.withColumn("bit", explode("bits")).groupBy("label", "bit").count()
    )
    correct_counts = np.ones(model.code.shape)
    for label, bit, count in counts_df.collect():
        correct_counts[label, bit] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    *,
    texts_per_language: int = 5000,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train a classifier on about ``texts_per_language`` untruncated texts per language.

    Rows with a null label or no letters are ignored, and duplicates count once. The model is
    independent of row order and partitioning. If there are no valid rows, the model has no
    languages.
    """
    labelled_df = docs.select(
        col(label_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    ).filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    languages, sample_df = _sample_training_texts(labelled_df, texts_per_language)
    code = build_codewords(len(languages))
    counts = _count_ngrams(sample_df, len(languages))
    unweighted_model = LanguageModel(
        languages,
        code,
        votes=_compute_votes(counts, code),
        is_known_pair=counts[:, :_N_BYTE_PAIRS].any(axis=0),
        bit_weights=np.ones(code.shape),
    )
    return replace(
        unweighted_model, bit_weights=_fit_bit_weights(sample_df, unweighted_model)
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_lead: float = 0.25,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, a ``score`` from 0 to 1 and an ``ambiguous`` flag.

    A prediction is ambiguous if it leads the runner-up by less than ``min_lead``, as with very
    short texts and unknown scripts. Ties go to the language that sorts first. Rows are scored
    independently, including duplicates. A text that is null or has no letters gets ``und`` with
    score 0 and is flagged as ambiguous, as is every text if the model has no languages.

    Texts are never truncated, and empty input returns an empty DataFrame. Existing columns are
    preserved unless an output column of the same name overwrites them.
    """

    def predict(text: str) -> dict:
        language, score, lead = UNDETERMINED, 0.0, -1.0
        if model.languages and _has_letter(text):
            language, score, lead = model.decode(model.margins(text))
        return {"lang_pred": language, "score": score, "ambiguous": lead < min_lead}

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array([predict(text) for text in texts.to_pylist()])

    schema = "lang_pred string, score double, ambiguous boolean"
    prediction = batch_udf(docs.sparkSession, predict_batch, schema)(
        text_or_empty(text_column)
    )
    return docs.withColumn("lang_pred", prediction).withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score", "ambiguous")}
    )
