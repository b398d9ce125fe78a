"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-versus-one linear SVMs over hashed byte n-grams. Each second-stage classifier
is trained on only two related languages, so its weights focus on the features that distinguish them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm import ragged
from stormledger.llm.batches import (
    Batches,
    flatten_bytes,
    to_list_array,
    map_batches,
    slice_batches,
)
from stormledger.llm.corpus import doc_id, stage_table, text_or_empty
from stormledger.llm.svm import SparseVector, OneVersusOne

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000

# ISO 639-1 codes of closely related languages. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_SLICE_BYTES, _SLICE_ROWS = 1 << 18, 64


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    between: OneVersusOne
    within: dict[str, OneVersusOne]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted language and score, the product of both stages' confidences."""
        languages = np.full(len(features), UNDETERMINED, object)
        if not self.within:
            return languages, np.zeros(len(features))
        families, scores = self.between.predict(features)
        for family, classifier in self.within.items():
            in_family = families == family
            languages[in_family], confidences = classifier.predict(features[in_family])
            scores[in_family] *= confidences
        return languages, scores


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``max_examples`` distinct, untruncated texts.

    Each language gets an equal quota of examples, sampled by text hash. Rows with a null language or no letters
    are ignored, and duplicates count once. With no training examples, the model always predicts ``und``.
    """
    languages, examples = _sample_examples(labelled_docs, max_examples)
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_language.get(language, language) for language in languages], object
    )
    classifiers = {}
    for family in sorted(set(family_labels)):
        members = (family_labels == family).nonzero()[0]
        classifiers[family] = OneVersusOne.fit(
            [examples[i] for i in members], languages[members], _NUM_FEATURES
        )
    return LanguageModel(
        OneVersusOne.fit(examples, family_labels, _NUM_FEATURES), classifiers
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text, returning ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1].

    Texts that are null, empty or contain no letters get ``und`` with score 0. Tied votes are broken by larger
    margin, then by name. Rows are scored independently without a shuffle, so duplicate rows and null ids are
    preserved. Other columns are ignored.
    """

    def predict_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES, _SLICE_ROWS):
            languages, scores = model.predict(_extract_features(batch["text"]))
            has_no_letters = ~batch["has_letter"].to_numpy(zero_copy_only=False)
            languages[has_no_letters], scores[has_no_letters] = UNDETERMINED, 0
            yield {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "has_letter", F.col("text").rlike(_LETTER_PATTERN)
    )
    return map_batches(
        texts, predict_batches, "doc_id long, lang_pred string, score double"
    )


def _sample_examples(
    labelled_docs: DataFrame, max_examples: int
) -> tuple[np.ndarray, list[SparseVector]]:
    """Return the language labels and sparse features of a stratified sample. Selection shuffles hashes, not texts."""
    texts = labelled_docs.select(
        F.col("lang").cast("string"),
        text_or_empty(),
        F.xxhash64(text_or_empty()).alias("hash"),
    )
    valid_texts = texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    language_count = labelled_docs.select("lang").dropna().distinct().count()
    if language_count > max_examples:
        raise ValueError(
            f"{max_examples} examples can't cover {language_count} languages"
        )
    quota = max_examples // max(language_count, 1)

    candidates = valid_texts.select("lang", "hash").distinct()
    for salt_cols in ([F.col("hash") % 256], []):
        row_number = F.row_number().over(
            Window.partitionBy("lang", *salt_cols).orderBy("hash")
        )
        candidates = (
            candidates.withColumn("place", row_number)
            .filter(F.col("place") <= quota)
            .drop("place")
        )
    sample = valid_texts.join(
        F.broadcast(stage_table(candidates, "language-sample")), ["lang", "hash"]
    )

    def add_sparse_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES, _SLICE_ROWS):
            features = _extract_features(batch["text"])
            rows, indices = features.nonzero()
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            yield batch.append_column(
                "features",
                to_list_array(offsets, index=indices, value=features[rows, indices]),
            )

    schema = (
        "lang string, hash long, features array<struct<index: short, value: float>>"
    )
    table = map_batches(
        sample.dropDuplicates(["lang", "hash"]), add_sparse_features, schema
    ).toArrow()
    order = pc.sort_indices(
        table, [("hash", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    entries = (table["features"][row].values for row in order.tolist())
    examples = [
        SparseVector(entry.field("index").to_numpy(), entry.field("value").to_numpy())
        for entry in entries
    ]
    return table["lang"].to_numpy()[order], examples


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram relative frequencies: a unit vector, or zeros if empty."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    discard_bin = len(texts) * _NUM_FEATURES
    bin_offsets = np.arange(0, discard_bin, _NUM_FEATURES, dtype=np.uint32).repeat(
        lengths
    )

    counts = np.zeros(discard_bin + 1, np.float32)
    ngram_hashes = np.zeros(len(data) + 1, np.uint32)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        ngram_hashes = (ngram_hashes[:-1] + data[n - 1 :] + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
        bins = bin_offsets[: len(ngram_hashes)] + (
            ngram_hashes >> np.uint32(32 - _FEATURE_BITS)
        )
        tail_lengths = np.minimum(n - 1, lengths)
        cross_boundary_starts = ragged.concat_ranges(
            offsets[1:] - tail_lengths, tail_lengths
        )
        bins[cross_boundary_starts[cross_boundary_starts < len(bins)]] = discard_bin
        counts += np.bincount(bins, minlength=len(counts))
    counts = counts[:discard_bin].reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
