"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams, with sublinear term frequency.
Spherical k-means fits a few centroids per language so that different scripts and styles can be modelled separately.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, row_number, size, xxhash64

from fitloom.functions.columns import lookup
from fitloom.llm.rows import doc_id, deterministic_uniform, valid_utf8_text
from fitloom.llm.tasks import broadcast_to_workers, sum_counts, make_batched_text_udf
from fitloom.operators.blocks import repartition_across_cores

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_FEATURE_BITS = 16
MAX_MODEL_BYTES = 64 << 20
# Exceeds the number of real languages, so a column with higher cardinality cannot hold language codes.
MAX_LANGUAGES = 10_000
MIN_TEXTS_PER_CENTROID = 10
KMEANS_ITERATIONS = 10
TEXT_BATCH_BYTES = 1 << 20


class SparseVector(NamedTuple):
    """The indices and values of a text's non-zero features."""

    features: np.ndarray
    values: np.ndarray


class Prediction(NamedTuple):
    """The predicted language, the cosine similarity to its nearest centroid, and a low-confidence rejection flag."""

    lang_pred: str
    score: float
    rejected: bool


def count_ngrams(text: str, feature_bits: int) -> SparseVector:
    """Count hashed character n-grams after lowercasing the text and collapsing each run of non-letters to a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    normalised = np.where(is_letter, code_points, np.uint32(ord(" ")))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    hashes = normalised * HASH_MULTIPLIER
    ngrams = [hashes[normalised != ord(" ")]]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15)[:-1] + normalised[offset:]) * HASH_MULTIPLIER
        ngrams.append(hashes)
    return SparseVector(
        *np.unique(np.concatenate(ngrams) >> (32 - feature_bits), return_counts=True)
    )


def compute_tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    """Compute a text's L2-normalised TF-IDF vector, which is empty if the text has no letters."""
    features, counts = count_ngrams(text, len(idf).bit_length() - 1)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return SparseVector(features, weights / np.linalg.norm(weights))


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A nearest-centroid classifier. Each column of `centroids` has a matching entry in `languages` and `sparsity`.

    Short texts contain few of a centroid's n-grams and so have low similarity to every centroid. The expected cosine
    similarity for a text with n distinct n-grams is sqrt(n / (n + sparsity)). A prediction is rejected if its
    similarity is below `min_closeness` times that value.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    sparsity: Sequence[float]
    min_closeness: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_centroids: int = 4,
        sample_size: int = 1000,
        min_closeness: float = 0.4,
    ) -> "LanguageIdentifier":
        """Fit the model on all rows that have both `text` and `lang`.

        Document frequencies are computed over all those rows. Each language gets up to `max_centroids` centroids,
        fitted on at most `sample_size` distinct texts. The number of hashed features is limited by `MAX_MODEL_BYTES`.
        """
        train_df = labelled_df.select(
            doc_id(), valid_utf8_text(), col("lang").cast("string").alias("lang")
        ).dropna(subset="lang")
        thresholds = _compute_sampling_thresholds(train_df, 2 * sample_size)
        feature_bits = min(
            MAX_FEATURE_BITS,
            int(
                math.log2(
                    MAX_MODEL_BYTES / (4 * max_centroids * max(len(thresholds), 1))
                )
            ),
        )
        idf = _compute_idf(train_df, feature_bits)

        def fit_language(sample: pa.Table) -> pa.Table:
            pairs = zip(*sample.sort_by("digest").select(SparseVector._fields).columns)
            vectors = [
                SparseVector(*(cell.values.to_numpy() for cell in pair))
                for pair in pairs
            ]
            centroids, sparsity = _fit_centroids(vectors, max_centroids, len(idf))
            common_fields = {"lang": sample["lang"][0].as_py(), "sparsity": sparsity}
            return pa.Table.from_pylist(
                [
                    common_fields | {"centroid": centroid.tobytes()}
                    for centroid in centroids
                ]
            )

        by_language = _sample_vectors(train_df, thresholds, sample_size, idf).groupBy(
            "lang"
        )
        rows = sorted(
            by_language.applyInArrow(
                fit_language, "lang string, sparsity double, centroid binary"
            ).collect()
        )
        matrix = (
            np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
            .reshape(-1, len(idf))
            .T.copy()
        )
        return cls(
            idf,
            matrix,
            [row.lang for row in rows],
            [row.sparsity for row in rows],
            min_closeness,
        )

    def classify(self, text: str) -> Prediction:
        """Predict the language of a single text without truncation. Ties are broken by language sort order."""
        features, values = compute_tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return Prediction(UNDETERMINED, 0.0, rejected=not len(features))
        similarities = values @ self.centroids.take(features, axis=0)
        nearest = int(similarities.argmax())
        similarity = min(float(similarities[nearest]), 1.0)
        expected_similarity = math.sqrt(
            len(features) / (len(features) + self.sparsity[nearest])
        )
        return Prediction(
            self.languages[nearest],
            similarity,
            similarity < self.min_closeness * expected_similarity,
        )

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id` and the `Prediction` fields for each input row. Predictions depend only on the text.

        Null texts and texts without letters are labelled 'und' with score 0 and rejected. Other rejected texts still
        get their nearest language. A model fitted on no data predicts 'und' for every text and rejects only those
        without letters. Null ids, duplicate ids and duplicate rows are preserved. Empty input returns no rows.
        """
        texts_df = repartition_across_cores(docs_df.select(doc_id(), "text"))
        return texts_df.withColumn(
            "found", self._prediction(docs_df.sparkSession)
        ).select("doc_id", "found.*")

    def drop_rejected(self, docs_df: DataFrame) -> DataFrame:
        """Filter out the documents that `predict` rejects, leaving all columns unchanged."""
        return docs_df.filter(~self._prediction(docs_df.sparkSession)["rejected"])

    def _prediction(self, spark: SparkSession) -> Column:
        get_model = broadcast_to_workers(spark, self)

        def classify_batch(texts: list[str]) -> pa.Array:
            return pa.StructArray.from_arrays(
                list(zip(*map(get_model().classify, texts))), Prediction._fields
            )

        classify_udf = make_batched_text_udf(
            classify_batch,
            "lang_pred string, score double, rejected boolean",
            TEXT_BATCH_BYTES,
        )
        return classify_udf(valid_utf8_text())


def _compute_sampling_thresholds(df: DataFrame, sample_size: int) -> dict[str, float]:
    """Compute per-language thresholds that sample about `sample_size` rows (at least one), without scanning `text`."""
    thresholds = (
        df.groupBy("lang")
        .agg(greatest(sample_size / count("*"), F.min(deterministic_uniform())))
        .head(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it does not hold languages."
        )
    return dict(thresholds)


def _compute_idf(df: DataFrame, feature_bits: int) -> np.ndarray:
    """Compute the smoothed IDF of each feature. An extra trailing counter holds the total document count."""

    def update_doc_frequencies(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        counts[-1] += batch.num_rows
        for text in batch["text"]:
            counts[count_ngrams(text.as_py(), feature_bits).features] += 1

    counts = sum_counts(
        repartition_across_cores(df.select("text")),
        update_doc_frequencies,
        (1 << feature_bits) + 1,
    )
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_vectors(
    df: DataFrame, thresholds: dict[str, float], sample_size: int, idf: np.ndarray
) -> DataFrame:
    """Sample up to `sample_size` distinct texts per `lang` as vectors, whose size is bounded for any text length."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, values = zip(
                *(compute_tfidf_vector(text.as_py(), idf) for text in batch["text"])
            )
            columns = [
                batch["lang"],
                batch["digest"],
                pa.array(features).cast(pa.list_(pa.int32())),
                pa.array(values),
            ]
            yield pa.record_batch(columns, ["lang", "digest", "features", "values"])

    sampled_df = df.filter(
        deterministic_uniform() <= lookup("lang", thresholds, "double")
    )
    deduped_df = sampled_df.select(
        "lang", xxhash64("text").alias("digest"), "text"
    ).distinct()
    vectors_df = deduped_df.mapInArrow(
        vectorise, "lang string, digest long, features array<int>, values array<float>"
    )
    row_num = row_number().over(Window.partitionBy("lang").orderBy("digest"))
    return (
        vectors_df.filter(size("features") > 0)
        .withColumn("place", row_num)
        .filter(col("place") <= sample_size)
    )


def _fit_centroids(
    vectors: list[SparseVector], max_centroids: int, n_features: int
) -> tuple[np.ndarray, float]:
    """Run spherical k-means for one language and return its centroids (one per row) and its sparsity."""
    n_clusters = min(max_centroids, max(len(vectors) // MIN_TEXTS_PER_CENTROID, 1))
    members = vectors[:n_clusters]
    assignments = range(n_clusters)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, n_features), np.float32)
        for (features, values), cluster in zip(members, assignments):
            sums[cluster, features] += values
        norms = np.linalg.norm(sums, axis=1)
        centroids, norms = sums[norms > 0] / norms[norms > 0, None], norms[norms > 0]
        similarities = np.array(
            [centroids[:, features] @ values for features, values in vectors]
        )
        members = vectors
        assignments = similarities.argmax(axis=1)

    # Use leave-one-out similarity, because each text biases its assigned centroid towards itself.
    assigned_norms = norms[assignments]
    dot_products = similarities.max(axis=1) * assigned_norms
    loo_similarities = (dot_products - 1) / np.sqrt(
        np.maximum(assigned_norms**2 - 2 * dot_products + 1, 1)
    )
    feature_counts = np.array([len(vector.features) for vector in vectors])
    return centroids, float(
        np.median(feature_counts * (1 / np.clip(loo_similarities, 0.01, 1) ** 2 - 1))
    )
