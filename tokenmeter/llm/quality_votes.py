"""A k-nearest-neighbours (kNN) classifier for document quality.

Each text is encoded as a vector of hashed terms: its words, which capture topic, and word-shape
bigrams, which capture style. A truncated singular value decomposition of the labelled vectors
gives the latent-semantic space. The labelled points of that space are broadcast, and every
document is compared with all of them by exact cosine similarity, in blocks, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.llm.frames import sanitize_utf8
from tokenmeter.llm.labels import sample_labelled_documents
from tokenmeter.llm.words import iter_chunks, hash_strings, split_words

_WORD_TERMS, _SHAPE_TERMS = 1024, 1024
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS

# Bucket boundaries for word lengths.
_LENGTH_CLASSES = (2, 4, 7, 13)

# Trailing punctuation found in ordinary prose.
_PUNCTUATION = ".,;:?!"

_BLOCK_ROWS = 128

# Cosine similarities that differ by less than this are treated as ties.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnModel:
    """A fitted kNN model: the latent space and the labelled points in it.

    Attributes:
        basis: The projection from terms to the latent space, one column per dimension.
        points: One unit vector per labelled document.
        labels: The label of each point, from 0 to 1.
        prior: The fallback score for a text with no similar point.
    """

    basis: np.ndarray
    points: np.ndarray
    labels: np.ndarray
    prior: float


def fit_knn_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 4096,
    dimensions: int = 64,
) -> KnnModel:
    """Fit the latent space and its labelled points on at most ``sample_size`` documents.

    The sample size bounds the data collected (4 KB per document) and later broadcast. With no
    usable labels the prior is 1, so that nothing is rejected for lack of training data.
    """

    @F.arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = (
            _build_term_vectors(texts[chunk]).astype(np.float16)
            for chunk in iter_chunks(texts)
        )
        return pa.array(
            [row.tobytes() for rows in vectors for row in rows], pa.binary()
        )

    sample = sample_labelled_documents(documents, labels, sample_size)
    rows = sorted(
        sample.select("doc_id", "quality", vectorize(sanitize_utf8())).collect()
    )
    if not rows:
        return KnnModel(
            np.zeros((_NUM_TERMS, 1)), np.zeros((1, 1)), np.ones(1), prior=1.0
        )
    _, quality, serialized = zip(*rows)
    vectors = np.stack(
        [np.frombuffer(row, np.float16) for row in serialized], dtype=np.float32
    )
    basis = _compute_top_singular_vectors(vectors, dimensions)
    points = _normalize_rows((vectors @ basis).astype(float))
    return KnnModel(
        basis.astype(float), points, np.array(quality), float(np.mean(quality))
    )


def score_quality(documents: DataFrame, model: KnnModel, voters: int = 15) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= 0.5``, else 0.

    The score is the mean label of the ``voters`` nearest neighbours, weighted by cosine similarity.
    Points tied with the last neighbour are included. A row's score depends only on its full
    ``text``; a null or blank text gets the model's prior.
    """
    scored = documents.withColumn("score", _score_column(documents, model, voters))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(
    documents: DataFrame, model: KnnModel, voters: int = 15
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts to be good, with their columns unchanged."""
    return documents.filter(_score_column(documents, model, voters) >= 0.5)


def _score_column(documents: DataFrame, model: KnnModel, voters: int) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        local_model = KnnModel(**broadcast_model.value)
        scores = [np.empty(0)]
        for chunk in iter_chunks(texts):
            embeddings = _normalize_rows(
                _build_term_vectors(texts[chunk]) @ local_model.basis
            )
            for start in range(0, len(embeddings), _BLOCK_ROWS):
                scores.append(
                    _weighted_vote(
                        embeddings[start : start + _BLOCK_ROWS], local_model, voters
                    )
                )
        return pa.array(np.concatenate(scores))

    return score_texts(sanitize_utf8())


def _weighted_vote(block: np.ndarray, model: KnnModel, voters: int) -> np.ndarray:
    similarities = block @ model.points.T
    kth = -min(voters, len(model.points))
    cutoffs = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
    )
    rows, neighbours = np.nonzero(similarities >= cutoffs[:, None])
    weights = similarities[rows, neighbours]
    weight_sums = np.bincount(rows, weights, len(block))
    weighted_label_sums = np.bincount(
        rows, weights * model.labels[neighbours], len(block)
    )
    scores = np.divide(
        weighted_label_sums,
        weight_sums,
        out=np.full(len(block), model.prior),
        where=weight_sums > 0,
    )
    return scores.round(9)


def _build_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one L2-normalized vector of square-root term counts per text."""
    words = split_words(texts)
    word_terms = (hash_strings(pc.utf8_lower(words.vocabulary)) % _WORD_TERMS).astype(
        np.int64
    )[words.codes]
    shapes = _encode_word_shapes(words.vocabulary)[words.codes]
    has_previous = np.diff(words.owners, prepend=-1) == 0
    is_repeat = has_previous & (np.diff(words.codes, prepend=-1) == 0)
    shape_bigrams = (
        np.where(has_previous, np.roll(shapes, 1) + 1, 0) * 131 + shapes
    ) % (_SHAPE_TERMS - 1)
    shape_terms = _WORD_TERMS + np.where(is_repeat, _SHAPE_TERMS - 1, shape_bigrams)
    flat_indices = np.concatenate([word_terms, shape_terms]) + np.tile(
        words.owners * _NUM_TERMS, 2
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS).reshape(
        -1, _NUM_TERMS
    )
    return _normalize_rows(np.sqrt(counts))


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's length bucket, case, punctuation and character type as a small integer."""
    stripped = pc.utf8_rtrim(vocabulary, _PUNCTUATION)
    lengths = pc.utf8_length(stripped).to_numpy()
    punctuation_counts = np.minimum(pc.utf8_length(vocabulary).to_numpy() - lengths, 2)
    shapes = np.digitize(lengths, _LENGTH_CLASSES) * 3 + punctuation_counts
    for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_lower):
        shapes = shapes * 2 + predicate(stripped).to_numpy(zero_copy_only=False)
    return shapes


def _compute_top_singular_vectors(
    vectors: np.ndarray, num_components: int
) -> np.ndarray:
    """Compute the top right singular vectors by seeded subspace iteration (Halko et al., 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, num_components + 16), np.float32
    )
    for _ in range(4):
        subspace = np.linalg.qr(vectors.T @ (vectors @ subspace)).Q
    rotation = np.linalg.svd(vectors @ subspace, full_matrices=False).Vh
    return subspace @ rotation[:num_components].T


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.where(norms > 0, norms, 1)[:, None]
