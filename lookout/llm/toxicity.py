"""Toxicity scores from confirmed toxic examples and unlabelled text (non-negative positive-unlabelled learning)."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookout.llm.tables import prepare_workers

FEATURE_BITS = 20
PREFIXES = (4, 5, 6, 7)
CHOSEN_FEATURES = 3000
# A telling feature is that much more frequent in toxic than in all text, and so unlikely by chance (negative log).
LEAST_LIFT, EVIDENCE = 4.0, 12.0
# The classifier is fitted on at most so many toxic and so many unlabelled documents.
TOXIC_SAMPLE, TEXT_SAMPLE = 6000, 9000
FOLDS = 5
_STEPS, _RATE, _SHRINK = 400, 0.05, 3e-4


def held_out(doc_id: Column) -> Column:
    """Whether a row belongs to the fold whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _word_features(word: str) -> list[int]:
    """A word and its beginnings, hashed; beginnings also catch inflected and compound forms."""
    forms = {word, *[word[:n] + "-" for n in PREFIXES if len(word) >= n]}
    return [zlib.crc32(f.encode()) >> (32 - FEATURE_BITS) for f in forms]


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, feature)`` pairs of whole texts; with ``wanted``, only features it marks."""
    words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), r"[^\p{L}]+")
    coded = words.flatten().dictionary_encode()
    lists = [_word_features(w) if w else [] for w in coded.dictionary.to_pylist()]
    if wanted is not None:
        lists = [[f for f in found if wanted[f]] for found in lists]
    count = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.array([f for found in lists for f in found], np.int64)
    start = np.cumsum(count) - count
    use = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    some = count[use] > 0
    use, text = use[some], text[some]
    size = count[use]
    stop = np.cumsum(size)
    at = np.repeat(start[use] - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)
    pairs = np.unique(np.repeat(text, size) << FEATURE_BITS | flat[at])
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass
class ToxicityModel:
    """A linear score over hashed features; ``prior`` is the share of toxic documents it was fitted for."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, feature = text_features(texts, self.weights != 0)
        logit = np.bincount(text, self.weights[feature], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def telling_features(toxic: np.ndarray, n_toxic: int, text: np.ndarray, n_text: int, most: int = CHOSEN_FEATURES) -> np.ndarray:
    """Features that mark toxic text beyond chance, from how many documents of each sample have them.

    A feature counts if it is ``LEAST_LIFT`` times as frequent in toxic documents
    and its surplus there is less likely than ``exp(-EVIDENCE)`` (the binomial
    large-deviation bound).  The strongest come first, ``most`` at the most.
    """
    p, q = toxic / n_toxic, np.minimum((text + 0.5) / (n_text + 1), 1 - 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        surplus = np.where(p > 0, p * np.log(p / q), 0) + np.where(p < 1, (1 - p) * np.log((1 - p) / (1 - q)), 0)
    evidence = np.where(p >= LEAST_LIFT * q, n_toxic * surplus, 0)
    chosen = np.argsort(-evidence, kind="stable")[:most]
    return chosen[evidence[chosen] > EVIDENCE]


def fit_positive_unlabelled(toxic: np.ndarray, text: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias minimising the non-negative positive-unlabelled risk of the logistic loss.

    With ``g`` the score, the risk is ``prior * E_toxic[loss(g)]`` plus the
    unlabelled text's loss as clean, less the part that its toxic documents
    account for.  That difference estimates a loss, so when it falls below
    zero the model has overfitted, and the step goes the other way.
    """
    w, b = np.zeros(toxic.shape[1]), np.log(prior / (1 - prior))
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, _STEPS + 1):
        g_p, g_u = [x @ w.astype(np.float32) + b for x in (toxic, text)]
        s_p, s_u = [1 / (1 + np.exp(-np.clip(g, -30, 30))) for g in (g_p, g_u)]
        clean_risk = np.logaddexp(0, g_u).mean() - prior * np.logaddexp(0, g_p).mean()

        def mean_slope(s: np.ndarray, x: np.ndarray) -> np.ndarray:
            return np.r_[s.astype(np.float32) @ x, s.sum()] / len(x)

        of_clean = mean_slope(s_u, text) - prior * mean_slope(s_p, toxic)
        grad = prior * mean_slope(s_p - 1, toxic) + of_clean if clean_risk >= 0 else -of_clean
        grad[:-1] += _SHRINK * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        change = _RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - change[:-1], b - change[-1]
    return w, float(b)


def _sample(documents: DataFrame, ids: DataFrame, most: int, seed: int) -> list[np.ndarray]:
    """Features of the texts of at most ``most`` of ``ids``, chosen by hash; of rows that share an id, one counts."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    chosen = ids.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    chosen = chosen.orderBy(order, "doc_id").limit(most)  # at most `most` ids, so they can be broadcast

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text, feature = text_features(batch.column(0))
                parts = np.split(feature.astype("<i4"), np.searchsorted(text, np.arange(1, batch.num_rows)))
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary())], ["f"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.join(F.broadcast(chosen), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")).select("text")
    return [np.frombuffer(r[0], "<i4") for r in texts.mapInArrow(run, "f binary").collect()]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed: int = 42,
    toxic_sample: int = TOXIC_SAMPLE,
    text_sample: int = TEXT_SAMPLE,
    features: int = CHOSEN_FEATURES,
) -> ToxicityModel:
    """Fit on confirmed toxic documents and unlabelled text, both outside the held-out fold.

    At most ``toxic_sample`` toxic and ``text_sample`` other documents are read, and ``features`` features kept.

    The class prior is the toxic share of all labels outside that fold.  Without
    any toxic example the model scores every text 0; where all labels are
    toxic, the prior stays just below one.
    """
    prepare_workers(documents.sparkSession)
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    prior = min(prior, 0.999)
    toxic = _sample(documents, known.where("toxic = 1"), toxic_sample, seed) if prior else []
    size = 1 << FEATURE_BITS
    if not toxic:
        return ToxicityModel(np.zeros(size), -30.0, 0.0)
    text = _sample(documents, documents.where(~held_out(F.col("doc_id"))).select("doc_id"), text_sample, seed + 1)
    in_toxic, in_text = [np.bincount(np.concatenate(x), minlength=size) for x in (toxic, text)]
    chosen = telling_features(in_toxic, len(toxic), in_text, len(text), features)
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))

    def matrix(sample: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sample), len(chosen)), np.float32)
        for row, found in zip(out, sample):
            row[place[found[place[found] >= 0]]] = 1
        return out

    w, bias = fit_positive_unlabelled(matrix(toxic), matrix(text), prior)
    weights = np.zeros(size)
    weights[chosen] = w
    return ToxicityModel(weights, bias, prior)


def with_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``documents`` with the score of each whole text in a new column; null texts count as empty."""
    prepare_workers(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return documents.withColumn(column, score("text"))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    ``score`` is between 0 and 1 and depends on the text alone; ``predicted``
    is 1 from a score of 0.5.  Empty and null texts get the score of a text
    without any known sign of toxicity.
    """
    model = fit_toxicity(documents, labels)
    scored = with_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
