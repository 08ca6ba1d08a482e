"""A toxicity classifier that does not mind which group a text mentions.

A logistic regression is fitted to a bounded sample of labelled texts.  It reads
the words of a text, and the beginnings that several of its words share, so
inflected and compound forms count that are each too rare to learn.
Sentences that name a group are scored a second time with the name swapped for
another of its kind, and the fit is penalised by how much that changes the score,
so a group's name gains no weight from the company it keeps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.inputs import given_texts
from civitas.llm.tokens import WORDS_LOWER, RollingHash, Words, byte_values, text_slices
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

#: Bytes that count as a word's beginning.
BEGINNING = 6
_KIND = np.uint64(3)

#: Names of groups; the names in one list can stand for one another in a sentence.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab", "indigenous"],
    ["gay", "lesbian", "bisexual", "transgender", "straight"],
    ["immigrants", "refugees", "foreigners", "locals"],
    ["africans", "americans", "europeans", "asians", "mexicans"],
    ["disabled", "blind", "deaf", "autistic"],
    ["old", "young"],
    ["frauen", "männer"],
    ["christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"],
    ["ausländer", "einwanderer", "flüchtlinge", "einheimische"],
    ["schwule", "lesben", "heterosexuelle"],
    ["femmes", "hommes"],
    ["chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"],
    ["étrangers", "immigrés", "réfugiés", "habitants"],
    ["mujeres", "hombres"],
    ["cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"],
    ["extranjeros", "inmigrantes", "refugiados", "vecinos"],
]


def swap_identities(text: str, terms: list[list[str]] = IDENTITY_TERMS) -> str:
    """The text with every group name replaced by the next one of its list."""
    other = {t: group[(i + 1) % len(group)] for group in terms for i, t in enumerate(group)}
    return re.sub(r"\b(" + "|".join(map(re.escape, other)) + r")\b", lambda m: other[m[0].lower()], text, flags=re.IGNORECASE)


def _known(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``values`` are among the sorted ones, and their places there."""
    if not len(sorted_values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    hit = np.flatnonzero(sorted_values[place] == values)
    return hit, place[hit]


def _distinct(*keys: np.ndarray) -> list[np.ndarray]:
    """The distinct combinations of the keys, in order."""
    order = np.lexsort(keys[::-1])
    ordered = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in ordered], axis=0)
    return [k[new] for k in ordered]


def text_features(column: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each feature of each text: its words, and beginnings that one, two or four different words have.

    The two lowest bits of a hash are 0 for a word, else 1, 2 or 3 by the number of
    words.  With ``among``, features whose other bits are not in it are left out.
    """
    words = Words(column, WORDS_LOWER)
    row = np.repeat(np.arange(len(column)), np.diff(words.rows))
    rolling = RollingHash(byte_values()[words.data])
    whole = rolling.of(words.starts, words.ends) & ~_KIND
    long = np.flatnonzero(words.ends - words.starts > BEGINNING)
    begin = rolling.of(words.starts[long], words.starts[long] + BEGINNING) & ~_KIND
    kept = np.arange(len(whole))
    if among is not None:
        some = np.unique(among & ~_KIND)
        kept, (of, _) = _known(some, whole)[0], _known(some, begin)
        long, begin = long[of], begin[of]
    word_row, word = _distinct(row[kept], whole[kept])
    begin_row, begin, _ = _distinct(row[long], begin, whole[long])
    first = np.ones(len(begin), bool)
    first[1:] = (begin_row[1:] != begin_row[:-1]) | (begin[1:] != begin[:-1])
    nth = np.arange(len(begin)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    shared = [np.flatnonzero(nth == n - 1) for n in (1, 2, 4)]
    return (np.concatenate([word_row, *(begin_row[at] for at in shared)]),
            np.concatenate([word, *(begin[at] | np.uint64(kind) for kind, at in enumerate(shared, 1))]))


def _feature_lists(column: pa.Array) -> pa.ListArray:
    row, features = text_features(column)
    cuts = np.searchsorted(np.sort(row), np.arange(len(column) + 1))
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(features[np.argsort(row, kind="stable")].view(np.int64)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            texts = part.column("text").fill_null("")
            swapped = [None if (other := swap_identities(t)) == t else other for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), _feature_lists(texts), _feature_lists(pa.array(swapped, pa.string())), pa.array([t is not None for t in swapped])],
                                             names=["toxic", "features", "swapped", "named"])


class ToxicityModel:
    """Weights of the features that tell toxic texts from others; all other features count nothing."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def scores(self, column: pa.Array) -> np.ndarray:
        logits = np.full(len(column), self.bias)
        row, features = text_features(column, self.features)
        hit, place = _known(self.features, features)
        np.add.at(logits, row[hit], self.weights[place])
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def telling_features(examples: DataFrame, most: int = 512, least_z: float = 5.0) -> np.ndarray:
    """The features whose share among toxic texts differs most surely from their share among others, in order."""
    total, bad = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if bad in (0, total):
        return np.zeros(0, np.uint64)
    rate = bad / total
    n = F.col("n")
    z = F.abs(F.col("bad") - n * rate) / F.sqrt(n * rate * (1 - rate) * (1 - n / (total + 1)) + 1)
    counts = examples.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    chosen = counts.select("feature", z.alias("z")).where(F.col("z") >= least_z).orderBy(F.desc("z"), "feature").limit(most).collect()
    return np.sort(np.array([r["feature"] for r in chosen], np.int64).view(np.uint64))


def fit(examples: pa.Table, chosen: np.ndarray, ridge: float = 1.0, fairness: float = 100.0) -> ToxicityModel:
    """Fits weights for the ``chosen`` features, which are sorted.

    ``examples`` has ``toxic``, those of the features that each text has and, if it
    is ``named`` as naming a group, those it has with identities ``swapped``.
    ``fairness`` weighs the squared changes of score under the swap.
    """
    toxic = examples["toxic"].to_numpy().astype(float)
    if not len(toxic) or toxic.min() == toxic.max():
        rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))

    def matrix(name: str) -> np.ndarray:
        x = np.zeros((len(toxic), len(chosen) + 1), np.float32)
        x[:, -1] = 1
        lists = examples[name].combine_chunks()
        hit, place = _known(chosen, lists.flatten().to_numpy().view(np.uint64))
        x[np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())[hit], place] = 1
        return x

    x = matrix("features")
    named = np.flatnonzero(examples["named"].to_numpy())
    change = x[named] - matrix("swapped")[named]
    penalty = np.diag([ridge] * len(chosen) + [1e-6]) + fairness * (change.T @ change)
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + penalty, x.T @ (toxic - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Fits a model to at most ``most_rows`` labelled texts, taken at random by the hash of their id.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``; rows without a
    label are left out, and null texts are empty.  Only the features that the model
    uses leave the tasks.
    """
    sample = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # most_rows pairs of numbers
    examples = write_and_read(texts.select("toxic", "text").mapInArrow(_examples, "toxic int, features array<long>, swapped array<long>, named boolean"),
                              run_dir(docs.sparkSession, "toxicity"))
    chosen = telling_features(examples)
    used = F.array(*map(F.lit, chosen.view(np.int64).tolist())).cast("array<long>")
    return fit(examples.select("toxic", "named", *(F.array_intersect(c, used).alias(c) for c in ("features", "swapped"))).toArrow(), chosen)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; texts without words get the score of the model's bias."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], names=["doc_id", "score"])
    return given_texts(docs).mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels, chosen by the id's checksum, is held out of training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
