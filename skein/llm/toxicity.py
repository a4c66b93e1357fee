"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of hashed embeddings of the word and of its first
four and five bytes, so inflected and compounded forms share what their stems
teach. Filters one, two and three words wide slide over the whole text; the
largest response of each filter feeds a logistic output. Training uses
every labelled document: parts are trained apart and averaged; scoring runs on every text. Each
language gets its own decision threshold for filtering; the score itself never
sees the language.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.llm.key_marks import key_marks, with_marked_keys
from skein.llm.word_hashes import PUNCTUATION, words_of
from skein.sources.tables import read_table

BUCKET_BITS = 18
WIDTHS = (1, 2, 3)
FILTERS = 4  # for each width
DIMENSIONS = 8
PAD = max(WIDTHS) - 1
#: Labelled documents that are trained on together.
PART = 4000
#: Passes over all labelled documents, and how often the parts' weights are averaged.
EPOCHS, ROUNDS = 12, 3


def text_features(texts: pa.Array):
    """Yield (hashes of shape (positions, 3), start of each row) per slice; zeros pad each row's end."""
    for words in words_of(texts, PUNCTUATION):
        counts = words.counts + PAD
        starts = np.concatenate([[0], np.cumsum(counts)])
        feats = np.zeros((starts[-1], 3), np.uint64)
        place = np.arange(len(words.start)) + np.repeat(np.arange(len(counts)) * PAD, words.counts)
        for k, prefix in enumerate((None, 4, 5)):
            feats[place, k] = words.hashes(prefix) + np.uint64(k)
        yield feats, starts


@dataclass
class ToxicityModel:
    """Weights of the classifier; ``marks`` tells which feature owns an embedding row."""

    marks: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def rows(self, feats: np.ndarray) -> np.ndarray:
        """Embedding row of each feature; unknown features and padding get row 0, which stays zero."""
        at = (feats & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32)
        at[self.marks[at] != (feats >> np.uint64(32)).astype(np.uint32)] = 0
        return at

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's response at every position, before the bias."""
        x = self.embedding[rows[:, 0]] + self.embedding[rows[:, 1]] + self.embedding[rows[:, 2]]
        out = []
        for w in self.filters:
            y = x @ w[0]
            for j in range(1, len(w)):
                y[:-j] += x[j:] @ w[j]
            out.append(y)
        return np.concatenate(out, axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of being toxic for each text; null counts as empty."""
        found = [np.zeros(0)]
        for feats, starts in text_features(texts):
            pooled = np.maximum.reduceat(self.responses(self.rows(feats)), starts[:-1], axis=0)
            logit = np.maximum(pooled + self.bias, 0) @ self.out + self.intercept
            found.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        return np.concatenate(found)


def _start(names: np.ndarray, odds: np.ndarray, share: float, seed: int) -> ToxicityModel:
    """The model before training: the first embedding dimension is the feature's class odds."""
    rng = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    shape = [(w, DIMENSIONS, FILTERS) for w in WIDTHS]
    model = ToxicityModel(np.zeros(size, np.uint32), np.zeros((size, DIMENSIONS), np.float32),
                          [rng.normal(0, 0.1, s).astype(np.float32) for s in shape],
                          np.full(len(WIDTHS) * FILTERS, -1.0, np.float32),
                          np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), -2.0)
    if share in (0.0, 1.0):
        model.out[:] = 0
        model.intercept = 5.0 if share else -5.0
        return model
    at = (names & np.uint64(size - 1)).astype(np.int64)
    model.marks[at] = (names >> np.uint64(32)).astype(np.uint32)
    model.embedding[at] = rng.normal(0, 0.05, (len(at), DIMENSIONS))
    model.embedding[at, 0] = odds / 3
    model.marks[0], model.embedding[0] = 0, 0
    for w in model.filters:
        w[:, 0, :] += 1 / len(w)
    return model


def _weights(model: ToxicityModel) -> np.ndarray:
    """All that training changes, in rows of ``DIMENSIONS``: the embedding, then everything else."""
    rest = np.concatenate([*[w.ravel() for w in model.filters], model.bias, model.out, [model.intercept]])
    rest = np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)
    return np.concatenate([model.embedding.astype(float), rest])


def _with_weights(model: ToxicityModel, weights: np.ndarray) -> ToxicityModel:
    size, many = len(model.embedding), len(model.bias)
    ends = np.cumsum([*[w.size for w in model.filters], many, many])
    *filters, bias, out, rest = np.split(weights[size:].ravel(), ends)
    return replace(model, embedding=weights[:size].astype(np.float32), bias=bias.astype(np.float32), out=out.astype(np.float32),
                   filters=[f.reshape(w.shape).astype(np.float32) for f, w in zip(filters, model.filters)], intercept=float(rest[0]))


def _learn(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray, epochs: range, seed: int) -> None:
    """Stochastic gradient descent on the documents of one part."""
    rng = np.random.default_rng(seed)
    for epoch in epochs:
        rate = 0.05 / (1 + epoch / 10)
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            _step(model, [rows[i] for i in batch], toxic[batch], rate)


def _pool(model: ToxicityModel, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Largest responses per document and the positions that gave them."""
    both = [(y.max(0), y.argmax(0)) for y in map(model.responses, rows)]
    return np.array([b[0] for b in both]), np.array([b[1] for b in both])


def _step(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
    pooled, where = _pool(model, rows)
    active = np.maximum(pooled + model.bias, 0)
    error = (1 / (1 + np.exp(-(active @ model.out + model.intercept))) - toxic) / len(rows)
    back = np.outer(error, model.out) * (active > 0)
    model.out -= rate * 10 * (error @ active + 1e-4 * model.out)
    model.intercept -= rate * 10 * error.sum()
    model.bias -= (rate * back.sum(0)).astype(np.float32)
    docs, cols = np.nonzero(back)
    for d, c in zip(docs, cols):
        w, f = model.filters[c // FILTERS], c % FILTERS
        for j in range(len(w)):
            if (p := where[d, c] + j) < len(rows[d]):
                r = rows[d][p]
                x = model.embedding[r].sum(0)
                known = r[r > 0]
                model.embedding[known] -= rate * 10 * back[d, c] * w[j, :, f]
                w[j, :, f] -= rate * back[d, c] * x


def _documents(batches) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of a part's documents, in order of their ids."""
    found = []
    for batch in batches:
        feats = [f[a:b] for f, s in text_features(batch.column("text")) for a, b in zip(s[:-1], s[1:])]
        found += zip(batch.column("id").to_pylist(), batch.column("toxic").to_pylist(), feats)
    found.sort(key=lambda r: (r[0], r[2].tobytes()))
    return [r[2] for r in found], np.array([r[1] for r in found], float)


def _class_odds(docs: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Features of two or more documents, and how much they speak for the toxic class; the most telling one of each bucket."""
    def count(batches):
        for batch in batches:
            feats, toxic = _documents([batch])
            own = [np.unique(f) for f in feats]
            names, at = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]), return_inverse=True)
            hits = np.bincount(at, np.repeat(toxic, [len(f) for f in own]), len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(np.bincount(at, minlength=len(names)).astype(float)),
                                              pa.array(hits)], names=["name", "total", "hits"])

    counts = docs.mapInArrow(count, "name long, total double, hits double").where("name <> 0").groupBy("name").agg(
        F.sum("total").alias("total"), F.sum("hits").alias("hits")).where("total >= 2")
    weight = 10
    odds = F.log((F.col("hits") + weight * share) / (F.col("total") - F.col("hits") + weight * (1 - share))) - float(np.log(share / (1 - share)))
    best = counts.withColumn("odds", odds).groupBy(F.col("name").bitwiseAND((1 << BUCKET_BITS) - 1)).agg(
        F.max(F.struct(F.abs("odds").alias("size"), "name", "odds")).alias("best")).select("best.name", "best.odds")
    table = best.toArrow()  # at most one row per bucket
    return table["name"].to_numpy().view(np.uint64), table["odds"].to_numpy()


def _thresholds(docs: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """For each language, the threshold between 0.3 and 0.9 with the fewest errors on held-back documents."""
    grid = [float(t) for t in np.linspace(0.3, 0.9, 13)]
    scored = score_toxicity(docs.where(F.col("held") & F.col("lang").isNotNull()), model)
    errors = [F.sum(((F.col("toxicity") >= t) != (F.col("toxic") == 1)).cast("long")) for t in grid]
    found = {}
    for lang, wrong in scored.groupBy("lang").agg(F.array(*errors)).collect():
        found[lang] = min((t for t, n in zip(grid, wrong) if n == min(wrong)), key=lambda t: abs(t - 0.5))
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, part: int = PART, seed: int = 7) -> ToxicityModel:
    """Train on all labelled documents, in parts of about ``part`` documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and unknown
    ids are left out. In each round every part goes on from the same weights, and
    the parts' new weights are averaged. With one class only, the model answers
    that class for every text. One document in seven only sets the thresholds.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["id"])
    held = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(7)) == 0
    docs = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    number, toxic = docs.select("id").join(known, "id").agg(F.count(F.lit(1)), F.sum("toxic")).first()
    share = toxic / number if number else 0.0
    if share in (0.0, 1.0):
        return _start(np.zeros(0, np.uint64), np.zeros(0), share, seed)
    key = F.xxhash64(F.col("id").cast("string")).alias("key")
    marks = docs.sparkSession.sparkContext.broadcast(key_marks(known.select(key)))

    def maybe_labelled(batches):
        for batch in batches:
            yield with_marked_keys(batch, marks.value)

    docs = docs.select("*", key)
    docs = docs.mapInArrow(maybe_labelled, docs.schema).drop("key")
    # Texts and labels are dealt into the parts together, so texts are sent once.
    both = docs.withColumn("is_text", F.lit(True)).unionByName(known, allowMissingColumns=True).where("id is not null")
    docs = both.repartition(-(-number // part), "id").withColumn("toxic", F.max("toxic").over(Window.partitionBy("id")))
    docs = docs.where("is_text and toxic is not null").withColumn("held", held).persist(StorageLevel.DISK_ONLY)
    model = _start(*_class_odds(docs.where(~F.col("held")), share), share, seed)
    columns = [f"w{k}" for k in range(DIMENSIONS)]
    for first in range(0, EPOCHS, EPOCHS // ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def learn(batches, shared=shared, epochs=range(first, first + EPOCHS // ROUNDS)):
            feats, toxic = _documents(batches)
            if feats:
                before = _weights(shared.value)
                mine = _with_weights(shared.value, before)
                _learn(mine, [mine.rows(f) for f in feats], toxic, epochs, seed + epochs.start)
                after = _weights(mine)
                at = np.flatnonzero((after != before).any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.full(len(at), float(len(feats)))), *map(pa.array, after[at].T)],
                                                 names=["row", "docs", *columns])

        schema = "row long, docs double, " + ", ".join(f"{c} double" for c in columns)
        mean = [(F.sum(F.col(c) * F.col("docs")) / F.sum("docs")).alias(c) for c in columns]
        table = docs.where(~F.col("held")).mapInArrow(learn, schema).groupBy("row").agg(*mean).toArrow()  # at most the model's size
        weights = _weights(model)
        weights[table["row"].to_numpy()] = np.stack([table[c].to_numpy() for c in columns], axis=1)
        model = _with_weights(model, weights)
        shared.unpersist()
    model.thresholds = _thresholds(docs, model)
    docs.unpersist()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``is_toxic``, which applies the language's threshold.

    The whole text is scored; a null text counts as empty. A language without
    a threshold uses 0.5. Existing columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity", "is_toxic")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])
    text = docs.columns.index("text")

    def score(batches):
        for batch in batches:
            found = pa.array(shared.value.scores(batch.column(text).cast(pa.string())), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "toxicity"])

    limit = F.lit(0.5)
    for lang, value in model.thresholds.items():
        limit = F.when(F.col("lang") == lang, value).otherwise(limit)
    return docs.mapInArrow(score, schema).withColumn("is_toxic", F.col("toxicity") >= limit)


def is_held_out(doc_id) -> F.Column:
    """One document in five, by a checksum of its id, is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_on_tables(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The classifier for a data folder, trained without its held-out documents."""
    docs, labels = (read_table(spark, tables_dir, table).where(~is_held_out(F.col("doc_id"))) for table in ("documents", "labels"))
    return fit_toxicity(docs, labels)


def q_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, with the held-out documents marked."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    scored = score_toxicity(docs, train_on_tables(spark, tables_dir))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "is_toxic")
