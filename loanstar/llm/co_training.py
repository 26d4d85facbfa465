"""A quality classifier trained by two views that teach each other.

One view reads a document's words, the other sees only how the page is made:
its source, language, length, lines, and shares of capitals, digits and marks.
Each round, each view labels those of all unlabelled documents that it is surest
of. How many good and bad ones have each feature is counted, and the log ratios are
what the other view starts from when it learns the given labels. On labelled documents set aside from the start each
view is then calibrated (Platt scaling), so that its scores are log odds, and
these are added up, less the prior that both contain.

Both views are logistic regressions over sets of features that a document has
or hasn't. Given labels are learned from a bounded sample; all other documents
teach, and all are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.frames import free_name, send_short_batches, stored
from loanstar.llm.words import hash_strings, in_slices, split_words

WORD_FEATURES, PAGE_FEATURES = 1 << 18, 1 << 13
SIZES = [WORD_FEATURES, PAGE_FEATURES]
_VIEWS = "struct<words: array<int>, page: array<int>>"


class View:
    """Rows of feature numbers: row i has features[bounds[i]:bounds[i + 1]]."""

    def __init__(self, bounds: np.ndarray, features: np.ndarray):
        self.bounds, self.features = np.asarray(bounds, np.int64), features

    @classmethod
    def of(cls, lists: pa.Array) -> View:
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        return cls(np.concatenate([[0], np.cumsum(lengths)]), lists.flatten().to_numpy())

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """Log odds of each row; the last weight is the intercept, and long rows are scaled down."""
        sums = np.concatenate([[0.0], np.cumsum(weights[self.features])])[self.bounds]
        return np.diff(sums) / np.sqrt(np.maximum(np.diff(self.bounds), 1)) + weights[-1]

    def take(self, rows: np.ndarray) -> View:
        lengths = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(bounds[-1]) + np.repeat(self.bounds[rows] - bounds[:-1], lengths)
        return View(bounds, self.features[places])


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def word_view(texts: pa.Array) -> View:
    """The hashed distinct words of each text, A-Z as they are written."""
    words = split_words(texts, lower=False)
    numbers = (hash_strings(words.vocabulary) % np.uint64(WORD_FEATURES)).astype(np.int64)
    rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    found = np.unique(rows * WORD_FEATURES + numbers[words.codes]) if len(rows) else np.zeros(0, np.int64)
    return View(np.searchsorted(found // WORD_FEATURES, np.arange(len(words.bounds))), (found % WORD_FEATURES).astype(np.int32))


def page_view(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> View:
    """Nine features for each page: two names, and seven numbers rounded to steps."""
    texts = texts.fill_null("")
    count = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False).astype(float)
    size = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1).astype(float)
    words, lines = np.maximum(count(r"[^\s]+"), 1), np.maximum(count(r"[^\n]+"), 1)
    numbers = [2 * np.log2(size), 2 * np.log2(lines), 2 * np.log2(words / lines), size / words]
    numbers += [20 * np.sqrt(count(kind) / size) for kind in (r"\p{Lu}", r"\p{Nd}", r"[\p{P}\p{S}]")]
    names = [hash_strings(column.cast(pa.string()).fill_null("?")) for column in (sources, langs)]
    stacked = np.column_stack([*names, *[np.minimum(n, 1000).astype(np.uint64) for n in numbers]])
    mixed = (stacked + np.arange(1, 10, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    features = ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(PAGE_FEATURES)).astype(np.int32)
    return View(np.arange(len(texts) + 1) * 9, features.ravel())


def fit(view: View, labels: np.ndarray, start_at: np.ndarray, epochs: int = 12, batch: int = 64, penalty: float = 1e-5) -> np.ndarray:
    """Weights of a logistic regression, by AdaGrad over shuffled batches; those of unseen features stay as they start."""
    size = len(start_at) - 1
    rng, weights, seen = np.random.default_rng(5), start_at.copy(), np.full(size + 1, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(view))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            own = view.take(rows)
            error = _chance(own.odds(weights)) - labels[rows]
            scaled = error / np.sqrt(np.maximum(np.diff(own.bounds), 1))
            touched, at = np.unique(own.features, return_inverse=True)
            step = np.append(np.bincount(at, np.repeat(scaled, np.diff(own.bounds)), len(touched)), error.sum()) / len(rows)
            touched = np.append(touched, size)
            step += penalty * (weights[touched] - start_at[touched])
            seen[touched] += step**2
            weights[touched] -= 0.3 * step / np.sqrt(seen[touched])
    return weights


def platt(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn odds into calibrated log odds, by Newton's method.

    Labels are pulled in a little, so that a perfect separation stays finite.
    """
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x, at = np.column_stack([odds, np.ones(len(odds))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = _chance(x @ at)
        slope = x.T @ (p - target) + 1e-3 * (at - [1, 0])
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(max(at[0], 0.0)), float(at[1])


def lesson(view: View, labels: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Weights from how many good and bad documents have each feature, scaled to suit the given labels.

    The last number of each is that of all documents. A feature that none has gets no weight.
    """
    if not good[-1] or not bad[-1]:
        return np.zeros(len(good))
    share = good[-1] / (good[-1] + bad[-1])
    weights = np.log((good + share) / (bad + 1 - share)) - np.log(share / (1 - share))
    weights[-1] = 0
    slope, shift = platt(view.odds(weights), labels)
    weights *= slope
    weights[-1] = shift
    return weights


def _odds(words: pa.Array, page: pa.Array, models: list[np.ndarray]) -> tuple[list[View], list[np.ndarray]]:
    """Rounded, so that a document's odds don't depend on those before it in a batch."""
    views = [View.of(words), View.of(page)]
    return views, [np.round(view.odds(model), 5) for view, model in zip(views, models)]


def _teach(unlabelled: DataFrame, models: list[np.ndarray], share: float, good: float) -> list[np.ndarray]:
    """For each view, the documents with each feature that the other is surest are good, and bad."""
    sent = unlabelled.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<text: double, page: double>")
    def odds(words: pa.Array, page: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(o) for o in _odds(words, page, sent.value)[1]], names=["text", "page"])

    ends = [float(share * (1 - good)), float(1 - share * good)]
    judged = unlabelled.select(odds("words", "page").alias("o"))
    cuts = judged.agg(*[F.percentile_approx(f"o.{name}", ends, 10_000) for name in ("text", "page")]).first()
    counts = [np.zeros((2, size + 1)) for size in SIZES]
    if cuts[0] is None:
        return counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [np.zeros((2, size + 1), np.int64) for size in SIZES]
        for batch in batches:
            views, judged = _odds(batch.column("words"), batch.column("page"), sent.value)
            for k, view in enumerate(views):
                other, (low, high) = judged[1 - k], cuts[1 - k]
                for kind, sure in enumerate([(other >= high) & (other > low), (other <= low) & (other < high)]):
                    own[k][kind] += np.bincount(view.take(np.flatnonzero(sure)).features, minlength=SIZES[k] + 1)
                    own[k][kind, -1] += sure.sum()
        for k, found in enumerate(own):
            at = np.flatnonzero(found.any(axis=0))
            columns = [np.full(len(at), k), at, found[0, at], found[1, at]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["view", "feature", "good", "bad"])

    found = unlabelled.select("words", "page").mapInArrow(count, "view bigint, feature bigint, good bigint, bad bigint")
    # At most a row for each feature.
    view, feature, *sums = (c.to_numpy() for c in found.groupBy("view", "feature").agg(F.sum("good"), F.sum("bad")).toArrow().columns)
    for k, own in enumerate(counts):
        own[:, feature[view == k]] = [x[view == k] for x in sums]
    return counts


def co_train(views: list[View], labels: np.ndarray, unlabelled: DataFrame, rounds: int, taught: float) -> list[np.ndarray]:
    """Weights for each view, from labelled rows and the features of all documents that the views label for each other."""
    models = [fit(view, labels, np.zeros(size + 1)) for view, size in zip(views, SIZES)]
    for turn in range(rounds):
        counts = _teach(unlabelled, models, taught * (turn + 1), labels.mean())
        models = [fit(view, labels, lesson(view, labels, *own)) for view, own in zip(views, counts)]
    return models


def score_quality(
    docs: DataFrame, labels: DataFrame, rounds: int = 3, max_labelled: int = 8000, taught: float = 0.15, threshold: float = 0.5
) -> DataFrame:
    """Quality of every document: doc_id, text_score, page_score, score, kept.

    `labels` has doc_id and quality (1 good, 0 bad); other values and null labels
    don't count, and of several for a document the lowest does. At most `max_labelled`
    labels are learned, picked by hash, of which a quarter only calibrate; all whole
    texts are scored. Each round a view teaches the other a share of all documents
    but those whose labels are learned, which grows by `taught`. Scores are probabilities; documents below `threshold` aren't kept. Null
    texts, sources and languages count as empty or unknown, and each row gets a
    score. If the labels are all of one kind, so are the scores; without labels all
    are 1.
    """
    send_short_batches(docs.sparkSession)
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    draw = F.xxhash64(F.lit(7), "doc_id")
    picked = known.orderBy(draw, "doc_id").limit(max_labelled)

    def views(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        both = word_view(texts), page_view(texts, sources, langs)
        lists = [pa.ListArray.from_arrays(pa.array(v.bounds.astype(np.int32)), pa.array(v.features)) for v in both]
        return pa.StructArray.from_arrays(lists, names=["words", "page"])

    @F.arrow_udf(_VIEWS)
    def views_of(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        return in_slices(views)(texts, sources, langs)

    featured = docs.select("doc_id", views_of("text", "source", "lang").alias("v")).select("doc_id", "v.*")
    featured = stored(docs.sparkSession, featured, "quality-features")
    # At most max_labelled ids, and as many rows for the driver. So neither texts nor features are shuffled.
    picked = F.broadcast(stored(docs.sparkSession, picked, "quality-labels"))
    sampled = featured.join(picked, "doc_id").dropDuplicates(["doc_id"])
    held = F.pmod(F.xxhash64(F.lit(8), "doc_id"), F.lit(4)) == 0
    sample = sampled.select("doc_id", "label", held.alias("held"), "words", "page").toArrow().sort_by("doc_id").combine_chunks()
    label = sample.column("label").to_numpy().astype(float)
    aside = sample.column("held").to_numpy().astype(bool)
    if len(set(label[aside])) < 2 or len(set(label[~aside])) < 2:
        only = F.lit(float(label.mean()) if len(label) else 1.0)
        return docs.select("doc_id", only.alias("text_score"), only.alias("page_score"), only.alias("score"), (only >= threshold).alias("kept"))

    views = [View.of(sample.column(name).combine_chunks()) for name in ("words", "page")]
    taking_part = np.flatnonzero(~aside)
    unlabelled = featured.join(picked, "doc_id", "left_anti")
    models = co_train([v.take(taking_part) for v in views], label[taking_part], unlabelled, rounds, taught)
    rows = np.flatnonzero(aside)
    scales = [platt(view.take(rows).odds(model), label[rows]) for view, model in zip(views, models)]
    prior = np.log(label[rows].mean() / (1 - label[rows].mean()))
    sent = docs.sparkSession.sparkContext.broadcast([m.astype(np.float32) for m in models])

    @F.arrow_udf("struct<text_score: double, page_score: double, score: double>")
    def score(words: pa.Array, page: pa.Array) -> pa.Array:
        both = View.of(words), View.of(page)
        odds = [slope * view.odds(model) + shift for view, model, (slope, shift) in zip(both, sent.value, scales)]
        return pa.StructArray.from_arrays([pa.array(_chance(o)) for o in (*odds, sum(odds) - prior)], names=["text_score", "page_score", "score"])

    return featured.select("doc_id", score("words", "page").alias("s")).select("doc_id", "s.*", (F.col("s.score") >= threshold).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """`docs` without the documents scored below the threshold; rows with a null id stay."""
    own = free_name(docs, "bad_id")
    bad = score_quality(docs, labels, **options).where("NOT kept").select(F.col("doc_id").alias(own)).distinct()
    return docs.join(bad, docs["doc_id"] == bad[own], "left_anti")
