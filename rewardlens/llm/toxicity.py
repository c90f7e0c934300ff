"""Toxicity scores from a linear-chain conditional random field.

The field tags every word of a sentence as toxic or not; documents get their
score from the marginals of its forward-backward pass.

Labels are given for documents, so the words to learn from are found first:
in the toxic documents of the sample, the word that best tells them from the
clean ones is taken, the documents that hold it count half from then on, and
so on.  The words taken are the toxic ones.  This explains each document by
few words and passes over those that only come along with them, as in copies.
The field then learns a weight for each word and for each change of tag.  A
logistic function turns a document's marginals into the probability that it
is labelled toxic.

Everything is learnt on the Spark driver from at most ``fit_rows`` labelled
documents of any length; scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.corpus import annotated, read_table, text_or_empty
from rewardlens.llm.words import NORMALISED, located, merged

FIT_ROWS = 4000
# Documents of the sample that a toxic word must explain, and its least log-odds of being in toxic ones.
LEAST_DOCUMENTS = 3
LEAST_ODDS = np.log(5)
EPOCHS = 40
STEP = 0.5
SHRINK = 1e-4
# Labels of one in so many documents are held out, by the CRC-32 of the id.
FOLDS = 5

# As for words, but sentence ends stay, as line feeds.
SENTENCES = bytes(10 if chr(b) in ".!?\n" else NORMALISED[b] for b in range(256))
FOUND = "struct<score: double, spans: array<struct<start: long, end: long>>>"


def sentences(text: bytes) -> list[list[bytes]]:
    return [words for line in text.translate(SENTENCES).split(b"\n") if (words := line.split())]


@dataclass(frozen=True)
class Field:
    """Weights of the toxic tag against the clean one, and of the changes of tag."""

    weights: dict[bytes, float]
    other: float  # of words without a weight
    change: tuple[float, float, float]  # clean to toxic, toxic to clean, toxic to toxic
    scale: tuple[float, float, float]  # of the logistic function: constant, peak, expected words


def marginals(odds: np.ndarray, sizes: np.ndarray, change: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over sentences that lie one after another in ``odds``.

    ``odds`` has each word's log-odds of being toxic by itself.  Returns the
    forward log-odds, the backward ones, and the marginal log-odds.  All
    sentences move a word at a time, the long ones going on alone.
    """
    into, out_of, stay = change
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], (np.cumsum(sizes) - sizes)[order]
    longer = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # sentences with a word at each place
    ahead, back = odds.copy(), np.zeros_like(odds)
    for place in range(1, len(longer)):
        at = starts[: longer[place]] + place
        before = ahead[at - 1]
        ahead[at] += np.logaddexp(into, stay + before) - np.logaddexp(0, out_of + before)
    for place in range(len(longer) - 1, 0, -1):
        at = starts[: longer[place]] + place
        after = odds[at] + back[at]
        back[at - 1] = np.logaddexp(out_of, stay + after) - np.logaddexp(0, into + after)
    return ahead, back, ahead + back


def toxic_words(documents: list[np.ndarray], toxic: list[bool], n_words: int) -> np.ndarray:
    """Which of the numbered words explain the toxic documents, found one after another."""
    counts, found = np.zeros((2, n_words)), np.zeros(n_words, bool)
    for ids, is_toxic in zip(documents, toxic):
        counts[int(is_toxic), ids] += 1
    left = [ids for ids, is_toxic in zip(documents, toxic) if is_toxic]
    n_clean = len(documents) - len(left)
    odds = np.log((counts[1] + 0.5) / (len(left) + 1)) - np.log((counts[0] + 0.5) / (n_clean + 1))
    unexplained, weights = counts[1], np.ones(len(left))
    while True:
        gain = np.where((odds > LEAST_ODDS) & (unexplained >= LEAST_DOCUMENTS), unexplained * odds, 0)
        best = int(gain.argmax())
        if not gain[best]:
            break
        found[best] = True
        for i, ids in enumerate(left):
            if best in ids:
                weights[i] /= 2
                unexplained[ids] -= weights[i]
    return found


def _learn_field(texts: list[list[list[bytes]]], toxic: list[bool]) -> Field:
    """Fit the field's weights to the toxic words of the toxic documents, by gradient steps."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for s in t for w in s), np.int64)
    ends = np.cumsum([sum(map(len, t)) for t in texts])
    known = toxic_words([np.unique(x) for x in np.split(ids, ends[:-1])], toxic, len(numbers))
    tags = (known[ids] & np.repeat(toxic, np.diff(ends, prepend=0))).astype(np.float64)
    sizes = np.array([len(s) for t in texts for s in t], np.int64)
    inner = np.ones(len(ids), bool)  # words with another before them
    inner[np.cumsum(sizes) - sizes] = False
    second = np.flatnonzero(inner)
    first = second - 1
    pairs = np.array([((1 - tags[first]) * tags[second]).sum(), (tags[first] * (1 - tags[second])).sum(),
                      (tags[first] * tags[second]).sum()])
    seen = np.bincount(ids, tags, len(numbers))
    weights, other, change = np.zeros(len(numbers)), -3.0, np.zeros(3)
    squares = [np.full(len(numbers), 1e-8), 1e-8, np.full(3, 1e-8)]
    for _ in range(EPOCHS):
        odds = weights[ids] + other
        ahead, back, both = marginals(odds, sizes, tuple(change))
        toxic_here = 1 / (1 + np.exp(-np.clip(both, -50, 50)))
        after = odds[second] + back[second]
        joint = np.stack((change[0] + after, ahead[first] + change[1], ahead[first] + change[2] + after))
        joint = np.exp(joint - np.logaddexp(np.logaddexp.reduce(joint), 0))
        slopes = [seen - np.bincount(ids, toxic_here, len(numbers)) - SHRINK * len(ids) / len(numbers) * weights,
                  tags.sum() - toxic_here.sum(), pairs - joint.sum(1)]
        squares = [s + g * g for s, g in zip(squares, slopes)]
        moves = [STEP * g / np.sqrt(s) for s, g in zip(squares, slopes)]
        weights, other, change = weights + moves[0], other + moves[1], change + moves[2]
    return Field(dict(zip(numbers, weights.tolist())), float(other), tuple(change.tolist()), (0.0, 0.0, 0.0))


def evidence(texts: list[list[list[bytes]]], field: Field) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each text: its highest marginal log-odds and the log of its expected toxic words; all marginals."""
    sizes = np.array([len(s) for t in texts for s in t], np.int64)
    odds = np.fromiter(map(field.weights.get, (w for t in texts for s in t for w in s), repeat(0.0)),
                       np.float64, int(sizes.sum())) + field.other
    both = np.clip(marginals(odds, sizes, field.change)[2], -15, 15)
    ends = np.cumsum([sum(map(len, t)) for t in texts])
    each = np.split(both, ends[:-1])
    return np.array([(x.max(initial=-15), np.log((1 / (1 + np.exp(-x))).sum() + 1e-6)) for x in each]), each


def learn(rows: list[tuple[str, bool]], toxic_share: float) -> Field:
    """Learn from labelled texts; ``toxic_share`` is the share of toxic labels overall."""
    same: dict[bytes, bytes] = {}  # equal words share one object, which bounds the memory for many texts
    texts = [[[same.setdefault(w, w) for w in s] for s in sentences(t.encode())] for t, _ in rows]
    toxic = [y for _, y in rows]
    if len(set(toxic)) < 2:  # nothing to tell apart
        return Field({}, -3.0, (0.0, 0.0, 0.0), (5.0 if toxic and toxic[0] else -5.0, 0.0, 0.0))
    field = _learn_field(texts, toxic)
    x = np.column_stack((np.ones(len(rows)), evidence(texts, field)[0]))
    y = np.array(toxic, float)
    share = y.mean()
    weigh = np.where(y == 1, toxic_share / share, (1 - toxic_share) / (1 - share))
    scale = np.zeros(3)
    for _ in range(25):  # Newton steps of a logistic regression, held near zero
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        slope = x.T @ (weigh * (y - p)) - 0.1 * scale
        curve = (x * (weigh * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        scale = scale + np.linalg.solve(curve, slope)
    return Field({w: v for w, v in field.weights.items() if abs(v) > 0.05}, field.other, field.change,
                 tuple(scale.tolist()))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def sample_labelled(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Field:
    """Learn the field from at most ``fit_rows`` labelled documents that aren't held out.

    Half of the rows may be toxic; the ids' hashes choose.  Repeated texts count once.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out()).select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows // 2)
        chosen = some if chosen is None else chosen.union(some)
    rows = (docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct()
            .orderBy(F.xxhash64("text"), "text", "toxic").limit(fit_rows).collect())
    return learn([(r.text, r.toxic == 1) for r in rows], counts.get(1, 0) / max(1, sum(counts.values())))


def toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """(doc, found) for every row of ``docs``: the row, and what the field says of its whole ``text``.

    ``found`` has the score (0 to 1) and the toxic spans as character offsets.
    NULL and empty texts score as texts without toxic words.  Other columns
    are passed on, never read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def find(texts: list[bytes]) -> list[dict]:
        facts, each = evidence([sentences(t) for t in texts], sent.value)
        scale = sent.value.scale
        scores = 1 / (1 + np.exp(-np.clip(scale[0] + facts @ np.array(scale[1:]), -30, 30)))
        out = []
        for text, score, odds in zip(texts, scores.tolist(), each):
            runs = merged([(i, i + 1) for i in np.flatnonzero(odds > 0).tolist()])
            out.append({"score": score, "spans": [{"start": a, "end": b} for _, _, a, b in located(text, runs)]})
        return out

    return annotated(docs, find, FOUND)


def toxic_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with the probability that it is toxic."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    rows = toxicity(docs, sample_labelled(docs, read_table(spark, corpus_dir, "labels")))
    return rows.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "found.score",
                       (F.col("found.score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The rows of ``docs`` that score below 0.5."""
    field = sample_labelled(docs, read_table(spark, corpus_dir, "labels"))
    return toxicity(docs, field).where("found.score < 0.5").select("doc.*")
