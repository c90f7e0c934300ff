"""Fill missing item brand codes with a classifier trained on coded items.

Each item becomes a bag of tokens built with built-in column functions: the
words of its description, its barcode and user-flagged barcode, and a price
band.  Coded brand documents add one training row each, from the words of
the brand name and its barcode.  The model is a token-vote form of naive
Bayes kept as a DataFrame, one row per token, so its size follows the
vocabulary and never a dense codes x features matrix that would have to be
broadcast whole:

* training counts (token, code) pairs with a partially aggregated
  ``groupBy`` and keeps, per token, the code it co-occurs with most (its
  vote), how often, and how often the token occurs at all;
* a token's evidence for its vote is the log-odds of the smoothed
  P(code | token) minus the log-odds of the prior P(code); the token's
  other share is spread over the other codes by their priors, and tokens
  with no positive evidence are ignored;
* an item's score for a code is log P(code) plus the evidence of the tokens
  that vote for it; the item takes the best-scoring code among its votes
  and the most common code (the fallback for items with no telling token).
  ``confidence`` is that code's posterior when every code without votes keeps
  its prior mass.

Scoring streams item tokens past the hashed token table, so a frequent token's
rows are never held or sorted in one task, and then deals the votes out by
item; an item's group holds at most its own distinct tokens, and more votes
are dealt to more tasks.  The smoothing is chosen by accuracy on a held-out
fifth of the coded items, all candidates scored in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.columns import parse_decimal_text
from rewardlens.operators.items import explode_items
from rewardlens.session import checkpoint_dir
from rewardlens.sources.exports import default_output_root, read_export

# Candidate smoothing strengths (pseudo-items), chosen by held-out accuracy.
SMOOTHING_GRID = (10.0, 1.0, 0.1)

# Token votes that one task groups by item, on average.
VOTES_PER_TASK = 500_000

# A token no item text can produce (tokens carry a "kind:" prefix); one per
# item, it counts items per code alongside the token counts.
_ITEM_MARK = "\u0000item"

# Columns that identify an item.
ITEM_KEY = ("receipt_id", "item_position")

FEATURE_FIELDS = ["brandCode", "description", "barcode", "userFlaggedBarcode", "finalPrice"]


def item_tokens(receipt_docs: DataFrame) -> DataFrame:
    """Items with their (possibly NULL) brand code and a token array."""
    items = explode_items(receipt_docs, FEATURE_FIELDS, keep=[F.col("_id").alias("receipt_id")])
    price = parse_decimal_text(F.col("item.finalPrice"))
    # Price band: roughly logarithmic buckets so that similar prices share a token.
    band = F.when(price.isNotNull(), F.concat(
        F.lit("price:"), F.floor(F.log2(F.greatest(price.cast("double"), F.lit(0.01)) * 4))
        .cast("string")))
    extras = F.array_compact(F.array(
        F.concat(F.lit("barcode:"), F.col("item.barcode")),
        F.concat(F.lit("flagged:"), F.col("item.userFlaggedBarcode")),
        band))
    return items.select(
        "receipt_id", "item_position",
        F.col("item.brandCode").alias("brand_code"),
        F.concat(_words(F.col("item.description")), extras).alias("tokens"))


def _words(text: Column) -> Column:
    """Lower-cased letter-and-digit runs of ``text`` as ``word:`` tokens."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"),
                     lambda w: w != "")
    return F.transform(words, lambda w: F.concat(F.lit("word:"), w))


def brand_tokens(brand_docs: DataFrame) -> DataFrame:
    """Coded brand documents as labeled pseudo-items: name words and barcode.

    A brand's own barcode and the words of its name tell its code as an
    item's would, so they join the coded items as training rows.  The key
    is the brand id (receipt ids and brand ids are distinct object ids) at
    item position 0.
    """
    return brand_docs.where(F.col("brandCode").isNotNull()).select(
        F.col("_id").alias("receipt_id"), F.lit(0).cast("int").alias("item_position"),
        F.col("brandCode").alias("brand_code"),
        F.concat(_words(F.col("name")), F.array_compact(F.array(
            F.concat(F.lit("barcode:"), F.col("barcode"))))).alias("tokens"))


def _pair_counts(labeled: DataFrame, held: Column) -> DataFrame:
    """(token, brand_code, held, n): coded items per token and code, by split.

    Counted once for both the training split and the whole labeled set; the
    distinct-token explode is partially aggregated before its shuffle.
    """
    pairs = labeled.select("brand_code", held.alias("held"),
                           F.explode_outer(F.array_distinct("tokens")).alias("token"))
    return pairs.groupBy("token", "brand_code", "held").agg(F.count(F.lit(1)).alias("n"))


def _code_counts(pair_counts: DataFrame) -> tuple[DataFrame, int, str, int]:
    """Items per code, the total, and the most common code (ties to the greatest).

    Every item has exactly one row with a NULL token or one row per distinct
    token; items are counted from ``n`` of a single token per item, so the
    counts come from an item-level count kept next to the pairs.
    """
    per_code = pair_counts.where(F.col("token") == F.lit(_ITEM_MARK)).groupBy("brand_code") \
        .agg(F.sum("n").alias("n_code"))
    # One row read back: the total and the fallback code become literals.
    summary = per_code.agg(F.sum("n_code").alias("total"),
                           F.max(F.struct("n_code", "brand_code")).alias("top")).first()
    if summary is None or not summary["total"]:
        raise ValueError("no coded items to train on")
    top = summary["top"]
    return per_code, int(summary["total"]), top["brand_code"], int(top["n_code"])


def _token_stats(pair_counts: DataFrame, per_code: DataFrame, total: int) -> DataFrame:
    """(token, vote_code, n_best, n_token, vote_prior) from (token, code) counts."""
    per_pair = pair_counts.where(F.col("token") != F.lit(_ITEM_MARK)) \
        .groupBy("token", "brand_code").agg(F.sum("n").alias("n"))
    per_token = per_pair.groupBy("token").agg(
        F.sum("n").alias("n_token"),
        F.max(F.struct(F.col("n"), F.col("brand_code"))).alias("_best"))
    priors = (per_code.select(
        F.col("brand_code").alias("vote_code"),
        (F.col("n_code") / F.lit(float(total))).alias("vote_prior")))
    return per_token.select(
        "token", F.col("_best.brand_code").alias("vote_code"),
        F.col("_best.n").alias("n_best"), "n_token").join(priors, "vote_code").select(
        "token", "vote_code", "n_best", "n_token", "vote_prior")


class BrandCodeModel:
    """Token table, fallback code and smoothing of a fitted model."""

    def __init__(self, tokens: DataFrame, fallback_code: str, fallback_prior: float,
                 smoothing: float):
        self.tokens = tokens
        self.fallback_code = fallback_code
        self.fallback_prior = fallback_prior
        self.smoothing = smoothing


def _deal_out(votes: DataFrame, n_votes: int, key: list[str]) -> DataFrame:
    """``votes`` with those of an item together, in as many tasks as their number asks for.

    Spark writes a shuffle of up to ``bypassMergeThreshold`` partitions straight to
    files, but holds a task's rows in memory to sort them for more; so only a session
    that asks for more shuffle partitions gets more.
    """
    spark = votes.sparkSession
    tasks = -(-n_votes // VOTES_PER_TASK)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tasks <= min(partitions, spark.sparkContext.defaultParallelism):
        return votes.repartition(*key)
    unsorted = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return votes.repartition(min(tasks, max(partitions, unsorted)), *key)


def _token_votes(model_tokens: DataFrame, items: DataFrame, key: list[str],
                 keep: list[str]) -> DataFrame:
    """One row per item and distinct token, with the token's vote (NULL if none).

    An item without tokens keeps one row whose token is NULL.  The rows are dealt
    out by ``key`` before they are grouped: after the join a task holds few tokens of
    many items, so grouping there would keep a frequent token's rows without reducing them.
    """
    toks = items.select(*key, *keep, F.explode_outer(F.array_distinct("tokens")).alias("token"))
    votes = toks.join(model_tokens.hint("shuffle_hash"), "token", "left").drop("token")
    n_votes = items.agg(F.sum(F.greatest(F.size("tokens"), F.lit(1)))).first()[0] or 0
    return _deal_out(votes, n_votes, key)


def _evidence(smoothing: float) -> Column:
    """A token's log-odds evidence for its vote, smoothed toward the prior.

    With P = (n_best + a p) / (n_token + a) the smoothed share of the vote
    among the token's items and p the vote's prior, the evidence is
    logit(P) - logit(p).  The token's remaining share is read as spread over
    the other codes in proportion to their priors, which scales all of them
    by one common factor; that factor cancels from the choice and from the
    posterior, leaving this difference of log-odds on the voted code.
    """
    a = F.lit(float(smoothing))
    p = F.col("vote_prior")
    share = F.col("n_best") + a * p
    rest = F.col("n_token") - F.col("n_best") + a * (F.lit(1.0) - p)
    return F.log(share * (F.lit(1.0) - p) / (rest * p))


def _positive(evidence: Column) -> Column:
    return F.when(evidence > 0, evidence)


def _with_fallback(best: Column, voted_fallback: Column, fallback_code: str,
                   fallback_prior: float) -> Column:
    """The better of the best voted code and the fallback code on its prior alone."""
    fallback = F.struct(F.log(F.lit(float(fallback_prior))).alias("score"),
                        F.lit(fallback_code).alias("code"))
    return F.when(F.coalesce(voted_fallback, F.lit(False)), best) \
        .otherwise(F.greatest(best, fallback))


def fit_brand_code_model(labeled: DataFrame,
                         smoothing: tuple[float, ...] = SMOOTHING_GRID,
                         key: tuple[str, ...] = ITEM_KEY) -> BrandCodeModel:
    """Fit the token-vote model on items with a known brand code.

    The smoothing (pseudo-items that pull a token's code share toward the
    prior) is chosen on a held-out fifth of the labeled items, picked by a
    hash of the item key: strong smoothing silences tokens seen only a few
    times, weak smoothing lets a rare but telling token (a barcode) decide.
    The model is then refit on all labeled items.
    """
    key = list(key)
    held = (F.abs(F.xxhash64(*key)) % 5) == 0
    # Each item adds one marker token so that item counts per code come
    # from the same pass as the token counts.
    marked = labeled.withColumn("tokens", F.concat(
        F.coalesce("tokens", F.array().cast("array<string>")), F.array(F.lit(_ITEM_MARK))))
    counts = _pair_counts(marked, held).checkpoint(eager=True)
    train_counts = counts.where(~F.col("held"))
    test = labeled.where(held)
    best_alpha = smoothing[0]
    if len(smoothing) > 1:
        per_code, total, code, n_code = _code_counts(train_counts)
        # The token table is scored against and measured for broadcast; materialise it once.
        table = _token_stats(train_counts, per_code, total).checkpoint(eager=True)
        votes = _token_votes(table, test, key, ["brand_code"])
        per_code = votes.groupBy(*key, "vote_code").agg(
            F.any_value("brand_code").alias("brand_code"),
            F.any_value("vote_prior").alias("vote_prior"),
            *[F.sum(_positive(_evidence(a))).alias(f"w{i}") for i, a in enumerate(smoothing)])
        per_item = per_code.groupBy(*key).agg(
            F.any_value("brand_code").alias("brand_code"),
            F.max(F.col("vote_code") == F.lit(code)).alias("_voted_fallback"),
            *[F.max(F.when(F.col(f"w{i}").isNotNull(), F.struct(
                (F.log("vote_prior") + F.col(f"w{i}")).alias("score"),
                F.col("vote_code").alias("code")))).alias(f"b{i}")
              for i in range(len(smoothing))])
        hits = [F.avg((_with_fallback(F.col(f"b{i}"), F.col("_voted_fallback"), code,
                                      n_code / total)["code"]
                       == F.col("brand_code")).cast("double")).alias(f"a{i}")
                for i in range(len(smoothing))]
        scores = per_item.agg(*hits).first()
        if scores is not None and scores[0] is not None:
            # Ties go to the earlier (stronger) smoothing.
            best_alpha = max(enumerate(smoothing), key=lambda ia: (scores[ia[0]], -ia[0]))[1]
    per_code, total, code, n_code = _code_counts(counts)
    table = _token_stats(counts, per_code, total).checkpoint(eager=True)
    return BrandCodeModel(table, code, n_code / total, best_alpha)


def predict_brand_codes(model: BrandCodeModel, items: DataFrame,
                        key: tuple[str, ...] = ITEM_KEY,
                        keep: tuple[str, ...] = ("brand_code",)) -> DataFrame:
    """Key and ``keep`` columns of each item with ``inferred_brand_code`` and ``confidence``.

    Token votes are summed per (item, code) and the best code is taken per
    item, both with built-in aggregates.  ``confidence`` is the chosen
    code's posterior: its exp(score) over the sum for all voted codes, the
    fallback and the prior mass of every code without votes.
    """
    key, keep = list(key), [c for c in keep if c not in key]
    votes = _token_votes(model.tokens, items, key, keep)
    w = _positive(_evidence(model.smoothing))
    voted = votes.withColumn("vote_code", F.when(w.isNotNull(), F.col("vote_code")))
    per_code = voted.groupBy(*key, "vote_code").agg(
        *[F.any_value(c).alias(c) for c in keep],
        F.any_value("vote_prior").alias("vote_prior"),
        F.sum(w).alias("w"))
    score = F.log("vote_prior") + F.col("w")
    is_vote = F.col("vote_code").isNotNull()
    per_item = per_code.groupBy(*key).agg(
        *[F.any_value(c).alias(c) for c in keep],
        F.max(F.when(is_vote, F.struct(score.alias("score"), F.col("vote_code").alias("code"))))
        .alias("_best"),
        F.collect_list(F.when(is_vote, score)).alias("_scores"),
        F.coalesce(F.sum(F.when(is_vote, F.col("vote_prior"))), F.lit(0.0)).alias("_mass"),
        F.max(F.col("vote_code") == F.lit(model.fallback_code)).alias("_voted_fallback"))
    fb_prior = float(model.fallback_prior)
    voted_fallback = F.coalesce(F.col("_voted_fallback"), F.lit(False))
    best = _with_fallback(F.col("_best"), voted_fallback, model.fallback_code, fb_prior)
    b = best["score"]
    spread = F.aggregate("_scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - b))
    fb_term = F.when(voted_fallback, F.lit(0.0)).otherwise(F.exp(F.log(F.lit(fb_prior)) - b))
    rest = F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_mass")
                      - F.when(voted_fallback, F.lit(0.0)).otherwise(F.lit(fb_prior)))
    confidence = F.lit(1.0) / (spread + fb_term + rest * F.exp(-b))
    return per_item.select(*key, *keep, best["code"].alias("inferred_brand_code"),
                           confidence.alias("confidence"))


def infer_item_brand_code(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every item with its brand code, NULL codes filled by the model.

    Columns: receipt_id, item_position, brand_code (as exported),
    inferred_brand_code and confidence (for items whose code was NULL),
    brand_code_filled (the known or inferred code) and is_inferred.
    """
    items = item_tokens(read_export(spark, export_dir, "receipt_docs"))
    # Training passes over the tokens several times; materialise them once.
    checkpoint_dir(spark)
    items = items.checkpoint(eager=True)
    coded = items.where(F.col("brand_code").isNotNull()).select(
        *ITEM_KEY, "brand_code", "tokens")
    brands = brand_tokens(read_export(spark, export_dir, "brand_docs"))
    model = fit_brand_code_model(coded.unionByName(brands))
    missing = predict_brand_codes(model, items.where(F.col("brand_code").isNull()), keep=()) \
        .select(*ITEM_KEY, F.lit(None).cast("string").alias("brand_code"),
                "inferred_brand_code", "confidence")
    known = items.where(F.col("brand_code").isNotNull()).select(
        *ITEM_KEY, "brand_code", F.lit(None).cast("string").alias("inferred_brand_code"),
        F.lit(None).cast("double").alias("confidence"))
    both = known.unionByName(missing)
    return both.select(
        "receipt_id", "item_position", "brand_code", "inferred_brand_code", "confidence",
        F.coalesce("brand_code", "inferred_brand_code").alias("brand_code_filled"),
        F.col("brand_code").isNull().alias("is_inferred"))


def brand_code_fill_quality(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per brand code: items whose missing code the model fills with it, and how surely.

    Columns: brand_code, filled_items, mean_confidence, min_confidence and
    share (of all filled items).  A code that absorbs most fills at low
    confidence is the fallback at work rather than evidence.
    """
    filled = infer_item_brand_code(spark, export_dir).where(F.col("is_inferred"))
    per_code = filled.groupBy(F.col("inferred_brand_code").alias("brand_code")).agg(
        F.count(F.lit(1)).alias("filled_items"),
        F.avg("confidence").alias("mean_confidence"),
        F.min("confidence").alias("min_confidence")).checkpoint()
    # One row read back: the number of filled items becomes a literal.
    total = per_code.agg(F.sum("filled_items").alias("n")).first()["n"] or 0
    return per_code.withColumn(
        "share", F.try_divide(F.col("filled_items").cast("double"), F.lit(float(total))))
