"""Documents selected by importance resampling towards good text.

Two generative models give each document a probability: one of the good, labelled documents, one of all
documents.  Both are bags of hashed n-grams.  The ratio of the two probabilities is the document's importance
weight, and the selection draws documents without replacement in proportion to it, by the Gumbel top-k rule.

A third model knows the words of toxic documents.  A few insults hardly change the sum over a long text, so it judges
a document by its worst word alone, and one that is likely toxic has no weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import global_row_number
from .tables import choose_rows, stored, with_row_id
from .words import PUNCTUATION, by_bytes, hash_spans, mix, word_spans

#: Cells that n-grams are hashed to.
CELLS = 1 << 17
#: Words' worth of doubt about a cell: with fewer words in it, its ratio stays near 1.
DOUBT = 20
#: Cells that words are hashed to for the toxic model, and documents' worth of doubt about each.  The worst word counts
#: alone there, so cells are many enough that clean words rarely share one with an insult.
TOXIC_CELLS, TOXIC_DOUBT = 1 << 20, 2

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])


def ngram_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cells of each word's three n-grams, a row per word, and each text's bounds in them.

    The n-grams are the word, the word with the one before it, and the shapes of the last three words.  A shape
    holds length, capitals, digits, punctuation, and whether the word repeats one of the two before it, so it
    knows shouting, symbols and loops in any language.  Words are parted from the punctuation behind them.
    """
    data, starts, stops, bounds = word_spans(texts, part=True)
    words = hash_spans(data, starts, stops)
    if not len(words):
        return np.zeros((0, 3), np.int64), bounds

    def count(kind: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(kind[data]))
        return sums[stops] - sums[starts]

    def repeats(back: int) -> np.ndarray:
        return np.append(np.zeros(min(back, len(words)), bool), words[back:] == words[:-back])

    def pairs(h: np.ndarray) -> np.ndarray:
        return mix(np.append(h[:1], h[:-1]) * np.uint64(3) + h)

    length, capitals = stops - starts, count(_UPPER)
    traits = (np.minimum(capitals, 2), capitals == length, count(_DIGIT) > 0, PUNCTUATION[data[starts]], repeats(1), repeats(2), np.minimum(length, 12))
    shape = np.zeros(len(words), np.uint64)
    for trait in traits:
        shape = shape * np.uint64(13) + trait.astype(np.uint64)
    grams = np.stack([words, pairs(words), ~pairs(pairs(mix(shape)))], axis=1)
    return (mix(grams) & np.uint64(CELLS - 1)).astype(np.int64), bounds


def known_documents(labels: DataFrame) -> DataFrame:
    """One row per labelled document that tells its part in the models and in their bounds.

    A document is bad if any of its labels says quality 0, and good if all say 1 and none says toxic; one toxic label
    makes it toxic.  Of the good, the toxic and the clean documents, in order of doc_id, every other one fits a model
    (``fits_good``: true, ``fits_toxic``: 1 toxic, 0 clean).  The rest and the bad ones set the bounds (``label``: 1 good,
    0 bad, ``toxic``: 1 toxic, 0 clean).  All else is null.
    """
    each = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    each = each.agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).selectExpr(
        "doc_id", "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 AND coalesce(toxic, 0) = 0 THEN 1 END AS label", "int(toxic <> 0) AS toxic"
    )

    def halved(kind: str) -> DataFrame:
        numbered = global_row_number(each.where(F.col(kind).isNotNull()).select("doc_id", kind), [F.col(kind), F.col("doc_id")], "n")
        firsts = numbered.groupBy(kind).agg(F.min("n").alias("first"))
        return numbered.join(firsts, kind).select("doc_id", kind, ((F.col("n") - F.col("first")) % 2 == 0).alias(f"{kind}_fits"))

    return stored(
        halved("label").join(halved("toxic"), "doc_id", "full").selectExpr(
            "doc_id", "CASE WHEN label = 1 AND label_fits THEN true END AS fits_good", "CASE WHEN toxic_fits THEN toxic END AS fits_toxic",
            "CASE WHEN label = 0 OR NOT label_fits THEN label END AS label", "CASE WHEN NOT toxic_fits THEN toxic END AS toxic",
        ),
        "known-documents",
    )


def toxic_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The toxic model's cell of each word, and each text's bounds in them."""
    data, starts, stops, bounds = word_spans(texts, around=True)
    return (mix(hash_spans(data, starts, stops)) & np.uint64(TOXIC_CELLS - 1)).astype(np.int64), bounds


def fit_ratios(docs: DataFrame, known: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The good and the toxic model, from one pass over all documents joined with what is known of them.

    The good model has for each cell the log of its probability in good documents over that in all documents.  It leans
    on the latter where a cell has few words, so that a word seen in no good document yet costs next to nothing while it
    is rare.  The toxic model has for each cell the log of the share of toxic documents that have it over that of clean
    ones.  Documents are counted there and not words, so that a name repeated in one toxic text does not pass for an insult.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cells of both models in a row: words in good and in all documents, then toxic and clean documents.
        chosen, others = np.zeros((2, CELLS + TOXIC_CELLS), np.int64)
        for some in by_bytes(batches, 0):
            cells, bounds = ngram_cells(some.column(0))
            others[:CELLS] += np.bincount(cells.ravel(), minlength=CELLS)
            mine = np.repeat(some.column(1).is_valid().to_numpy(zero_copy_only=False), np.diff(bounds))
            chosen[:CELLS] += np.bincount(cells[mine].ravel(), minlength=CELLS)
            some = some.filter(some.column(2).is_valid())
            is_toxic = some.column(2).to_numpy() == 1
            cells, bounds = toxic_cells(some.column(0))
            pairs = np.unique(np.repeat(np.arange(some.num_rows), np.diff(bounds)) * TOXIC_CELLS + cells)
            for n, those in ((chosen, is_toxic), (others, ~is_toxic)):
                n[CELLS:] += np.bincount(pairs[those[pairs // TOXIC_CELLS]] % TOXIC_CELLS, minlength=TOXIC_CELLS)
        used = np.flatnonzero(chosen + others)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(chosen[used]), pa.array(others[used])], names=["cell", "chosen", "others"])

    # Labels grow with the corpus, so they are never sent to every task: disk use is then in proportion at any size.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(known.hint("merge"), "doc_id", "left").select("text", "fits_good", "fits_toxic")
    counts = texts.mapInArrow(count, "cell long, chosen long, others long")
    sums = counts.groupBy("cell").agg(F.sum("chosen").alias("chosen"), F.sum("others").alias("others")).toArrow()  # a row per cell at most
    chosen, others = np.zeros((2, CELLS + TOXIC_CELLS))
    cells = sums["cell"].to_numpy()
    chosen[cells], others[cells] = sums["chosen"].to_numpy(), sums["others"].to_numpy()

    good_ratios, toxic_ratios = np.zeros(CELLS, np.float32), np.zeros(TOXIC_CELLS, np.float32)
    if chosen[:CELLS].any():
        share = chosen[:CELLS].sum() / others[:CELLS].sum()
        good_ratios[:] = np.log((chosen[:CELLS] + DOUBT * share) / (others[:CELLS] + DOUBT) / share)
    n_toxic, n_fitted = known.agg(F.sum("fits_toxic"), F.count("fits_toxic")).first()
    if n_toxic and n_toxic < n_fitted:
        share = n_toxic / n_fitted
        toxic_ratios[:] = np.log((chosen[CELLS:] / share + TOXIC_DOUBT) / (others[CELLS:] / (1 - share) + TOXIC_DOUBT))
    return good_ratios, toxic_ratios


def importance(docs: DataFrame, ratios: np.ndarray, toxic_ratios: np.ndarray) -> DataFrame:
    """Per row: row, doc_id, ``log_weight`` and ``worst_word`` (both 0 for a text without words)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in by_bytes(batches, 2):
            cells, bounds = ngram_cells(some.column(2))
            sums = np.append(0, np.cumsum(ratios[cells].sum(axis=1, dtype=np.float64)))
            words, ends = toxic_cells(some.column(2))
            worst, has_words = np.zeros(some.num_rows), np.diff(ends) > 0
            if len(words):
                worst[has_words] = np.maximum.reduceat(toxic_ratios[words], ends[:-1][has_words])
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(1), pa.array(sums[bounds[1:]] - sums[bounds[:-1]]), pa.array(worst)],
                names=["row", "doc_id", "log_weight", "worst_word"],
            )

    rows = with_row_id(docs.select(F.col("doc_id").cast("long"), "text"), "row").select("row", "doc_id", "text")
    return rows.mapInArrow(weigh, "row long, doc_id long, log_weight double, worst_word double")


def least_toxic_word(weights: DataFrame) -> float:
    """The score of a worst word from which on a document counts as toxic: the one that misjudges the fewest labelled documents.

    Only words more usual in toxic documents count.  Where no bound is better than letting all pass, it is infinite.
    """
    step = F.round(F.col("worst_word") * 50).cast("int").alias("step")
    counts = weights.where("toxic is not null").groupBy(step).agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all"))
    counts = counts.where("step > 0").orderBy(F.desc("step")).toPandas()
    gain = np.cumsum(2 * counts["toxic"].to_numpy(float) - counts["all"].to_numpy(float))
    if not len(gain) or gain.max() <= 0:
        return np.inf
    steps, cut = np.append(counts["step"].to_numpy(float), 0), int(np.argmax(gain))
    return float((steps[cut] + steps[cut + 1]) / 2 / 50)


def least_good_weight(weights: DataFrame) -> float:
    """The log weight that best parts good from bad labelled documents, in the middle of the gap between them.

    Weights are counted on a scale that is fine near zero, so the counts stay few whatever the corpus.  Without
    good or without bad documents nothing can be told apart, and every weight is good enough.
    """
    step = F.round(F.asinh("log_weight") * 50).cast("int").alias("step")
    counts = weights.where("label is not null").groupBy(step).agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("all"))
    counts = counts.orderBy("step").toPandas()
    good = counts["good"].to_numpy(float)
    bad = counts["all"].to_numpy(float) - good
    if not good.sum() or not bad.sum():
        return -np.inf
    right = np.append(0, np.cumsum(bad)) / bad.sum() - np.append(0, np.cumsum(good)) / good.sum()
    cut = int(np.argmax(right))  # bad below, good from here on
    steps = counts["step"].to_numpy(float)
    middle = steps[0] - 1 if cut == 0 else steps[-1] + 1 if cut == len(steps) else (steps[cut - 1] + steps[cut]) / 2
    return float(np.sinh(middle / 50))


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Draw ``k`` rows without replacement, each next one in proportion to exp(log_weight): those with the
    greatest sums of log weight and Gumbel noise.  The noise follows from seed and doc_id, so a draw can be repeated."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "row"), 11) + 0.5) / float(2**53)
    keyed = weights.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    return global_row_number(keyed, [F.col("key").desc(), F.col("row")], "draw").where(F.col("draw") <= k)


def select_good(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Resample ``docs`` towards its good documents: one row per selected row, with row, doc_id, log_weight and key.

    ``labels`` has (doc_id, quality, toxic), and all of it is used.  Half of the good documents fit the model; the others and the bad ones
    tell which weights are typical.  As many documents are drawn as have a weight typical of good ones; noise decides between documents near that bound only.
    Documents with a word as telling as those of toxic ones are not drawn; half of the toxic and clean documents fit that model, the others set its bound.  All of ``docs`` goes into the raw model and is
    weighed, whole texts each.  A null or empty text has weight 1, like text that both models find equally likely.  Repeated
    rows are weighed each.  Without usable labels of both kinds, good and bad or toxic and clean, that model drops nothing.  ``docs`` is a stored table.
    """
    known = known_documents(labels)
    weights = stored(importance(docs, *fit_ratios(docs, known)), "importance")
    judged = weights.join(known, "doc_id")
    clean = F.col("worst_word") < least_toxic_word(judged)
    least = least_good_weight(judged.where(clean))
    weights = weights.where(clean).drop("worst_word")
    return gumbel_top_k(weights, weights.where(F.col("log_weight") >= least).count(), seed)


def keep_good(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The selected rows of ``docs``, with all their columns; nulls, ties and repeated rows as in ``select_good``."""
    return choose_rows(docs, select_good(docs, labels, seed), "left_semi")
