"""Scoring toxic language with one Kneser-Ney model of ordinary and one of toxic text.

Both models predict a character from the four before it.  Each learns from the
texts of its own class; what a class has rarely or never seen is filled in from
shorter contexts, whose counts both classes share.  A text is toxic where the
toxic model explains a stretch of it better than the ordinary one, per
character, so neither the text's length nor its language matters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.llm.arrays import slices, text_bytes
from skyframe.session import ship_package, work_dir
from skyframe.sources.store import write_and_read

#: Characters that are counted together: four of context and the one they predict.
ORDER = 5

#: Characters in the stretches that are compared: a short expression.
SPAN = 12

DISCOUNT = 0.9

#: 32 symbols: blanks and signs, a to z in either case, and five for letters beyond ASCII.
SYMBOLS = 32
_SKIPPED = 255
_READ_AS = np.zeros(256, dtype=np.uint8)
_READ_AS[97:123] = _READ_AS[65:91] = np.arange(1, 27)
_READ_AS[128:192] = 27 + np.arange(64) % 5
_READ_AS[192:] = _SKIPPED  # first bytes of longer characters; the bytes after them count

#: Positions scored at a time, so that a very long text needs little more memory than its own bytes.
_STEP = 1 << 19


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all ``texts`` in a row, blanks never twice, and where each text begins and the last ends."""
    data, offsets = text_bytes(texts)
    read = _READ_AS[data]
    kept = read != _SKIPPED
    kept[1:] &= (read[1:] != 0) | (read[:-1] != 0)
    firsts = offsets[:-1][offsets[1:] > offsets[:-1]]
    kept[firsts] = (read[firsts] != 0) & (read[firsts] != _SKIPPED)
    return read[kept], np.append(0, np.cumsum(kept))[offsets]


def _grams(symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each symbol after those before it, as one number; ``at`` is its place in its text, which begins after blanks."""
    grams = symbols.astype(np.int32)
    for back in range(1, min(ORDER, len(symbols))):
        grams[back:] |= np.where(at[back:] >= back, symbols[:-back], 0).astype(np.int32) << 5 * back
    return grams


def _places(starts: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """For the positions from ``low`` to ``high``: the text they lie in, and their place in it."""
    positions = np.arange(low, high)
    text = np.searchsorted(starts, positions, side="right") - 1
    return text, positions - starts[text]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios (toxic over ordinary) of five-character grams, and how they become a score.

    ``grams`` are those seen in either class; any other gets the ratio of its
    ``contexts``, or 0.  There are at most 32 ** 5 grams, whatever the corpus.
    """

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    slope: float = 1.0
    middle: float = 0.0
    _table: list = field(default_factory=list, compare=False)

    def __getstate__(self):
        return {**self.__dict__, "_table": []}

    def table(self) -> np.ndarray:
        """The ratio of every possible gram."""
        if not self._table:
            table = np.zeros((SYMBOLS ** (ORDER - 1), SYMBOLS), dtype=np.float16)
            table[self.contexts] = self.context_ratios[:, None]
            table.ravel()[self.grams] = self.ratios
            self._table.append(table.ravel())
        return self._table[0]

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the mean ratio per character, and that of its most toxic stretch of ``SPAN`` characters.

        A shorter text is one stretch, filled up with neutral characters.
        """
        table = self.table()
        symbols, offsets = _symbols(texts)
        sizes = np.diff(offsets)
        total = np.zeros(len(sizes))
        worst = np.where(sizes > 0, -np.inf, 0.0)
        for begin in range(0, len(symbols), _STEP):
            low, high = max(0, begin - SPAN - ORDER), min(begin + _STEP, len(symbols))
            text, at = _places(offsets, low, high)
            sums = np.append(0.0, np.cumsum(table[_grams(symbols[low:high], at)], dtype=np.float64))
            ends = np.arange(begin - low + 1, high - low + 1)
            stretches = sums[ends] - sums[ends - np.minimum(at[ends - 1] + 1, SPAN)]
            text = text[begin - low :]
            firsts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            np.maximum.at(worst, text[firsts], np.maximum.reduceat(stretches, firsts))
            np.add.at(total, text[firsts], np.add.reduceat(np.diff(sums)[begin - low :], firsts))
        return total / np.maximum(sizes, 1), worst / SPAN

    def score(self, worst: np.ndarray) -> np.ndarray:
        """The probability that a text with this most toxic stretch is toxic."""
        return 1 / (1 + np.exp(np.clip(-self.slope * (worst - self.middle), -500, 500)))


def _discounted(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Kneser-Ney: each count less a discount, which the ``shorter`` contexts' probabilities share out."""
    total = counts.sum(-1, keepdims=True)
    kinds = (counts > 0).sum(-1, keepdims=True, dtype=np.float32)
    mass = np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * shorter
    return np.where(total > 0, mass / np.maximum(total, 1), shorter)


def _shared_probabilities(seen: np.ndarray) -> np.ndarray:
    """Probabilities by contexts of three characters, from how many different characters precede each gram."""
    levels = [seen.reshape([SYMBOLS] * ORDER).sum(0, dtype=np.float32)]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(0, dtype=np.float32))
    known = np.full(SYMBOLS, 1 / SYMBOLS, dtype=np.float32)
    for counts in reversed(levels):
        known = _discounted(counts, np.broadcast_to(known, counts.shape))
    return known.reshape(-1, SYMBOLS)


def _fit_ratios(grams: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """The model from the grams seen and how often each class has them."""
    seen = np.zeros(SYMBOLS**ORDER, dtype=bool)
    seen[grams] = True
    shared = _shared_probabilities(seen)
    contexts, row = np.unique(grams // SYMBOLS, return_inverse=True)
    below = shared[contexts % len(shared)]
    logs, left = [], []
    for n in (ordinary, toxic):
        counts = np.zeros((len(contexts), SYMBOLS), dtype=np.float32)
        counts[row, grams % SYMBOLS] = n
        logs.append(np.log(_discounted(counts, below)))
        total, kinds = counts.sum(1), (counts > 0).sum(1)
        left.append(np.log(np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)))
    ratios = (logs[1] - logs[0])[row, grams % SYMBOLS]
    return ToxicityModel(grams, ratios.astype(np.float16), contexts, (left[1] - left[0]).astype(np.float16))


def _fit_curve(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that tells toxic texts by their most toxic stretch.

    Classes weigh the same.  Targets stay a little within 0 and 1, which keeps
    the slope finite where the classes do not overlap.
    """
    n = np.array([(~toxic).sum(), toxic.sum()])
    target = np.where(toxic, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    weight = 1 / n[toxic.astype(int)]
    centre, scale = worst.mean(), worst.std() + 1e-6
    design = np.stack([(worst - centre) / scale, np.ones(len(worst))], axis=1)
    factors = np.zeros(2)
    for _ in range(50):
        guess = 1 / (1 + np.exp(-design @ factors))
        slopes = design.T @ (weight * (guess - target)) + 1e-3 * factors * [1, 0]
        bends = (design * (weight * guess * (1 - guess))[:, None]).T @ design + 1e-3 * np.diag([1, 1e-3])
        step = np.linalg.solve(bends, slopes)
        factors -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    slope = max(factors[0], 1e-3) / scale
    return float(slope), float(centre - factors[1] / (slope * scale) * scale)


def train_toxicity_model(labelled: DataFrame, curve_texts: int = 4000) -> ToxicityModel:
    """A model from the columns ``text`` and ``toxic`` (1 or 0).

    All labelled texts are counted, but for one in eight, up to about
    ``curve_texts`` in all and chosen by hash: these only fit the curve that turns ratios into
    scores, since a text that was counted would look too familiar.  Rows
    without text or label are left out.  Unless both classes have texts, every
    score is 0.5 at most.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("text is not null and toxic in (0, 1)")
    # Three passes read the texts, so whatever joined them to their labels runs only once.
    rows = write_and_read(rows, work_dir(spark, "labelled_texts"))
    found = {row.toxic: row.n for row in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = {kind: min(1 / 8, curve_texts / 2 / n) for kind, n in found.items()}
    cut = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)) * (1 << 30)
    for_curve = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < cut

    def count(batches):
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for kind in (0, 1):
                for piece in slices(batch.filter(pa.array(toxic == kind))["text"]):
                    symbols, offsets = _symbols(piece)
                    for begin in range(0, len(symbols), _STEP):
                        low, high = max(0, begin - ORDER), min(begin + _STEP, len(symbols))
                        grams = _grams(symbols[low:high], _places(offsets, low, high)[1])[begin - low :]
                        grams, n = np.unique(grams, return_counts=True)
                        yield pa.record_batch({"gram": grams, "ordinary": n * (1 - kind), "toxic": n * kind})

    counts = (
        rows.filter(~for_curve)
        .mapInArrow(count, "gram int, ordinary long, toxic long")
        .groupBy("gram")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    model = _fit_ratios(*(counts[name].to_numpy() for name in ("gram", "ordinary", "toxic")))
    shared = spark.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            for name, piece in _pieces(batch, "toxic"):
                yield pa.record_batch({"toxic": name, "worst": shared.value.measure(piece)[1]})

    curve = rows.filter(for_curve).mapInArrow(measure, "toxic int, worst double").toArrow()
    toxic = curve["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():  # too few texts for a curve of their own
        slope, middle = (10.0, 0.6) if len(found) == 2 else (0.0, 0.0)
    else:
        slope, middle = _fit_curve(curve["worst"].to_numpy(), toxic)
    return ToxicityModel(model.grams, model.ratios, model.contexts, model.context_ratios, slope, middle)


def _pieces(batch: pa.RecordBatch, column: str):
    """The texts of ``batch`` in slices, each with the values of ``column`` beside it."""
    done = 0
    for piece in slices(batch["text"]):
        yield batch[column].slice(done, len(piece)), piece
        done += len(piece)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the log-likelihood ratios per character behind it, for every row.

    ``text_ratio`` covers the whole text, ``stretch_ratio`` its most toxic
    stretch, which decides the score: a few insults would drown in the mean of
    a long text.  Null and empty texts have ratios of 0 and score like any
    neutral text.  Repeated rows are scored each, and an empty table gives none.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for ids, piece in _pieces(batch, "doc_id"):
                mean, worst = shared.value.measure(piece)
                yield pa.record_batch(
                    {"doc_id": ids, "score": shared.value.score(worst), "text_ratio": mean, "stretch_ratio": worst}
                )

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, text_ratio double, stretch_ratio double"
    )
