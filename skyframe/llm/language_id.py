"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long.  A byte is
coded in the longest context that has seen it; each shorter step costs that
context's escape probability.  The language whose frozen counts give a text
the shortest code wins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyframe.llm.arrays import slices, text_bytes
from skyframe.session import ship_package

ORDER = 3
UNDETERMINED = "und"

#: A text that costs more bits per byte than evenly likely letters and blanks fits no language.
MAX_BITS = math.log2(27)

#: Code lengths held at a time, over all languages.
JUDGED_NUMBERS = 1 << 20

# Letters in lower case; every other ASCII character reads as a blank.
_READ_AS = np.arange(256, dtype=np.uint32)
_READ_AS[:128] = 32
_READ_AS[97:123] = _READ_AS[65:91] = np.arange(97, 123)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte, the three bytes before it and itself as one number; where texts begin and end.

    Runs of blanks count as one, and each text begins after blanks.
    """
    data, offsets = text_bytes(texts)
    read = _READ_AS[data]
    kept = np.ones(len(read), dtype=bool)
    kept[1:] = (read[1:] != 32) | (read[:-1] != 32)
    firsts = offsets[:-1][offsets[1:] > offsets[:-1]]
    kept[firsts] = read[firsts] != 32
    offsets = np.append(0, np.cumsum(kept))[offsets]
    read = read[kept]
    at = np.arange(len(read)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = read.copy()
    for back in range(1, ORDER + 1):
        earlier = np.full(len(read), 32, dtype=np.uint32)
        earlier[back:] = read[:-back] if len(read) > back else earlier[back:]
        grams |= np.where(at >= back, earlier, np.uint32(32)) << np.uint32(8 * back)
    return grams, offsets


@dataclass(frozen=True)
class LanguageModel:
    """Frozen statistics: bits for each byte in each context, by language.

    ``grams[k]`` are the ascending contexts of ``k`` bytes with the byte they
    code, ``bits[k]`` their code lengths; ``contexts`` and ``escapes`` hold
    what leaving a context costs.
    """

    languages: tuple[str, ...]
    grams: tuple[np.ndarray, ...]
    bits: tuple[np.ndarray, ...]
    contexts: tuple[np.ndarray, ...]
    escapes: tuple[np.ndarray, ...]

    def code_lengths(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each byte under each language."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8, dtype=np.float32)
        if order < ORDER:
            grams = grams & np.uint32((1 << 8 * (order + 1)) - 1)
        found, at = _find(self.grams[order], grams)
        bits = self.bits[order][at]
        if not found.all():
            rest = grams[~found]
            known, context = _find(self.contexts[order], rest >> np.uint32(8))
            leaving = np.where(known[:, None], self.escapes[order][context], np.float32(0))
            bits[~found] = leaving + self.code_lengths(rest, order - 1)
        return bits


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return known[at] == wanted, at


def _build(languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The model from counts of full-length grams per language."""
    parts: dict[str, list[np.ndarray]] = {"grams": [], "bits": [], "contexts": [], "escapes": []}
    for order in range(ORDER + 1):
        short = grams & np.uint32((1 << 8 * (order + 1)) - 1)
        known, row = np.unique(short, return_inverse=True)
        seen = np.zeros((len(known), len(languages)))
        np.add.at(seen, (row, language), counts)
        contexts, of = np.unique(known >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        whole = np.maximum(total + kinds, 1)
        escapes = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / whole), 0).astype(np.float32)
        coded = -np.log2(np.maximum(seen, 1) / whole[of])
        shorter = LanguageModel(tuple(languages), *(tuple(parts[p]) for p in parts)).code_lengths(known, order - 1)
        bits = np.where(seen > 0, coded, escapes[of] + shorter).astype(np.float32)
        for name, value in zip(parts, (known, bits, contexts, escapes)):
            parts[name].append(value)
    return LanguageModel(tuple(languages), *(tuple(parts[p]) for p in parts))


def train_language_model(labelled: DataFrame, texts_per_language: int = 1000) -> LanguageModel:
    """A model from the columns ``text`` and ``lang``.

    It learns from about ``texts_per_language`` different texts of each
    language, chosen by hash, so the statistics stay small at any corpus size.
    A text counts once, however many rows repeat it.  Rows without text or
    language are left out; no rows at all is an error.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    available = dict(rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    if not available:
        raise ValueError("no labelled texts to learn languages from")
    languages = sorted(available)
    share = F.element_at(
        F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / available[lang]))]),
        F.col("lang"),
    )
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()

    def count(batches):
        for batch in batches:
            for number, lang in enumerate(languages):
                for piece in slices(batch.filter(pc.equal(batch["lang"], lang))["text"]):
                    grams, counts = np.unique(_grams(piece)[0], return_counts=True)
                    yield pa.record_batch(
                        {"gram": grams.astype(np.int64), "language": np.full(len(grams), number, np.int32), "n": counts}
                    )

    counted = chosen.mapInArrow(count, "gram long, language int, n long").groupBy("gram", "language").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    if table.empty:  # only blank texts were chosen
        table = table.reindex([0]).fillna({"gram": 0x20202020, "language": 0, "n": 1})
    return _build(
        languages,
        table["gram"].to_numpy().astype(np.uint32),
        table["language"].to_numpy().astype(np.int64),
        table["n"].to_numpy().astype(float),
    )


def _judge(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, its probability, and bits per byte of each text."""
    grams, offsets = _grams(texts)
    bits = np.zeros((len(texts), len(model.languages)))
    # A few thousand bytes at a time: each needs a number for every language.
    step = max(1000, JUDGED_NUMBERS // len(model.languages))
    for begin in range(0, len(grams), step):
        owner = np.searchsorted(offsets, np.arange(begin, min(begin + step, len(grams))), side="right") - 1
        firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lengths = model.code_lengths(grams[begin : begin + step])
        bits[owner[firsts]] += np.add.reduceat(lengths, firsts, axis=0, dtype=np.float64)
    best = bits.argmin(axis=1)
    least = bits.min(axis=1)
    score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
    names = [model.languages[b] for b in best]
    sizes = np.diff(offsets)
    ascii_letters = np.append(0, np.cumsum(((grams & 0xFF) >= 97) & ((grams & 0xFF) < 123)))[offsets]
    for i in np.flatnonzero(np.diff(ascii_letters) == 0):
        if not any(c.isalpha() for c in texts[int(i)].as_py() or ""):
            names[i], score[i], least[i] = UNDETERMINED, 0.0, 0.0
    return names, score, least / np.maximum(sizes, 1)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` plus ``lang_pred``, ``score`` and ``bits_per_byte``, replacing columns of those names.

    The score is the language's probability when all are equally likely
    beforehand.  Null texts and texts without a letter get ``und`` and 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.drop("lang_pred", "score", "bits_per_byte")
    shared = spark.sparkContext.broadcast(model)
    schema = StructType([*documents.schema, *StructType.fromDDL("lang_pred string, score double, bits_per_byte double")])

    def identify(batches):
        for batch in batches:
            found = [_judge(piece, shared.value) for piece in slices(batch["text"])]
            columns = {name: batch[name] for name in batch.schema.names}
            columns["lang_pred"] = pa.array([n for names, _, _ in found for n in names], pa.string())
            for i, name in ((1, "score"), (2, "bits_per_byte")):
                columns[name] = np.concatenate([np.zeros(0), *[f[i] for f in found]])
            yield pa.record_batch(columns)

    return documents.mapInArrow(identify, schema)
