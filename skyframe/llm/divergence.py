"""How the sources of each language differ in their words, as exact integers.

How far two sources differ at one word depends only on how often each has it.
So words are not compared one by one: every word marks one column per source,
that of its count there.  The matrix of marks times its own transpose gives, for
every two sources, the joint table of their counts, and each cell of that table
is priced once.  The products are made in blocks of words and added up.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyframe.llm.arrays import mixed, slices, sums_between, text_bytes, word_spans
from skyframe.llm.shared_keys import BUCKET_BYTES, KEYS, bucketed, judged, lookup, received, rows_by_part
from skyframe.session import ship_package, work_dir
from skyframe.sources.store import write_and_read

#: Words that one task compares.
BLOCK_WORDS = 20_000

#: Words per matrix product: common words have counts of their own, so more words mean many more columns.
PRODUCT_WORDS = 64

# Every byte that is no part of a term reads as a blank, and A-Z in lower case.
_READ_AS = np.full(256, 32, dtype=np.uint8)
_READ_AS[97:123] = _READ_AS[65:91] = np.arange(97, 123)
_READ_AS[128:] = np.arange(128, 256)


_COUNTED = pa.schema(
    [("part", pa.int32()), ("lang", pa.string()), ("source", pa.string())]
    + [(name, pa.list_(pa.int64())) for name in ("keys", "n", "documents")]
    + [("terms", pa.list_(pa.string()))]
)
_KEPT = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("n_lang", pa.int64())]
)


def _terms(texts: pa.Array, salt: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The key of every term of ``texts``, its text's number, and where it lies in the bytes returned last."""
    data, offsets = text_bytes(texts)
    data = _READ_AS[data]
    starts, ends, n_terms = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(n_terms)), n_terms)
    return mixed(sums_between(data + np.uint64(1), starts, ends) + salt), owner, starts, ends, data


def _salt(lang: str) -> np.uint64:
    """Tells the terms of one language from those of the others."""
    return np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()))


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a run of rows with equal keys begins."""
    new = np.zeros(len(sorted_keys[0]), dtype=bool)
    new[:1] = True
    for keys in sorted_keys:
        new[1:] |= keys[1:] != keys[:-1]
    return np.flatnonzero(new)


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as strings."""
    offsets = np.append(0, np.cumsum(ends - starts))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at].tobytes())]
    return pa.Array.from_buffers(pa.string(), len(starts), buffers)


def term_counts(documents: DataFrame, min_documents: int = 10) -> tuple[DataFrame, DataFrame]:
    """How often every source has the terms of its language, and every source's total.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case.
    The first table has ``lang``, ``source``, ``term``, ``n`` and ``n_lang`` (in all
    sources) for terms found in at least ``min_documents`` documents of the language.  The second has
    every ``lang`` and ``source`` of ``documents``, also without terms:
    ``number`` (within the language, from 0), ``total`` (occurrences of kept
    terms) and ``n_terms`` (kept terms of the language).  Null columns count as empty.

    Most terms of a corpus are rare.  Their keys are counted first, as packed
    arrays, and only terms that may be frequent enough become rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    texts, n_parts, bits = bucketed(rows, "lang", "source")
    # A bucket holds one source, so that few terms occur in several buckets; a large source has many.
    buckets = F.ceil((F.sum(F.octet_length("text")) + 1) / BUCKET_BYTES)
    places = (
        rows.groupBy("lang", "source").agg(buckets.alias("buckets"))
        .withColumn("first", F.sum("buckets").over(Window.orderBy("lang", "source")) - F.col("buckets"))
    )
    places = write_and_read(places, work_dir(spark, "source_buckets"))
    own = F.col("first") + F.pmod(F.xxhash64("doc_id", "text"), F.col("buckets"))
    texts = texts.join(places, ["lang", "source"]).select("lang", "source", "text", own.cast("int").alias("bucket"))
    short = np.uint64(64 - bits)
    enough = min(min_documents, 255)

    def send(table: pa.Table) -> pa.Table:
        """In how many of a bucket's documents each term occurs."""
        known = [np.zeros(0, np.uint64)]
        for piece in slices(table["text"]):
            keys, owner, *_ = _terms(piece, _salt(table["lang"][0].as_py()))
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            known.append(keys[_runs(keys, owner)] >> short)
        keys, n = np.unique(np.concatenate(known), return_counts=True)
        return rows_by_part(table["bucket"][0].as_py(), keys, np.minimum(n, enough).astype(np.uint8), bits, n_parts)

    def frequent(marks: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return (np.add.reduceat(marks, groups, dtype=np.int64) >= enough).astype(np.uint8)

    def count(table: pa.Table, found: pa.Table) -> pa.Table:
        """A bucket's occurrences and documents of each term that may be frequent, one row per range of keys."""
        lang, source = table["lang"][0].as_py(), table["source"][0].as_py()
        counted = [_COUNTED.empty_table()]
        for piece in slices(table["text"], BUCKET_BYTES) if found.num_rows else ():
            keys, owner, starts, ends, data = _terms(piece, _salt(lang))
            matter = np.flatnonzero(lookup(keys >> short, *received(found)))
            matter = matter[np.argsort(keys[matter], kind="stable")]
            keys, owner = keys[matter], owner[matter]
            first = _runs(keys)
            if not len(first):
                continue
            new = np.zeros(len(keys), dtype=np.int64)
            new[_runs(keys, owner)] = 1
            bounds = np.array([(i << bits) // n_parts for i in range(n_parts)], dtype=np.uint64) << short
            cuts = pa.array(np.append(np.searchsorted(keys[first], bounds), len(first)).astype(np.int32))
            lists = (
                keys[first].view(np.int64),
                np.diff(np.append(first, len(keys))),
                np.add.reduceat(new, first),
                _spelled(data, starts[matter[first]], ends[matter[first]]),
            )
            columns = [pa.array(np.arange(n_parts, dtype=np.int32)), pa.repeat(lang, n_parts), pa.repeat(source, n_parts)]
            columns += [pa.ListArray.from_arrays(cuts, pa.array(values)) for values in lists]
            counted.append(pa.table(columns, schema=_COUNTED))
        return pa.concat_tables(counted)

    def add_up(table: pa.Table) -> pa.Table:
        """All buckets' counts of the terms in a range of keys, without the rare ones."""
        keys, n, in_documents, terms = (
            pa.concat_arrays([chunk.flatten() for chunk in table[name].chunks]) for name in ("keys", "n", "documents", "terms")
        )
        sources = table["source"].combine_chunks().dictionary_encode()
        row = np.repeat(np.arange(table.num_rows), pc.list_value_length(table["keys"]).to_numpy())
        keys, source = keys.to_numpy(), sources.indices.to_numpy()[row]
        order = np.lexsort((source, keys))
        keys, source, n = keys[order], source[order], n.to_numpy()[order]
        first, of_source = _runs(keys), _runs(keys, source)
        if not len(first):
            return _KEPT.empty_table()
        of_term = np.searchsorted(first, of_source, side="right") - 1
        kept = np.add.reduceat(in_documents.to_numpy()[order], first)[of_term] >= min_documents
        place = pa.array(order[of_source[kept]])
        return pa.table(
            [
                table["lang"].take(pa.array(row).take(place)),
                table["source"].take(pa.array(row).take(place)),
                terms.take(place),
                np.add.reduceat(n, of_source)[kept],
                np.add.reduceat(n, first)[of_term][kept],
            ],
            schema=_KEPT,
        )

    by_bucket = texts.groupBy("bucket")
    frequent_keys = judged(by_bucket.applyInArrow(send, KEYS), frequent)
    counted = by_bucket.cogroup(frequent_keys.groupBy("bucket")).applyInArrow(
        count,
        "part int, lang string, source string, keys array<long>, n array<long>, documents array<long>, terms array<string>",
    )
    counts = write_and_read(
        counted.groupBy("part").applyInArrow(add_up, "lang string, source string, term string, n long, n_lang long"),
        work_dir(spark, "kept_terms"),
    )
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        places.select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .fillna(0, ["total", "n_terms"])
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    )
    return counts, write_and_read(groups, work_dir(spark, "sources"))


def _joint_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the joint tables of all columns of ``counts``, which has a row per term.

    Returns one row per cell (first column, its count, second column, its
    count) and in how many rows the two counts meet.
    """
    n_sources = counts.shape[1]
    # Every (source, count) gets a column; rows with similar counts lie together and mark few different ones.
    levels = [np.unique(column, return_inverse=True) for column in counts.T]
    first = np.cumsum([0, *[len(values) for values, _ in levels]])
    marks = np.stack([places + begin for (_, places), begin in zip(levels, first)], axis=1)
    marks = marks[np.argsort(counts.sum(1), kind="stable")]
    cells, times = [], []
    for begin in range(0, len(marks), PRODUCT_WORDS):
        columns, local = np.unique(marks[begin : begin + PRODUCT_WORDS], return_inverse=True)
        local = local.reshape(-1, n_sources)
        one_hot = np.zeros((len(local), len(columns)), dtype=np.float32)
        one_hot[np.arange(len(local))[:, None], local] = 1
        # Sums of up to PRODUCT_WORDS ones are exact in 32-bit floats.
        product = np.triu(one_hot.T @ one_hot, 1)
        a, b = np.nonzero(product)
        cells.append(columns[a] * first[-1] + columns[b])
        times.append(product[a, b].astype(np.int64))
    cells, where = np.unique(np.concatenate(cells), return_inverse=True)
    columns = np.stack([cells // first[-1], cells % first[-1]], axis=1)
    source = np.searchsorted(first, columns, side="right") - 1
    values = np.concatenate([values for values, _ in levels])[columns]
    summed = np.zeros(len(cells), dtype=np.int64)
    np.add.at(summed, where, np.concatenate(times))
    return np.stack([source[:, 0], values[:, 0], source[:, 1], values[:, 1]], axis=1), summed


def joint_tables(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """For every two sources of a language, how many terms have which two counts.

    Takes the tables of :func:`term_counts`.  Columns: ``lang``, the sources'
    numbers ``a`` and ``b`` (``a`` below ``b``), their counts ``n_a`` and ``n_b``, and
    ``terms``.  Counts of 0 have cells too, so the terms of each pair add up to
    those of the language.
    """
    ship_package(counts.sparkSession)
    largest = groups.agg(F.max("n_terms")).first()[0] or 0
    n_blocks = max(1, -(-largest // BLOCK_WORDS), min(largest // 500, counts.sparkSession.sparkContext.defaultParallelism))

    def compare(table: pa.Table) -> pa.Table:
        _, term = np.unique(table["term"].to_numpy(), return_inverse=True)
        dense = np.zeros((term.max() + 1, table["sources"][0].as_py()), dtype=np.int64)
        dense[term, table["number"].to_numpy()] = table["n"].to_numpy()
        cells, times = _joint_counts(dense)
        columns = dict(zip(("a", "n_a", "b", "n_b"), cells.T.copy()))
        return pa.table({"lang": pa.repeat(table["lang"][0], len(times)), **columns, "terms": times})

    sources = groups.groupBy("lang").agg(F.count("*").cast("int").alias("sources"))
    numbered = counts.join(groups.select("lang", "source", "number"), ["lang", "source"]).join(sources, "lang")
    # Terms travel as 64-bit hashes.
    blocks = numbered.select("lang", "number", "sources", "n", F.xxhash64("term").alias("term")).withColumn(
        "block", F.pmod("term", F.lit(n_blocks))
    )
    cells = blocks.groupBy("lang", "block").applyInArrow(compare, "lang string, a long, n_a long, b long, n_b long, terms long")
    return cells.groupBy("lang", "a", "n_a", "b", "n_b").agg(F.sum("terms").alias("terms"))


def smoothed_share(n: str, total: str, n_terms: str) -> Column:
    """A term's share of all ``total`` occurrences in billionths, as if every term occurred twice more, plus 1.

    Divided three digits at a time, which is exact for totals up to 10 ** 15.
    """
    whole, left = f"({total} + 2 * {n_terms})", f"({n} + 2)"
    digits = []
    for unit in (1_000_000, 1_000, 1):
        digits.append(f"{unit} * ({left} * 1000 div {whole})")
        left = f"({left} * 1000 % {whole})"
    return F.expr(f"1 + {' + '.join(digits)}")


def divergence(p: str, q: str) -> Column:
    """The triangular divergence of two shares, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_divergence(documents: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """How much each two sources of a language differ, and the terms each source uses most beyond its language.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest
    value first, ties by item).  In part ``pair`` the item is another source
    of the language and the value their divergence over all kept terms; in part
    ``term`` it is one of the ``top_terms`` terms that the source has more often than
    the language as a whole.

    Null columns count as empty text.  Sources without terms are compared too;
    where a language keeps no terms, all values are 0.  Repeated rows count as
    documents of their own, and an empty table gives no rows.
    """
    counts, groups = term_counts(documents, min_documents)
    sides = {
        s: groups.select("lang", F.col("number").cast("long").alias(s), F.col("source").alias(f"source_{s}"), F.col("total").alias(f"total_{s}"))
        for s in "ab"
    }
    sizes = groups.select("lang", "n_terms").distinct()
    priced = (
        joint_tables(counts, groups)
        .join(sides["a"], ["lang", "a"]).join(sides["b"], ["lang", "b"]).join(sizes, "lang")
        .withColumn("p", smoothed_share("n_a", "total_a", "n_terms"))
        .withColumn("q", smoothed_share("n_b", "total_b", "n_terms"))
        .groupBy("lang", "source_a", "source_b")
        .agg(F.sum(F.col("terms") * divergence("p", "q")).alias("value"))
    )
    both_ways = F.array(*[F.struct(F.col(f"source_{s}").alias("source"), F.col(f"source_{t}").alias("item")) for s, t in ("ab", "ba")])
    known = priced.select("lang", "value", F.inline(both_ways))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    pairs = others.join(known, ["lang", "source", "item"], "left").fillna(0, ["value"])

    totals = groups.groupBy("lang").agg(F.sum("total").alias("total_lang"))
    terms = (
        counts.join(groups.select("lang", "source", "total", "n_terms"), ["lang", "source"]).join(totals, "lang")
        .withColumn("p", smoothed_share("n", "total", "n_terms"))
        .withColumn("q", smoothed_share("n_lang", "total_lang", "n_terms"))
        .filter("p > q")
        .select("lang", "source", F.col("term").alias("item"), divergence("p", "q").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ("lang", "source", "part", "item", "value", "rank")
    ranked_pairs = pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)})
    ranked_terms = terms.withColumns({"part": F.lit("term"), "rank": F.row_number().over(order)}).filter(F.col("rank") <= top_terms)
    return ranked_pairs.select(*columns).unionByName(ranked_terms.select(*columns))
