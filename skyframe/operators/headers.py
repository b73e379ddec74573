"""Primary-header operators: header maps, pointings and their quarantine.

Only the bytes up to the primary header's ``END`` card are needed, and a
header is plain text in fixed 80-column cards, so the whole parse is native:
the JVM cuts each file to a fixed prefix (the whole file only when its header
is longer), splits it into cards with a regex, and builds the keyword map
with higher-order array functions.  No byte crosses to Python, and every
later step is a Column expression too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.functions.columns import filter_band, header_double, header_text
from skyframe.sources.tables import POINTING_KEYS

# Ten blocks hold a primary header with a few hundred HISTORY cards.
HEADER_PREFIX_BYTES = 10 * 2880

END_CARD_KEYWORD = "END     "


def header_bytes(content="content", length="length", prefix: int = HEADER_PREFIX_BYTES) -> Column:
    """The leading bytes that hold the primary header.

    A fixed prefix when an ``END`` card starts at a multiple of 80 bytes inside
    it, else the whole file.
    """
    content = F.col(content)
    head = F.substring(content, 1, prefix)
    aligned_end = F.decode(head, "ISO-8859-1").rlike(r"(?s)^(?:.{80})*?END     ")
    return F.when(aligned_end | (F.col(length) <= prefix), head).otherwise(content)


def card_value(card: Column) -> Column:
    """Value text of a ``KEY = value / comment`` card.

    Quoted strings lose their quotes and trailing blanks and read ``''`` as a
    quote; other values end at the first ``/`` and are trimmed.
    """
    text = F.substring(card, 11, 70)
    quoted = F.ltrim(text).startswith("'")
    inside = F.regexp_extract(text, r"^ *'((?:[^']|'')*)", 1)
    string_value = F.rtrim(F.replace(inside, F.lit("''"), F.lit("'")))
    plain = F.trim(F.regexp_extract(text, r"^([^/]*)", 1))
    return F.when(quoted, string_value).otherwise(plain)


def primary_headers(
    files: DataFrame, prefix: int = HEADER_PREFIX_BYTES, carried: tuple[str, ...] = ()
) -> DataFrame:
    """``path``, the ``carried`` columns, ``status`` and ``header`` of every file: status is ok, empty or no_end.

    ``header`` maps keyword (columns 1-8, trimmed) to value text for cards
    with ``= `` in columns 9-10 before the ``END`` card; the first of repeated
    keywords wins.  Each step is its own projection, so the cards and entries
    are computed once per file rather than once per use.
    """
    text = F.decode(header_bytes(prefix=prefix), "ISO-8859-1")
    cards = files.select("path", *carried, "length", F.regexp_extract_all(text, F.lit("(?s)(.{80})"), 1).alias("cards"))
    ended = cards.select(
        "path",
        *carried,
        "length",
        "cards",
        F.array_position(
            F.transform("cards", lambda c: F.substring(c, 1, 8) == END_CARD_KEYWORD), F.lit(True)
        ).alias("end"),
    )
    valued = ended.select(
        "path",
        *carried,
        "length",
        "end",
        F.filter(
            F.slice("cards", F.lit(1), F.greatest(F.col("end") - 1, F.lit(0)).cast("int")),
            lambda c: F.substring(c, 9, 2) == "= ",
        ).alias("valued"),
    )
    entries = valued.select(
        "path",
        *carried,
        "length",
        "end",
        F.transform(
            "valued", lambda c: F.struct(F.trim(F.substring(c, 1, 8)).alias("key"), card_value(c).alias("value"))
        ).alias("entries"),
    )
    keyed = entries.select("*", F.transform("entries", lambda e: e["key"]).alias("keys"))
    first = F.filter("entries", lambda e, i: (e["key"] != "") & (F.array_position("keys", e["key"]) == i + 1))
    status = F.when(F.col("length") == 0, F.lit("empty")).when(F.col("end") == 0, F.lit("no_end")).otherwise(
        F.lit("ok")
    )
    parsed = F.struct(status.alias("status"), F.when(status == "ok", F.map_from_entries(first)).alias("header"))
    # The parse leaves through a generator: filters on its output cannot be
    # pushed below it, where they would inline the whole parse once per
    # use of the header map.
    return keyed.select("path", *carried, F.inline(F.array(parsed)))


def read_headers(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header maps of readable files, and ``path, reason`` of the rest."""
    parsed = primary_headers(files)
    ok = parsed.filter(F.col("status") == "ok").select("path", "header")
    bad = parsed.filter(F.col("status") != "ok").select("path", F.col("status").alias("reason"))
    return ok, bad


def pointing_rows(parsed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Pointing columns, a rejection reason (null when valid) and the ``carried`` columns of primary_headers rows.

    Reasons in order: empty, no_end, missing_<KEY>, bad_number, empty_filter.
    """
    h = F.col("header")
    ra = header_double(h, "RA_DEG")
    dec = header_double(h, "DEC_DEG")
    filt = header_text(h, "FILTER")
    reason = F.when(F.col("status") != "ok", F.col("status"))
    for key in POINTING_KEYS:
        reason = reason.when(header_text(h, key).isNull(), F.lit(f"missing_{key}"))
    reason = reason.when(ra.isNull() | dec.isNull(), F.lit("bad_number"))
    reason = reason.when(F.rtrim(filt) == "", F.lit("empty_filter"))
    return parsed.select(
        "path",
        ra.alias("ra_deg"),
        dec.alias("dec_deg"),
        filter_band(filt).alias("filter"),
        header_text(h, "RUNID").alias("runid"),
        reason.alias("reason"),
        *carried,
    )


POINTING_COLUMNS = ("path", "ra_deg", "dec_deg", "filter", "runid")


def build_pointings(files: DataFrame) -> DataFrame:
    """The pointing table of readable files; see :func:`pointing_rows` for rejections."""
    rows = pointing_rows(primary_headers(files))
    return rows.filter(F.col("reason").isNull()).select(*POINTING_COLUMNS)


def invalid_headers(files: DataFrame) -> DataFrame:
    """``path, reason`` of every file whose header cannot give a pointing."""
    rows = pointing_rows(primary_headers(files))
    return rows.filter(F.col("reason").isNotNull()).select("path", "reason")


def select_header_keys(headers: DataFrame, keys: list[str]) -> DataFrame:
    """Chosen keywords in the order asked, plus the reason a file is rejected.

    RA_DEG and DEC_DEG become doubles, FILTER its first character, every other
    keyword its text.  ``reason`` names the first missing key, ``bad_number``
    or ``empty_filter``; null for accepted rows.
    """
    h = F.col("header")
    columns = []
    reason = None
    for key in keys:
        missing = header_text(h, key).isNull()
        label = F.lit(f"missing_{key}")
        reason = F.when(missing, label) if reason is None else reason.when(missing, label)
    for key in keys:
        if key in ("RA_DEG", "DEC_DEG"):
            value = header_double(h, key)
            reason = reason.when(value.isNull(), F.lit("bad_number"))
        elif key == "FILTER":
            value = filter_band(header_text(h, key))
            reason = reason.when(F.rtrim(header_text(h, key)) == "", F.lit("empty_filter"))
        else:
            value = header_text(h, key)
        columns.append(value.alias(key.lower()))
    return headers.select("path", *columns, reason.alias("reason"))


# Card keywords that carry text, not values.
NON_VALUE_KEYWORDS = ("COMMENT", "HISTORY", "")


def header_keyword_inventory(parsed: DataFrame) -> DataFrame:
    """``keyword, files``: how many readable primary headers carry each keyword.

    Header maps hold each keyword once, so a plain count counts files; the
    aggregation is partial per task before its shuffle.
    """
    keys = parsed.filter(F.col("status") == "ok").select(F.explode(F.map_keys("header")).alias("keyword"))
    keys = keys.filter(~F.col("keyword").isin(*NON_VALUE_KEYWORDS))
    return keys.groupBy("keyword").agg(F.count(F.lit(1)).alias("files"))
