"""Rule-based quality filter: a table of thresholds compiled into one projection.

The counts behind the rules come from array functions over the whole text, so
a document is judged in the JVM where it is read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.llm.text import ascii_words, stripped

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was were with "
    "au aux dans des du elle en est et la le les par pas pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "con de del el ella los las más para por se su y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= metric <= high``; an open end is ``None``."""

    name: str
    metric: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "chars_per_word", 2.0, 12.0),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_ratio", 0.04, None),
    Rule("capitals", "capitals_per_char", None, 0.4),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
)


#: The columns that :func:`text_counts` adds.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_capitals", "n_repeat_words"
)


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


#: What a rule may test, from the columns :func:`text_counts` adds.
METRICS = {
    "words": lambda: F.col("n_words"),
    "chars_per_word": lambda: _ratio("word_chars", "n_words"),
    "symbols_per_word": lambda: _ratio("n_symbols", "n_words"),
    "stop_word_ratio": lambda: _ratio("n_stop_words", "n_words"),
    "capitals_per_char": lambda: _ratio("n_capitals", "word_chars"),
    "dup_line_ratio": lambda: _ratio("n_dup_lines", "n_lines"),
    "repeat_word_ratio": lambda: _ratio("n_repeat_words", "n_words"),
}


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules a document fails, as one array expression."""
    checks = []
    for rule in rules:
        value = METRICS[rule.metric]()
        for bound, broken in ((rule.low, value < F.lit(rule.low)), (rule.high, value > F.lit(rule.high))):
            if bound is not None:
                checks.append(F.when(broken, F.lit(rule.name)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def _add_repeated_words(counted: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in a three-word window that occurs more than once.

    Each window becomes one long: its hash above, its position in the lowest
    bits.  Sorting the longs puts equal windows side by side.
    """
    bits, hashes, ordered, starts = (F.col(c) for c in ("_bits", "_hashes", "_ordered", "_starts"))
    three = F.lit(3).cast("long")
    position = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def window(i: Column) -> Column:
        mixed = F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2))
        return F.call_function("shiftleft", mixed, bits).bitwiseOR(i.cast("long"))

    def same_as_next(i: Column) -> Column:
        return F.call_function("shiftright", F.get(ordered, i).bitwiseXOR(F.get(ordered, i + 1)), bits) == 0

    def pair(i: Column) -> Column:
        return F.array(F.get(ordered, i).bitwiseAND(position), F.get(ordered, i + 1).bitwiseAND(position))

    def indexes(size: Column, last: int) -> Column:
        return F.when(size > last, F.sequence(F.lit(0), size - last - 1)).otherwise(F.array().cast("array<int>"))

    equal = F.filter(indexes(F.size(ordered), 1), same_as_next)
    newly_covered = F.transform(starts, lambda x, i: F.least(three, F.coalesce(F.get(starts, i + 1) - x, three)))
    return (
        counted.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_bits", F.coalesce(F.ceil(F.log2(F.size(hashes) + 1)).cast("int"), F.lit(1)))
        .withColumn("_ordered", F.sort_array(F.transform(indexes(F.size(hashes), 2), window)))
        .withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.transform(equal, pair)))))
        .withColumn(
            "n_repeat_words", F.aggregate(newly_covered, F.lit(0).cast("long"), lambda total, words: total + words)
        )
        .drop("_hashes", "_bits", "_ordered", "_starts")
    )


def text_counts(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts that the rules use.

    Words are runs of characters other than ASCII white space.  Null text has
    no words and no lines.  Columns of the same names are replaced.
    """
    stop_words = [form for word in dict.fromkeys(STOP_WORDS) for form in (word, word.capitalize(), word.upper())]
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.col("_words")
    # The caller's columns travel as one, so that no name of theirs can clash.
    others = F.struct(*[c for c in documents.columns if c not in COUNTS]).alias("_row")
    counted = documents.select(
        others,
        "text",
        ascii_words(F.col("text")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(stripped(line)) > 0).alias("_lines"),
    )
    n_words = F.size(words).cast("long")
    counted = counted.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))).cast("long"),
            "n_capitals": F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long"),
        }
    )
    # Filters that follow must not be moved below the generator, where each would count anew.
    return _add_repeated_words(counted).select("_row", F.inline(F.array(F.struct(*COUNTS)))).select("_row.*", *COUNTS)


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    The base test fails documents under ``min_words`` words and those in which
    over half of the words lie in repeated three-word windows; so null and
    empty texts fail it.  ``kept`` needs the base test and every rule.
    """
    counted = text_counts(documents)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumn("base_failed", base_failed).withColumn("failed_rules", failed_rules(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
