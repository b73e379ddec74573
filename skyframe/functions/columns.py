"""Native Column expressions shared by the jobs.

Everything here builds Catalyst expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, an
# optional exponent.  'nan', 'inf' and hexadecimal forms are not numbers.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_double(text) -> Column:
    """``text`` as a double when it is a decimal number, else null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_NUMBER), text.cast("double"))


def header_double(header, key: str) -> Column:
    """A header keyword's value as a double, or null when absent or not a number.

    FITS allows ``D`` as the exponent letter; quoted numbers count once their
    quotes are gone, so surrounding blanks are ignored.
    """
    text = F.try_element_at(_col(header), F.lit(key))
    return strict_double(F.trim(F.translate(text, "D", "E")))


def header_text(header, key: str) -> Column:
    """A header keyword's value text, or null when absent."""
    return F.try_element_at(_col(header), F.lit(key))


def filter_band(text) -> Column:
    """The band: the first character of the FILTER value, case and blanks kept."""
    return F.substring(_col(text), 1, 1)


def magnitude_abs(mag) -> Column:
    """Arithmetic absolute value of a magnitude (not an absolute magnitude)."""
    return F.abs(_col(mag))


def as_integer_text(c) -> Column:
    """A whole-number double written without a decimal point."""
    return _col(c).cast("bigint").cast("string")


def sample_hash(seed: int, *parts) -> Column:
    """Lower-case md5 hex digest of ``'<seed>:<part1>:<part2>...'``.

    The same on every engine that has md5, and independent of partitioning,
    which makes samples repeatable.
    """
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[_col(p).cast("string") for p in parts]))


def hash_below(hash_hex, fraction: float) -> Column:
    """Whether the hash's first 8 hex digits, as an integer, are below fraction * 2**32."""
    cutoff = int(round(fraction * 2**32))
    prefix = F.conv(F.substring(_col(hash_hex), 1, 8), 16, 10).cast("bigint")
    return prefix < F.lit(cutoff)


def output_lines(text) -> Column:
    """Lines of a text column split at LF, as an array; CRs are kept."""
    return F.split(_col(text), "\n", -1)


def drop_trailing_cr(line) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def is_data_line(line) -> Column:
    """True for lines with a non-blank character that is not a leading '#'.

    Blank means space or tab.
    """
    return _col(line).rlike(r"^[ \t]*[^ \t#]")


def split_fields(line) -> Column:
    """Maximal runs of characters other than space and tab, in order."""
    return F.regexp_extract_all(_col(line), F.lit(r"([^ \t]+)"), 1)


def lenient_double(text) -> Column:
    """A field as ``struct<value double, raw string>``: the number when it parses."""
    text = _col(text)
    return F.struct(strict_double(text).alias("value"), text.alias("raw"))


def float_text(value) -> Column:
    """The shortest plain decimal that reads back to the same double, as in ``240.0`` or ``0.0005``.

    Numbers of 1e10 and more or with digits beyond the 28th decimal, which no
    coordinate has, keep the exponent form.
    """
    value = _col(value)
    # 15 digits, else 16, else 17: trailing zeros go below, so the first that reads back is the shortest.
    tries = [F.format_string(f"%.{places}e", value) for places in (14, 15, 16)]
    digits = F.coalesce(*[F.when(text.try_cast("double") == value, text) for text in tries])
    plain = digits.try_cast("decimal(38,28)").cast("string")
    short = F.regexp_replace(plain, r"(\.\d+?)0+\z", "$1")
    exact = short.try_cast("double") == value
    return F.when(exact & ~short.contains("E"), short).otherwise(value.cast("string"))


def fields_to_double(fields, context=None) -> Column:
    """Every field of an array as a double; a field that is not a number fails the job.

    ``context`` is an optional Column (for example a run id and line number)
    added to the error message.
    """
    fields = _col(fields)
    label = F.lit("") if context is None else F.concat(F.lit(" at "), context.cast("string"))

    def convert(text):
        value = strict_double(text)
        message = F.concat(F.lit("not a number: '"), text, F.lit("'"), label)
        return F.when(value.isNull(), F.raise_error(message).cast("double")).otherwise(value)

    return F.transform(fields, convert)
