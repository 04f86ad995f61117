"""Column expressions for text: white space, numbers, dates and title case.

All of them are built-in Spark expressions, so they run inside the JVM
and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white-space set: tab, LF, VT, FF, CR, U+001C-U+001F, space,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F
# and U+3000.  Written with \x{..} escapes, which Java and RE2 both read.
WS_CLASS = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
WS_RUN = WS_CLASS + "+"
WS_ENDS = f"^{WS_RUN}|{WS_RUN}$"

# Anything but printable ASCII.  Text without it holds no white space but blanks.
UNUSUAL = r"[^ -~]"

# The same set as a plain string of characters, for trimming without a regex.
WS_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# A plain decimal number: optional sign, digits with at most one point,
# optional exponent.  Spark's own cast would also accept "1d", "0x1p3"
# and "NaN", so the text is checked first.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Date texts the feed carries: ISO day with an optional time, or M/d/yyyy.
ISO_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?\z"
US_DAY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space at both ends; inner characters are untouched.

    ``btrim`` with the character set is several times cheaper than an
    anchored regular expression and gives the same result.
    """
    return F.btrim(_col(c), F.lit(WS_CHARS))


def spaces_only(c: str | Column) -> Column:
    """Every white-space character turned into an ASCII space (a per-character map, no regex)."""
    others = WS_CHARS.replace(" ", "")
    return F.translate(_col(c), others, " " * len(others))


def squeeze_spaces(c: str | Column) -> Column:
    """Runs of ASCII spaces collapsed to one; the regex runs only where a run exists."""
    c = _col(c)
    return F.when(F.instr(c, "  ") > 0, F.regexp_replace(c, " {2,}", " ")).otherwise(c)


def collapse_ws(c: str | Column) -> Column:
    """Collapse each white-space run to one space and trim both ends."""
    return F.trim(squeeze_spaces(spaces_only(c)))


def tidy_ws(c: str | Column) -> Column:
    """The same as ``collapse_ws``, worked out only for text that it may change: a quick search passes the rest."""
    c = _col(c)
    doubtful = c.startswith(" ") | c.endswith(" ") | c.contains("  ") | c.rlike(UNUSUAL)
    return F.when(doubtful, collapse_ws(c)).otherwise(c)


def row_digest(columns: Sequence[str]) -> Column:
    """A digest of the values of ``columns``; only rows with equal values, NULL apart from every text, share it."""
    values = F.array(*[F.col(c).cast("string") for c in columns])
    return F.unhex(F.sha2(F.to_json(values), 256))


def trim_spaces(c: str | Column) -> Column:
    """Trim ASCII spaces only, at both ends, as SQL's TRIM does."""
    return F.trim(_col(c))


def is_blank(c: str | Column) -> Column:
    """NULL, or empty after trimming ASCII spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def blank_to(c: str | Column, default: str) -> Column:
    """Trimmed value, or ``default`` when the value is NULL or blank."""
    t = F.trim(_col(c))
    return F.when(t.isNull() | (t == ""), F.lit(default)).otherwise(t)


def is_number(c: str | Column) -> Column:
    """True when the stripped text is a plain decimal number; NULL for NULL."""
    c = _col(c)
    # Most numbers have no white space to strip.
    return c.rlike(NUMBER_PATTERN) | strip_ws(c).rlike(NUMBER_PATTERN)


def to_double(c: str | Column) -> Column:
    """The text as a double when it is a plain number, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def to_smallint(c: str | Column) -> Column:
    """A plain number with a whole value in the smallint range, else NULL (13.0 counts)."""
    d = to_double(c)
    return F.when(
        (d == F.floor(d)) & (d >= -32768) & (d <= 32767), d.cast("long").cast("smallint")
    )


def feed_day(c: str | Column) -> Column:
    """The calendar day of a feed date text.

    A value beginning with yyyy-MM-dd, or written M/d/yyyy, gives that day;
    anything else, impossible days included, gives NULL.
    """
    c = _col(c)
    return F.when(
        c.rlike(ISO_DAY_PREFIX), F.substring(c, 1, 10).try_cast("date")
    ).when(c.rlike(US_DAY), F.try_to_date(c, "M/d/yyyy"))


def feed_date_text(c: str | Column) -> Column:
    """A readable feed date as text ``yyyy-MM-dd HH:mm:ss``, else NULL.

    Readable is yyyy-MM-dd, optionally followed by T or a space and
    HH:mm:ss with an optional fraction (dropped), or M/d/yyyy; impossible
    days and times are unreadable.  The text is assembled from the matched
    parts, so the session time zone never shifts a wall-clock time.
    """
    c = _col(c)
    day = F.substring(c, 1, 10)
    iso = F.concat(day, F.lit(" "), F.when(F.length(c) > 10, F.substring(c, 12, 8)).otherwise("00:00:00"))
    iso_ok = c.rlike(ISO_DATETIME) & day.try_cast("date").isNotNull()
    us = F.try_to_date(c, "M/d/yyyy")
    us_text = F.concat(F.date_format(us, "yyyy-MM-dd"), F.lit(" 00:00:00"))
    return F.when(iso_ok, iso).when(c.rlike(US_DAY) & us.isNotNull(), us_text)


def normalized_date_text(c: str | Column) -> Column:
    """Readable dates as ``yyyy-MM-dd HH:mm:ss``; unreadable text stays as it was."""
    return F.coalesce(feed_date_text(c), _col(c))


def type_key(c: str | Column) -> Column:
    """Inspection type as a match key: lower case, white-space runs collapsed, ends trimmed."""
    return F.lower(collapse_ws(c))


def title_words(c: str | Column) -> Column:
    """Title-case each white-space separated word, apostrophe-aware.

    Each word is lower-cased and cut at ASCII apostrophes; each piece gets
    its first character upper-cased; the pieces are rejoined.  A word that
    then ends in 'S gets 's.  Words are joined by one space, so hyphens and
    brackets never start a word: O'BRIEN -> O'Brien, SPENCER'S -> Spencer's,
    DON'T -> Don'T, RE-INSPECTION -> Re-inspection.
    """
    words = F.filter(F.split(_col(c), WS_RUN), lambda w: w != "")

    def fix_word(w: Column) -> Column:
        pieces = F.split(F.lower(w), "'")
        joined = F.array_join(
            F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
            "'",
        )
        return F.regexp_replace(joined, "'S$", "'s")

    slow = F.array_join(F.transform(words, fix_word), " ")
    # Pure-ASCII text without apostrophes needs none of the piece handling:
    # code-generated ``initcap`` over the collapsed words gives the same
    # result there, so only the remaining values take the slow path.
    c = _col(c)
    fast = (F.instr(c, "'") == 0) & (F.length(c) == F.octet_length(c))
    return F.when(fast, F.initcap(tidy_ws(c))).otherwise(slow)
