"""The fourteen cleaning steps of the raw inspection feed, in pipeline order.

Each step is a function ``DataFrame -> DataFrame`` that takes its column
names and thresholds as keyword parameters with the feed's defaults, so
``df.transform(step)`` chains them.  Steps use built-in expressions only, and
only ``remove_duplicates`` shuffles.  Lineage columns (``_file``, ``_seq``) pass
through every step untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.functions.text import (
    collapse_ws,
    feed_date_text,
    is_number,
    normalized_date_text,
    row_digest,
    strip_ws,
    tidy_ws,
    title_words,
    to_double,
)
from inspectra.schema import (
    CAPITALISED_COLUMNS,
    DATE_COLUMNS,
    FEED_COLUMNS,
    FILE_COL,
    FLOAT_COLUMNS,
    INTEGER_COLUMNS,
    LINEAGE_COLUMNS,
    SEQ_COL,
)

# Text values that mean "no value" once stripped and lower-cased.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "n/a",
    "na",
    "null",
    "none",
    "nil",
    "nan",
    "#n/a",
    "missing",
    "unknown",
    "-",
    "--",
    "?",
)

# Score bands for grades inferred from a score: 0-13 A, 14-27 B, 28 and up C.
GRADE_BANDS: tuple[tuple[float, float | None, str], ...] = ((0, 13, "A"), (14, 27, "B"), (28, None, "C"))


def _string_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    if columns is not None:
        return [c for c in columns if c in df.columns]
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in LINEAGE_COLUMNS
    ]


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    """One ``select`` that replaces the given columns in place, keeping order."""
    return df.select([exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def _each(df: DataFrame, columns: Sequence[str], *steps: Callable[[Column], Column]) -> DataFrame:
    """Pass the values of several text columns through the same steps, each worked out once.

    The columns are handled as one array.  Code generated for every column would
    be longer than the JVM compiles, and run many times slower.
    """
    if not columns:
        return df
    values = F.array(*columns)
    for step in steps:
        values = F.transform(values, step)
    rest = [c for c in df.columns if c not in columns]
    made = df.select(*rest, values.alias("_values"))
    place = {c: i for i, c in enumerate(columns)}
    return made.select([F.col("_values")[place[c]].alias(c) if c in place else F.col(c) for c in df.columns])


def enforce_column_layout(
    df: DataFrame, columns: Sequence[str] = FEED_COLUMNS, keep: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Project to the feed's columns in order: missing ones become NULL text, extras go.

    Names match exactly, so a header `` dba`` does not fill ``dba``.
    Lineage columns present in the input are kept at the end.
    """
    present = set(df.columns)
    out = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    out += [F.col(c) for c in keep if c in present]
    return df.select(out)


def normalize_nulls(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Iterable[str] | None = None
) -> DataFrame:
    """NULL every text value that, stripped and lower-cased, is a null-like token.

    Other values are returned unchanged, padding included.
    """
    cols = _string_columns(df, columns)
    token_list = list(tokens)
    longest = max(len(t) for t in token_list)

    def keep(c: str):
        s = strip_ws(c)
        return ~((F.length(s) <= longest) & F.lower(s).isin(token_list))

    return _replace(df, {c: F.when(keep(c), F.col(c)) for c in cols})


def strip_whitespace(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip white space from both ends of text values and of column names."""
    cols = _string_columns(df, columns)
    out = _replace(df, {c: strip_ws(c) for c in cols})
    renamed = [n.strip() for n in out.columns]
    return out.toDF(*renamed) if renamed != out.columns else out


def normalize_whitespace(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Collapse each white-space run to one space and strip both ends."""
    cols = _string_columns(df, columns)
    return _replace(df, {c: collapse_ws(c) for c in cols})


def normalize_caps(df: DataFrame, columns: Sequence[str] = CAPITALISED_COLUMNS) -> DataFrame:
    """Title-case names, boroughs, streets and inspection types word by word."""
    return _each(df, [c for c in columns if c in df.columns], title_words)


def normalize_boro(df: DataFrame, column: str = "boro", placeholder: str = "0") -> DataFrame:
    """Replace the placeholder borough ``0`` (exact text) with NULL."""
    if column not in df.columns:
        return df
    return _replace(df, {column: F.when(F.col(column) != placeholder, F.col(column))})


def normalize_coords(
    df: DataFrame,
    latitude: str = "latitude",
    longitude: str = "longitude",
    location: str = "location",
) -> DataFrame:
    """Coerce coordinates to doubles, NULL zeros, and drop ``location`` when one was zero.

    Junk text becomes NULL without touching ``location``; a zero coordinate
    becomes NULL on its own and also NULLs the location.
    """
    if latitude not in df.columns or longitude not in df.columns:
        return df
    lat = to_double(latitude)
    lon = to_double(longitude)
    exprs = {
        latitude: F.when(lat != 0, lat),
        longitude: F.when(lon != 0, lon),
    }
    if location in df.columns:
        exprs[location] = F.when((lat == 0) | (lon == 0), F.lit(None)).otherwise(F.col(location))
    return _replace(df, exprs)


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Rewrite readable dates as ``yyyy-MM-dd HH:mm:ss``; unreadable text stays as it was."""
    return _each(df, [c for c in columns if c in df.columns], normalized_date_text)


def infer_dates(df: DataFrame, first: str = "inspection_date", second: str = "grade_date") -> DataFrame:
    """Fill a NULL date of a visit from the other one; both fills use the original values."""
    if first not in df.columns or second not in df.columns:
        return df
    return _replace(
        df,
        {first: F.coalesce(F.col(first), F.col(second)), second: F.coalesce(F.col(second), F.col(first))},
    )


def inferred_grade(score: str = "score"):
    """Grade implied by a score text; NULL for negative, in-between or non-numeric scores."""
    s = to_double(score)
    expr = None
    for low, high, letter in GRADE_BANDS:
        cond = (s >= low) if high is None else s.between(low, high)
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    return expr


def infer_grades(df: DataFrame, grade: str = "grade", score: str = "score") -> DataFrame:
    """Fill a NULL grade from the score; existing grades stay whatever they are."""
    if grade not in df.columns or score not in df.columns:
        return df
    return _replace(df, {grade: F.coalesce(F.col(grade), inferred_grade(score))})


def phone_digits(column: str = "phone"):
    """The ASCII digits of a phone number when exactly ten remain, else NULL."""
    d = F.regexp_replace(F.col(column), "[^0-9]", "")
    return F.when(F.length(d) == 10, d)


def clean_phone(df: DataFrame, column: str = "phone") -> DataFrame:
    """Reduce phone numbers to exactly ten digits, or NULL."""
    if column not in df.columns:
        return df
    return _replace(df, {column: phone_digits(column)})


def type_check(
    df: DataFrame,
    integer_columns: Sequence[str] = INTEGER_COLUMNS,
    float_columns: Sequence[str] = FLOAT_COLUMNS,
    grade: str = "grade",
):
    """Boolean column: every numeric text value is a number and ``grade`` has one character.

    NULL always passes; non-text columns (already converted) pass too.
    """
    types = dict(df.dtypes)
    numbers = [c for c in [*integer_columns, *float_columns] if types.get(c) == "string"]
    cond = F.forall(F.array(*numbers), lambda v: v.isNull() | is_number(v)) if numbers else F.lit(True)
    if grade in types:
        cond = cond & (F.col(grade).isNull() | (F.length(grade) == 1))
    return cond


def check_layout(df: DataFrame, expected: int = len(FEED_COLUMNS)) -> None:
    """Raise unless the frame has exactly the expected number of data columns."""
    n = len([c for c in df.columns if c not in LINEAGE_COLUMNS])
    if n != expected:
        raise ValueError(f"expected {expected} data columns, found {n}")


def validated_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Date texts as ``yyyy-MM-dd HH:mm:ss``, unreadable ones NULL."""
    return _each(df, [c for c in columns if dict(df.dtypes).get(c) == "string"], feed_date_text)


def validate_types(
    df: DataFrame,
    integer_columns: Sequence[str] = INTEGER_COLUMNS,
    float_columns: Sequence[str] = FLOAT_COLUMNS,
    date_columns: Sequence[str] = DATE_COLUMNS,
    grade: str = "grade",
) -> DataFrame:
    """Drop rows with non-numeric integer or float text or a grade longer than one character.

    Date columns are coerced to validated ``yyyy-MM-dd HH:mm:ss`` text
    (unreadable ones to NULL, rows kept); text columns never cause a drop.
    The layout must have 27 data columns.
    """
    check_layout(df)
    return validated_dates(df.filter(type_check(df, integer_columns, float_columns, grade)), date_columns)


def rejected_rows(df: DataFrame, **kwargs) -> DataFrame:
    """The rows ``validate_types`` drops, for inspection."""
    return df.filter(~type_check(df, **kwargs))


def drop_nulls(df: DataFrame, required: Sequence[str] = ("camis", "dba")) -> DataFrame:
    """Drop rows lacking any required column; with none present, drop all-NULL rows."""
    present = [c for c in required if c in df.columns]
    if present:
        return df.dropna(how="any", subset=present)
    data = [c for c in df.columns if c not in LINEAGE_COLUMNS]
    return df.dropna(how="all", subset=data)


def remove_duplicates(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    file_col: str = FILE_COL,
    seq_col: str = SEQ_COL,
    places_only: bool = False,
) -> DataFrame:
    """Drop rows repeated within one file, keeping the first (smallest ``_seq``).

    Rows repeated across files all stay.  NULLs compare equal.  Without a
    subset the whole row is the key and the plan is a hash aggregate with a
    map-side partial step, so exact copies collapse before the shuffle and a
    hot establishment never lands whole in one task.  With a subset the
    first row per key is taken by ``min`` over ``(_seq, row)``.

    With ``places_only``, only the file and place of each kept row are returned.  Rows are then
    compared by digest, so that their text is not shuffled.
    """
    data = [c for c in df.columns if c not in (file_col, seq_col)]
    if places_only:
        key = row_digest(subset or data).alias("_row")
        return df.groupBy(file_col, key).agg(F.min(seq_col).alias(seq_col)).select(file_col, seq_col)
    if subset is None:
        return df.groupBy(file_col, *data).agg(F.min(seq_col).alias(seq_col)).select(*df.columns)
    rest = [c for c in data if c not in subset]
    first = F.min(F.struct(F.col(seq_col), *[F.col(c) for c in rest])).alias("_first")
    out = df.groupBy(file_col, *subset).agg(first)
    return out.select(
        *[
            (F.col(f"_first.{c}") if (c in rest or c == seq_col) else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


# The pipeline, in order.
CLEANING_STEPS: tuple[Callable[[DataFrame], DataFrame], ...] = (
    enforce_column_layout,
    normalize_nulls,
    strip_whitespace,
    normalize_whitespace,
    normalize_caps,
    normalize_boro,
    normalize_coords,
    parse_dates,
    infer_dates,
    infer_grades,
    clean_phone,
    validate_types,
    drop_nulls,
    remove_duplicates,
)


def clean_text(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Iterable[str] | None = None) -> DataFrame:
    """``normalize_nulls``, ``strip_whitespace`` and ``normalize_whitespace`` fused per column.

    White space first, then tokens: most values are tidy already, and one search shows that.
    """
    cols, token_list = _string_columns(df, columns), list(tokens)
    longest = max(len(t) for t in token_list)

    def keep(v: Column) -> Column:
        return F.when(~((F.length(v) <= longest) & F.lower(v).isin(token_list)), v)

    out = _each(df, cols, tidy_ws, keep)
    renamed = [n.strip() for n in out.columns]
    return out.toDF(*renamed) if renamed != out.columns else out


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute each column of ``df`` once, before any later filter.

    Catalyst pushes a filter below a projection by substituting the
    projected expressions into it, so a filter on cleaned columns would
    recompute their cleaning next to the projection that computes it again.
    A generator is not crossed by filters on its output: passing the row
    through ``inline`` of a one-element array keeps the cleaning in one
    place.  Rows and values are unchanged.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


_FUSED = (normalize_nulls, strip_whitespace, normalize_whitespace)


def clean_pipeline(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]] = CLEANING_STEPS
) -> DataFrame:
    """Apply the cleaning steps in order; the result keeps ``_file`` and ``_seq``.

    With the standard steps, the three text steps run fused and the rows
    are evaluated once before the first filtering step.
    """
    steps = list(steps)
    if tuple(steps[1:4]) == _FUSED:
        steps = [steps[0], clean_text, *steps[4:]]
    for step in steps:
        if step is validate_types:
            df = evaluate_once(df)
        df = df.transform(step)
    return df


def before_key_check(df: DataFrame) -> DataFrame:
    """The pipeline up to and including type validation (the steps before ``drop_nulls``)."""
    idx = CLEANING_STEPS.index(drop_nulls)
    return clean_pipeline(df, CLEANING_STEPS[:idx])
