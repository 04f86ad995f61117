"""Remove lines that many documents repeat, such as menus, notices and boilerplate."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.shared import documents, quoted, rejoin, sha256, stored

_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                        min_documents: int = 5, lines_col: str = "n_lines", dropped_col: str = "n_dropped") -> DataFrame:
    """Drop lines whose key has ``min_chars`` code points and occurs in ``min_documents`` documents.

    The document with the largest id among those holding the key keeps its lines.
    Returns the input rows with ``text_col`` rewritten, plus the number of lines before
    dropping and of lines dropped in ``lines_col`` and ``dropped_col``, which replace
    columns of those names.  Kept lines stay in order, joined by a newline.

    A NULL or empty text is one empty line; a text that loses every line becomes
    empty.  Rows with one id count as one document, but each loses only lines of its own.  Rows with a NULL id count as one
    document too, but keep all their lines.  Keys are compared by 128 bits of hash.
    """
    key = F.col("key")
    lines = (
        # The text is hashed before its lines are exploded, or it would be hashed again for every line.
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.split(F.col(text_col), "\n", -1).alias("lines"))
        .select("id", "text", F.posexplode("lines").alias("position", "line"))
        .where(F.char_length("line") >= min_chars)
        .select("id", "text", "position", line_key(F.col("line")).alias("key"))
        .where(F.char_length(key) >= min_chars)
        .select("id", "text", "position", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
    )
    lines = stored(lines, "line-hashes")
    repeated = (
        lines.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents).drop("documents")
    )
    dropped = (
        rejoin(lines, repeated, ["h1", "h2"]).where("id < keeper")
        .groupBy("id", "text").agg(F.collect_set("position").alias("positions"))
    )
    # The input row travels as one column, so that its names can't clash with those used here.
    row = F.col("row")
    rows = docs.select(F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("row"))
    same = (row.getField(id_col) == F.col("id")) & (F.xxhash64(row.getField(text_col)) == F.col("text"))
    text = F.coalesce(row.getField(text_col), F.lit(""))
    # A one-element array names the lines, so that the text is split once and not for every line.
    kept = F.transform(F.array(F.split(text, "\n", -1)), lambda parts: F.struct(
        F.size(parts).alias("n"),
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.coalesce("positions", F.array().cast("array<int>"))),
                    lambda i: F.get(parts, i)).alias("lines")))[0]
    names = [c for c in docs.columns if c.lower() not in (lines_col.lower(), dropped_col.lower())]
    return (
        rows.join(dropped, same, "left").select("row", kept.alias("kept"))
        .select(*((F.array_join("kept.lines", "\n") if c.lower() == text_col.lower() else row.getField(c)).alias(c) for c in names),
                F.col("kept.n").cast("long").alias(lines_col), (F.col("kept.n") - F.size("kept.lines")).cast("long").alias(dropped_col))
    )


def repeated_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what stays, for every stored document."""
    out = drop_repeated_lines(documents(spark, base).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))
