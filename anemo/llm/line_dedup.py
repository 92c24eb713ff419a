"""Removal of lines that many documents share, such as menus and boilerplate.

Every line is reduced to a hash of its normalised form. The hashes of one document are
counted once each, the counts are combined before they are shuffled, and only lines
whose hash reached the threshold are joined back to their document, by position. Texts
move at most once, in the last join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.text import WHITE_SPACE, ascii_lower, whole
from anemo.session import saved


def lines_of(text: Column | str) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(whole(text), "\n", -1)


def line_key(line: Column) -> Column:
    """Normal form of a line: white space stripped at both ends, A-Z lower-cased."""
    return ascii_lower(F.trim(line, F.lit(WHITE_SPACE)))


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop every line whose normal form occurs in ``min_documents`` documents or more.

    Returns the rows and columns of ``docs`` with the shortened text, followed by
    ``n_lines`` (before dropping) and ``n_dropped``; columns of ``docs`` with those names
    are replaced. Normal forms shorter than ``min_chars`` code points always stay. Each
    row counts as one document, also where rows or ids repeat. A null text becomes an
    empty one, and so does a text that loses all its lines.
    """
    docs = docs.drop("n_lines", "n_dropped")
    identity = [F.col(id_col).alias("__id"), F.xxhash64(text_col).alias("__text")]
    fingerprint = lambda key: F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b"))
    keyed = F.transform(F.transform(lines_of(text_col), line_key), lambda k: F.when(F.char_length(k) >= min_chars, fingerprint(k)))
    hashed = saved(docs.select(*identity, keyed.alias("__keys")), "line-keys")

    per_document = hashed.select(F.explode(F.array_distinct("__keys")).alias("__key")).filter("__key is not null")
    common = per_document.groupBy("__key").count().filter(F.col("count") >= min_documents).select("__key")
    dropped = (
        hashed.select("__id", "__text", F.posexplode("__keys").alias("__at", "__key"))
        .join(common, "__key")
        .groupBy("__id", "__text")
        .agg(F.collect_set("__at").alias("__dropped"))
        .withColumnsRenamed({"__id": "__of", "__text": "__of_text"})
    )
    lines = lines_of(text_col)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__dropped"))
    shortened = F.when(F.col("__dropped").isNull(), whole(text_col)).otherwise(
        F.concat_ws("\n", F.transform(kept, lambda i: F.get(lines, i)))
    )
    match = docs[id_col].eqNullSafe(F.col("__of")) & (F.xxhash64(docs[text_col]) == F.col("__of_text"))
    joined = docs.join(dropped, match, "left")
    return joined.select(
        *[shortened.alias(c) if c == text_col else docs[c] for c in docs.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
