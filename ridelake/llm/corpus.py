"""Helpers for preparing the ``doc_id`` and ``text`` columns and filtering documents by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    octet_length,
    sort_array,
    struct,
    translate,
    when,
)

from ridelake.llm.tables import MaterializedTable, materialize_for_session
from ridelake.relational import broadcast_if_small

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(text: Column | str) -> Column:
    """Convert null to an empty string and invalid UTF-8 to replacement characters."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )


def select_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select ``doc_id`` and ``text`` from every row, treating null text as empty."""
    doc_id = col(id_col).cast("long")
    return docs.select(doc_id.alias("doc_id"), text_or_empty(text_col).alias("text"))


def select_unique_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Apply ``select_texts`` and ``deduplicate_by_id``, for operators that need unique ids."""
    return deduplicate_by_id(select_texts(docs, id_col, text_col))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the maximum ``text`` for each id.

    Ids are counted first so that text is only shuffled for duplicate ids.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    duplicates = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicates.isEmpty():
        return valid_docs
    duplicate_ids = materialize_for_session(duplicates, "repeated-ids")
    max_row = max_by(struct("*"), text_or_empty("text")).alias("row")
    deduped = (
        filter_by_ids(valid_docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )
    return exclude_ids(valid_docs, duplicate_ids).union(deduped)


def filter_by_ids(docs: DataFrame, ids: MaterializedTable) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``."""
    return _join_ids(docs, ids, "semi")


def exclude_ids(docs: DataFrame, ids: MaterializedTable) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``."""
    return _join_ids(docs, ids, "anti")


def _join_ids(docs: DataFrame, ids: MaterializedTable, how: str) -> DataFrame:
    return docs.join(ids.join_side(), docs["doc_id"] == ids.rows["doc_id"], how)


def group_findings_by_text(findings: DataFrame, key: str, output_col: str) -> DataFrame:
    """Group findings by ``key``, collecting the remaining columns into a sorted array of structs.

    Findings are parts of a text, so an array is never much larger than the row it is joined to.
    """
    finding = struct(*(column for column in findings.columns if column != key))
    return findings.groupBy(key).agg(
        sort_array(collect_list(finding)).alias(output_col)
    )


def with_findings(
    texts: DataFrame, findings: MaterializedTable, key: str, output_col: str
) -> DataFrame:
    """Left-join each text to an array of its fixed-width findings, or null if it has none."""
    grouped = group_findings_by_text(findings.rows, key, output_col)
    return texts.join(
        broadcast_if_small(grouped, findings.count, row_bytes=128), key, "left"
    )
