"""Redaction of personal data (PII) and of terms that could re-identify it.

This follows the information-theoretic model of Sánchez and Batet (2016). Protected entities are
the identifiers found in a text, plus any names supplied by the caller. An entity ``c`` has an
information content of ``IC(c) = -log p(c)`` bits, of which a term ``t`` discloses
``PMI(c; t) = log p(c, t) / (p(c) p(t))``. Probabilities are relative document frequencies over the
whole corpus, and ``p(c, t)`` counts co-occurrence at any distance within a document. A word that
discloses at least ``IC(c) / alpha`` about an entity in its document is replaced by its first
broader term below that threshold, or redacted if there is none.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    log2,
    xxhash64,
)

from ridelake.llm.blocks import (
    Words,
    distinct,
    map_blocks,
    map_documents,
    offsets_to_parent_indices,
    apply_edits,
)
from ridelake.llm.corpus import select_texts, with_findings
from ridelake.llm.identifiers import Span, canonical_value, find_identifiers
from ridelake.llm.skew import salted_join, with_group_totals
from ridelake.llm.tables import Workspace, materialize_for_session

REDACTION_PLACEHOLDER = "[REMOVED]"
_STEM_LENGTH = 3
_COMMON_TERMS = 20_000
# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_WORD_BYTES = np.array(
    [_WORD_PATTERN.match(chr(byte)) is not None for byte in range(256)]
)
_RESULT_SCHEMA = """
    doc_id long, text string,
    spans array<struct<kind: string, start: long, end: long, replacement: string>>
"""


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which entities to protect and how strictly to redact.

    With ``alpha=1``, only terms that uniquely identify an entity are redacted; higher is stricter.
    ``min_support`` is the minimum number of documents in which a term and entity must co-occur.
    Values above 1 ignore one-off co-occurrences, but also leave every term unredacted for an entity
    that appears in only one document. ``broader_terms`` maps lowercase terms to broader ones. Any
    other word is generalised to its first three characters, as in ``198*``.
    """

    alpha: float = 1.25
    min_support: int = 1
    names: Sequence[str] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.alpha < 1:
            raise ValueError("alpha must be at least 1")

    @cached_property
    def _name_pattern(self) -> re.Pattern:
        names = "|".join(
            map(re.escape, sorted(filter(None, self.names), key=len, reverse=True))
        )
        return re.compile(rf"(?<!\w)(?:{names})(?!\w)", re.IGNORECASE)

    def entities(self, text: str) -> list[Span]:
        """Return the spans of identifiers in the text, followed by those of protected names."""
        name_matches = self._name_pattern.finditer(text) if any(self.names) else ()
        return find_identifiers(text) + [
            Span("name", *match.span()) for match in name_matches
        ]

    def ladder(self, word: str) -> list[str]:
        """Return the word and its generalisations, from most to least specific."""
        if word not in self.broader_terms:
            return (
                [word, word[:_STEM_LENGTH] + "*"]
                if len(word) > _STEM_LENGTH
                else [word]
            )
        terms = [word]
        while (broader := self.broader_terms.get(terms[-1])) and broader not in terms:
            terms.append(broader)
        return terms


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, its sanitised ``text``, and the ``spans`` that were replaced.

    Spans are code point offsets into the original text, ordered by kind (``email``, ``ip``,
    ``card``, ``phone``, ``name``, ``term``) and then by start. If spans overlap, only the first
    replacement is applied. Texts with no protected entity are unchanged; null texts become empty.
    The disclosure threshold is inclusive. All rows are counted and returned, including those with
    null or duplicate ids. Empty input produces empty output.
    """
    texts_df = select_texts(docs, id_col, text_col).withColumn(
        "row_key", xxhash64("doc_id", "text")
    )
    with Workspace(docs.sparkSession, "sanitisation") as workspace:
        revealing_terms = materialize_for_session(
            _find_revealing_terms(texts_df, policy, workspace), "revealing-terms"
        )

    def sanitise_document(
        doc_id: int | None, text: str, terms: list[dict] | None
    ) -> Iterator[tuple]:
        entities = policy.entities(text)
        spans = [(*entity, f"[{entity.kind.upper()}]") for entity in entities]
        if terms:
            spans += _generalise_terms(
                text, entities, {row["term"] for row in terms}, policy
            )
        yield doc_id, apply_edits(text, [span[1:] for span in spans]), spans

    annotated_df = with_findings(texts_df, revealing_terms, "row_key", "terms")
    return map_documents(
        annotated_df.select("doc_id", "text", "terms"),
        sanitise_document,
        _RESULT_SCHEMA,
    )


def _find_revealing_terms(
    texts_df: DataFrame, policy: SanitisationPolicy, workspace: Workspace
) -> DataFrame:
    """Return ``row_key, term`` for terms reaching the disclosure threshold of an entity in the row."""
    num_docs = texts_df.count()

    def meets_threshold(cooccurrence_count: Column, term_doc_count: Column) -> Column:
        information_content = log2(num_docs / col("with_entity"))
        pmi = information_content + log2(cooccurrence_count / term_doc_count)
        is_revealing = (pmi > 0) & (pmi >= information_content / policy.alpha)
        return is_revealing & (cooccurrence_count >= policy.min_support)

    frequencies_df = workspace.table(
        _document_frequencies(texts_df, policy), "frequencies"
    ).rows
    mentions_df = workspace.table(_extract_mentions(texts_df, policy), "mentions").rows
    entities_df = workspace.table(_entity_groups(mentions_df), "entities").rows
    # Most terms are too common to reach the threshold even if they co-occur with every mention. This
    # bound is loosest for a row's most frequent entity, so terms can be pruned before pairing.
    can_meet_threshold = meets_threshold(
        col("with_entity"), coalesce("with_term", lit(1))
    )
    max_entity_counts_df = entities_df.groupBy("row_key").agg(
        F.max("with_entity").alias("with_entity")
    )
    common_terms_df = frequencies_df.orderBy(desc("with_term"), "term").limit(
        _COMMON_TERMS
    )
    filtered_terms_df = (
        mentions_df.join(max_entity_counts_df, "row_key")
        .select("row_key", "with_entity", explode("terms").alias("term"))
        .join(broadcast(common_terms_df), "term", "left")
        .filter(can_meet_threshold)
        .drop("with_term")
    )
    term_counts_df = salted_join(
        workspace.table(filtered_terms_df, "terms").rows,
        frequencies_df,
        ["term"],
        ["row_key"],
    )
    candidates_df = workspace.table(
        term_counts_df.filter(can_meet_threshold).drop("with_entity"), "possible"
    ).rows
    pairs_df = salted_join(candidates_df, entities_df, ["row_key"], ["term"]).filter(
        can_meet_threshold
    )
    return (
        with_group_totals(
            pairs_df, ["group", "term"], ["row_key"], together=(F.sum, lit(1))
        )
        .filter(meets_threshold(col("together"), col("with_term")))
        .select("row_key", "term")
        .distinct()
    )


def _hash_terms(terms: Iterable[str]) -> np.ndarray:
    """Hash terms to the 64-bit values used for counting, shuffling and broadcasting."""
    hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, terms))
    return np.fromiter(hashes, np.uint64).view(np.int64)


def _document_frequencies(texts_df: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Count the documents containing each term or a narrower one, as ``with_term``."""

    def count_terms(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in blocks:
            words = Words(pc.ascii_lower(block["text"]), _WORD_BYTES)
            expanded_terms, offsets = [], [0]
            for word in words.vocabulary():
                expanded_terms += policy.ladder(word.decode())
                offsets.append(len(expanded_terms))
            term_hashes, term_ids = np.unique(
                _hash_terms(expanded_terms), return_inverse=True
            )
            term_ids_by_word = pa.ListArray.from_arrays(offsets, term_ids).take(
                words.ids()
            )
            doc_indices = offsets_to_parent_indices(words.firsts)[
                term_ids_by_word.value_parent_indices().to_numpy()
            ]
            term_doc_pairs = distinct(
                term_ids_by_word.values.to_numpy() * len(block) + doc_indices
            )
            yield [term_hashes, np.bincount(term_doc_pairs // len(block))]

    partial_counts_df = map_blocks(
        texts_df.select("text"), count_terms, "term long, with_term long"
    )
    return partial_counts_df.groupBy("term").agg(F.sum("with_term").alias("with_term"))


def _extract_mentions(texts_df: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the distinct ``entities`` and ``terms`` of each text that contains an entity.

    The terms match those counted by ``_document_frequencies``, including words inside entities.
    """

    def extract(row_key: int, text: str) -> Iterator[tuple]:
        if values := {
            canonical_value(text, entity) for entity in policy.entities(text)
        }:
            entity_hashes = [
                xxhash.xxh3_128_digest(value.encode()) for value in sorted(values)
            ]
            words = set(_WORD_PATTERN.findall(text.encode().lower().decode()))
            terms = {term for word in words for term in policy.ladder(word)}
            yield row_key, entity_hashes, _hash_terms(sorted(terms))

    schema = "row_key long, entities array<binary>, terms array<long>"
    return map_documents(texts_df.select("row_key", "text"), extract, schema)


def _entity_groups(mentions_df: DataFrame) -> DataFrame:
    """Return ``row_key, group`` for each text's entities, with their row count as ``with_entity``.

    Entities that occur in exactly the same rows have identical counts, so they form one group keyed
    by a hash of those rows. An address list is then joined to its terms once, not once per address.
    """
    exploded_df = mentions_df.select("row_key", explode("entities").alias("entity"))
    totals_df = with_group_totals(
        exploded_df.groupBy("row_key", "entity").count(),
        ["entity"],
        ["row_key"],
        with_entity=(F.sum, "count"),
        group=(bit_xor, "row_key"),
    )
    return totals_df.select("row_key", "group", "with_entity").distinct()


def _find_non_entity_words(text: str, entities: list[Span]) -> list[re.Match]:
    """Return matches for the ASCII-lowercased words that do not overlap an entity."""
    words = list(_WORD_PATTERN.finditer(text.encode().lower().decode()))
    entity_word_indices = set()
    for entity in entities:
        first = bisect_right(words, entity.start, key=re.Match.end)
        entity_word_indices.update(
            range(first, bisect_left(words, entity.end, key=re.Match.start))
        )
    return [word for i, word in enumerate(words) if i not in entity_word_indices]


def _generalise_terms(
    text: str,
    entities: list[Span],
    revealing_hashes: set[int],
    policy: SanitisationPolicy,
) -> list:
    """Return spans replacing each revealing word with its most specific safe term or a placeholder."""
    spans = []
    words = _find_non_entity_words(text, entities)
    for word, word_hash in zip(words, _hash_terms(word[0] for word in words).tolist()):
        if word_hash in revealing_hashes:
            hierarchy = policy.ladder(word[0])
            safe_terms = (
                term
                for term, term_hash in zip(hierarchy, _hash_terms(hierarchy))
                if term_hash not in revealing_hashes
            )
            spans.append(
                ("term", *word.span(), next(safe_terms, REDACTION_PLACEHOLDER))
            )
    return spans
