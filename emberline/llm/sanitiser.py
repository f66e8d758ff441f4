"""Redact personal data (PII) and the terms that could be used to re-identify it.

Masking an address is not enough if the rare name beside it appears with the same address elsewhere
in the corpus. The information a term `t` discloses about an entity `c` is their pointwise mutual
information, which is bounded by the entity's information content (Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016):

    disclosure(c, t) = PMI(c, t) / IC(c) = log(N n(c, t) / (n(c) n(t))) / log(N / n(c))

`n(c)` and `n(t)` are document frequencies in a corpus of `N` documents, and `n(c, t)` counts the
documents that contain both, at any distance. Only DataFrame functions are used.

With raw counts, any term that occurs only once in the corpus would score as full disclosure, so
`n(c, t) / n(t)` is replaced by the leave-one-out estimate `(n(c, t) - 1) / (n(t) - 1)`. At any
corpus size, a term seen once then scores 0, and one that recurs only with the entity scores 1.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from emberline.functions.binding import let, pushdown_barrier
from emberline.llm import spans
from emberline.llm.frames import (
    pack_input_columns,
    materialize,
    clean_text,
    unpack_with_results,
)
from emberline.llm.identifiers import DETECTORS, Detector, find_identifiers
from emberline.operators.skew import MAX_BROADCAST_BYTES, join_summary, salted_join
from emberline.sources.scratch import checkpoint_rows

TERM_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++"
REDACTION_MARKER = "[REDACTED]"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def by_prefix(term: Column) -> Column:
    """Generalise a term to its prefix: "94107" becomes "94*" and "dupont" becomes "du*"."""
    return concat(left(term, least(lit(2), length(term) - 1)), lit("*"))


@dataclass(frozen=True)
class Policy:
    """Settings for identifier detection and term redaction.

    A term reveals an entity if its disclosure score is at least `max_disclosure`. `generalise` maps
    a term to its broader class.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.8
    generalise: Callable[[Column], Column] = by_prefix


def sanitise(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add the personal data `spans` found in `text` and the `sanitised` text.

    A span is `(kind, start, end, replacement)`. Direct identifiers come first, ordered by detector
    and position, and are replaced with placeholders such as `[EMAIL]`. They are followed by the
    terms, anywhere in the document, that reveal one of its identifiers. Such a term is
    `generalised` to its class if that is safe, or `removed` if the class would still reveal the
    identifier. Documents without identifiers are unchanged.

    Each input row produces one output row and counts as a document, even with a null or duplicate
    id. Null text has no spans and stays null. Long texts are not truncated. Other columns are
    preserved unless an output column has the same name. Empty input returns an empty result.
    """
    text = col("text")
    scanned = pack_input_columns(documents, text=clean_text()).select(
        "row",
        "text",
        pushdown_barrier(mentions=find_identifiers(text, policy.detectors)),
    )
    # Checkpoint and join only the documents with identifiers; the rest are never shuffled.
    pii_documents = checkpoint_rows(
        scanned.where(size("mentions") > 0).select(
            "row", "mentions", unhex(sha2(text, 256)).alias("text_key")
        )
    ).withColumn("text", clean_text("row.text"))
    distinct_texts = checkpoint_rows(
        pii_documents.groupBy("text_key").agg(
            count("*").alias("copies"),
            first("text").alias("text"),
            first("mentions").alias("mentions"),
        )
    )
    terms_to_redact = _find_terms_to_redact(
        distinct_texts, _document_frequencies(documents), policy
    )
    # Lower the broadcast limit: array elements are sized as numbers, but a span is about 10x larger.
    annotated = join_summary(
        pii_documents,
        _term_spans(distinct_texts, terms_to_redact, policy),
        ["text_key"],
        "left",
        MAX_BROADCAST_BYTES // 10,
    )
    empty_spans = array().cast(_SPANS_TYPE)
    all_spans = concat(_identifier_spans(), coalesce("term_spans", empty_spans))
    annotated = annotated.select("row", "text", all_spans.alias("spans"))
    sanitised_text = spans.replace_spans(
        text, col("spans"), lambda span: span["replacement"]
    )
    non_pii_documents = scanned.where(size("mentions") == 0).select(
        "row",
        empty_spans.alias("spans"),
        col("row.text").cast("string").alias("sanitised"),
    )
    return unpack_with_results(
        non_pii_documents.union(annotated.select("row", "spans", sanitised_text)),
        "spans",
        "sanitised",
    )


def disclosure_score(
    joint_count: Column, entity_count: Column, term_count: Column, n_docs: Column
) -> Column:
    """Compute `PMI / IC` from document counts; 0 for an unseen pair or an entity in every document."""
    inverse_frequency = n_docs / entity_count
    pmi = log(try_divide(inverse_frequency * joint_count, term_count))
    return coalesce(try_divide(pmi, log(inverse_frequency)), lit(0.0))


def _reveals_entity(
    joint_count: Column, term_count: Column, n_docs: Column, policy: Policy
) -> Column:
    """Check if leave-one-out disclosure reaches the threshold, using `with_entity` as `n(c)`."""
    return (
        disclosure_score(joint_count - 1, col("with_entity"), term_count - 1, n_docs)
        >= policy.max_disclosure
    )


def _distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _document_frequencies(documents: DataFrame) -> DataFrame:
    """Count the documents containing each `term`. The empty term holds the total document count."""
    terms = concat(array(lit("")), _distinct_terms(clean_text()))
    by_term = documents.select(explode(terms).alias("term")).groupBy("term")
    return materialize(by_term.agg(count("*").alias("with_term")), "vocabulary")


def _entities_by_text(texts: DataFrame) -> DataFrame:
    """Return one row per text and `entity`, with the entity's document frequency in `with_entity`.

    Entities that occur in exactly the same texts are revealed by the same terms, so only one
    representative is kept. Otherwise a duplicated contact list would produce the cross product of
    its addresses and names.
    """
    entity = explode(array_distinct("mentions.entity")).alias("entity")
    text_entities = texts.select("text_key", "copies", entity)
    entity_counts = (
        text_entities.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            bit_xor(xxhash64("text_key")).alias("texts"),
        )
        .groupBy("with_entity", "texts")
        .agg(F.min("entity").alias("entity"))
    )
    return join_summary(text_entities, entity_counts, ["entity"])


def _find_terms_to_redact(
    texts: DataFrame, vocabulary: DataFrame, policy: Policy
) -> DataFrame:
    """Return each text's terms that reveal one of its entities, with a `class_is_safe` flag."""
    n_docs = lit(vocabulary.where("term = ''").agg(F.sum("with_term")).first()[0] or 0)
    entity_count = col("with_entity")
    term_count = col("with_term")
    # A pair's joint count is at most the smaller of its two document frequencies. These two filters
    # prune candidates that miss the threshold even at that bound, so they do not affect the result.
    entities = checkpoint_rows(
        _entities_by_text(texts).where(
            _reveals_entity(entity_count, entity_count, n_docs, policy)
        )
    )
    can_reveal = _reveals_entity(
        least(entity_count, term_count), term_count, n_docs, policy
    )
    terms = texts.join(entities, "text_key", "semi").select(
        "text_key", explode(_distinct_terms(col("text"))).alias("term")
    )
    terms_with_counts = salted_join(checkpoint_rows(terms), vocabulary, ["term"])
    pairs = materialize(
        terms_with_counts.join(entities, "text_key").where(can_reveal), "term-pairs"
    )
    term_class = policy.generalise(col("term")).alias("class")
    revealing_pairs = checkpoint_rows(
        pairs.groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"))
        .where(_reveals_entity(col("with_both"), term_count, n_docs, policy))
        .select("term", "entity", "with_entity", term_class)
    )
    # Score each class by its worst case: it occurs in every document that contains the entity, and
    # its document frequency is only that of its most frequent term.
    classes = (
        vocabulary.where("term != ''")
        .groupBy(term_class)
        .agg(F.max("with_term").alias("most"))
    )
    is_safe = (
        disclosure_score(entity_count, entity_count, col("most"), n_docs)
        < policy.max_disclosure
    )
    class_safety = join_summary(revealing_pairs, classes, ["class"]).select(
        "entity", "term", is_safe.alias("class_is_safe")
    )
    return checkpoint_rows(
        join_summary(
            pairs.select("text_key", "entity", "term"), class_safety, ["entity", "term"]
        )
        .groupBy("text_key", "term")
        .agg(bool_and("class_is_safe").alias("class_is_safe"))
    )


def _identifier_spans() -> Column:
    def to_redaction_span(mention: Column) -> Column:
        placeholder = concat(lit("["), upper(mention["kind"]), lit("]"))
        return struct(mention["kind"], mention["start"], mention["end"], placeholder)

    return transform("mentions", to_redaction_span).cast(_SPANS_TYPE)


def _term_spans(
    texts: DataFrame, terms_to_redact: DataFrame, policy: Policy
) -> DataFrame:
    """Return `term_spans`, sorted by position, for each text that has terms to redact."""
    is_safe = col("class_is_safe")
    span = struct(
        "start",
        "end",
        when(is_safe, "generalised").otherwise("removed").alias("kind"),
        when(is_safe, policy.generalise(col("term")))
        .otherwise(REDACTION_MARKER)
        .alias("replacement"),
    )
    sorted_spans = transform(
        sort_array(collect_list(span)),
        lambda s: struct(s["kind"], s["start"], s["end"], s["replacement"]),
    )
    return (
        texts.join(terms_to_redact.select("text_key").distinct(), "text_key", "semi")
        .select("text_key", inline(_terms_outside_identifiers()))
        .join(terms_to_redact.hint("merge"), ["text_key", "term"])
        .groupBy("text_key")
        .agg(sorted_spans.cast(_SPANS_TYPE).alias("term_spans"))
    )


def _terms_outside_identifiers() -> Column:
    """Return `(start, term, end)` for each term that is not contained in an identifier span."""

    def to_term_span(span: Column, term: Column) -> Column:
        return struct(
            span["start"].alias("start"), term.alias("term"), span["end"].alias("end")
        )

    def drop_covered_terms(sorted_spans: Column) -> Column:
        return let(
            spans.prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, index: (span["term"] != "")
                & (span["end"] > max_ends[index]),
            ),
        )

    # Give identifiers an empty term so they sort before any term with the same start.
    identifiers = transform("mentions", lambda mention: to_term_span(mention, lit("")))
    matches = spans.match_spans(col("text"), lit(TERM_PATTERN))
    terms = transform(matches, lambda span: to_term_span(span, lower(span["value"])))
    return let(sort_array(concat(identifiers, terms)), drop_covered_terms)
