"""Removes personal data from documents, together with the terms that would give it away.

Masking an address achieves little if the owner's unusual surname stays beside it. So the corpus is
taken as what an attacker knows (Sanchez and Batet, JASIST 2016). For a term drawn at random from
it, let `p(e)` be the chance that it stands near the protected entity `e`. That entity holds
`-log p(e)` of information, of which a term `t` discloses `log p(e | t) - log p(e)`, their pointwise
mutual information. A term that discloses too large a share is generalised to its first letters, or
removed if all terms with those letters together still disclose too much.

Only built-in functions are used, and only the documents that hold personal data are ever shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    format_string,
    inline,
    left,
    length,
    lit,
    ln,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from cardvigil.functions.columns import with_pushdown_barrier
from cardvigil.llm.expressions import (
    ROW_COLUMN,
    wrap_in_struct,
    extract_matches,
    text_or_empty,
    unwrap_struct,
)
from cardvigil.llm.personal_data import (
    contains_pii,
    sort_spans,
    find_match_spans,
    mentions,
    replace_spans,
)
from cardvigil.primitives.execution import materialize, materialize_and_count
from cardvigil.primitives.skew import HotKeys, salted_join

TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_SPAN_SCHEMA = "struct<kind: string, start: int, end: int, replacement: string>"


@dataclass(frozen=True)
class DisclosureConfig:
    """When a term is taken to reveal a protected entity.

    Attributes:
        max_share: The share of an entity's information that a term may disclose; a tie is too much.
        context_terms: How many terms on either side of a mention stand near it, besides its own.
            The context ends early at the next match of the same pattern.
        min_texts: In how many different texts the two must meet. Most people are named only once, so
            one is the safe choice; more spare the rare words that stand beside an entity by chance.
        stem_letters: How much of a term its generalisation keeps.
    """

    max_share: float = 0.9
    context_terms: int = 4
    min_texts: int = 1
    stem_letters: int = 3


def sanitise(
    docs: DataFrame,
    disclosure: DisclosureConfig = DisclosureConfig(),
    spans: str | None = "spans",
) -> DataFrame:
    """Every row with its `text` sanitised, and what was replaced in the original in the column `spans`, if named.

    A span has a `kind`, `start`, `end` and `replacement`. The detectors' come first, by kind and
    start, and become `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`. Spans of the kind `term` follow: each
    occurrence, in any case, of a term that reveals an entity beside which this document has it.

    A text without personal data, null or empty ones included, stays as it is and has no spans.
    Repeated rows stay repeated. No id is needed. Other columns pass through, but for one named like `spans`.
    """
    rows = wrap_in_struct(docs)
    text = text_or_empty(col(ROW_COLUMN)["text"])
    holders = materialize(
        rows.filter(contains_pii(text)).select(
            ROW_COLUMN,
            monotonically_increasing_id().alias("holder"),
            xxhash64(text).alias("text_hash"),
            transform(
                mentions(text),
                lambda mention: _with_entity_context(mention, disclosure),
            ).alias("mentions"),
        )
    )
    revealing = _find_disclosing_terms(
        holders, rows.select(explode(_extract_terms(text)).alias("term")), disclosure
    )
    marked = with_pushdown_barrier(
        holders.join(revealing, "holder", "left"), spans=_build_redaction_spans(text)
    )
    nothing, found = (
        {spans: value} if spans else {}
        for value in (array().cast(f"array<{_SPAN_SCHEMA}>"), col("spans"))
    )
    untouched = unwrap_struct(rows.filter(~contains_pii(text)), **nothing)
    return untouched.union(
        unwrap_struct(marked, text=replace_spans(text, col("spans")), **found)
    )


def _extract_terms(text: Column) -> Column:
    return extract_matches(text, TERM_PATTERN)


def _with_entity_context(mention: Column, disclosure: DisclosureConfig) -> Column:
    """A mention with the `entity` that it names, however that is spelt, and the terms of its `context`."""
    kind, value = mention["kind"], mention["value"]
    spelling = when(
        kind.isin("card", "phone"), regexp_replace(value, "[^0-9]", "")
    ).otherwise(lower(value))
    sides = reverse(_extract_terms(mention["before"])), _extract_terms(mention["after"])
    context = concat(
        _extract_terms(value),
        *(F.slice(side, 1, disclosure.context_terms) for side in sides),
    )
    return struct(
        *(mention[name].alias(name) for name in ("kind", "start", "end")),
        xxhash64(kind, spelling).alias("entity"),
        context.alias("context"),
    )


def _find_disclosing_terms(
    holders: DataFrame, corpus_terms: DataFrame, disclosure: DisclosureConfig
) -> DataFrame:
    """Per `holder` that has any, a map of `replacements` for its revealing terms."""
    term = col("term")
    stem = concat(left(term, lit(disclosure.stem_letters)), lit("*"))
    form = explode(array(term, stem)).alias("form")

    vocabulary = materialize(corpus_terms.groupBy(lower(term).alias("term")).count())
    corpus_size = vocabulary.agg(F.sum("count")).first()[0] or 1
    form_counts = (
        vocabulary.select(form, "count")
        .groupBy("form")
        .agg(F.sum("count").alias("anywhere"))
    )

    mentioned = holders.select("holder", "text_hash", inline("mentions"))
    entity_counts = mentioned.groupBy("entity").agg(
        F.sum(size("context")).alias("near_entity")
    )
    contexts = mentioned.select(
        "holder", "text_hash", "entity", explode("context").alias("term")
    )
    contexts = contexts.withColumn("term", lower(term)).select("*", form)
    pairs, pair_count = materialize_and_count(
        contexts.groupBy("entity", "form")
        .agg(count("*").alias("together"), count_distinct("text_hash").alias("texts"))
        .filter(col("texts") >= disclosure.min_texts)
    )

    counted = pairs
    for key, counts in (("form", form_counts), ("entity", entity_counts)):
        counted = HotKeys.of(pairs, [key], pair_count).join(counted, counts)
    information = -ln(col("near_entity") / corpus_size)
    disclosed = ln(col("together") / col("anywhere")) + information
    risky = materialize(
        counted.filter(disclosed >= disclosure.max_share * information).select(
            "entity", "form"
        )
    )

    is_stem = col("form") != term
    can_generalise = ~col("stem_reveals") & (length(term) > disclosure.stem_letters)
    entry = struct(term, when(can_generalise, stem).otherwise(REDACTION_PLACEHOLDER))
    return (
        salted_join(contexts, risky, ["entity", "form"], "semi")
        .groupBy("holder", "term")
        .agg(bool_or(~is_stem).alias("reveals"), bool_or(is_stem).alias("stem_reveals"))
        .filter("reveals")
        .groupBy("holder")
        .agg(map_from_entries(collect_list(entry)).alias("replacements"))
    )


def _build_redaction_spans(text: Column) -> Column:
    """The spans of a holder's `mentions`, and those of its revealing terms that no mention covers."""
    replacements = col("replacements")

    def span(kind: Column, place: Column, replacement: Column) -> Column:
        return struct(kind, place["start"], place["end"], replacement).cast(
            _SPAN_SCHEMA
        )

    def masked(mention: Column) -> Column:
        return span(
            mention["kind"], mention, format_string("[%s]", upper(mention["kind"]))
        )

    def generalised(term: Column) -> Column:
        return span(
            lit(TERM_KIND), term, try_element_at(replacements, lower(term["value"]))
        )

    detected = transform("mentions", masked)
    terms = F.filter(
        transform(find_match_spans(text, TERM_PATTERN), generalised),
        lambda term: term["replacement"].isNotNull(),
    )
    uncovered = F.filter(
        sort_spans(concat(detected, terms)),
        lambda found: (found["kind"] == TERM_KIND) & (found["end"] > found["covered"]),
    )
    added = transform(uncovered, lambda term: term.dropFields("covered"))
    return when(replacements.isNull(), detected).otherwise(concat(detected, added))
