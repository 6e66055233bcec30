"""PII pseudonymization with realistic surrogates, using only DataFrame operations.

The mapping from entities to surrogates is one-to-one across the corpus. Surrogates are derived from
a keyed hash, so they cannot be reversed by brute force without the key. Only documents that contain
an entity are shuffled; the rest pass through unchanged.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm import entities
from bidlens.llm.batches import get_passthrough_columns, numbered
from bidlens.llm.entities import (
    GIVEN_NAME,
    GIVEN_NAMES,
    NAME,
    WORD_END,
    WORD_START,
    EntityType,
    dispatch_by_entity_type,
)
from bidlens.operators.skew import attach
from bidlens.sources.scratch import materialize

# After this many collisions, each retry adds one character, so an unused surrogate is found
# even when a format's value space is exhausted.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 15

_ENTITY = ["kind", "value"]
_SURROGATE = ["kind", "surrogate"]
_NAME_SUFFIX = f"{NAME.tail}$"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def _build_given_name_map(pools: Sequence[Sequence[str]], key: str) -> Column:
    """Build a one-to-one map from each given name to the next in its pool, ordered by HMAC."""
    name_map = {}
    for pool in pools:
        names = {name.lower() for name in pool} - name_map.keys()
        ordered = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        if len(ordered) > 1:
            name_map.update(zip(ordered, ordered[1:] + ordered[:1]))
    return F.create_map(*map(F.lit, chain(*sorted(name_map.items())))).cast(
        "map<string, string>"
    )


def _candidate_surrogate(key: str) -> Column:
    """Build the candidate surrogate for an entity and ``attempt`` number."""
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())
    inner_hash = F.sha2(F.concat_ws(" ", secret, "kind", "attempt", "value"), 256)
    padding = F.greatest(
        F.col("attempt") - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1, F.lit(0)
    )
    template = F.rpad("value", F.length("value") + padding, F.col("value"))
    # Bind the template and hash once to avoid recomputing them for every character.
    bound_args = F.array(F.array(template, F.sha2(F.concat(secret, inner_hash), 256)))
    return F.transform(
        bound_args,
        lambda args: dispatch_by_entity_type(lambda kind: kind.draw(args[0], args[1])),
    )[0]


def assign_surrogates(
    mentions: DataFrame, key: str, given_names: Sequence[Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``value``) in ``mentions``.

    Known given names are permuted within their pool. Any other candidate is rejected if it is a real
    value, a given name or already assigned. Collisions are resolved by earliest attempt, then lowest
    value. Entities that remain unassigned retry with twice as many candidates.
    """
    name_map = _build_given_name_map(given_names, key)
    is_given_name = F.col("kind") == GIVEN_NAME.name
    # A stem that itself ends in a gender suffix could collide with a shorter stem plus that suffix.
    is_ambiguous = F.map_contains_key(name_map, F.col("surrogate")) | F.col(
        "surrogate"
    ).rlike(_NAME_SUFFIX)
    originals = materialize(mentions.select(_ENTITY).dropna().distinct())
    assigned = originals.where(is_given_name).withColumn(
        "surrogate", name_map[F.col("value")]
    )
    pending = originals.where(~is_given_name)
    reserved = originals.toDF(*_SURROGATE)
    attempt = 0
    pending_count = pending.count()
    while pending_count:
        accepted = materialize(
            pending.withColumn(
                "attempt", F.explode(F.sequence(F.lit(attempt), F.lit(2 * attempt)))
            )
            .select(
                "*", F.explode(F.array(_candidate_surrogate(key))).alias("surrogate")
            )
            .where((F.col("kind") != NAME.name) | ~is_ambiguous)
            .join(reserved, _SURROGATE, "anti")
            .groupBy(_SURROGATE)
            .agg(F.min(F.struct("attempt", "value")).alias("claim"))
            .groupBy("kind", F.col("claim.value").alias("value"))
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned = assigned.union(accepted)
        reserved = reserved.union(accepted.select(_SURROGATE))
        pending = pending.join(accepted, _ENTITY, "anti")
        attempt = 2 * attempt + 1
        pending_count -= accepted.count()
    return assigned


def _extract_mentions(matched_docs: DataFrame, name_map: Column) -> DataFrame:
    """Return one row per match, with its position, preceding ``gap``, ``kind`` and parsed parts."""

    def extract_group(group: int) -> Column:
        def extract_for_kind(kind: EntityType) -> Column:
            return F.regexp_extract(
                "mention", f"^({kind.lead})?(.*?)({kind.tail})?$", group
            )

        return dispatch_by_entity_type(extract_for_kind)

    is_given_name = F.map_contains_key(name_map, F.lower("mention"))
    matches = F.zip_with(
        "mentions",
        "gaps",
        lambda mention, gap: F.struct(
            mention.alias("mention"), F.length(gap).alias("gap")
        ),
    )
    return (
        matched_docs.select("row", F.posexplode(matches).alias("place", "match"))
        .select("row", "place", "match.*")
        .dropna()
        .withColumn("kind", entities.classify_mention(F.col("mention"), is_given_name))
        .withColumns(
            {
                "lead": extract_group(1),
                "body": extract_group(2),
                "tail": extract_group(3),
            }
        )
        .withColumn(
            "value", dispatch_by_entity_type(lambda kind: kind.value(F.col("body")))
        )
    )


def _build_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Collect each document's replacements (``written``) and their end offsets in the new text."""
    body = dispatch_by_entity_type(
        lambda kind: kind.write(F.col("body"), F.col("surrogate"))
    )
    end = F.sum(F.col("gap") + F.length("written")).over(
        Window.partitionBy("row").orderBy("place")
    )
    return (
        attach(mentions, surrogates, _ENTITY, "left")
        .withColumn("written", F.coalesce(F.concat("lead", body, "tail"), "mention"))
        .select(
            "row", F.struct("place", "kind", "written", end.alias("end")).alias("edit")
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("edit")).alias("edits"))
    )


def replace_entities(
    docs: DataFrame,
    key: str,
    given_names: Sequence[Sequence[str]] = GIVEN_NAMES,
    text: str = "text",
) -> DataFrame:
    """Replace entities throughout ``text`` with surrogates and add their ``spans`` in the new text.

    Detects email, IP, MAC and street addresses, phone, card and social security numbers, IBANs,
    secrets, and person names with a title or one of the ``given_names``, which are pooled by script
    and gender. Standalone mentions of a detected person's names in the same text are also replaced.
    Surrogates preserve format, case, script, gender suffixes, country codes, street type and
    checksum validity. Spans are half-open ``[start, end)`` ranges in code points. The query plan
    contains values derived from ``key``, so event logs must be protected like the key itself.

    Null and empty texts are unchanged and have no spans. If matches overlap, the leftmost is used.
    All rows, including duplicates, and all columns are preserved; an existing ``spans`` column is
    overwritten. Empty input produces empty output. ``docs`` is scanned twice, so it should be
    materialized.
    """
    passthrough_cols = get_passthrough_columns(docs, None, ["spans"])
    df = docs.select(numbered(passthrough_cols))
    text_col = df.columns[passthrough_cols.index(text)]
    structured_pattern = "|".join(kind.pattern for kind in entities.STRUCTURED_TYPES)
    person_pattern = entities.build_person_pattern(given_names)
    matches = F.col(text_col).rlike
    has_person = matches(entities.PERSON_HINT) & matches(person_pattern)
    has_structured = matches(entities.STRUCTURED_HINT) & matches(
        f"{WORD_START}(?:{structured_pattern}){WORD_END}"
    )
    has_entity = has_structured | has_person

    people = F.regexp_extract_all(text_col, F.lit(person_pattern), 1)
    names = F.array_distinct(
        F.flatten(F.transform(people, lambda name: F.split(name, " ")))
    )
    # Sort descending so that a name is tried before any shorter name that is a prefix of it.
    alternatives = F.concat_ws(
        "|", F.lit(structured_pattern), F.sort_array(names, asc=False)
    )
    pattern = F.concat(F.lit(f"{WORD_START}(?:"), alternatives, F.lit(f"){WORD_END}"))
    matched_docs = materialize(
        df.where(has_entity)
        .withColumn("pattern", pattern)
        .select(
            *df.drop(text_col).columns,
            F.monotonically_increasing_id().alias("row"),
            F.split(text_col, F.col("pattern")).alias("gaps"),
            F.regexp_extract_all(text_col, F.col("pattern"), 0).alias("mentions"),
        )
    )
    mentions = materialize(
        _extract_mentions(matched_docs, _build_given_name_map(given_names, key))
    )
    edits = _build_replacements(mentions, assign_surrogates(mentions, key, given_names))

    segments = F.zip_with(
        "gaps",
        "edits.written",
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    spans = F.transform(
        F.filter("edits", lambda edit: edit["kind"].isNotNull()),
        lambda edit: F.struct(
            edit["kind"], edit["end"] - F.length(edit["written"]), edit["end"]
        ),
    )
    rewritten = matched_docs.join(edits, "row", "left").withColumns(
        {
            text_col: F.concat_ws("", F.coalesce(segments, "gaps")),
            "spans": spans.cast(_SPANS_SCHEMA),
        }
    )
    unchanged = df.where(~has_entity.eqNullSafe(True))
    return (
        unchanged.unionByName(
            rewritten.select(*df.columns, "spans"), allowMissingColumns=True
        )
        .withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)))
        .toDF(*passthrough_cols, "spans")
    )
