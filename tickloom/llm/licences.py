"""Licence recognition by sentences and rules (German, Manabe and Inoue, 2010).

A text is split into sentences, which are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then match sequences of identifiers. Everything is made of built-in
expressions within the row, so a scan needs neither Python nor a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from tickloom.functions.text import lookup_label
from tickloom.llm import licence_rules as known
from tickloom.llm.licence_rules import LicenceRule

# A full stop ends no sentence after an initial, "v." or a company's form, nor does one in "2.0".
SENTENCE_END = r"(?i)[.!?](?<!\b(?:[b-z]|inc|ltd|co|corp)\.)[\"')]*(?=\s)"

# The identifier of every sentence that is not known.
UNKNOWN = "~"

# How many unknown sentences may lie between two of a rule's, such as a list's numbers.
MAX_GAP = 1


def normalise_sentences(text: Column) -> Column:
    """The sentences of a text as words in lower case, with comment signs and punctuation gone.

    Line breaks stay, because a statement may begin on a new line without a full stop before it.
    """

    def normalised(sentence: Column) -> Column:
        spelled = replace(lower(sentence), lit("licenc"), lit("licens"))
        spelled = replace(spelled, lit("©"), lit("copyright "))
        return regexp_replace(spelled, r"[^\p{L}\p{N} \n]+", " ")

    return transform(split(coalesce(text, lit("")), SENTENCE_END), normalised)


def identify_sentences(
    text: Column, clauses: Mapping[str, str] = known.CLAUSES
) -> Column:
    """The identifiers of a text's sentences in order, with `UNKNOWN` for each unknown sentence.

    A known sentence has to start a sentence or a line, perhaps after a list's number, so that
    "is not licensed under" grants nothing. It may run over several lines. One that goes on to name
    further licences has an identifier for each.
    """
    grants = "|".join(known.GRANT_CLAUSES.values())
    names = "|".join(pattern for _, pattern in known.LICENCE_PATTERNS.values())
    further = rf"\G(?!\A){known.LIST_CONTINUATION}{known.CONJUNCTION}(?:{names})"
    any_known = "|".join(
        [*clauses.values(), f"{known.GRANT_OPENING}(?:{grants})", further]
    )
    finder = rf"(?m)(?:^\x20*+(?:\d\x20++)?|\G)({_allow_line_breaks(any_known)})(?!\S)"
    opening = f"(?:{known.GRANT_OPENING}|{known.CONJUNCTION})"
    wordings = dict(clauses) | {
        name: opening + pattern for name, pattern in known.GRANT_CLAUSES.items()
    }

    def identifier(statement: Column) -> Column:
        whole = {
            name: rf"\A(?:{_allow_line_breaks(wording)})\z"
            for name, wording in wordings.items()
        }
        return coalesce(*(when(statement.rlike(p), name) for name, p in whole.items()))

    def identifiers(sentence: Column) -> Column:
        return transform(regexp_extract_all(sentence, lit(finder), 1), identifier)

    def or_unknown(found: Column) -> Column:
        return when(array_size(found) > 0, found).otherwise(lit([UNKNOWN]))

    return flatten(
        transform(transform(normalise_sentences(text), identifiers), or_unknown)
    )


def scan_licences(
    docs: DataFrame,
    rules: Sequence[LicenceRule] = known.RULES,
    clauses: Mapping[str, str] = known.CLAUSES,
) -> DataFrame:
    """Add the `licences` that `text` states, the one that governs it, and the evidence.

    `licences` are in order of appearance, once each. `licence` is that of the most restrictive
    `licence_family`, even where a choice is offered, and the earliest on a tie; "all rights
    reserved" governs only where nothing is granted. `licence_sentences` are the identifiers of the
    known sentences. If those satisfy no rule the family is `unrecognised`, and without any, as in
    a null or empty text, it is `none`.

    Texts of any length are scanned whole. Every row stays, repeated ones too, and existing columns
    with the four names are replaced.
    """
    families = {rule.licence: rule.family for rule in rules}
    strictness = lit([*known.FAMILIES, known.UNRECOGNISED, known.RESERVED])

    def ranked(name: Column, place: Column) -> Column:
        rank = array_position(strictness, lookup_label(name, families))
        return struct(rank.alias("rank"), place.alias("place"), name.alias("name"))

    ids = col("licence_sentences")
    stated = exists(ids, lambda name: name != UNKNOWN)
    no_rule = when(array_size(ids) > 0, known.UNRECOGNISED).otherwise(known.NOTHING)
    return (
        docs.withColumn("licence_sentences", identify_sentences(col("text"), clauses))
        .withColumn(
            "licences", when(stated, _match_rules(ids, rules)).otherwise(array())
        )
        .withColumn("licence_sentences", array_remove(ids, UNKNOWN))
        .withColumn("licence", array_min(transform("licences", ranked))["name"])
        .withColumn(
            "licence_family", coalesce(lookup_label(col("licence"), families), no_rule)
        )
    )


def _allow_line_breaks(wording: str) -> str:
    return wording.replace(" ", r"(?:\s++)")


def _match_rules(ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Let each rule in turn replace its sentences by its licence, and read off the licences."""
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    gap = f"(?:<{UNKNOWN}>){{0,{MAX_GAP}}}"
    for rule in rules:
        steps = (
            f"(?:<{re.escape(name.rstrip('?'))}>{gap}){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )
        sequence = regexp_replace(sequence, "".join(steps), f"[{rule.licence}]")
    return array_distinct(regexp_extract_all(sequence, lit(r"\[(.*?)\]"), 1))
