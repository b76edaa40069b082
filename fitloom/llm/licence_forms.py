"""Text normalisation that makes copies of a licence match regardless of formatting, spelling or copyright holder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
)

from fitloom.llm.texts import sanitize_text

# Maps variant spellings and symbols in licences to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}

# Words that indicate licence terms and are never treated as part of a copyright holder's name.
LICENCE_KEYWORDS = (
    "all are available commercial distributed everyone forbidden is licenced licensed must no noncommercial not only "
    "permission prohibited redistribution released shall spdx this under use"
).split()

# A full stop after one of these, or after an initial, doesn't necessarily end a name.
ABBREVIATIONS = "co corp dr inc jr ltd".split()

# The (prefix, suffix) phrases that surround a holder's name in licence text.
HOLDER_NAME_DELIMITERS = [
    ("neither the name of", "nor the names of"),
    ("this software is provided by", "as is and any"),
    ("in no event shall", "be liable"),
]

# Maximum length of a holder's name: in words within a copyright statement, and in characters elsewhere.
MAX_STATEMENT_LENGTH = 24
MAX_HOLDER_NAME_LENGTH = 120

LINE_BREAK = "\n"


def _build_copyright_pattern() -> str:
    """Build a regex matching a copyright marker, its years and holder, and any trailing "all rights reserved".

    A symbol, year or placeholder is required, so sentences that only mention copyright don't match. The match stops
    at the end of the sentence or line, or before a licence keyword, to preserve the rest of the line.
    """
    marker = (
        r"(?:\bcopyright[ \t:]*(?:\(c\)|©|(?=\d{4}|[<\[{]))|\(c\)[ \t]*(?=\d{4})|©)"
    )
    word = rf"[ \t]*+(?!\W?(?:{'|'.join(LICENCE_KEYWORDS)})\b)\S{{1,{MAX_HOLDER_NAME_LENGTH}}}+(?!\S)"
    inner_word = rf"(?:{word}(?<![.;]))"
    last_word = rf"(?:{word}(?<=[.;]))"
    after_abbreviation = rf"(?<=[\s.,](?:\p{{L}}|{'|'.join(ABBREVIATIONS)})\.){inner_word}{{0,3}}+(?:{last_word}|(?=\s*$))"
    rights_reserved = r"[^\p{L}\p{N}]{0,20}all rights reserved"
    return rf"(?md){marker}{inner_word}{{0,{MAX_STATEMENT_LENGTH}}}+{last_word}?+(?:{after_abbreviation}){{0,4}}+(?:{rights_reserved})?"


def canonical_lines(text: Column | str) -> Column:
    """Normalise a text and return an array of its non-empty lines. Null input produces an empty array.

    Each copyright statement is replaced with a line break.
    """
    normalised = regexp_replace(
        lower(sanitize_text(text)), _build_copyright_pattern(), LINE_BREAK
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    normalised = regexp_replace(
        normalised, r"(gpl[-, v]{0,4}\d(?:\.\d)?)\+", "$1 or later"
    )
    # Version numbers are equivalent with or without a trailing ".0".
    normalised = regexp_replace(normalised, r"\.(?<=\d\.)0(?!\d)|[^\p{L}\p{N}\n]+", "")
    for prefix, suffix in HOLDER_NAME_DELIMITERS:
        holder_pattern = (
            rf"{prefix}(?s:.{{1,{MAX_HOLDER_NAME_LENGTH}}}?){suffix}".replace(
                " ", r"\n*"
            )
        )
        normalised = regexp_replace(
            normalised, holder_pattern, f"{prefix} the holder {suffix}".replace(" ", "")
        )
    return array_remove(split(normalised, LINE_BREAK), "")
