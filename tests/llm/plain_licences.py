"""A pure-Python reference licence scanner that parses word by word and checks contiguous line ranges by brute force."""

from __future__ import annotations

import hashlib
import re
from functools import cache

from fitloom.llm.licence_forms import (
    ABBREVIATIONS,
    EQUIVALENT_SPELLINGS,
    HOLDER_NAME_DELIMITERS,
    LICENCE_KEYWORDS,
)
from fitloom.llm.licence_texts import LONG_LICENCE_DIGESTS, known_licences

COPYRIGHT_PATTERN = re.compile(
    r"\bcopyright[ \t:]*(\(c\)|©|(?=\d{4}|[<\[{]))|\(c\)[ \t]*(?=\d{4})|©"
)


def _consume_name(text: str, max_words: int) -> tuple[str, str]:
    """Skip a leading name. Return the remaining text and the word, if any, that terminated it with "." or ";"."""
    for count in range(max_words + 1):
        word_match = re.match(r"[ \t]*(\S{1,120})(?!\S)", text)
        if (
            not word_match
            or re.match(r"\W?(\w*)", word_match[1])[1] in LICENCE_KEYWORDS
        ):
            break
        if word_match[1][-1] in ".;":
            return text[word_match.end() :], word_match[1]
        text = text[word_match.end() :] if count < max_words else text
    return text, ""


def _strip_copyright_holder(text: str) -> str:
    text, last_word = _consume_name(text, 24)
    while last_word.endswith(".") and (
        (suffix := re.split("[.,]", last_word)[-2]) in ABBREVIATIONS
        or len(suffix) == suffix.isalpha()
    ):
        rest, last_word = _consume_name(text, 3)
        text = rest if last_word or not rest.partition("\n")[0].strip() else text
    return re.sub(r"^[\W_]{0,20}all rights reserved", "", text)


def canonical_lines(text: str | None) -> list[str]:
    normalised, rest = "", (text or "").lower()
    while match := COPYRIGHT_PATTERN.search(rest):
        normalised, rest = (
            f"{normalised}{rest[: match.start()]}\n",
            _strip_copyright_holder(rest[match.end() :]),
        )
    normalised += rest
    for spelling, standard in EQUIVALENT_SPELLINGS.items():
        normalised = normalised.replace(spelling, standard)
    normalised = re.sub(
        r"(\d)\.0(?!\d)",
        r"\1",
        re.sub(r"(gpl[-, v]*[\d.]+)\+", r"\1orlater", normalised),
    )
    normalised = "".join(
        character
        for character in normalised
        if character.isalnum() or character == "\n"
    )
    for prefix, suffix in HOLDER_NAME_DELIMITERS:
        pattern = "\n*".join(prefix.split()) + ".{1,120}?" + "\n*".join(suffix.split())
        normalised = re.sub(
            pattern,
            "".join(f"{prefix} the holder {suffix}".split()),
            normalised,
            flags=re.DOTALL,
        )
    return normalised.split()


def _digest(lines: list[str]) -> str:
    return hashlib.sha256("".join(lines).encode()).hexdigest()


@cache
def _licence_names_by_digest() -> dict[str, str]:
    known_digests = [
        (name, _digest(canonical_lines(text))) for name, text in known_licences()
    ]
    known_digests += [
        (name, digest)
        for name, entries in LONG_LICENCE_DIGESTS.items()
        for _, _, digest in entries
    ]
    return {digest: name for name, digest in sorted(known_digests, reverse=True)}


def scan(text: str | None) -> tuple[str, str | None, str, int]:
    """Return the licence job's expected output row for a document, excluding its ID."""
    lines, licences = canonical_lines(text), set()
    for start in range(len(lines)):
        hasher, length = hashlib.sha256(), 0
        for line in lines[start : start + 5000]:
            hasher.update(line.encode())
            licences.add(_licence_names_by_digest().get(hasher.hexdigest()))
            if (length := length + len(line)) > 30_000:
                break
    return (
        _digest(lines),
        _licence_names_by_digest().get(_digest(lines)),
        ",".join(sorted(licences - {None})),
        len(licences - {None}),
    )
