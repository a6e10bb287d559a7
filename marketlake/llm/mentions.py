"""Extraction of identifier mentions from text: format-validated PII (seeds) and other candidate identifiers."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from marketlake.llm.batches import flat_bytes
from marketlake.llm.words import byte_class, byte_class_mask


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = re.sub("[ -]", "", found)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Regex and validator for each seed kind. The first two regexes also consume runs that cannot start a match, which the
# validator then rejects. This finds the same matches without retrying at every position of a long run.
SEED_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
        lambda found: "@" in found,
    ),
    "ip": (r"[0-9]++(?:(?:\.[0-9]++){3})?", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 8 <= sum(map(str.isdigit, found)) <= 15,
    ),
}

# Candidate identifiers: an email address obfuscated with "at", grouped digits, or a word containing a digit or an @.
_CANDIDATE = re.compile(
    r"[\w.+-]{1,64}+\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)+"
    r"|\(?[0-9]++(?:(?:\)\x20?|[\x20./-])[0-9]++)+(?![\w@])"
    r"|[\w@]++(?:[.:+-]++[\w@]++)*"
    r"|[.+-]++"
)
_IDENTIFIER_HINT = re.compile(r"[0-9@]|[\[(]at[\])]")
_IDENTIFIER_HINT_BYTES = byte_class(rb"[0-9@\[(]")
MIN_IDENTIFIER_LENGTH = 6

CONTEXT_CHARACTERS = 48
_CONTEXT_WORD = re.compile(r"\w+")

MENTION_TYPE = pa.struct(
    {
        "seed": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.int64()),
    }
)


def find_mentions(texts: pa.Array) -> pa.Array:
    """Return each text's mentions, with values and context words hashed. ``seed`` is the seed kind, or null."""
    data, offsets = flat_bytes(texts)
    hint_counts = np.diff(
        np.searchsorted(
            np.flatnonzero(byte_class_mask(data, _IDENTIFIER_HINT_BYTES)), offsets
        )
    )
    mentions = [
        list(_extract_mentions(text.as_py())) if count else []
        for text, count in zip(texts, hint_counts)
    ]
    return pa.array(mentions, pa.list_(MENTION_TYPE))


def _extract_mentions(text: str) -> Iterator[tuple]:
    seeds = sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in SEED_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    yield from (_build_mention(text, *seed) for seed in seeds)

    starts = [seed[0] for seed in seeds]
    max_ends = list(accumulate((seed[1] for seed in seeds), max, initial=0))
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if end - start >= MIN_IDENTIFIER_LENGTH and _IDENTIFIER_HINT.search(match[0]):
            if max_ends[bisect_left(starts, end)] <= start:
                yield _build_mention(text, start, end, None)


def _build_mention(text: str, start: int, end: int, seed_kind: str | None) -> tuple:
    """Build a mention whose lexical patterns are the word unigram and bigram on each side of it."""
    before = _CONTEXT_WORD.findall(
        text[max(start - CONTEXT_CHARACTERS, 0) : start].lower()
    )
    after = _CONTEXT_WORD.findall(text[end : end + CONTEXT_CHARACTERS].lower())
    patterns = {f"{' '.join(before[-n:])} *" for n in (1, 2) if before}
    patterns |= {f"* {' '.join(after[:n])}" for n in (1, 2) if after}
    return (
        seed_kind,
        start,
        end,
        _hash_text(text[start:end].lower()),
        sorted(map(_hash_text, patterns)),
    )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)
