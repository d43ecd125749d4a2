"""Helpers for converting headers and category values to column names."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count

# Characters that are not allowed in stored column names.
_PUNCTUATION = re.compile(r"[ \t\n,;:{}()/=\-+]+")


def normalize_name(name: str) -> str:
    """Convert a name to lowercase ASCII, replacing each run of punctuation with an underscore.

    Existing underscores and dots are preserved: ``Loan (car)_MEAN`` becomes ``loan_car__mean``.
    """
    decomposed = unicodedata.normalize("NFKD", _PUNCTUATION.sub("_", name.lower()))
    return "".join(filter(str.isascii, decomposed))


def deduplicate_names(names: Sequence[str], reserved: Iterable[str] = ()) -> list[str]:
    """Make names unique by appending ``_2``, ``_3`` and so on to repeated or reserved names.

    Matching is case-insensitive, as in Spark. Generated names never collide with an input name.
    """
    used_names = {name.lower() for name in reserved}
    input_names = {name.lower() for name in names}
    result = []
    for name in names:
        if name.lower() in used_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                n
                for n in candidates
                if n.lower() not in used_names and n.lower() not in input_names
            )
        used_names.add(name.lower())
        result.append(name)
    return result


def find_name_collisions(raw_names: Iterable[str]) -> dict[str, list[str]]:
    """Group raw names by normalised name, and return the groups with more than one entry."""
    groups = defaultdict(list)
    for raw_name in raw_names:
        groups[normalize_name(raw_name)].append(raw_name)
    return {name: group for name, group in groups.items() if len(group) > 1}
