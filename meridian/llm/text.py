"""Word helpers shared by the text operators; they run inside tasks on batches of whole texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

_WORD = re.compile(r"\w+")


def plain_words(text: str | None) -> list[str]:
    """Lower-cased words without punctuation, in order; none for null."""
    return _WORD.findall(text.lower()) if text else []


def by_size(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """Consecutive lists of whole texts of about ``chars`` characters, so that a batch's words never all exist at once."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "") + 50
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
