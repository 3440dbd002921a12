"""Helpers for whole texts of any length."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: ASCII white space.
BLANK = " \t\n\r\x0b\x0c"
_GAP = re.compile(f"[{BLANK}]")


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in stretches of about ``size`` characters, cut before white space."""
    at = 0
    while at < len(text):
        cut = _GAP.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end
