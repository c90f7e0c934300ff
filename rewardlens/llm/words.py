"""Words of a text as runs of letters and digits, and their places in it."""

from __future__ import annotations

import re

# Lower-cases A-Z and turns every other ASCII character than letters and digits into a space.
NORMALISED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    return text.translate(NORMALISED).split()


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs united where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def located(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Each run with the character offsets of its text in the original."""
    if not runs:
        return []
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMALISED))]
    out, byte, char = [], 0, 0
    for first, end in runs:
        offsets = []
        for at in (places[first][0], places[end - 1][1]):
            char += len(text[byte:at].decode("utf-8", "replace"))
            byte = at
            offsets.append(char)
        out.append((first, end, *offsets))
    return out
