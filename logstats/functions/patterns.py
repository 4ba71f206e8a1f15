"""Regular expressions built from rules (used to validate whole lines in one pass)."""

from __future__ import annotations


def _at_most(bound: str) -> str:
    """Pattern for digit strings without leading zeros whose value is at most ``bound``."""
    n = len(bound)
    branches = []
    if n > 1:
        branches.append(f"[1-9][0-9]{{0,{n - 2}}}")
    branches.append("0")
    for i, ch in enumerate(bound):
        d = int(ch)
        low = 1 if i == 0 else 0
        if d > low:
            rest = n - i - 1
            tail = f"[0-9]{{{rest}}}" if rest else ""
            branches.append(f"{bound[:i]}[{low}-{d - 1}]{tail}")
    branches.append(bound)
    return "(?:" + "|".join(branches) + ")"


def integer_pattern(bits: int) -> str:
    """Optional minus sign and ASCII digits (leading zeros allowed) of a signed ``bits``-bit value."""
    top = 2 ** (bits - 1)
    return f"(?:-0*{_at_most(str(top))}|0*{_at_most(str(top - 1))})"
