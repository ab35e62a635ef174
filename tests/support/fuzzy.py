"""Reference implementation of the fuzzy match score, using dynamic programming."""

from __future__ import annotations

import itertools
import re


def similarity(left: str, right: str) -> int:
    if not left or not right:
        return 0
    lcs_row = [0] * (len(right) + 1)
    for left_char in left:
        previous_row = list(lcs_row)
        for j, right_char in enumerate(right, 1):
            lcs_row[j] = (
                previous_row[j - 1] + 1
                if left_char == right_char
                else max(previous_row[j], lcs_row[j - 1])
            )
    return round(200 * lcs_row[-1] / (len(left) + len(right)))


def expected_score(value: str, target: str) -> int:
    tokens, target_tokens = (
        set(re.findall(r"\w+", text.encode("ascii", "ignore").decode().lower()))
        for text in (value, target)
    )
    texts = [
        " ".join(sorted(tokens & target_tokens) + sorted(diff))
        for diff in (set(), tokens - target_tokens, target_tokens - tokens)
    ]
    return max(itertools.starmap(similarity, itertools.combinations(texts, 2)))
