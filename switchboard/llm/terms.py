"""Terms of many texts at once: longest runs of ASCII letters and digits and of all characters beyond ASCII.

A-Z count as a-z. Terms are 64-bit hashes, as the words of :mod:`switchboard.llm.words` are.
"""

from __future__ import annotations

import numpy as np

from switchboard.llm.words import Words, words_of

_FOLDED = np.full(256, 32, dtype=np.uint8)
_FOLDED[128:] = np.arange(128, 256)
for _first, _last in (b"09", b"az", b"AZ"):
    _FOLDED[_first:_last + 1] = np.arange(_first, _last + 1)
_FOLDED[65:91] += 32


def terms_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Terms of the texts ``data[offsets[i]:offsets[i + 1]]``, which are UTF-8."""
    return words_of(_FOLDED[data], offsets)
