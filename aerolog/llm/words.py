"""Tokenizers applied word by word: equal words are encoded once for each Python worker, not once for each place."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

#: Signs that often close a word.  None joins the letters before it in one token.
CLOSING = "!\"#$%&)*,-./:;=>?]_|}~"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PerWord(dict):
    """What ``work`` gives for a word, kept after its first use.

    It holds at most ``most`` words of up to ``longest`` units.  When half of
    that are new, those not used since the last such time are forgotten, so its
    size is bounded whatever the texts hold.
    """

    def __init__(self, work: Callable[[Any], Any], most: int = 400_000, longest: int = 64):
        super().__init__()
        self.work, self.most, self.longest = work, most, longest
        self.older: dict = {}

    def __missing__(self, word):
        found = self.older[word] if word in self.older else self.work(word)
        self.keep(word, found)
        return found

    def keep(self, word, found) -> None:
        if len(word) <= self.longest:
            if len(self) >= self.most // 2:
                self.older = dict(self)
                self.clear()
            self[word] = found


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}
