"""Tokenizer files inside Spark tasks: loaded once per Python worker, known pieces remembered."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

from tokenizers import Tokenizer


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to what TOKENIZER_DIR names.

    The driver reads the file (a megabyte or two) and sends it with the job, so
    executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Remembered:
    """Values of text pieces, computed in batches, remembered up to ``limit`` pieces.

    Most pieces of a corpus are few words repeated often.  When half the room is
    taken, pieces not seen since the last time are forgotten; results never
    depend on what is remembered.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 500_000) -> None:
        self.compute, self.limit, self.recent, self.earlier = compute, limit, {}, {}

    def of(self, pieces: Iterable[list[str]]) -> dict:
        """A mapping that holds at least all the given pieces."""
        if len(self.recent) > self.limit // 2:
            self.recent, self.earlier = {}, self.recent
        new = []
        for piece in set().union(*pieces).difference(self.recent):
            value = self.earlier.get(piece)
            if value is None:
                new.append(piece)
            else:
                self.recent[piece] = value
        self.recent.update(zip(new, self.compute(new)))
        return self.recent
