"""A byte-level subword tokenizer described by a table of merges."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A text is cut before every space, tab, newline and carriage return.
_PIECE = re.compile(r"[ \t\n\r]?[^ \t\n\r]+|[ \t\n\r]")


def merge_tokenizer(merges: DataFrame) -> Callable[[], Callable[[str], int]]:
    """A tokenizer factory (text -> number of tokens) for ``merges`` (``merge_id``, ``left_bytes``, ``right_bytes``).

    Every piece of a text starts as its UTF-8 bytes; the neighbours with the smallest ``merge_id`` are joined
    first. Of a repeated pair the smallest id counts. The pairs are collected: they are the tokenizer's
    vocabulary, whose size does not depend on the texts.
    """
    pairs = merges.groupBy("left_bytes", "right_bytes").agg(F.min("merge_id").alias("merge_id")).orderBy("merge_id").collect()
    # Latin-1 writes each byte as one character, so the merges work on text.
    joined = [(bytes(p.left_bytes).decode("latin-1"), bytes(p.right_bytes).decode("latin-1")) for p in pairs]
    joined = [(a, b) for a, b in joined if a and b]

    def factory() -> Callable[[str], int]:
        from tokenizers.models import BPE

        tokens = dict.fromkeys([*map(chr, range(256)), *(t for a, b in joined for t in (a, b, a + b))])
        model = BPE(vocab={token: i for i, token in enumerate(tokens)}, merges=joined)

        @lru_cache(maxsize=100_000)
        def count(piece: str) -> int:
            return len(model.tokenize(piece.encode("utf-8").decode("latin-1")))

        return lambda text: sum(map(count, _PIECE.findall(text)))

    return factory
