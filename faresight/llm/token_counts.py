"""Token counts of texts under a byte-pair vocabulary, without producing token ids.

A text's count is its initial symbols minus the merges that apply.  Merging
keeps the symbols in a linked list and the adjacent pairs in a heap, and always
takes the best-ranked pair next, so a text of n characters costs O(n log n)
even when it has no space at all.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
CACHE_ENTRIES = 1_000_000


class PairMerger:
    """Counts the tokens of a SentencePiece byte-pair model.

    Two neighbouring characters that stand side by side in no piece are never
    merged, so a text can be cut between them and each stretch counted on its
    own.  The vocabulary tells where that holds: before a run of spaces, around
    newlines and between words and most punctuation.  Counts of recent stretches
    are kept, up to ``CACHE_ENTRIES``.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        # Best score first; the heap then needs whole numbers only.
        ids.sort(key=lambda i: -sp.get_score(i))
        self.rank = {sp.id_to_piece(i): r for r, i in enumerate(ids)}
        if any(SPACE in p.lstrip(SPACE) for p in self.rank):
            raise ValueError("the vocabulary has pieces that reach over a space")
        probe = " a  b "
        if sp.normalize(probe).replace(SPACE, " ").strip() != probe.strip():
            raise ValueError("the model rewrites texts before splitting them")
        self.prefix = SPACE if sp.normalize("a").startswith(SPACE) else ""
        marks = "".join(map(re.escape, sorted(self._marks())))
        other = f"[^{SPACE}{marks}]"
        self.stretch = re.compile(
            f"{SPACE}*{other}+" + (f"|{SPACE}*[{marks}]+{other}*" if marks else "") + f"|{SPACE}+")
        self.kept: dict[str, int] = {}

    def _marks(self) -> set[str]:
        """ASCII characters that follow only a space or one another inside pieces."""
        marks = {chr(c) for c in range(128) if not chr(c).isalnum()} - {" "}
        beside = {(a, b) for p in self.rank for a, b in zip(p, p[1:]) if a != SPACE}
        while mixed := {b for a, b in beside if b in marks and a not in marks}:
            marks -= mixed
        return marks

    def merged(self, s: str) -> int:
        """Tokens of one stretch."""
        rank, n = self.rank, len(s)
        part = list(s)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = []
        for i in range(n - 1):
            r = rank.get(s[i:i + 2])
            if r is not None:
                heap.append((r, i, 2))
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            left = part[i]
            j = after[i]
            if not left or j >= n or len(left) + len(part[j]) != size:
                continue  # one of the two has been merged since
            part[i], part[j] = left + part[j], ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                r = rank.get(both := part[i] + part[k])
                if r is not None:
                    heapq.heappush(heap, (r, i, len(both)))
            if (h := before[i]) >= 0:
                r = rank.get(both := part[h] + part[i])
                if r is not None:
                    heapq.heappush(heap, (r, h, len(both)))
        # A character outside the vocabulary is written as its bytes.
        return sum(1 if p in rank else len(p.encode()) for p in part if p)

    def count(self, text: str) -> int:
        if not text:
            return 0
        kept, total = self.kept, 0
        for s in self.stretch.findall(self.prefix + text.replace(" ", SPACE)):
            n = kept.get(s)
            if n is None:
                if len(kept) >= CACHE_ENTRIES:
                    kept.clear()
                n = self.merged(s)
                if len(s) <= 64:
                    kept[s] = n
            total += n
        return total


_MERGERS: dict[int, PairMerger] = {}


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of each text; a null text counts as empty (0 tokens)."""
    key = hash(model)

    @F.arrow_udf("bigint")
    def counted(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = _MERGERS.get(key) or _MERGERS.setdefault(key, PairMerger(model))
        for texts in column:
            out = np.fromiter((merger.count(t.as_py() or "") for t in texts), np.int64, len(texts))
            yield pa.array(out)

    return counted(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens, over_limit, one row per input row.
    Repeated rows stay repeated, extra columns are ignored, an empty table gives
    an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    n = token_count(text, model).alias("n_tokens")
    return docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), n).withColumn(
        "over_limit", F.col("n_tokens") > limit)
