"""A parallel scan for byte-pair encodings of a text in chunks.

A sequence of pieces is the encoding of its text exactly if every two neighbours encode to
themselves side by side.  So the best way through a chunk depends on what lies before it only
by the piece across its first edge.  In max-plus terms a chunk is a matrix over the pieces
across its two edges, with 0 where a chain of such neighbours joins them and minus infinity
(left out here) elsewhere.  Products of these matrices say which piece crosses each edge;
then every chunk is encoded on its own.

Texts here are in the model's form, with ``▁`` for every space.  A piece across an edge is
written as (characters before the edge, characters after it).
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

SPACE = "▁"
Edge = tuple[int, int]
START: Edge = (0, 0)  # nothing lies before the first chunk


class Pieces:
    """The pieces of a byte-pair model and which of them may stand side by side."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self.processor = processor
        self.score = {processor.id_to_piece(i): processor.get_score(i) for i in range(processor.get_piece_size())
                      if not (processor.is_unknown(i) or processor.is_control(i) or processor.is_byte(i) or processor.is_unused(i))}
        self.longest = max(map(len, self.score))
        ends: dict[str, set[int]] = {}
        for piece in self.score:
            ends.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {end: sorted(found - {1}) for end, found in ends.items()}
        self.follows = lru_cache(1 << 20)(self._follows)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best neighbours first."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.score), default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = ["".join(parts[-best[1]:2 - best[1]])]

    def _follows(self, left: str, right: str) -> bool:
        return self.merged(left + right) == ([left, right] if left else [right])

    def across(self, text: str, edge: int) -> list[Edge]:
        """All pieces that hold the character before ``edge``."""
        return [(edge - a, b - edge) for a in range(max(0, edge - self.longest), edge)
                for b in range(edge, min(len(text), a + self.longest) + 1) if b - a == 1 or text[a:b] in self.score]

    def last_pieces(self, text: str, begin: int, edge: Edge, end: int, like: list[str | None] | None) -> list[str | None]:
        """By position up to ``end``, the last piece of the chain from ``edge`` that ends there.

        Positions depend on the ``longest`` ones before them alone: once so many agree with the
        chains ``like`` of another edge, all that follow do."""
        at = begin + edge[1]
        last: list[str | None] = [None] * (end + 1)
        last[at] = text[begin - edge[0]:at]
        alike = 0
        for p in range(at + 1, end + 1):
            for n in (*self.lengths.get(text[p - 2:p], ()), 1):
                before = last[p - n] if p - n >= at else None
                if before is not None and (n == 1 or text[p - n:p] in self.score) and self.follows(before, text[p - n:p]):
                    last[p] = text[p - n:p]
                    break
            if like is not None:
                alike = alike + 1 if last[p] == like[p] else 0
                if alike >= self.longest:
                    last[p + 1:] = like[p + 1:end + 1]
                    break
        return last

    def transfer(self, text: str, begin: int, end: int, first: bool, final: bool) -> list[tuple[int, int, int, int]]:
        """The finite entries of the matrix of the chunk ``text[begin:end]``, as entry and exit edge.

        ``text`` reaches beyond the chunk by ``longest`` characters where there are so many."""
        exits = [x for x in self.across(text, end) if not final or x[1] == 0]
        found, like = [], None
        for entry in [START] if first else self.across(text, begin):
            last = self.last_pieces(text, begin, entry, end, like)
            like = like or last
            for before, after in exits:
                joint = last[end - before]
                if joint is not None and self.follows(joint, text[end - before:end + after]):
                    found.append((*entry, before, after))
        return found

    def encode(self, text: str, entry: Edge, begin: int) -> list[int]:
        """The ids of ``text`` after the piece at its start, which crosses ``begin`` as ``entry`` says."""
        # A line feed never merges; it takes the place of the start of a text.
        ids = self.processor.encode("\n" + text)[2:]
        known = text[:begin + entry[1]]
        return ids[(1 if known in self.score else len(known.encode())) if known else 0:]


def crossings(matrices: list[list[tuple[int, int, int, int]]]) -> list[Edge]:
    """The piece across the first edge of each chunk, and across the end of the last."""
    reached: list[dict[Edge, Edge]] = []
    for matrix in matrices:
        reached.append({x[2:]: x[:2] for x in matrix if x[:2] in (reached[-1] if reached else [START])})
    path = [next(iter(reached[-1]))]
    for back in reversed(reached):
        path.append(back[path[-1]])
    return path[::-1]
