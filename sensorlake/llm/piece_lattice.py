"""The n best segmentations of a text into SentencePiece pieces, and back.

All pieces that match somewhere in a word form a lattice.  A forward Viterbi pass gives the
best score from the start to every place; these scores are exact estimates for an A* search that runs
backward from the end, so complete segmentations leave its queue best first.  No piece crosses
the start of a word, so words are searched by themselves and a text's n best follow from those of its words.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words are remembered up to this number and these characters in all: texts without spaces are one word each.
_MAX_WORDS = 600_000
_MAX_CHARACTERS = 1 << 24
# Spaces that follow another one.
_MORE_SPACES = re.compile("(?<= ) ")
# Bytes of text that are segmented together, but for longer texts.
_TEXTS = 1 << 20
# Rows handed back to Spark at once.
_ROWS = 640

# Characters that one forward pass takes at most, but for longer words; it needs about 100 bytes for each.
_BLOCK = 1 << 17
_NO_CHARACTER = (1 << 21) - 1

Path = tuple[float, bytes]  # score, ids as 32-bit numbers


class PieceLattice:
    """Pieces of a model file with their scores as log-probabilities.

    Unigram models bring them.  BPE models only rank their pieces, so a piece of rank r gets the log-probability
    of Zipf's law, proportional to 1 / (r + 1).  A character that no piece covers is spelled as UTF-8 bytes, each
    scored below all pieces.
    """

    _of: dict[str, "PieceLattice"] = {}

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_unknown(i) or model.is_control(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        if all(s == int(s) for s in scores):
            total = math.log(math.fsum(1 / (1 - s) for s in scores))
            scores = [-math.log(1 - s) - total for s in scores]
        self.text_of = [b""] * model.get_piece_size()
        self.bytes = {}
        # Every start of a piece, with score and ids where it is a piece itself.
        self.starts: dict[str, tuple[float, bytes]] = {}
        for i, s in zip(plain, scores):
            piece = model.id_to_piece(i)
            self.text_of[i] = piece.replace(SPACE, " ").encode()
            for k in range(1, len(piece)):
                self.starts.setdefault(piece[:k], (0.0, b""))
            self.starts[piece] = (s, i.to_bytes(4, sys.byteorder))
        for i in filter(model.is_byte, range(model.get_piece_size())):
            value = int(model.id_to_piece(i)[3:5], 16)
            self.text_of[i], self.bytes[value] = bytes([value]), i.to_bytes(4, sys.byteorder)
        self.byte_score = min(scores) - 1
        self.pieces = pa.array(self.text_of, pa.large_binary())
        self._number_starts()
        self.forget()

    def forget(self) -> None:
        """Start an empty memory of words: their numbers, and by number the best score, what the second choice loses, and the place of the ids."""
        self.number: dict[str, int] = defaultdict(itertools.count().__next__)
        self.characters = 0
        self.scores, self.losses = np.zeros(0), np.zeros(0)
        self.id_start, self.id_count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        # By number: how many segmentations were searched, up to which loss, and those found.
        self.searched: dict[int, tuple[int, float, list[Path]]] = {}

    def _number_starts(self) -> None:
        """The starts of pieces as a tree in arrays: node 0 is the empty start, and a node and a character lead to the next node.

        The last four nodes stand for characters spelled as one to four bytes.
        """
        node = {"": 0} | {start: k for k, start in enumerate(self.starts, 1)}
        steps = np.array([node[start[:-1]] << 21 | ord(start[-1]) for start in self.starts], np.int64)
        order = np.argsort(steps)
        self.steps, self.step_to = steps[order], order + 1
        # Steps by the most common characters also stand in a table; 0 is any other character, 1 the mark between words.
        self.letter = np.zeros(_NO_CHARACTER + 1, np.uint8)
        self.letter[_NO_CHARACTER] = 1
        for k, (c, _) in enumerate(Counter(start[-1] for start in self.starts).most_common(126), 2):
            self.letter[ord(c)] = k
        self.common_steps = np.zeros((len(node), 128), np.int32)
        self.common_steps[steps >> 21, self.letter[steps & _NO_CHARACTER]] = np.arange(1, len(node))
        self.common_steps[:, 0] = 0
        self.reach, self.spelled = max(map(len, self.starts)), len(node)
        held = [(s, int.from_bytes(ids, sys.byteorder)) if ids else (-math.inf, 0) for s, ids in self.starts.values()]
        self.node_score = np.array([-math.inf, *(s for s, _ in held), *(self.byte_score * k for k in range(1, 5))])
        self.node_id = np.array([0, *(i for _, i in held), 0, 0, 0, 0], np.int32)
        self.node_ids = [b"", *(ids for _, ids in self.starts.values()), b"", b"", b"", b""]

    def spell(self, character: str) -> bytes:
        """Ids of the UTF-8 bytes of a character."""
        return b"".join([self.bytes[x] for x in character.encode("utf-8", "surrogatepass")])

    @classmethod
    def load(cls, path: str) -> "PieceLattice":
        if path not in cls._of:
            cls._of[path] = cls(path)
        return cls._of[path]

    def search(self, words: list[str], n: int, most: list[float]) -> list[list[Path]]:
        """Up to ``n`` segmentations of each word, best first, that lose at most its ``most`` against the best."""
        out: list[list[Path]] = [[] for _ in words]
        for block in blocks(words):
            some = [words[k] for k in block]
            chars, starts, ends, pieces, best, *_ = self._forward(some)
            # The lattice: pieces with their starts, sorted by the places where they end.
            place, size = np.nonzero(pieces[::-1].T)
            size = len(pieces) - 1 - size
            node = pieces[size, place]
            whole = np.flatnonzero(self.node_score[node] > -np.inf)
            place, size, node = place[whole], size[whole], node[whole]
            edges = list(zip((place - size).tolist(), self.node_score[node].tolist(), node.tolist()))
            upto = np.searchsorted(place, np.arange(len(chars) + 1)).tolist()
            best = best.tolist()
            for k, start, end in zip(block, starts.tolist(), ends.tolist()):
                out[k] = [(s, b"".join([self.node_ids[piece] or self.spell(chr(chars[a])) for a, piece in path]))
                          for s, path in best_paths(edges, upto, best, start, end, n, most[k])]
        return out

    def learn(self, words: list[str]) -> None:
        """Remember the best ways of new words, numbered in this order."""
        order = list(blocks(words))
        found = [self._block_ways([words[k] for k in block]) for block in order]
        order = np.concatenate(order)
        scores, losses, counts, ids = map(np.concatenate, zip(*found))
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        self.id_start = np.concatenate([self.id_start, (len(self.ids) + np.cumsum(counts) - counts)[back]])
        self.id_count = np.concatenate([self.id_count, counts[back]])
        self.scores, self.losses = np.concatenate([self.scores, scores[back]]), np.concatenate([self.losses, losses[back]])
        self.ids = np.concatenate([self.ids, ids])
        self.characters += sum(map(len, words))

    def _forward(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """One forward pass over words sorted from long to short, place by place.

        Returns their characters in a row, the places of their starts and ends, and by place the pieces that end there, the best and
        the second score up to there, and the size of the best last piece.
        """
        reach, score = min(self.reach, len(words[0])), self.node_score
        sizes = np.array([len(w) for w in words])
        # The words stand in a row behind some room, each before a mark that no piece holds.  Place p of a word is p after its start.
        ends = reach + np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        chars = np.frombuffer(("\0" * reach + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        chars[ends] = _NO_CHARACTER
        # pieces[size, p]: the start of a piece, of that size, that ends at p.
        pieces = np.zeros((reach + 1, len(chars)), np.int32)
        begin = np.flatnonzero(chars[reach:] != _NO_CHARACTER) + reach
        every, node, letters = begin, np.zeros(len(begin), np.int32), self.letter[chars]
        for size in range(1, reach + 1):
            letter = letters[begin + size - 1]
            to = self.common_steps[node, letter]
            rare = np.flatnonzero(letter == 0)
            if len(rare):
                step = node[rare].astype(np.int64) << 21 | chars[begin[rare] + size - 1]
                found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                to[rare] = np.where(self.steps[found] == step, self.step_to[found], 0)
            held = np.flatnonzero(to)
            begin, node = begin[held], to[held]
            pieces[size, begin + size] = node
        alone = every[score[pieces[1, every + 1]] == -np.inf]
        pieces[1, alone + 1] = self.spelled + np.searchsorted([0x80, 0x800, 0x10000], chars[alone], "right")

        first, second = np.full(len(chars), -np.inf), np.full(len(chars), -np.inf)
        first[starts] = 0
        came = np.zeros(len(chars), np.int64)
        reached = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), "right")
        for p in range(1, sizes[0] + 1):
            place = starts[:reached[p]] + p
            best, other, taken = np.full(len(place), -np.inf), np.full(len(place), -np.inf), np.zeros(len(place), np.int64)
            for size in range(min(p, reach), 0, -1):
                gain = score[pieces[size, place]]
                way = first[place - size] + gain
                taken[way > best] = size
                other = np.maximum(np.maximum(other, second[place - size] + gain), np.minimum(best, way))
                best = np.maximum(best, way)
            first[place], second[place], came[place] = best, other, taken
        return chars, starts, ends, pieces, first, second, came

    def _block_ways(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best scores of words sorted from long to short, what their second choices lose (infinite without one), numbers of ids, and all ids."""
        chars, starts, ends, pieces, first, second, came = self._forward(words)
        taken, at, start = np.zeros(len(chars), bool), ends, starts
        while len(at):
            taken[at] = True
            at = at - came[at]
            at, start = at[at > start], start[at > start]
        taken = np.flatnonzero(taken)
        chosen = pieces[came[taken], taken]
        count = np.maximum(chosen - self.spelled + 1, 1)
        upto = np.cumsum(count)
        ids = np.repeat(self.node_id[chosen], count)
        for k in np.flatnonzero(chosen >= self.spelled):
            ids[upto[k] - count[k]:upto[k]] = np.frombuffer(self.spell(chr(chars[taken[k] - 1])), np.int32)
        upto = upto[np.searchsorted(taken, ends)]
        return first[ends], first[ends] - second[ends], np.diff(upto, prepend=0), ids

    def segment(self, texts: list[str | None], n: int) -> list[list[Path]]:
        """The ``n`` best segmentations of each whole text; an empty text has one, without pieces."""
        if len(self.number) > _MAX_WORDS or self.characters > _MAX_CHARACTERS:
            self.forget()
        split = pc.split_pattern(pa.array([marked(t) if t else None for t in texts], pa.string()), " ")
        upto = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        if not upto[-1]:
            return [[(0.0, b"")] for _ in texts]
        coded = split.flatten().dictionary_encode()
        words = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")[0].as_py().split(" ")
        known = len(self.number)
        number = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if len(self.number) > known:
            self.learn([SPACE + words[k] for k in np.flatnonzero(number >= known).tolist()])
        code = coded.indices.to_numpy()
        numbers = number[code]
        scores, losses, sizes = self.scores[numbers].tolist(), self.losses[numbers], self.id_count[numbers]
        cuts = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.id_start[numbers] - cuts + sizes, sizes) + np.arange(cuts[-1])].tobytes()
        cuts = [0, *(4 * cuts).tolist()]

        # Only the n - 1 words that lose least by taking their second choice can differ from the best text.
        # Where there are so many, none of the n best texts loses more than the worst of these choices.
        texts_free, wanted = [], {}
        for a, b in itertools.pairwise([0, *upto.tolist()]):
            free = [a + k for k in smallest(losses[a:b], n - 1)]
            texts_free.append(free)
            most = float(losses[free].max()) if free and len(free) == n - 1 else math.inf
            for k in code[free].tolist() if free else ():
                wanted[k] = max(most, wanted.get(k, 0.0))
        found = self._searched(words, number, wanted, n)
        out = []
        for a, b, free in zip([0, *upto.tolist()], upto.tolist(), texts_free):
            begins, ends = [a, *(k + 1 for k in free)], [*free, b]
            out.append(merge_best([math.fsum(scores[i:j]) for i, j in zip(begins, ends)], [ids[cuts[i]:cuts[j]] for i, j in zip(begins, ends)],
                                  [found[k] for k in code[free].tolist()] if free else [], n))
        return out

    def _searched(self, words: list[str], number: np.ndarray, wanted: dict[int, float], n: int) -> dict[int, list[Path]]:
        """``search`` of the words at these places, each up to a loss; what was searched before is remembered."""
        new = []
        for k, most in wanted.items():
            had, upto, _ = self.searched.get(int(number[k]), (0, 0.0, []))
            if had < n or upto < most:
                new.append(k)
        for k, paths in zip(new, self.search([SPACE + words[k] for k in new], n, [wanted[k] for k in new])):
            self.searched[int(number[k])] = n, wanted[k], paths
        return {k: self.searched[int(number[k])][2] for k in wanted}

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation; the space put before the first word is taken off."""
        return self.decode_all(np.frombuffer(ids, np.int32), [0, len(ids) // 4])[0].decode("utf-8", "replace")

    def decode_all(self, ids: np.ndarray, cuts: list[int]) -> list[bytes]:
        """``decode`` of many segmentations in a row, cut at these places, as UTF-8."""
        _, places, text = pc.take(self.pieces, pa.array(ids), boundscheck=False).buffers()
        places = np.frombuffer(places, np.int64)[cuts].tolist()
        text = text.to_pybytes()
        return [text[a + 1:b] for a, b in zip(places, places[1:])]


def marked(text: str) -> str:
    """A text in which each space starts a word: of a run of spaces, all but the first belong to the word after it, as marks."""
    text = text.replace(SPACE, " ")
    return _MORE_SPACES.sub(SPACE, " " + text)[1:] if text[0] == " " or "  " in text else text


def blocks(words: list[str]) -> Iterator[list[int]]:
    """Places of all words from long to short, in parts for one forward pass each."""
    sizes = np.array([len(w) for w in words], np.int64)
    order, at = np.argsort(-sizes, kind="stable"), 0
    while at < len(words):
        end = at + max(1, _BLOCK // int(sizes[order[at]]))
        yield order[at:end].tolist()
        at = end


def best_paths(edges: list[tuple[int, float, int]], upto: list[int], best: list[float], start: int, end: int, n: int, most: float) -> list[tuple[float, list[tuple[int, int]]]]:
    """A* search backward from ``end``: up to ``n`` paths with their scores, each as its pieces with their starts."""
    # Sums that differ by rounding alone are ties, and of these the path that is furthest along comes first:
    # else all ways through equal pieces would be followed at once.
    # A path is its last piece and the path behind it; the count decides between equals.
    queue, count = [(-round(best[end], 9), end, 0, 0.0, None)], 0
    # The n best ways pass each place on one of the n best ways from there to the end.
    visits = [0] * (end - start + 1)
    out, least = [], best[end] - most - 1e-6
    while queue and len(out) < n:
        _, at, _, behind, path = heapq.heappop(queue)
        visits[at - start] += 1
        if visits[at - start] > n:
            continue
        if at == start:
            pieces = []
            while path:
                a, piece, path = path
                pieces.append((a, piece))
            out.append((behind, pieces))
        else:
            for a, s, piece in edges[upto[at]:upto[at + 1]]:
                whole = best[a] + s + behind
                if whole >= least:
                    count += 1
                    heapq.heappush(queue, (-round(whole, 9), a, count, s + behind, (a, piece, path)))
    return out


def smallest(values: np.ndarray, n: int) -> list[int]:
    """Places of the ``n`` smallest values, in order of place; the first of equal ones."""
    if n >= len(values):
        return list(range(len(values)))
    if n < 1:
        return []
    last = np.partition(values, n - 1)[n - 1]
    below = np.flatnonzero(values < last)
    return sorted([*below.tolist(), *np.flatnonzero(values == last)[:n - len(below)].tolist()])


def merge_best(scores: list[float], between: list[bytes], ways: list[list[Path]], n: int) -> list[Path]:
    """The ``n`` best texts made of fixed parts, given by ``scores`` and ids, and one of the ``ways`` between each two of them."""
    done: list[tuple[float, list[bytes]]] = [(scores[0], [between[0]])]
    for choices, score, ids in zip(ways, scores[1:], between[1:]):
        found = [(s + t, before, more) for s, before in done for t, more in choices]
        found.sort(key=itemgetter(0), reverse=True)
        done = [(s + score, [*before, more, ids]) for s, before, more in found[:n]]
    return [(s, b"".join(ids)) for s, ids in done]


def segment_texts(docs: DataFrame, model: str, n: int) -> DataFrame:
    """``doc_id``, ``rank`` (from 1), ``score``, ``ids`` and ``restored`` for the ``n`` best segmentations of every text.

    ``restored`` says whether decoding ``ids`` gives the text back.  A text with fewer segmentations has fewer rows; NULL and
    empty texts have one without ids.  Repeated rows each have theirs.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice.load(model)
        for batch in batches:
            upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            starts = np.flatnonzero(np.diff(upto // _TEXTS, prepend=-1)).tolist()
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                texts = batch.column(1).slice(a, b - a).to_pylist()
                found = lattice.segment(texts, n)
                paths = list(itertools.chain.from_iterable(found))
                ends = np.cumsum([0, *(len(ids) // 4 for _, ids in paths)])
                flat = np.frombuffer(b"".join([ids for _, ids in paths]), np.int32)
                row = np.repeat(np.arange(b - a), [len(f) for f in found])
                plain = [(t or "").encode() for t in texts]
                restored = [text == plain[k] for text, k in zip(lattice.decode_all(flat, ends), row.tolist())]
                out = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array([k for f in found for k in range(1, len(f) + 1)], pa.int32()),
                     pa.array([s for s, _ in paths], pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), pa.array(restored)],
                    names=["doc_id", "rank", "score", "ids", "restored"])
                yield from (out.slice(at, _ROWS) for at in range(0, out.num_rows, _ROWS))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, rank int, score double, ids array<int>, restored boolean")
