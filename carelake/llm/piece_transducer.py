"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

The lexicon is a trie whose final states emit a piece and return to the start state, with byte
fallback arcs for out-of-vocabulary characters. Composing it with a normalised input gives a lattice
whose shortest path in the tropical semiring is the encoding.

In a unigram model, a piece's weight is its negated score. BPE scores are merge priorities, so their
sum is meaningless. However, a sequence of pieces is the BPE encoding if and only if BPE reproduces
every adjacent pair from its concatenated text, since the first merge across a boundary would also
occur for that pair in isolation. The lattice is therefore also composed with an acceptor that
tracks the previous piece and gives all other pairs infinite weight. Its arcs are computed lazily.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm import arrays
from carelake.llm.arrays import TokenizedTexts
from carelake.llm.piece_model import PieceType, PieceModel
from carelake.llm.piece_normaliser import SPACE_SYMBOL

_DEAD, _START = 0, 1
_NO_PIECE = -1
_PAIR_CACHE_SIZE = 2**21

# Map each surrogate escape for an undecodable byte to the Unicode replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceTransducer:
    """Batch encoder and decoder. The lexicon is built lazily and uses 1 KiB per state."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.texts = [piece.text.replace(SPACE_SYMBOL, " ") for piece in model.pieces]
        self.ordinary = model.ids_of(PieceType.NORMAL)
        self.scores = {
            self.texts[piece_id]: model.pieces[piece_id].score
            for piece_id in self.ordinary
        }
        self.fallbacks = np.array(
            sorted(model.ids_of(PieceType.BYTE), key=self.texts.__getitem__)
        )
        self.sizes = np.array([len(text.encode()) for text in self.texts])
        self.sizes[self.fallbacks] = 1
        self.weights = np.array(
            [1.0 if model.is_bpe else -piece.score for piece in model.pieces]
        )
        self.is_character = np.array([len(text) == 1 for text in self.texts])

    def __reduce__(self):
        return PieceTransducer, (self.model,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids.

        If no piece spans two adjacent characters, every path has a boundary between them. Texts
        are split into words at these boundaries, and each distinct word is encoded once.
        """
        data, offsets = arrays.text_bytes(self.model.normaliser.apply(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_gap[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        words = TokenizedTexts.cut(data, offsets, is_boundary)
        return words.concatenate(
            self._shortest_paths(*arrays.text_bytes(words.distinct))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text by inverting the transducer."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self.texts))
        flat_ids = np.where(is_known, flat_ids, self._unknown_id)
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if self.model.normaliser.adds_prefix:
            non_empty = np.flatnonzero(
                pc.binary_length(self._surfaces).to_numpy()[flat_ids]
            )
            first_idx = np.unique(np.searchsorted(non_empty, offsets[:-1]))
            flat_ids[non_empty[first_idx[first_idx < len(non_empty)]]] += len(
                self.texts
            )
        data, piece_offsets = arrays.text_bytes(self._surfaces.take(flat_ids))
        raw = arrays.to_binary_array(data, piece_offsets[offsets])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            texts = [text.decode(errors="surrogateescape") for text in raw.to_pylist()]
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in texts]
            )

    def _compose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the lattice for all words and return each arc's end position and piece id."""
        transitions, outputs = self._lexicon
        is_inside_word = np.ones(len(data) + 1, bool)
        is_inside_word[offsets] = False
        is_covered = np.zeros(len(data), bool)
        ends, pieces = [], []
        positions = np.arange(len(data))
        states = np.full(len(data), _START)
        while len(positions):
            states = transitions.take(states << 8 | data.take(positions))
            positions += 1
            emitted = outputs.take(states)
            accepted = np.flatnonzero(emitted != _NO_PIECE)
            ends.append(positions.take(accepted).astype(np.int32))
            pieces.append(emitted.take(accepted))
            char_ends = ends[-1][self.is_character.take(pieces[-1])]
            for lookback in range(1, min(len(ends), 4) + 1):
                is_covered[char_ends - lookback] = True
            active = np.flatnonzero((states != _DEAD) & is_inside_word.take(positions))
            positions = positions.take(active)
            states = states.take(active)
        uncovered = np.flatnonzero(~is_covered)
        return (
            np.concatenate([*ends, uncovered + 1], dtype=np.int32),
            np.concatenate([*pieces, self.fallbacks[data[uncovered]]], dtype=np.int32),
        )

    def _arcs_by_depth(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield lattice arcs in topological order, grouped by end byte offset within the word."""
        ends, pieces = self._compose(data, offsets)
        _, byte_indices = arrays.ragged_indices(np.diff(offsets))
        depths = byte_indices.astype(
            np.min_scalar_type(byte_indices.max(initial=0))
        ).take(ends - 1)
        order = np.argsort(depths, kind="stable")
        depth_offsets = arrays.lengths_to_offsets(np.bincount(depths)).tolist()
        for depth, (start, stop) in enumerate(itertools.pairwise(depth_offsets), 1):
            arcs = order[start:stop]
            yield depth, ends.take(arcs).astype(np.intp), pieces.take(arcs).astype(
                np.intp
            )

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Run Viterbi on all words at once: relax the arcs, then backtrack from each word's end.

        BPE leaves one finite-cost path to each position, so one backpointer per position is enough.
        """
        costs = np.full(len(data) + 1, np.inf)
        backpointers = np.full(len(data) + 1, _NO_PIECE)
        for depth, ends, pieces in self._arcs_by_depth(data, offsets):
            sizes = self.sizes.take(pieces)
            starts, is_first = ends - sizes, sizes == depth
            new_costs = np.where(is_first, 0, costs.take(starts)) + self.weights.take(
                pieces
            )
            if self.model.is_bpe:
                prev_pieces = np.where(is_first, _NO_PIECE, backpointers.take(starts))
                valid = np.flatnonzero(self._may_follow(prev_pieces, pieces))
                ends = ends.take(valid)
                pieces = pieces.take(valid)
                new_costs = new_costs.take(valid)
            np.minimum.at(costs, ends, new_costs)
            is_best = new_costs == costs.take(ends)
            backpointers[ends[is_best]] = pieces[is_best]

        on_path = np.zeros(len(backpointers), bool)
        starts, positions = offsets[:-1], offsets[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self.sizes.take(backpointers.take(positions))
            starts, positions = (
                starts[positions > starts],
                positions[positions > starts],
            )
        ends = np.flatnonzero(on_path)
        return arrays.to_list_array(
            backpointers[ends].astype(np.int32), np.searchsorted(ends, offsets, "right")
        )

    def _may_follow(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs the acceptor allows, using a fixed-size cache of results."""
        pair_keys = (prev_pieces + 1) * len(self.texts) + pieces
        slots = arrays.scale_to_range(
            pair_keys.view(np.uint64) * arrays.GOLDEN_RATIO_64, _PAIR_CACHE_SIZE
        )
        entries = self._remembered.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            lefts, rights = np.divmod(new_keys, len(self.texts))
            is_valid = list(
                map(self._is_reproduced, (lefts - 1).tolist(), rights.tolist())
            )
            entries[misses] = self._remembered[slots[misses]] = (
                new_keys << 1 | is_valid
            )[inverse]
        return (entries & 1).astype(bool)

    def _is_reproduced(self, *pair: int) -> bool:
        texts = [self.texts[piece_id] for piece_id in pair if piece_id != _NO_PIECE]
        expected = [text for text in texts if text in self.scores]
        parts = list("".join(expected))
        while len(parts) > 1:
            scores = [
                self.scores.get(a + b, -np.inf) for a, b in itertools.pairwise(parts)
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            merge_idx = scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return parts == expected

    @cached_property
    def _is_gap(self) -> np.ndarray:
        """Mask of byte pairs that occur in no piece and whose second byte starts a character."""
        is_boundary = np.tile(np.arange(256) >> 6 != 2, 256)
        pairs = {
            pair for text in self.scores for pair in itertools.pairwise(text.encode())
        }
        is_boundary[[first << 8 | second for first, second in pairs]] = False
        return is_boundary

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(_PAIR_CACHE_SIZE, -1)

    @cached_property
    def _lexicon(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table, indexed by state and byte, and the piece id each state emits."""
        arcs, final_states = {}, {}
        for piece_id in self.ordinary:
            state = _START
            for byte in self.texts[piece_id].encode():
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 2)
            final_states[state] = piece_id
        outputs = np.full(len(arcs) + 2, _NO_PIECE, np.int32)
        outputs[list(final_states)] = list(final_states.values())
        transitions = np.full(len(outputs) << 8, _DEAD, np.int32)
        transitions[list(arcs)] = list(arcs.values())
        return transitions, outputs

    @cached_property
    def _unknown_id(self) -> int:
        return self.model.ids_of(PieceType.UNKNOWN)[0]

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Surface bytes of all pieces, then their text-initial forms without the space prefix."""
        surfaces = [b""] * len(self.texts)
        surfaces[self._unknown_id] = self.model.unknown_surface.encode()
        for byte, piece_id in enumerate(self.fallbacks):
            surfaces[piece_id] = bytes([byte])
        initial_surfaces = surfaces.copy()
        for piece_id in self.ordinary:
            surfaces[piece_id] = self.texts[piece_id].encode()
            initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
        return pa.array(surfaces + initial_surfaces, pa.large_binary())
