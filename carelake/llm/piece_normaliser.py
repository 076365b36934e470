"""SentencePiece text normalisation, applied before vocabulary matching."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.arrays import text_bytes

# Represents a space in a piece's text.
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Normaliser:
    """Applies the `character_map` rules (e.g. NFKC), then normalises spaces."""

    character_map: bytes
    adds_prefix: bool
    squeezes_blanks: bool

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for vocabulary matching, replacing each `SPACE_SYMBOL` with a space."""
        texts = texts.cast(pa.string()).fill_null("")
        prefixes = pc.if_else(pc.equal(texts, ""), "", " " if self.adds_prefix else "")
        if self.character_map:
            texts = self._rewrite(texts)
        if self.squeezes_blanks:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring(
            pc.binary_join_element_wise(prefixes, texts, ""), SPACE_SYMBOL, " "
        )
        return pc.utf8_rtrim(texts, " ") if self.squeezes_blanks else texts

    def _rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the character map from left to right, using the longest matching rule.

        The map holds the trie's size, the trie, and the null-terminated replacement strings.
        """
        trie_end = 4 + int.from_bytes(self.character_map[:4], "little")
        trie = np.frombuffer(self.character_map[4:trie_end], "<u4").astype(np.int64)
        outputs = self.character_map[trie_end:]
        data, offsets = text_bytes(texts)
        lengths, output_starts = _longest_rule_matches(trie, data, offsets)

        def rewrite_text(position: int, end: int) -> bytes:
            parts = []
            for start in position + np.flatnonzero(lengths[position:end]):
                if start >= position:
                    output = outputs[
                        output_starts[start] : outputs.index(0, output_starts[start])
                    ]
                    parts += [data[position:start].tobytes(), output]
                    position = start + lengths[start]
            return b"".join([*parts, data[position:end].tobytes()])

        return pa.array(list(map(rewrite_text, offsets, offsets[1:])), pa.string())


def _longest_rule_matches(
    trie: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and output offset of the longest double-array trie match at each byte."""
    labels = trie & 0x800000FF
    is_final = (trie & 0x100) > 0
    bases = np.arange(len(trie)) ^ (trie >> 10) << ((trie & 0x200) >> 6)
    is_within_text = np.ones(len(data) + 1, bool)
    is_within_text[offsets] = False
    lengths = np.zeros(len(data), np.int32)
    output_starts = np.zeros(len(data), np.int32)
    starts = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    depth = 0
    while len(starts):
        symbols = data[starts + depth]
        states, depth = bases[states] ^ symbols, depth + 1
        has_transition = labels[states] == symbols
        is_match = has_transition & is_final[states]
        lengths[starts[is_match]] = depth
        output_starts[starts[is_match]] = trie[bases[states[is_match]]] & 0x7FFFFFFF
        is_active = has_transition & is_within_text[starts + depth]
        starts = starts[is_active]
        states = states[is_active]
    return lengths, output_starts
