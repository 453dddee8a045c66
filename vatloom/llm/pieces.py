"""Pre-tokenisation: splitting texts into pieces that byte-level BPE encodes independently."""

import sys

import numpy as np
import pyarrow as pa
import regex

from vatloom.llm.arrays import Ragged

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {
    _LETTER: r"\p{L}+",
    _NUMBER: r"\p{N}+",
    _SPACE: r"\p{White_Space}+",
}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """Vectorised implementation of `vocabularies.SPLIT_PATTERN`.

    The pattern splits wherever the character class changes, with two exceptions. The last character
    of a whitespace run is split off and, if it is a space, attached to the next piece. An apostrophe
    that starts a piece is grouped with any contraction suffix that follows it.
    """

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._classes = np.full(len(characters), _OTHER, np.uint8)
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            for match in regex.finditer(pattern, characters):
                self._classes[match.start() : match.end()] = char_class

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pieces as bytes, and each text's start offset in that array."""
        text_bytes = Ragged.from_bytes(texts)
        code_points = np.frombuffer(
            str(text_bytes.values.data, "utf-8").encode("utf-32-le"), "<u4"
        )
        byte_offsets = np.flatnonzero(np.append(text_bytes.values & 0xC0 != 0x80, True))
        is_text_boundary = np.zeros(len(byte_offsets), bool)
        is_text_boundary[np.searchsorted(byte_offsets, text_bytes.offsets)] = True

        classes = self._classes.take(code_points)
        is_piece_start = is_text_boundary.copy()
        is_piece_start[1:-1] |= classes[1:] != classes[:-1]
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
        )
        is_piece_start[:-2] |= is_last_space
        is_piece_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            ends = apostrophes + 1
            for letter in suffix:
                ends = ends[~is_text_boundary[ends]]
                ends = ends[code_points[ends] == ord(letter)] + 1
            is_piece_start[ends - len(suffix)], is_piece_start[ends] = False, True

        piece_offsets = byte_offsets.compress(is_piece_start)
        return Ragged(text_bytes.values, piece_offsets).to_bytes(), np.searchsorted(
            piece_offsets, text_bytes.offsets
        )
