r"""Split texts into pre-tokens that match GPT-2's split pattern, without a regex engine.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is mapped to a symbol based on its character class and two code points of lookahead.
A small finite-state machine over these symbols detects where each pre-token starts. Each symbol
defines a state transition function, and function composition is associative, so a vectorized prefix
scan computes the state at every position in a batch of texts.
"""

import sys

import numpy as np
import pyarrow.compute as pc

from questmill.llm.batches import to_string_array

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Contraction suffixes, without the apostrophe.
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]

# Input symbols. Whitespace directly before non-whitespace is PREFIX if it is a space, else LONE.
_LETTER, _NUMBER, _OTHER, _BLANK, _PREFIX, _LONE, _QUOTE_AND_ONE, _QUOTE_AND_TWO = (
    range(8)
)
_NUM_SYMBOLS = 8
# States 0-4 mean that the symbol with the same value was just read. The remaining states mark a
# pre-token boundary, or one or two letters left in a contraction.
_BETWEEN, _ONE_TO_GO, _TWO_TO_GO = range(5, 8)
_NUM_STATES = 8


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a pre-token."""
    if state in (_ONE_TO_GO, _TWO_TO_GO) and symbol == _LETTER:
        return _BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO, False
    if symbol in (_QUOTE_AND_ONE, _QUOTE_AND_TWO):
        if state in (_OTHER, _PREFIX):
            return _OTHER, False
        return _ONE_TO_GO if symbol == _QUOTE_AND_ONE else _TWO_TO_GO, True
    if symbol in (_PREFIX, _LONE):
        return _PREFIX if symbol == _PREFIX else _BETWEEN, True
    return symbol, state not in (symbol, _PREFIX)


class PreTokenizer:
    """GPT-2 pre-tokenizer with lookup tables for character classes and composed transitions."""

    def __init__(self):
        self._classes = _code_point_classes()
        # The second half of the table holds each symbol's start-of-text variant, which resets the state.
        transitions = [
            [
                _transition(_BETWEEN if is_text_start else state, symbol)
                for state in range(_NUM_STATES)
            ]
            for is_text_start in (False, True)
            for symbol in range(_NUM_SYMBOLS)
        ]
        self._starts_piece = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        )
        symbol_functions = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(symbol_functions))
        for function in functions:
            functions += {
                _compose_transitions(function, other) for other in symbol_functions
            } - set(functions)
        function_to_id = {function: index for index, function in enumerate(functions)}
        self._function_of = np.array(
            [function_to_id[function] for function in symbol_functions], np.uint8
        )
        self._state_after = np.array(
            [function[_BETWEEN] for function in functions], np.uint8
        )
        self._composed = np.array(
            [
                [
                    function_to_id[_compose_transitions(first, second)]
                    for second in functions
                ]
                for first in functions
            ],
            np.uint8,
        )

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all pre-tokens in concatenated, valid UTF-8 texts."""
        if not len(data):
            return np.zeros(1, np.int64)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = _code_point_offsets(data)
        is_text_boundary = np.zeros(len(offsets), bool)
        is_text_boundary[np.searchsorted(offsets, text_offsets)] = True
        symbols = self._symbols(code_points, has_next=~is_text_boundary[1:])
        symbols[is_text_boundary[:-1]] += _NUM_SYMBOLS
        states = self._state_after.take(self._scan(self._function_of.take(symbols)))
        return offsets[
            np.append(_lookup_2d(self._starts_piece, symbols, np.roll(states, 1)), True)
        ]

    def _symbols(self, code_points: np.ndarray, has_next: np.ndarray) -> np.ndarray:
        symbols = self._classes.take(code_points)
        is_whitespace = symbols == _BLANK
        whitespace_ends = np.flatnonzero(
            is_whitespace & has_next & ~np.roll(is_whitespace, -1)
        )
        symbols[whitespace_ends] = np.where(
            code_points[whitespace_ends] == ord(" "), _PREFIX, _LONE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix):
                matches = matches[has_next[matches + offset]]
                matches = matches[code_points[matches + offset + 1] == ord(letter)]
            symbols[matches] = _QUOTE_AND_ONE if len(suffix) == 1 else _QUOTE_AND_TWO
        return symbols

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compose the transitions with an in-place prefix scan, in O(n) work and O(log n) steps."""
        if len(functions) > 1:
            odd = self._scan(
                _lookup_2d(self._composed, functions[:-1:2], functions[1::2])
            )
            even = functions[2::2]
            functions[1::2], functions[2::2] = odd, _lookup_2d(
                self._composed, odd[: len(even)], even
            )
        return functions


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


def _code_point_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def _code_point_classes() -> np.ndarray:
    """Return the character class of every code point.

    Letters and numbers are classified with Arrow, whose Unicode tables are newer than Python's.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = to_string_array(data, _code_point_offsets(data))
    classes = np.full(len(characters), _OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
    classes[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
    classes[_WHITE_SPACE] = _BLANK
    return classes
