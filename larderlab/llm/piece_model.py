"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Iterator

import numpy as np

from larderlab.llm.batches import counts_to_offsets, expand_runs

# The marker that represents a space in SentencePiece tokens.
SPACE_MARK = "▁".encode()

# Protobuf field numbers of the SentencePiece model format, one line per message.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _DUMMY_SPACE, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5

_SPACE = 0x20


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a Protocol Buffers message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field, message[pos : pos + size]
            pos += size


def disable_normaliser(model: bytes) -> bytes:
    """Return the model with normalisation off. Appended protobuf fields override earlier ones."""
    overrides = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model + bytes([_NORMALISER << 3 | 2, len(overrides)]) + overrides


class CharacterMap:
    """A precompiled replacement map: a double-array trie followed by null-terminated strings."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._ends_key = (units >> 8 & 1).astype(bool)
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self.strings = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._string_ends = np.flatnonzero(self.strings == 0)

    def longest_prefixes(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each start's longest match length (or 0), and its replacement's offset and size.

        The trie is traversed for all starts at once, and each stops at its first unmatched byte.
        """
        match_lengths, offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offset[0])
        depth = 0
        while len(active):
            byte = data[starts[active] + depth]
            depth = depth + 1
            has_child = self._label[nodes ^ byte] == byte
            active = active[has_child]
            children = (nodes ^ byte)[has_child]
            nodes = children ^ self._offset[children]
            is_terminal = self._ends_key[children]
            match_lengths[active[is_terminal]], offsets[active[is_terminal]] = (
                depth,
                self._value[nodes[is_terminal]],
            )
            in_bounds = starts[active] + depth < len(data)
            active = active[in_bounds]
            nodes = nodes[in_bounds]
        return (
            match_lengths,
            offsets,
            self._string_ends[np.searchsorted(self._string_ends, offsets)] - offsets,
        )


class Normaliser:
    """Applies a SentencePiece model's character map and whitespace rules."""

    def __init__(self, model: bytes):
        rules, trainer_spec, symbols = {}, {}, []
        for field, message in _fields(model):
            if field == _NORMALISER:
                rules.update(_fields(message))
            elif field == _TRAINER:
                trainer_spec.update(_fields(message))
            elif field == _PIECES and message.endswith(
                bytes([_PIECE_TYPE << 3, _USER_DEFINED])
            ):
                symbols.append(dict(_fields(message))[_PIECE_TEXT])
        self._map = (
            CharacterMap(rules[_CHARACTER_MAP]) if rules.get(_CHARACTER_MAP) else None
        )
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(b"(?=(%s))" % symbol_pattern) if symbols else None
        self._dummy, self._squeeze, self.escapes_spaces = (
            bool(rules.get(rule, True))
            for rule in (_DUMMY_SPACE, _SQUEEZE_SPACES, _ESCAPE_SPACES)
        )
        self._suffix = bool(trainer_spec.get(_SPACE_AS_SUFFIX))

    @property
    def rewrites_text(self) -> bool:
        """Whether normalisation can change a text beyond adding space markers."""
        return bool(self._map) or self._squeeze

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8; also return the source offset of each output byte and the end."""
        data = np.frombuffer(text, np.uint8)
        starts, sizes, replaced = self._replace(data)
        alignment = np.repeat(starts, sizes)
        if self._squeeze:
            is_space = np.append(replaced, 0)[counts_to_offsets(sizes)[:-1]] == _SPACE
            starts = starts[~(is_space & (sizes == 1))]
            replaced, alignment = _squeeze(replaced, alignment)
        if not len(starts):
            return b"", np.array([len(text)])
        space, result = b" ", replaced.tobytes()
        if self.escapes_spaces:
            space = SPACE_MARK
            result = result.replace(b" ", SPACE_MARK)
            alignment = np.repeat(
                alignment, 1 + (len(space) - 1) * (replaced == _SPACE)
            )
        prefix = space * (self._dummy and not self._suffix)
        suffix = space * (self._dummy and self._suffix)
        alignment = np.concatenate(
            [starts[:1].repeat(len(prefix)), alignment, [len(text)]]
        )
        result, end = prefix + result, len(alignment) - 1
        while self._squeeze and result.endswith(space, 0, end):
            end -= len(space)
        return result[:end] + suffix, np.append(
            alignment[:end], alignment[end].repeat(len(suffix) + 1)
        )

    def _replace(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Replace longest matches; return their starts, replacement sizes and the output bytes."""
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        widths = np.append(starts[1:], len(data))[: len(starts)] - starts
        if not (self._map or self._symbols):
            return starts, widths, data
        consumed = widths.copy()
        sizes = widths.copy()
        offsets = starts.copy()
        buffer = data
        if self._map:
            match_lengths, map_offsets, map_sizes = self._map.longest_prefixes(
                data, starts
            )
            hit = match_lengths > 0
            consumed[hit], sizes[hit], offsets[hit] = (
                match_lengths[hit],
                map_sizes[hit],
                len(data) + map_offsets[hit],
            )
            buffer = np.concatenate([data, self._map.strings])
        for symbol in self._symbols.finditer(data) if self._symbols else ():
            i = np.searchsorted(starts, symbol.start())
            consumed[i], sizes[i], offsets[i] = (
                len(symbol[1]),
                len(symbol[1]),
                symbol.start(),
            )
        # A multi-character match suppresses any matches that start inside it.
        keep = np.ones(len(starts), bool)
        for i in np.flatnonzero(consumed > widths):
            if keep[i]:
                keep[i + 1 : np.searchsorted(starts, starts[i] + consumed[i])] = False
        match_idx, byte_idx = expand_runs(sizes[keep])
        return starts[keep], sizes[keep], buffer[offsets[keep][match_idx] + byte_idx]


def _squeeze(data: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading spaces, and spaces that continue a run started by an earlier replacement."""
    is_space = data == _SPACE
    positions = np.arange(len(data))
    run_start = np.minimum(
        np.maximum.accumulate(np.where(is_space, 0, positions + 1)), positions
    )
    keep = ~is_space | ((run_start > 0) & (alignment[run_start] == alignment))
    return data[keep], alignment[keep]
