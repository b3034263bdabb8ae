"""A minimal acyclic finite-state transducer (FST) from words to token ids, memory-mapped from disk.

Based on Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers"
(2001). Each id is emitted on the earliest arc that determines it. The remaining output then often
depends only on a word's suffix, so words with that suffix can share states.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, fields
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillhouse.llm import ragged

TokenIds = tuple[int, ...]

_FILE_DTYPE = np.dtype("<i4")
# An arc label is either a byte value or this end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1


@dataclass(frozen=True)
class Transducer:
    """An FST stored as arcs sorted by ``state * 257 + label``, with targets and output ranges.

    The start state has the highest id. State 0 is the final state of every word.
    """

    arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> "Transducer":
        """Build the minimal transducer that maps each word to its ids. Words must be distinct."""
        builder = _TransducerBuilder()
        for labels, ids in sorted(
            ((*word, _END_LABEL), tuple(ids)) for word, ids in entries
        ):
            builder.add(labels, ids)
        arcs = builder.finish()
        return cls(
            np.array([key for key, _, _ in arcs], _FILE_DTYPE),
            np.array([target for _, target, _ in arcs], _FILE_DTYPE),
            ragged.sizes_to_offsets([len(ids) for _, _, ids in arcs]).astype(
                _FILE_DTYPE
            ),
            np.fromiter(chain.from_iterable(ids for _, _, ids in arcs), _FILE_DTYPE),
        )

    @classmethod
    def open(cls, path: str) -> "Transducer":
        """Memory-map a transducer file so that all workers on a machine share its pages."""
        buffer = np.memmap(path, _FILE_DTYPE, mode="r")
        num_arcs = int(buffer[0])
        return cls(*np.split(buffer[1:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]))

    def to_bytes(self) -> bytes:
        tables = [getattr(self, table.name) for table in fields(self)]
        return np.concatenate([[len(self.arcs)], *tables]).astype(_FILE_DTYPE).tobytes()

    @property
    def start(self) -> int:
        return int(self.arcs[-1]) // _NUM_LABELS if len(self.arcs) else 0

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.LargeListArray]:
        """Return a mask of the words found and their token ids. Vectorized across all words."""
        data, offsets = ragged.unpack(words)
        labels = np.insert(data.astype(_FILE_DTYPE), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(labels), -1)
        positions = offsets[: -1 if len(self.arcs) else 0]
        states = np.full(len(positions), self.start, _FILE_DTYPE)
        while len(positions):
            arc_keys = states * _NUM_LABELS + labels[positions]
            arc_indices = np.searchsorted(self.arcs, arc_keys).clip(
                max=len(self.arcs) - 1
            )
            has_arc = self.arcs[arc_indices] == arc_keys
            matched_arcs[positions[has_arc]] = arc_indices[has_arc]
            is_active = has_arc & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = self.targets[arc_indices[is_active]]

        found = matched_arcs[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)
        outputs = ragged.to_list_array(self.outputs, self.output_offsets)
        emitted = outputs.take(matched_arcs[np.repeat(found, lengths)])
        return found, ragged.concat_lists(
            emitted, ragged.sizes_to_offsets(lengths[found])
        )


@dataclass
class _TransducerBuilder:
    """Builds a transducer from sorted words. Only the states on the last word's path are open;
    each stores its arcs as (label, target, all ids determined once the arc is taken).
    """

    states: dict[tuple, int] = field(default_factory=lambda: {(): 0})
    open_states: list[list[tuple[int, int, TokenIds]]] = field(
        default_factory=lambda: [[]]
    )
    last: tuple[int, ...] = ()

    def add(self, labels: tuple[int, ...], ids: TokenIds) -> None:
        self._close_beyond(len(commonprefix([self.last, labels])))
        self.open_states += [[] for _ in range(len(labels) - len(self.open_states))]
        self.open_states[-1].append((_END_LABEL, 0, ids))
        self.last = labels

    def finish(self) -> list[tuple[int, int, TokenIds]]:
        self._close_beyond(0)
        return [
            (state_id * _NUM_LABELS + label, target, ids)
            for state_id, arcs in enumerate([*self.states, *self.open_states])
            for label, target, ids in arcs
        ]

    def _close_beyond(self, depth: int) -> None:
        """Finalize the states beyond ``depth``: push each one's common output prefix onto its
        incoming arc, then deduplicate equivalent states."""
        while len(self.open_states) > depth + 1:
            arcs = self.open_states.pop()
            prefix = commonprefix([ids for _, _, ids in arcs])
            state = tuple(
                (label, target, ids[len(prefix) :]) for label, target, ids in arcs
            )
            state_id = self.states.setdefault(state, len(self.states))
            self.open_states[-1].append(
                (self.last[len(self.open_states) - 1], state_id, prefix)
            )
