"""Texts cut into pieces that are encoded once each, however often they occur."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def distinct(pieces: pa.ListArray) -> tuple[list[str], pa.Array, np.ndarray]:
    """The distinct pieces, the number of each piece's form among them, and where each row's pieces start and end."""
    forms = pieces.flatten().dictionary_encode()
    bounds = pieces.offsets.to_numpy()
    return forms.dictionary.to_pylist(), forms.indices, bounds - bounds[0]


def joined(codes: list[bytes], forms: pa.Array, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """For each row the codes of its pieces, one after the other."""
    codes = pa.array(codes, pa.large_binary()).take(forms)
    _, offsets, data = codes.buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
