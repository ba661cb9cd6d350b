"""Whole-batch envelope parsing with numpy.

Instead of walking one payload at a time, every row of an Arrow batch advances
together: each round reads the next varint (or length-prefixed field) of all
rows still being parsed, using gathers over the batch's data buffer. A batch
takes as many rounds as its longest header map has fields, so the cost per row
is a few vector operations rather than a Python loop.

Results equal :func:`logweir.functions.envelope.parse_envelope` row by row. A
batch with rows this path does not handle (header text that is not valid UTF-8,
or more map rounds than ``MAX_ROUNDS``) returns ``None`` and the caller parses
it row by row instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

OK, NULL, EMPTY, NEGATIVE, TRUNCATED, BAD_VARINT = range(6)
REASONS = np.array([None, "null", "empty", "negative_length", "truncated", "bad_varint"], dtype=object)

MAX_ROUNDS = 256


class _Batch:
    def __init__(self, values: pa.Array):
        values = values.cast(pa.binary())
        n = len(values)
        self.n = n
        buffers = values.buffers()
        offsets = np.frombuffer(buffers[1], dtype=np.int32, count=values.offset + n + 1)[values.offset:]
        self.data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
        if len(self.data) == 0:
            self.data = np.zeros(1, np.uint8)
        self.start = offsets[:-1].astype(np.int64)
        self.end = offsets[1:].astype(np.int64)
        valid = np.asarray(values.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        self.status = np.full(n, OK, dtype=np.int8)
        self.status[~valid] = NULL
        self.status[valid & (self.end == self.start)] = EMPTY
        self.pos = self.start.copy()

    def active(self) -> np.ndarray:
        return self.status == OK

    def read_varint(self, rows: np.ndarray) -> np.ndarray:
        """Zig-zag varint at each row's position; advances it. Sets status on failure."""
        pos = self.pos[rows]
        end = self.end[rows]
        acc = np.zeros(len(rows), dtype=np.uint64)
        done = np.zeros(len(rows), dtype=bool)
        failed = np.zeros(len(rows), dtype=np.int8)
        for k in range(10):
            need = ~done & (failed == 0)
            if not need.any():
                break
            short = need & (pos >= end)
            failed[short] = TRUNCATED
            need &= ~short
            b = self.data[np.where(need, pos, 0)].astype(np.uint64)
            acc |= np.where(need, (b & 0x7F) << np.uint64(7 * k), 0).astype(np.uint64)
            pos = pos + need
            done |= need & (b < 0x80)
        failed[~done & (failed == 0)] = BAD_VARINT
        self.pos[rows] = pos
        bad = failed != 0
        if bad.any():
            self.status[rows[bad]] = failed[bad]
        value = (acc >> np.uint64(1)).astype(np.int64) ^ -((acc & np.uint64(1)).astype(np.int64))
        return value

    def read_field(self, rows: np.ndarray):
        """Start and length of a length-prefixed field; advances past it."""
        length = self.read_varint(rows)
        ok = self.status[rows] == OK
        neg = ok & (length < 0)
        self.status[rows[neg]] = NEGATIVE
        ok &= ~neg
        begin = self.pos[rows]
        over = ok & (length > self.end[rows] - begin)  # a sum could overflow
        self.status[rows[over]] = TRUNCATED
        ok &= ~over
        self.pos[rows[ok]] = begin[ok] + length[ok]
        return begin, np.where(ok, length, 0), ok


# Bytes copied with one index.
GATHER_BYTES = 1 << 20


def _gather(data: np.ndarray, begin: np.ndarray, length: np.ndarray):
    """Concatenated bytes of the slices and their Arrow offsets."""
    offsets = np.zeros(len(length) + 1, dtype=np.int64)
    np.cumsum(length, out=offsets[1:])
    out = np.empty(int(offsets[-1]), np.uint8)
    row = 0
    while row < len(length):  # in pieces, since an index takes eight bytes for each byte copied
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GATHER_BYTES, "right")) - 1)
        here = slice(offsets[row], offsets[stop])
        if stop == row + 1:
            out[here] = data[begin[row] : begin[row] + length[row]]
        else:
            starts = np.repeat(begin[row:stop] - offsets[row:stop], length[row:stop])
            out[here] = data[starts + np.arange(here.start, here.stop, dtype=np.int64)]
        row = stop
    return out, offsets.astype(np.int32)


def _binary(data: np.ndarray, begin: np.ndarray, length: np.ndarray, valid: np.ndarray) -> pa.Array:
    out, offsets = _gather(data, begin, np.where(valid, length, 0))
    arr = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    return pc.if_else(pa.array(valid), arr, pa.scalar(None, pa.binary()))


def parse_batch(values: pa.Array, with_headers: bool):
    """``(headers or None, body, error)`` Arrow arrays, or ``None`` to fall back."""
    b = _Batch(values)
    rows_all = np.arange(b.n)
    in_map = b.active()
    remaining = np.zeros(b.n, dtype=np.int64)
    entries = []  # (row, round, key begin, key length, value begin, value length)
    for rnd in range(MAX_ROUNDS):
        live = in_map & b.active()
        if not live.any():
            break
        head = rows_all[live & (remaining == 0)]
        if len(head):
            count = b.read_varint(head)
            ok = b.active()[head]
            neg = ok & (count < 0)
            if neg.any():
                b.read_varint(head[neg])  # block size in bytes, unused
                count = np.where(neg, -count, count)
            ok = b.active()[head]
            ending = head[ok & (count == 0)]
            in_map[ending] = False
            remaining[head[ok]] = count[ok]
        field_rows = rows_all[in_map & b.active() & (remaining > 0)]
        if len(field_rows):
            kb, kl, kok = b.read_field(field_rows)
            vrows = field_rows[kok]
            vb, vl, vok = b.read_field(vrows)
            good = vrows[vok]
            remaining[good] -= 1
            if with_headers and len(good):
                entries.append((good, np.full(len(good), rnd), kb[kok][vok], kl[kok][vok], vb[vok], vl[vok]))
    else:
        if (in_map & b.active()).any():
            return None
    body_rows = rows_all[b.active()]
    body_begin = np.zeros(b.n, dtype=np.int64)
    body_len = np.zeros(b.n, dtype=np.int64)
    if len(body_rows):
        bb, bl, bok = b.read_field(body_rows)
        body_begin[body_rows[bok]] = bb[bok]
        body_len[body_rows[bok]] = bl[bok]
    ok = b.active()
    body = _binary(b.data, body_begin, body_len, ok)
    error = pa.array(REASONS[b.status.astype(np.int64)], pa.string())
    if not with_headers:
        return None, body, error
    headers = _headers(b, entries, ok)
    if headers is None:
        return None
    return headers, body, error


def _headers(b: _Batch, entries, ok: np.ndarray):
    if entries:
        row = np.concatenate([e[0] for e in entries])
        rnd = np.concatenate([e[1] for e in entries])
        kb, kl, vb, vl = (np.concatenate([e[i] for e in entries]) for i in range(2, 6))
        keep = ok[row]
        order = np.lexsort((rnd[keep], row[keep]))
        row, kb, kl, vb, vl = (a[keep][order] for a in (row, kb, kl, vb, vl))
    else:
        row = kb = kl = vb = vl = np.zeros(0, dtype=np.int64)
    keys_raw, koff = _gather(b.data, kb, kl)
    vals_raw, voff = _gather(b.data, vb, vl)
    keys_bin = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(koff), pa.py_buffer(keys_raw)])
    vals_bin = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(voff), pa.py_buffer(vals_raw)])
    try:
        keys = keys_bin.cast(pa.string())  # validates UTF-8
        vals = vals_bin.cast(pa.string())
    except pa.ArrowInvalid:
        return None
    if len(row):
        # A repeated key keeps its last value.
        last = ~pd.DataFrame({"r": row, "k": keys.to_pandas()}).duplicated(["r", "k"], keep="last").to_numpy()
        if not last.all():
            idx = np.nonzero(last)[0]
            row = row[idx]
            keys = keys.take(pa.array(idx))
            vals = vals.take(pa.array(idx))
    counts = np.bincount(row, minlength=b.n) if len(row) else np.zeros(b.n, dtype=np.int64)
    offsets = np.zeros(b.n + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), keys, vals, mask=pa.array(~ok))
