"""An independent, stream-based reader of event envelopes used as a test oracle.

It is written differently from the library's parser (a file-like reader with
exceptions for each failure) so that a shared bug is unlikely.
"""

from __future__ import annotations

import io


class Bad(Exception):
    pass


def _varint(stream: io.BytesIO) -> int:
    result = 0
    for i in range(10):
        b = stream.read(1)
        if not b:
            raise Bad("truncated")
        byte = b[0]
        result |= (byte & 0x7F) << (7 * i)
        if not byte & 0x80:
            return (result >> 1) if not result & 1 else -((result + 1) >> 1)
    raise Bad("bad_varint")


def _blob(stream: io.BytesIO) -> bytes:
    n = _varint(stream)
    if n < 0:
        raise Bad("negative_length")
    data = stream.read(n)
    if len(data) != n:
        raise Bad("truncated")
    return data


def decode(payload):
    """Returns (headers, body, reason); reason is None for a good envelope."""
    if payload is None:
        return None, None, "null"
    if len(payload) == 0:
        return None, None, "empty"
    s = io.BytesIO(bytes(payload))
    headers = {}
    try:
        while True:
            n = _varint(s)
            if n == 0:
                break
            if n < 0:
                _varint(s)
                n = -n
            for _ in range(n):
                k = _blob(s).decode("utf-8", "replace")
                v = _blob(s).decode("utf-8", "replace")
                headers[k] = v
        body = _blob(s)
    except Bad as e:
        return None, None, str(e)
    return headers, body, None


def collapse(text):
    if text is None:
        return None
    out = []
    for ch in text:
        if ch == "�" and out and out[-1] == "�":
            continue
        out.append(ch)
    return "".join(out)
