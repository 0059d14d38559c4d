"""Portable any-map images (P5, P6, P7) as NumPy arrays: the per-row codec used inside image tasks.

Only the header is parsed in Python; pixels are sliced from the byte buffer
with NumPy, so a task decodes a batch of images without per-pixel loops.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WHITESPACE = b" \t\n\r\x0b\x0c"


@dataclass
class Decoded:
    status: str  # ok, non_rgb or failed
    height: int | None = None
    width: int | None = None
    channels: int | None = None
    pixels: np.ndarray | None = None  # height x width x channels, uint8


FAILED = Decoded("failed")


def _read_tokens(buf: bytes, start: int, count: int) -> tuple[list[bytes], int] | None:
    """``count`` white-space separated tokens from ``start``; returns them and the index after the last."""
    tokens = []
    i, n = start, len(buf)
    while len(tokens) < count:
        while i < n and buf[i] in WHITESPACE:
            i += 1
        if i >= n:
            return None
        j = i
        while j < n and buf[j] not in WHITESPACE:
            j += 1
        tokens.append(buf[i:j])
        i = j
    return tokens, i


def _header_pnm(buf: bytes) -> tuple[int, int, int, int] | None:
    """(width, height, channels, data offset) of a P5 or P6 image."""
    channels = 3 if buf[:2] == b"P6" else 1
    got = _read_tokens(buf, 2, 3)
    if got is None:
        return None
    (w, h, maxval), i = got
    if not (w.isdigit() and h.isdigit() and maxval == b"255"):
        return None
    if i >= len(buf) or buf[i] not in WHITESPACE:
        return None
    return int(w), int(h), channels, i + 1


def _header_pam(buf: bytes) -> tuple[int, int, int, int] | None:
    """(width, height, depth, data offset) of a P7 image with an ENDHDR line."""
    end = buf.find(b"ENDHDR\n")
    if end < 0:
        return None
    fields = {}
    for line in buf[2:end].split(b"\n"):
        parts = line.split()
        if len(parts) >= 2:
            fields[parts[0]] = parts[1]
    try:
        w, h, depth = int(fields[b"WIDTH"]), int(fields[b"HEIGHT"]), int(fields[b"DEPTH"])
    except (KeyError, ValueError):
        return None
    if fields.get(b"MAXVAL") != b"255":
        return None
    return w, h, depth, end + len(b"ENDHDR\n")


def decode(content: bytes | None, allow_non_rgb: bool = False, want_pixels: bool = True) -> Decoded:
    """Decode one image; anything unreadable, truncated or of another channel count is ``failed``."""
    if not content or len(content) < 3:
        return FAILED
    buf = bytes(content)
    magic = buf[:2]
    if magic in (b"P5", b"P6"):
        header = _header_pnm(buf)
    elif magic == b"P7":
        header = _header_pam(buf)
    else:
        return FAILED
    if header is None:
        return FAILED
    w, h, c, offset = header
    if w <= 0 or h <= 0 or c not in (1, 3, 4):
        return FAILED
    need = w * h * c
    if len(buf) - offset < need:
        return FAILED
    status = "ok" if c == 3 or allow_non_rgb else "non_rgb"
    pixels = None
    if want_pixels:
        pixels = np.frombuffer(buf, dtype=np.uint8, count=need, offset=offset).reshape(h, w, c)
    return Decoded(status, h, w, c, pixels)


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Grey v becomes (v, v, v); a fourth channel is dropped."""
    c = pixels.shape[2]
    if c == 3:
        return pixels
    if c == 1:
        return np.repeat(pixels, 3, axis=2)
    return pixels[:, :, :3]


def resize_bilinear(pixels: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize of an H x W x C array (half-pixel centres), as float32."""
    h, w = pixels.shape[:2]
    src = pixels.astype(np.float32)
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None]
    wx = (xs - x0)[None, :, None]
    top = src[y0][:, x0] * (1 - wx) + src[y0][:, x1] * wx
    bottom = src[y1][:, x0] * (1 - wx) + src[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy
