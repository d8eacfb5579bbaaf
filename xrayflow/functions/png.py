"""Decoding 8-bit PNG bytes into NumPy arrays inside a Spark task.

Spark's ``image`` source decodes files but not a binary column, so image jobs decode the
stored bytes with ``zlib`` and NumPy. Only complete 8-bit images are accepted: the
signature, every chunk's length and CRC, the IHDR header, the IDAT stream and the closing
IEND chunk must all be present and consistent. Anything else raises :class:`PngError`.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# The eight bytes every PNG file starts with.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel in the data stream, by colour type: grey, RGB, palette, grey+alpha, RGBA.
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# Adam7 passes as (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class PngError(ValueError):
    """The bytes are not a complete 8-bit PNG."""


def _chunks(data: bytes):
    if len(data) < 8 or data[:8] != PNG_SIGNATURE:
        raise PngError("no PNG signature")
    pos, size = 8, len(data)
    while True:
        if pos + 12 > size:
            raise PngError("truncated chunk header")
        (length,) = struct.unpack_from(">I", data, pos)
        end = pos + 12 + length
        if end > size:
            raise PngError("truncated chunk")
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack_from(">I", data, pos + 8 + length)
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError("bad chunk checksum")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end


# Images with at least this many filtered bytes undo left-dependent filters with the
# diagonal sweep below; smaller ones are cheaper row by row.
SWEEP_FROM_BYTES = 4096


def _unfilter(raw: memoryview, offset: int, height: int, width: int, bpp: int) -> tuple[np.ndarray, int]:
    """Undo the per-row filters of one (sub-)image; returns rows of samples and the next offset."""
    stride = width * bpp
    need = height * (stride + 1)
    if offset + need > len(raw):
        raise PngError("image data too short")
    rows = np.frombuffer(raw, dtype=np.uint8, count=need, offset=offset).reshape(height, stride + 1)
    kinds = rows[:, 0]
    data = rows[:, 1:]
    if not kinds.any():
        return data.copy(), offset + need
    if int(kinds.max()) > 4:
        raise PngError("unknown filter type")
    if height * stride >= SWEEP_FROM_BYTES and ((kinds == 3) | (kinds == 4)).any():
        return _unfilter_sweep(data, kinds, width, bpp), offset + need
    out = np.empty((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for r in range(height):
        kind = int(kinds[r])
        line = data[r]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            cur = np.cumsum(line.reshape(width, bpp), axis=0, dtype=np.uint8).reshape(stride)
        elif kind == 2:
            cur = line + prev
        else:
            cur = _sequential_row(kind, line.tolist(), prev.tolist(), bpp)
        out[r] = cur
        prev = out[r]
    return out, offset + need


def _sequential_row(kind: int, line: list, up: list, bpp: int) -> np.ndarray:
    """Average (3) and Paeth (4) filters depend on the reconstructed left byte, so run in order."""
    cur = [0] * len(line)
    for i, v in enumerate(line):
        a = cur[i - bpp] if i >= bpp else 0
        b = up[i]
        if kind == 3:
            cur[i] = (v + ((a + b) >> 1)) & 0xFF
        else:
            c = up[i - bpp] if i >= bpp else 0
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
            cur[i] = (v + pred) & 0xFF
    return np.asarray(cur, dtype=np.uint8)


def _unfilter_sweep(data: np.ndarray, kinds: np.ndarray, width: int, bpp: int) -> np.ndarray:
    """Undo any mix of row filters, one anti-diagonal of pixels at a time.

    A reconstructed pixel depends only on its left, upper and upper-left neighbours, so all
    pixels with the same ``row + column`` are independent and are reconstructed together in
    NumPy: ``height + width - 1`` vector steps instead of one Python step per byte. Pixels
    are held in a skewed layout, pixel ``(r, x)`` at ``[r + 1, r + x + 2]``, so that each
    diagonal and its neighbours are plain slices; the never-written cells left of each row and
    the first row are the zeros the filters assume outside the image.
    """
    height = data.shape[0]
    filtered = data.reshape(height, width, bpp)
    diagonals = height + width - 1
    r_idx = np.arange(height)[:, None]
    x_idx = np.arange(width)[None, :]
    skew_in = np.zeros((height, diagonals, bpp), dtype=np.uint8)
    skew_in[r_idx, r_idx + x_idx] = filtered
    skew = np.zeros((height + 1, diagonals + 2, bpp), dtype=np.int16)
    present = set(np.unique(kinds).tolist())
    # One filter for the whole image (3 or 4, as only those reach here) needs no per-row choice.
    single = present.pop() if len(present) == 1 else None
    kind_of_row = kinds.astype(np.int16)[:, None]
    for d in range(diagonals):
        r0, r1 = max(0, d - width + 1), min(height - 1, d) + 1
        a = skew[r0 + 1:r1 + 1, d + 1]
        b = skew[r0:r1, d + 1]
        if single is None or single == 4:
            c = skew[r0:r1, d]
            p = a + b - c
            pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
            paeth = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
        if single is None:
            k = kind_of_row[r0:r1]
            pred = np.select([k == 1, k == 2, k == 3, k == 4], [a, b, (a + b) >> 1, paeth], 0)
        elif single == 4:
            pred = paeth
        else:
            pred = (a + b) >> 1
        skew[r0 + 1:r1 + 1, d + 2] = (skew_in[r0:r1, d] + pred) & 0xFF
    out = skew[r_idx + 1, r_idx + x_idx + 2].astype(np.uint8)
    return out.reshape(height, width * bpp)


def decode_png(data: bytes) -> np.ndarray:
    """Pixels of a complete 8-bit PNG as a ``(height, width, channels)`` uint8 array.

    Channels are as stored: 1 grey, 2 grey and alpha, 3 RGB, 4 RGBA; a palette image is
    expanded to 3 RGB channels.
    """
    if data is None:
        raise PngError("no bytes")
    header = None
    palette = None
    idat = []
    ended = False
    for kind, body in _chunks(bytes(data)):
        if header is None:
            if kind != b"IHDR" or len(body) != 13:
                raise PngError("missing IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = body
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
    if header is None or not ended or not idat:
        raise PngError("incomplete PNG")
    width, height, depth, colour, compression, filter_method, interlace = header
    if depth != 8:
        raise PngError("not an 8-bit PNG")
    if colour not in _SAMPLES or compression != 0 or filter_method != 0 or interlace not in (0, 1):
        raise PngError("unsupported PNG header")
    if width == 0 or height == 0:
        raise PngError("empty image")
    try:
        raw = memoryview(zlib.decompress(b"".join(idat)))
    except zlib.error as exc:
        raise PngError("corrupt image data") from exc
    bpp = _SAMPLES[colour]
    if interlace == 0:
        samples, _ = _unfilter(raw, 0, height, width, bpp)
        img = samples.reshape(height, width, bpp)
    else:
        img = np.zeros((height, width, bpp), dtype=np.uint8)
        offset = 0
        for xs, ys, dx, dy in _ADAM7:
            pw = (width - xs + dx - 1) // dx
            ph = (height - ys + dy - 1) // dy
            if pw <= 0 or ph <= 0:
                continue
            samples, offset = _unfilter(raw, offset, ph, pw, bpp)
            img[ys::dy, xs::dx, :] = samples.reshape(ph, pw, bpp)
    if colour == 3:
        if palette is None or len(palette) % 3:
            raise PngError("missing palette")
        table = np.frombuffer(palette, dtype=np.uint8).reshape(-1, 3)
        index = img[:, :, 0]
        if index.size and int(index.max()) >= len(table):
            raise PngError("palette index out of range")
        img = table[index]
    return img


def try_decode_png(data: bytes) -> np.ndarray | None:
    """:func:`decode_png`, or ``None`` when the bytes are not a complete 8-bit PNG."""
    try:
        return decode_png(data)
    except PngError:
        return None


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Three RGB channels: grey is copied to every channel and alpha is dropped."""
    channels = img.shape[2]
    if channels == 3:
        return img
    if channels == 4:
        return img[:, :, :3]
    return np.repeat(img[:, :, :1], 3, axis=2)


def encode_png(pixels: np.ndarray) -> bytes:
    """A minimal, unfiltered 8-bit PNG of a ``(height, width, channels)`` uint8 array.

    Used to write generated or transformed images back as bytes.
    """
    pixels = np.ascontiguousarray(pixels, dtype=np.uint8)
    if pixels.ndim == 2:
        pixels = pixels[:, :, None]
    height, width, channels = pixels.shape
    colour = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    rows = np.zeros((height, width * channels + 1), dtype=np.uint8)
    rows[:, 1:] = pixels.reshape(height, width * channels)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows.tobytes())) + chunk(b"IEND", b"")
