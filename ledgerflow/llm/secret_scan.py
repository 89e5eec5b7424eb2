"""Finds credentials in texts, also below layers of encoding.

A text is searched for credentials as it stands. Then a worklist decodes it in layers, searches each, and
puts what is found there on the list again, until nothing new turns up. Percent and Unicode escapes are
decoded where they stand, so that the text around them still counts; base64 pieces (also of gzip or zlib
data) are layers of their own. A layer seen before in the same text is skipped, so cycles end. Every layer
knows where its characters come from; what is found in an encoded piece is reported at the whole piece.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of credential: an assignment to a telling name, a cloud access key, a long hexadecimal string.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20

TOKEN = re.compile(r"[!-~]+")
PERCENT = re.compile(r"%[0-9A-Fa-f]{2}")
ESCAPED = re.compile(r"\\u([0-9A-Fa-f]{4})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# The same over several lines, as mail and key files write it.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{40,}+\r?\n)+[A-Za-z0-9+/_-]+={0,2}")
# How gzip and zlib data begin in base64, right after a slash.
PACKED = re.compile(r"/(?=H4sI|eAE|eF4|eJ|eN)")
# Compressed data is unpacked and searched in pieces of this many bytes, which overlap by so many characters.
PIECE, OVERLAP = 1 << 20, 1 << 12

Span = tuple[int, int, int]


def direct_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of the credentials that stand in the text as they are, in order."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Pieces of what gzip or zlib data holds, all its parts one after the other; nothing for other data."""
    while data:
        part, rest = zlib.decompressobj(47), data
        try:
            while not part.eof:
                piece = part.decompress(rest, PIECE)
                rest = part.unconsumed_tail
                if piece:
                    yield piece
                elif not rest:
                    break
        except zlib.error:
            return
        data = part.unused_data


def _texts_of(data: bytes) -> Iterator[str]:
    """The text in the data, unpacked first if it is compressed, in overlapping pieces. Bytes that are not
    UTF-8 are replaced, so that they hide nothing around them."""
    state, tail = codecs.getincrementaldecoder("utf-8")("replace"), ""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        for piece in _unpacked(data):
            text = tail + state.decode(piece)
            yield text
            tail = text[-OVERLAP:]
    if not tail and data:
        yield data.decode("utf-8", "replace")


def _from_base64(piece: str) -> Iterator[str]:
    piece = piece.rstrip("=").replace("-", "+").replace("_", "/")
    piece = piece[:len(piece) - (len(piece) % 4 == 1)]
    yield from _texts_of(base64.b64decode(piece + "=" * (-len(piece) % 4)))


def _base64_starts(piece: str) -> set[int]:
    """Where encoded data may begin: at the start, or after a slash that belongs to a path before it.

    One start of each remainder by four is enough to decode all that follows, except for compressed data,
    which must be met at its first byte."""
    starts, at = {0}, piece.find("/") + 1
    remainders = {0}
    while at and len(remainders) < 4:
        if at % 4 not in remainders:
            remainders.add(at % 4)
            starts.add(at)
        at = piece.find("/", at) + 1
    return starts | {m.end() for m in PACKED.finditer(piece)}


class Layer:
    """A decoded text and the places in the original that its characters come from.

    ``runs`` lists ``(at, start, end)``: from ``at`` on, characters stand one for one from ``start`` on in the
    original, or, where ``end`` is set, each of them comes from the whole piece from ``start`` to ``end``."""

    def __init__(self, text: str, runs: list[tuple[int, int, int | None]]):
        self.text, self.runs = text, runs
        self.starts = [at for at, _, _ in runs]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the original that the characters from ``start`` to ``end`` come from."""
        at, low, whole = self.runs[bisect_right(self.starts, start) - 1]
        last_at, last, last_whole = self.runs[bisect_right(self.starts, end - 1) - 1]
        return low if whole is not None else low + start - at, last_whole if last_whole is not None else last + end - last_at

    def unescaped(self, escape: re.Pattern[str], decode: Callable[[str], str]) -> Layer | None:
        """The layer with each token that holds such escapes decoded in place; None without any."""
        parts: list[str] = []
        runs: list[tuple[int, int, int | None]] = []
        size = at = 0
        tokens = [m for m in TOKEN.finditer(self.text) if escape.search(m[0])]
        for start, end in [*(m.span() for m in tokens), (len(self.text), len(self.text))]:
            # The text up to the token keeps the places it has.
            k = bisect_right(self.starts, at) - 1
            while at < start and k < len(self.runs) and self.starts[k] < start:
                begin, low, whole = self.runs[k]
                runs.append((size + max(begin - at, 0), low if whole is not None else low + max(at - begin, 0), whole))
                k += 1
            plain = decode(self.text[start:end])
            parts += [self.text[at:start], plain]
            size += start - at
            if plain:
                runs.append((size, *self.origin(start, end)))
            size, at = size + len(plain), end
        return Layer("".join(parts), runs) if tokens else None


def _from_percent(token: str) -> str:
    return unquote(token, errors="replace")


def _from_unicode(token: str) -> str:
    return ESCAPED.sub(lambda u: chr(int(u[1], 16)), token).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def decoded_layers(layer: Layer) -> Iterator[Layer]:
    """What one step of decoding makes of a layer."""
    for mark, escape, decode in (("%", PERCENT, _from_percent), ("\\u", ESCAPED, _from_unicode)):
        if mark in layer.text and (plain := layer.unescaped(escape, decode)):
            yield plain
    for m in BASE64.finditer(layer.text):
        for start in _base64_starts(m[0]) if "/" in m[0] else (0,):
            for decoded in _from_base64(m[0][start:]):
                yield Layer(decoded, [(0, *layer.origin(m.start() + start, m.end()))])
    for m in WRAPPED.finditer(layer.text):
        for decoded in _from_base64("".join(m[0].split())):
            yield Layer(decoded, [(0, *layer.origin(m.start(), m.end()))])


def hidden_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of the stretches of the text that hold a credential in some decoded layer."""
    found: set[Span] = set()
    seen: set[tuple[bytes, int]] = set()
    # Layers are made one at a time, so that a small text which unpacks to a large one is never held whole.
    work = [decoded_layers(Layer(text, [(0, 0, None)]))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if not layer.text:
            continue
        name = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), layer.runs[0][1]
        if name in seen:
            continue
        seen.add(name)
        found.update((*layer.origin(start, end), kind) for start, end, kind in direct_spans(layer.text))
        work.append(decoded_layers(layer))
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Direct spans, and those together with the hidden ones."""
    direct = direct_spans(text)
    hidden = hidden_spans(text)
    return direct, sorted({*direct, *hidden}, key=lambda s: (s[0], s[2], s[1])) if hidden else direct


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by ``[kind]``; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [all_spans(text or "") for text in batch.column(1).to_pylist()]
        counts = [[sum(s[2] == kind for s in direct) for direct, _ in rows] for kind in range(3)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
             pa.array([hashlib.sha256(_written(direct).encode()).hexdigest() for direct, _ in rows], pa.string()),
             pa.array([_written(spans) for _, spans in rows], pa.string())],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Per document the credentials found, one row per input row.

    ``n_assign``, ``n_access`` and ``n_hex`` count those that stand in the text as they are;
    ``base_sha256`` is the SHA-256 of their list, and ``spans`` lists these and the encoded ones, as
    ``kind:start:end`` in code points. NULL counts as an empty text. Other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns with every credential in ``text`` replaced by its kind in brackets."""
    @F.pandas_udf("string")
    def cleaned(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield texts.map(lambda t: None if t is None else redact(t, all_spans(t)[1]))

    return documents.withColumn("text", cleaned("text"))
