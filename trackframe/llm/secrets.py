"""Secret scans that look through nested encodings.

Every text is a first layer. A worklist holds the layers still to be scanned:
unescaping URL and Unicode escapes, decoding base64 and inflating compressed
data each give further layers, until nothing new turns up. Of binary data, the
readable strings are layers. Each finding is mapped back to the characters of
the original text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackframe.llm.tables import documents

KINDS = ("assign", "access", "hex", "bomb")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
URL_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
#: How to get back the bytes that URL escapes, or those of single characters, stood for.
UTF8, LATIN = ("utf-8", "surrogateescape"), ("latin-1", "replace")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
BASE64_HINT = re.compile(r"[A-Za-z0-9+/_-]{20}")
#: Base64 that may go on over line breaks; the line it begins in may hold only a few characters of it.
BASE64_RUN = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{1,19}+[ \t]*\r?\n[ \t]*)?[A-Za-z0-9+/_-]{20,}+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++)*+")
#: Readable strings in binary data, with one and with two bytes to a character.
STRINGS = ((1, re.compile(rb"[\t\n\r\x20-\x7E]{16,}")), (2, re.compile(rb"(?:[\t\n\r\x20-\x7E]\x00){15,}[\t\n\r\x20-\x7E]")))
#: How compressed data begins: gzip, bzip2, xz and zlib.
PACKED = re.compile(rb"\x1F\x8B\x08|BZh[1-9]1AY&SY|\xFD7zXZ\x00|x[\x01\x5E\x9C\xDA]")
#: Layers up to this depth have one level of escapes decoded at a time, deeper ones all levels at once.
ESCAPE_LEVELS = 3
#: Inflated data is held and scanned in pieces of this many bytes, each with the end of the one before.
PIECE = 1 << 24
OVERLAP = 1 << 16
#: Once a text has inflated to this many bytes, all layers together, further compressed data in it is reported as a ``bomb``.
MAX_INFLATED = 1 << 32

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("depth", T.IntegerType())])
)


class Layer:
    """A text and where each stretch of it comes from in its parent layer."""

    def __init__(self, text: str, parent: Layer | None = None, pieces: list[tuple[int, int, int, bool]] | None = None, coding: tuple[str, str] | None = None):
        # pieces: position here, start and end in the parent, and whether characters were copied one to one
        # coding: how to get back the bytes that escapes stood for
        self.text, self.parent, self.pieces, self.coding = text, parent, pieces or [], coding
        self.depth = parent.depth + 1 if parent else 0
        self.at = [p[0] for p in self.pieces]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the original text that gave characters start to end."""
        layer = self
        while layer.parent:
            here, a, _, copied = layer.pieces[bisect_right(layer.at, start) - 1]
            first = a + start - here if copied else a
            here, a, b, copied = layer.pieces[bisect_right(layer.at, end - 1) - 1]
            start, end, layer = first, a + end - here if copied else b, layer.parent
        return start, end


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Secrets that stand openly in a text, as (start, kind, end)."""
    found = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _printable(text: str) -> bool:
    return sum(c.isprintable() or c in "\t\r\n" for c in text) >= 0.9 * len(text)


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if text and _printable(text) else None


def _rewritten(layer: Layer, pattern: re.Pattern, decode, coding: tuple[str, str]) -> Iterator[Layer]:
    """The layer with every match decoded in place, so that a secret may straddle its edge."""
    parts, pieces, here, last = [], [], 0, 0
    for m in pattern.finditer(layer.text):
        if m.start() > last:
            pieces.append((here, last, m.start(), True))
            parts.append(layer.text[last : m.start()])
            here += m.start() - last
        for char, a, b in decode(m):
            pieces.append((here, a, b, False))
            parts.append(char)
            here += 1
        last = m.end()
    if last:
        pieces.append((here, last, len(layer.text), True))
        yield Layer("".join(parts) + layer.text[last:], layer, pieces, coding)


def _url_chars(m: re.Match) -> Iterator[tuple[str, int, int]]:
    at = m.start()
    for char in bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "surrogateescape"):
        size = 3 * len(char.encode("utf-8", "surrogateescape"))
        yield char, at, at + size
        at += size


def _code_point(digits: str) -> str:
    """The character of a Unicode escape; half of a surrogate pair has none."""
    code = int(digits, 16)
    return "\uFFFD" if 0xD800 <= code < 0xE000 else chr(code)


def _settled(layer: Layer) -> Iterator[Layer]:
    """The layer with all escapes decoded, those included that only decoding brings about.

    One pass, however deep they are nested: each escape is replaced as soon as its last digit is there.
    """
    chars: list[str] = []
    starts: list[int] = []
    for i, char in enumerate(layer.text):
        chars.append(char)
        starts.append(i)
        while chars[-1] in "0123456789abcdefABCDEF":
            end = "".join(chars[-6:])
            if m := re.search(r"%([0-9A-Fa-f]{2})\Z", end):
                byte = int(m[1], 16)
                new = chr(byte if byte < 128 else 0xDC00 + byte)
            elif m := re.search(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))\Z", end):
                new = _code_point(m[1] or m[2])
            else:
                break
            size = len(m[0])
            chars[-size:] = [new]
            del starts[len(starts) - size + 1 :]
    if len(chars) == len(layer.text):
        return
    starts.append(len(layer.text))
    pieces: list[tuple[int, int, int, bool]] = []
    for here, (a, b) in enumerate(pairwise(starts)):
        if b - a > 1:
            pieces.append((here, a, b, False))
        elif not pieces or not pieces[-1][3]:
            pieces.append((here, a, b, True))
    yield Layer("".join(chars), layer, pieces, UTF8)


def _strings(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Readable strings in binary data: the text, its first byte and its bytes to a character."""
    for width, pattern in STRINGS:
        for m in pattern.finditer(data):
            yield m[0][::width].decode("ascii"), m.start(), width


def _decompressor(data: bytes):
    """What unpacks a stream that begins with these bytes; None if they aren't compressed."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0:
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


class Inflater:
    """Unpacks compressed bytes. ``left`` holds how many more bytes the layers of a text may inflate to."""

    def __init__(self, data: memoryview, left: list[int]):
        self.data, self.left = data, left
        self.used = 0  # bytes that encoded what was found; 0 if nothing was

    def pieces(self, data: memoryview) -> Iterator[tuple[bytes, int]]:
        """What compressed bytes hold, in pieces, each with the number of bytes read so far.

        Streams that follow each other are read as one. Of a damaged stream, what comes
        before the damage counts. Raises OverflowError for a bomb.
        """
        held, at, fresh = bytearray(), 0, False
        while unpack := _decompressor(bytes(data[at : at + 6])):
            try:
                while at < len(data) and not unpack.eof:
                    part = unpack.decompress(data[at : at + 64], 1 << 30)
                    at, fresh = min(at + 64, len(data)), fresh or bool(part)
                    held += part
                    self.left[0] -= len(part)
                    if self.left[0] < 0:
                        raise OverflowError
                    if len(held) >= PIECE:
                        yield bytes(held), at
                        del held[:-OVERLAP]
                        fresh = False
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                break
            at -= len(unpack.unused_data)
        if fresh:
            yield bytes(held), at

    def texts(self) -> Iterator[tuple[str, int]]:
        """The texts that the bytes hold, however often they were compressed, and how many bytes encode each.

        A text longer than a piece comes in pieces, which count as encoded by all of the bytes.
        """
        data = self.data
        while True:
            inner = None
            for piece, at in self.pieces(data):
                if data is self.data:
                    self.used = at
                if inner is None and len(piece) < PIECE:
                    inner = piece
                else:
                    inner = b""
                    yield _text_of(piece), len(self.data)
            if inner is None and data is not self.data:
                inner = bytes(data)  # it only began like compressed data
            elif not inner or inner == data:
                return
            elif _readable(inner) is None and _decompressor(inner[:6]):
                data = memoryview(inner)
                continue
            yield _text_of(inner), self.used
            return


def _text_of(data: bytes) -> str:
    """Bytes as text, or the readable strings in them."""
    text = _readable(data)
    return "\0".join(string for string, *_ in _strings(data)) if text is None else text


def _inflated(layer: Layer, left: list[int], bombs: list[tuple[int, int]]) -> Iterator[Layer]:
    """A layer for each compressed stream whose bytes were written as escapes."""
    data = layer.text.encode(*layer.coding)
    at = char = 0
    for m in PACKED.finditer(data):
        if m.start() < at:
            continue
        char += len(data[at : m.start()].decode(*layer.coding))
        at = m.start()
        inflater = Inflater(memoryview(data)[at:], left)
        try:
            for text, used in inflater.texts():
                yield Layer(text, layer, [(0, char, char + len(data[at : at + used].decode(*layer.coding)), False)])
        except OverflowError:
            bombs.append(layer.origin(char, len(layer.text)))
            return
        char += len(data[at : at + inflater.used].decode(*layer.coding))
        at += inflater.used


class Run:
    """A base64 run of one or more lines."""

    def __init__(self, m: re.Match):
        lines = [(m.start() + w.start(), w[0]) for w in BASE64_LINE.finditer(m[0])]
        self.starts = [start for start, _ in lines]
        self.ends = list(accumulate(len(line) for _, line in lines))
        self.offsets = [0, *self.ends[:-1]]
        self.chars = "".join(line for _, line in lines).replace("-", "+").replace("_", "/")
        self.decoded: dict[int, memoryview] = {}

    def line(self, char: int) -> int:
        return bisect_right(self.offsets, char) - 1

    def place(self, char: int) -> int:
        """Where a character of the run stands in the text."""
        line = self.line(char)
        return self.starts[line] + char - self.offsets[line]

    def data(self, line: int) -> memoryview:
        """The bytes from the start of a line to the end of the run."""
        # Four characters give three bytes, so the run is decoded four times at most.
        skip = self.offsets[line] % 4
        if skip not in self.decoded:
            rest = self.chars[skip:]
            rest = rest[: len(rest) - (len(rest) % 4 == 1)]
            self.decoded[skip] = memoryview(base64.b64decode(rest + "=" * (-len(rest) % 4)))
        return self.decoded[skip][self.offsets[line] // 4 * 3 :]

    def text(self, first: int, stop: int) -> tuple[str, int]:
        """The text that begins in a line, and the line after its last one, ``stop`` at most."""
        data, decoder, text, at = self.data(first), getincrementaldecoder("utf-8")(), [], 0
        for line in range(first, stop):
            end = (self.ends[line] - self.offsets[first]) * 6 // 8
            try:
                part = decoder.decode(data[at:end])
            except UnicodeDecodeError:
                return "".join(text), line
            if part and not _printable(part):
                return "".join(text), line
            text.append(part)
            at = end
        return "".join(text), stop

    def layer(self, text: str, first: int, parent: Layer) -> Layer:
        """A layer for a text that begins in a line."""
        return self.placed(text, self.offsets[first], accumulate((len(char.encode()) for char in text), initial=0), parent)

    def placed(self, text: str, begin: int, at: Iterable[int], parent: Layer) -> Layer:
        """A layer for a text with the places of its characters, in bytes after a character of the run."""
        # Six bits to a character of the run, eight to a byte of the text.
        pieces = [(i, self.place(begin + a * 8 // 6), self.place(begin - (-b * 8 // 6) - 1) + 1, False) for i, (a, b) in enumerate(pairwise(at))]
        return Layer(text, parent, pieces)

    def strings(self, first: int, stop: int, parent: Layer) -> Iterator[Layer]:
        """A layer for each readable string in lines that hold no text as a whole, wherever the encoding begins."""
        for begin in range(self.offsets[first], min(self.offsets[first] + 4, self.ends[stop - 1])) if first < stop else ():
            chars = self.chars[begin : self.ends[stop - 1]]
            chars = chars[: len(chars) - (len(chars) % 4 == 1)]
            for text, at, width in _strings(base64.b64decode(chars + "=" * (-len(chars) % 4))):
                end = at + (len(text) - 1) * width + 1
                yield self.placed(text, begin, [*range(at, end, width), end], parent)


def _unpacked(layer: Layer, left: list[int], bombs: list[tuple[int, int]]) -> Iterator[Layer]:
    """A layer for each base64 run that holds a text, compressed or not, and for each readable string in other data.

    Lines that decode to one text are also read one by one, since each may be an encoding of its own.
    """
    for m in BASE64_RUN.finditer(layer.text):
        run = Run(m)
        line = binary = 0  # binary: the first of the lines before this one that gave nothing
        while line < len(run.starts):
            text, after = run.text(line, len(run.starts))
            if text:
                if run.ends[after - 1] - run.offsets[line] >= 20:
                    yield run.layer(text, line, layer)
                for one in range(line, after) if after > line + 1 else ():
                    if run.ends[one] - run.offsets[one] >= 20 and (text := run.text(one, one + 1)[0]):
                        yield run.layer(text, one, layer)
            else:
                inflater = Inflater(run.data(line), left)
                try:
                    for text, used in inflater.texts():
                        last = run.place(run.offsets[line] - (-used * 8 // 6) - 1)
                        yield Layer(text, layer, [(0, run.starts[line], last + 1, False)])
                except OverflowError:
                    bombs.append(layer.origin(run.starts[line], m.end()))
                    break
                after = run.line(run.offsets[line] - (-inflater.used * 8 // 6) - 1) + 1 if inflater.used else line
            if after > line:
                yield from run.strings(binary, line, layer)
                line = binary = after
            else:
                line += 1
        yield from run.strings(binary, line, layer)


def _deeper(layer: Layer, left: list[int], bombs: list[tuple[int, int]]) -> Iterator[Layer]:
    """All layers that one step of decoding finds in a layer."""
    if layer.depth >= ESCAPE_LEVELS:
        if ESCAPE.search(layer.text):
            yield from _settled(layer)
    else:
        if "%" in layer.text:
            yield from _rewritten(layer, URL_RUN, _url_chars, UTF8)
        if "\\" in layer.text:
            yield from _rewritten(layer, UNICODE_ESCAPE, lambda m: [(_code_point(m[1] or m[2]), *m.span())], LATIN)
    if layer.coding:
        yield from _inflated(layer, left, bombs)
    if BASE64_HINT.search(layer.text):
        yield from _unpacked(layer, left, bombs)


def scan_text(text: str | None) -> list[tuple[str, int, int, int]]:
    """All secrets of a text as (kind, start, end, depth), by start, then kind.

    Depth 0 is the text itself; deeper findings carry the stretch of the
    original text that encodes them. A finding that decoding shows again at the same
    place is listed once. A layer seen before at the same place
    is skipped, so data that decodes to itself ends the search, while each copy of a
    repeated block is scanned. One layer of each depth is held at a time. Null and empty texts have none.
    """
    if not text:
        return []
    work, seen, found, bombs, left = [iter([Layer(text)])], set(), {}, [], [MAX_INFLATED]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (hash(layer.text), len(layer.text), *layer.origin(0, len(layer.text)))
        if not layer.text or key in seen:
            continue
        seen.add(key)
        for start, kind, end in find_secrets(layer.text):
            place = (*layer.origin(start, end), kind)
            found[place] = min(layer.depth, found.get(place, layer.depth))
        work.append(_deeper(layer, left, bombs))
    found |= {(a, b, 3): 1 for a, b in bombs}
    return [(KINDS[kind], a, b, depth) for (a, b, kind), depth in sorted(found.items(), key=lambda x: (x[0][0], x[0][2], x[0][1]))]


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """Column of the secrets of each text; see :func:`scan_text`."""
    return texts.map(lambda t: [{"kind": k, "start": a, "end": b, "depth": d} for k, a, b, d in scan_text(t)])


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Column of the texts with each secret, encoded or not, replaced by ``[SECRET]``."""

    def mask(text: str | None) -> str | None:
        parts, last = [], 0
        for _, a, b, _ in scan_text(text):
            if b > last:
                parts += [text[last:a], "[SECRET]"] if a >= last else []
                last = b
        return "".join(parts) + text[last:] if parts else text

    return texts.map(mask)


def scan_documents(docs: DataFrame) -> DataFrame:
    """The secrets of every document: ``doc_id`` and ``secrets`` (see :func:`scan_text`).

    One row per input row, whatever the id. Other columns are ignored.
    """
    return docs.select("doc_id", secret_spans("text").alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts and digest of those in plain sight, and the spans of all."""
    found = scan_documents(documents(spark, data_dir))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("plain", plain).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
