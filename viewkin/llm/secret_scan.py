"""Detect credentials in text, including under nested layers of encoding.

A work queue starts with the original text. Each layer is scanned, and any content that can be URL-decoded,
unescaped, base64-decoded or decompressed is queued as another layer, until no new layers appear. Every
character of a layer tracks its source offsets, so findings map back to spans of the original text.
Decoded bytes are stored as Latin-1 text, so the same patterns apply to all layers.
"""

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from html.entities import html5
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewkin.llm.documents import annotate

# Secret kinds: a value assigned to a credential name, a cloud access key id, and a long hexadecimal
# key. Each maps to (regex, capture group, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

# Reported for encoded data that expands beyond the budget, since it cannot be scanned and may contain secrets.
OPAQUE_KIND = "opaque"
KINDS = (*PATTERNS, OPAQUE_KIND)

_PERCENT_ESCAPE_PATTERN = r"%[0-9A-Fa-f]{2}"
# Backslash escapes, character references, invisible characters and full-width forms of ASCII. NUL counts as
# invisible, since UTF-16 and UTF-32 pad ASCII with it.
_ESCAPE_PATTERN = (
    r"\\u[0-9A-Fa-f]{4}|\\U00[0-9A-Fa-f]{6}|\\x[0-9A-Fa-f]{2}|\\[\\/\x22]|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};"
    "|&(?:amp|quot|apos|colon|equals|plus|sol|lowbar|period);"
    "|[\x00\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
)
# The shortest secret encodes to 16 characters. Full MIME- or PEM-width lines continue on the next line.
_BASE64_PATTERN = r"(?:(?:[A-Za-z0-9+/]{76}|[A-Za-z0-9+/]{64})\r?\n)+[A-Za-z0-9+/]*={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}"
# Filters out ordinary long words: unlike the base64 of a secret or compression header, they have no inner capital or digit.
_BASE64_HINT_PATTERN = r"[A-Za-z0-9+/_-][A-Z0-9+/]"

# The headers of gzip, zlib, bzip2 and xz streams, with their decompressors.
_COMPRESSION_FORMATS = {
    "gzip": ("\x1f\x8b\x08", partial(zlib.decompressobj, 31)),
    "zlib": ("x[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": ("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": ("\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=1 << 27)),
}
_COMPRESSED_CHUNK_SIZE = 512

_FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: int, end: int, layers: array<string>>>"
)


class Finding(NamedTuple):
    """A span of the original text in code points, and the decoding steps that revealed it, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


class _DecodedLayer(NamedTuple):
    """Decoded text whose character i maps to the span from `starts[i]` to `ends[i]` of the original."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    path: tuple[str, ...]

    def finding(self, kind: str, start: int, end: int) -> Finding:
        return Finding(
            kind, int(self.starts[start]), int(self.ends[end - 1]), self.path
        )


def scan_secrets(
    docs: DataFrame, max_expansion: int = 64, min_budget: int = 16 * 1024 * 1024
) -> DataFrame:
    """Add `findings`: each secret's `kind`, span in code points and encoding `layers`, sorted by start and kind.

    A text's decoded layers may total `max_expansion` times its length, or `min_budget` characters if that is larger.
    Data that would expand beyond this, such as a decompression bomb, is reported as a finding of kind `opaque`.

    Null and empty texts have no findings. Findings of different kinds may overlap; one that appears in several layers
    is reported once, for the outermost. Duplicate rows each get their findings. An existing `findings` column is
    overwritten, and an empty input gives an empty result.
    """
    prefilter_pattern = "|".join(
        [
            *(pattern for pattern, _, _ in PATTERNS.values()),
            _PERCENT_ESCAPE_PATTERN,
            _ESCAPE_PATTERN,
        ]
    )
    prefilter_pattern += "".join(
        f"|{header}" for header, _ in _COMPRESSION_FORMATS.values()
    )

    def scan_batch(texts: pa.Array) -> dict[str, Any]:
        matches = partial(pc.match_substring_regex, texts)
        may_contain_base64 = pc.and_(
            matches(_BASE64_HINT_PATTERN), matches("[A-Za-z0-9+/_-]{16}")
        )
        candidates = pc.if_else(
            pc.or_(matches(prefilter_pattern), may_contain_base64), texts, ""
        )
        return {
            "findings": [
                (
                    find_secrets(text, max(min_budget, max_expansion * len(text)))
                    if text
                    else []
                )
                for text in candidates.to_pylist()
            ]
        }

    return annotate(docs, scan_batch, _FINDINGS_SCHEMA)


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Run `scan_secrets` and replace each contiguous run of findings in `text` with `mask`. A null text stays null."""

    def redact_batch(
        texts: pa.Array, findings: pa.Array, is_null: pa.Array
    ) -> dict[str, Any]:
        redacted = pc.if_else(is_null, None, texts).to_pylist()
        for row, row_findings in enumerate(findings.to_pylist()):
            parts, cursor = [], 0
            for finding in row_findings:
                if not parts or finding["start"] > cursor:
                    parts.append(redacted[row][cursor : finding["start"]])
                cursor = max(cursor, finding["end"])
            if parts:
                redacted[row] = mask.join([*parts, redacted[row][cursor:]])
        return {"text": redacted}

    scanned = scan_secrets(docs)
    return annotate(
        scanned, redact_batch, "text string", "findings", scanned["text"].isNull()
    )


def find_secrets(text: str, budget: int) -> list[Finding]:
    """Scan a text and its decoded layers, which are limited to `budget` characters in total."""
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    queue = deque([_DecodedLayer(text, offsets[:-1], offsets[1:], ())])
    seen = set()
    unique_findings = {}
    while queue:
        layer = queue.popleft()
        findings = [
            layer.finding(kind, *match.span())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, layer.text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        for nested in _decode_nested_layers(layer, lambda: budget):
            # Deduplicate layers: different decoding orders can give the same one, and a compressed stream can contain itself.
            digest = hashlib.blake2b(
                nested.text.encode(errors="surrogatepass")
            ).digest()
            dedup_key = (digest, nested.starts[0], nested.ends[-1])
            if len(nested.text) > budget:
                findings.append(nested.finding(OPAQUE_KIND, 0, len(nested.text)))
                # Halving leaves budget for the other layers, and bounds the work for any number of decompression bombs.
                budget //= 2
            elif dedup_key not in seen:
                seen.add(dedup_key)
                queue.append(nested)
                budget -= len(nested.text)
        for finding in findings:
            unique_findings.setdefault(finding[:3], finding)
    return sorted(
        unique_findings.values(),
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _decode_nested_layers(
    layer: _DecodedLayer, get_budget: Callable[[], int]
) -> Iterator[_DecodedLayer]:
    yield from _unescape_layer(
        layer, "url", _PERCENT_ESCAPE_PATTERN, lambda escape: chr(int(escape[1:], 16))
    )
    yield from _unescape_layer(layer, "unicode", _ESCAPE_PATTERN, _decode_escape)
    for match in re.finditer(f"(?<![A-Za-z0-9+/_-])(?:{_BASE64_PATTERN})", layer.text):
        if re.search(_BASE64_HINT_PATTERN, match[0]):
            yield from _decode_base64_layers(layer, match)
    for codec, (header, make_decompressor) in _COMPRESSION_FORMATS.items():
        for match in re.finditer(header, layer.text):
            yield from _decompress_layer(
                layer, codec, match.start(), make_decompressor(), get_budget()
            )


def _decode_escape(escape: str) -> str:
    if len(escape) == 1:
        return chr(ord(escape) - 0xFEE0) if "\uff01" <= escape <= "\uff5e" else ""
    if len(escape) == 2:
        return escape[1]
    if escape[1:] in html5:
        return html5[escape[1:]]
    digits = escape.strip("\\uUxX&#;")
    return chr(min(int(digits, 10 if escape == f"&#{digits};" else 16), 0x10FFFF))


def _unescape_layer(
    layer: _DecodedLayer, codec: str, pattern: str, decode: Callable[[str], str]
) -> Iterator[_DecodedLayer]:
    """Yield the layer with each escape sequence decoded to at most one character."""
    keep_mask, ends = None, None

    def replace(match: re.Match) -> str:
        nonlocal keep_mask, ends
        if keep_mask is None:
            keep_mask, ends = np.ones(len(layer.text), bool), layer.ends.copy()
        character = decode(match[0])
        keep_mask[match.start() + len(character) : match.end()] = False
        ends[match.start()] = ends[match.end() - 1]
        return character

    text = re.sub(pattern, replace, layer.text)
    if text and keep_mask is not None:
        yield _DecodedLayer(
            text, layer.starts[keep_mask], ends[keep_mask], (*layer.path, codec)
        )


def _decode_base64_layers(
    layer: _DecodedLayer, match: re.Match
) -> Iterator[_DecodedLayer]:
    """Decode a base64 match at all four alignments, because it may start with unrelated characters."""
    encoded = np.frombuffer(match[0].rstrip("=").encode(), np.uint8)
    positions = np.flatnonzero(encoded > ord(" "))
    for shift in range(4):
        aligned = positions[
            shift : len(positions) - ((len(positions) - shift) % 4 == 1)
        ]
        data = base64.urlsafe_b64decode(encoded[aligned].tobytes() + b"==")
        char_indices = np.arange(len(data)) * 4 // 3
        starts = layer.starts[match.start() + aligned[char_indices]]
        ends = layer.ends[match.start() + aligned[char_indices + 1]]
        ends[-1] = layer.ends[match.end() - 1]
        yield _DecodedLayer(
            data.decode("latin-1"), starts, ends, (*layer.path, "base64")
        )


def _decompress_layer(
    layer: _DecodedLayer, codec: str, start: int, decompressor: Any, budget: int
) -> Iterator[_DecodedLayer]:
    """Decompress a stream until it ends, fails or exceeds the budget. Every output character maps to the whole stream."""
    data, end = bytearray(), start
    while end < len(layer.text) and len(data) <= budget and not decompressor.eof:
        chunk = layer.text[end : end + _COMPRESSED_CHUNK_SIZE].encode(
            "latin-1", errors="replace"
        )
        try:
            data += decompressor.decompress(chunk, budget + 1 - len(data))
        except (zlib.error, lzma.LZMAError, OSError):
            break
        end += len(chunk) - len(decompressor.unused_data)
    if data:
        end = len(layer.text) if len(data) > budget else end
        starts, ends = (
            np.broadcast_to(offset, len(data))
            for offset in (layer.starts[start], layer.ends[end - 1])
        )
        yield _DecodedLayer(data.decode("latin-1"), starts, ends, (*layer.path, codec))
