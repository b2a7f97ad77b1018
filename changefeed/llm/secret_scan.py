"""Secret scans: patterns for assigned secrets, access keys and hex strings, and structural proof of encoded keys.

Base64 and hex candidates are decoded and must parse before they are reported: a DER sequence whose nested lengths
add up, an SSH key blob of length-prefixed fields, or a signed token whose header is a JSON object naming its
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.session import ship_package
from changefeed.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS, MIN_DECODED = 6, 20, 16

TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
BASE64 = re.compile(r"[A-Za-z0-9+/](?:[A-Za-z0-9+/]|\r?\n[ \t]*(?=[A-Za-z0-9+/])){30,}={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/]+={0,2}")
ESCAPED_BREAK = re.compile(r"(?:\\r)?\\n")
LONG_HEX = re.compile(r"[0-9A-Fa-f]{32,}")
SSH_KINDS = (b"ssh-", b"ecdsa-", b"sk-", b"openssh-key-v1")
SSH_FILE = b"openssh-key-v1\x00"
# How base64 writes the first bytes of a DER sequence, of a short length, and of a private key file.
KEY_STARTS = ("M", "AAAA", "b3BlbnNzaC1r")

# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "signed_token", "der_key", "ssh_key")
MARK = "[secret removed]"


def der_length(data: bytes, at: int) -> tuple[int, int]:
    """Length and start of the contents of the DER element at ``at``; (-1, at) if its header is not valid."""
    if at + 2 > len(data):
        return -1, at
    first, at = data[at + 1], at + 2
    if first < 0x80:
        return first, at
    n = first & 0x7F
    if not 1 <= n <= 4 or at + n > len(data):
        return -1, at
    return int.from_bytes(data[at:at + n], "big"), at + n


def is_der_key(data: bytes) -> bool:
    """A SEQUENCE that fills the data, made of two or more whole elements, the first an INTEGER or a SEQUENCE."""
    if len(data) < MIN_DECODED or data[0] != 0x30:
        return False
    length, at = der_length(data, 0)
    if length < 0 or at + length != len(data) or data[at:at + 1] not in (b"\x02", b"\x30"):
        return False
    elements = 0
    while at < len(data):
        length, at = der_length(data, at)
        if length < 0 or at + length > len(data):
            return False
        at, elements = at + length, elements + 1
    return elements >= 2


def is_ssh_key(data: bytes) -> bool:
    """Length-prefixed fields that fill the data, the first naming a key type; or a private key file's header."""
    if data.startswith(SSH_FILE):
        return True
    at, fields = 0, 0
    while at + 4 <= len(data):
        length = int.from_bytes(data[at:at + 4], "big")
        if fields == 0 and not data[4:4 + length].startswith(SSH_KINDS):
            return False
        at, fields = at + 4 + length, fields + 1
    return fields >= 2 and at == len(data)


def is_signed_token(candidate: str) -> bool:
    """Three parts, the first of which decodes to a JSON object with an ``alg`` text."""
    head = candidate.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def key_kind(data: bytes) -> str | None:
    return "der_key" if is_der_key(data) else "ssh_key" if is_ssh_key(data) else None


def decoded(candidate: str, from_hex: bool) -> bytes:
    """The bytes a candidate stands for; empty if it is not a whole encoding."""
    try:
        if from_hex:
            return bytes.fromhex(candidate)
        compact = "".join(candidate.split())
        return base64.b64decode(compact + "=" * (-len(compact) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def bytes_at(code: str, start: int, at: int, n: int) -> bytes:
    """``n`` bytes, from byte ``at`` on, of what base64 text stands for from ``start`` on; fewer at its end."""
    return decoded(code[start + at // 3 * 4:start + -(-(at + n) // 3) * 4], False)[at % 3:][:n]


def key_ends(code: str, start: int, line_ends: dict[int, int]) -> Iterator[int]:
    """Ends of lines at which a key that begins at ``start`` may end, by the lengths that it states."""
    chars = lambda n_bytes: start + -(-n_bytes * 4 // 3)
    head = bytes_at(code, start, 0, 15)
    if head[:1] == b"\x30":
        length, at = der_length(head, 0)
        if length >= 0 and chars(at + length) in line_ends:
            yield chars(at + length)
    elif head == SSH_FILE:
        at = 15
        for field in range(6):  # cipher, key derivation, its options, number of keys, public key, private keys
            at += 4 + (int.from_bytes(bytes_at(code, start, at, 4), "big") if field != 3 else 0)
        yield chars(at) if chars(at) in line_ends else len(code)
    elif bytes_at(code, start, 4, 14).startswith(SSH_KINDS):
        at, end = 0, None
        while len(header := bytes_at(code, start, at, 4)) == 4:
            if end == chars(at) and bytes_at(code, start, at + 4, 14).startswith(SSH_KINDS):
                break
            at += 4 + int.from_bytes(header, "big")
            end = chars(at) if chars(at) in line_ends else end
        if end:
            yield end


def encoded_keys(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of keys in a stretch of base64 lines: the whole of it, or runs of whole lines."""
    if kind := key_kind(decoded(text[start:end], False)):
        yield start, end, kind
        return
    lines = [m.span() for m in BASE64_LINE.finditer(text, start, end)]
    code = "".join(text[i:j] for i, j in lines)
    begins = [0]
    for i, j in lines:
        begins.append(begins[-1] + j - i)
    begins[-1] = len(code.rstrip("="))
    line_ends = {at: k for k, at in enumerate(begins) if k}
    k = 0
    while k < len(lines):
        following = k + 1
        for stop in key_ends(code, begins[k], line_ends) if code.startswith(KEY_STARTS, begins[k]) else ():
            last = line_ends.get(stop, len(lines))
            if kind := key_kind(decoded(code[begins[k]:stop if last < len(lines) else None], False)):
                yield lines[k][0], lines[last - 1][1], kind
                following = last
        k = following


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of assigned secrets, access keys and hex strings, leftmost and non-overlapping per kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def confirmed_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of encoded keys and signed tokens that parse as such, also inside quoted strings."""
    found = [(*m.span(), "signed_token") for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    # Line breaks as JSON strings write them become real ones of the same length.
    text = ESCAPED_BREAK.sub(lambda m: "\r\n" + " " * (len(m[0]) - 2), text)
    for m in BASE64.finditer(text):
        found += encoded_keys(text, *m.span())
    for m in LONG_HEX.finditer(text):
        if kind := key_kind(decoded(m[0], True)):
            found.append((*m.span(), kind))
    return found


def in_order(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Adds ``into``: the secrets in each whole text, as an array of ``(kind, start, end, confirmed)``.

    Offsets are code points, ends exclusive; spans are listed by start, then kind. ``confirmed`` marks those proven
    by decoding. Null and empty texts have none. ``into`` must not be a column of ``docs``.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,confirmed:boolean>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([
                [{"kind": k, "start": s, "end": e, "confirmed": k in KINDS[3:]}
                 for s, e, k in in_order(base_spans(t) + confirmed_spans(t))] if t else [] for t in batch],
                dtype=object)

    return docs.withColumn(into, scan(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = MARK) -> DataFrame:
    """All rows of ``docs`` with each stretch of secrets in ``text`` replaced by ``mark``; other texts are unchanged."""
    ship_package(docs.sparkSession)

    def clean(value: str | None) -> str | None:
        parts, at = [], 0
        for start, end, _kind in in_order(base_spans(value) + confirmed_spans(value)) if value else []:
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join(parts) + value[at:] if parts else value

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([clean(t) for t in batch], dtype=object)

    return docs.withColumn(text, redact(F.col(text)))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: secrets by kind, a digest of the pattern-based spans, and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                                        ",")
    base = F.filter("secrets", lambda s: ~s["confirmed"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
