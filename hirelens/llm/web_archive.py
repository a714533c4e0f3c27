"""Derived web-archive records: metadata and plain text for each archived response."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = "script|style|noscript|template|svg|iframe|textarea|select"
# One alternative always takes what it opens, up to the end of the page when it is never closed.
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)|<(/?[a-zA-Z][a-zA-Z0-9]*)[^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_BLOCKS = set("address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul".split())
_SPACE = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[\n ]*")
_SCHEMA = "source_id long, warc_type string, record_id string, refers_to string, target_uri string, content_type string, payload_digest string, block_digest string, content_length long, record string"


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block; entities are resolved once."""
    text = _MARKUP.sub(lambda m: "\n" if (m[2] or "").lower().lstrip("/") in _BLOCKS else "" if m[2] else " ", page)
    return _LINES.sub("\n", _SPACE.sub(" ", html.unescape(text))).strip()


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _urn(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _record(kind: str, fields: dict[str, str], block: str) -> str:
    """A WARC/1.1 record; line ends in header values become spaces, so a value can't add a field."""
    head = "".join(f"{k}: {_line(v)}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\n{head}\r\n{block}\r\n\r\n"


def _line(value: str) -> str:
    return re.sub(r"[\r\n]+", " ", value)


def page_responses(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Responses made from ``pages(page_id, url, html)``: an id, the address, a date, HTTP headers and the body."""
    headers = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8")
    return pages.select(F.col("page_id").cast("long").alias("source_id"), F.col("url").alias("target_uri"), F.lit(date).alias("date"), headers.alias("http_headers"), F.col("html").alias("body"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses(source_id, target_uri, date, http_headers, body)``.

    The metadata record holds the response's headers, digest and length; the conversion record
    holds its plain text. Both name the response in WARC-Refers-To and keep its address, date and
    payload digest. A column ``record_id`` gives the response's own id; without one (or NULL) it
    is derived from source id, address and payload, so repeated rows give equal records. A NULL
    body counts as empty, other NULL fields are left out.
    """
    own = F.col("record_id") if "record_id" in responses.columns else F.lit(None)
    responses = responses.select("source_id", "target_uri", "date", "http_headers", "body", own.cast("string").alias("record_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for r in batch.slice(at, 500).to_pylist():
                    payload = (r["body"] or "").encode()
                    payload_digest = _digest(payload)
                    source = r["record_id"] or _urn("response", r["source_id"], r["target_uri"], payload_digest)
                    headers = "".join(f"http-{line}\r\n" for line in (r["http_headers"] or "").splitlines()[1:] if ":" in line)
                    status = (r["http_headers"] or "").partition("\n")[0].strip()
                    about = f"http-status: {status}\r\n" * bool(status) + headers + f"payload-digest: {payload_digest}\r\npayload-length: {len(payload)}\r\n"
                    for kind, content_type, block in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", plain_text(r["body"] or ""))):
                        content = block.encode()
                        record_id, digest = _urn(kind, source), _digest(content)
                        fields = {
                            "WARC-Record-ID": record_id,
                            "WARC-Refers-To": source,
                            "WARC-Target-URI": r["target_uri"],
                            "WARC-Date": r["date"],
                            "WARC-Refers-To-Date": r["date"],
                            "WARC-Block-Digest": digest,
                            "WARC-Source-Payload-Digest": payload_digest,
                            "Content-Type": content_type,
                            "Content-Length": str(len(content)),
                        }
                        rows.append((r["source_id"], kind, record_id, source, r["target_uri"], content_type, payload_digest, digest, len(content), _record(kind, fields, block)))
                names = [f.split()[0] for f in _SCHEMA.split(", ")]
                types = [pa.int64() if f.endswith("long") else pa.string() for f in _SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return responses.mapInArrow(run, _SCHEMA)
