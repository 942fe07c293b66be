"""Derives metadata and plain-text records from WARC response records.

Each response gives two linked records. The metadata record repeats the
response's WARC and HTTP headers and lists title and links; the conversion
record holds the page as plain text. Both name the response in
``WARC-Refers-To``, keep its target, date and payload digest, and carry the
digest of their own block. Record ids are derived from the response's id, so
that a repeated run gives the same records.

Input columns: ``warc_headers`` (map) and ``block`` (the HTTP message, text or
binary). Records of other types are left out. A null block counts as an empty
message, a response without headers or id gets derivatives that refer to
nothing, repeated records are converted one by one, and no records give none.
Other columns named in ``keep`` are carried over to both derivatives.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(
    r"<(?:/?(?:p|div|li|ul|ol|table|tr|h[1-6]|article|section|header|footer|nav|title|head|body|pre|blockquote)|br|hr)\b[^>]*>",
    re.I,
)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def plain_text(page: str) -> str:
    """Visible text of an HTML page, a line for each block element."""
    text = TAG.sub("", BREAKS.sub("\n", HIDDEN.sub("", page).replace("\n", " ")))
    lines = [" ".join(line.split()) for line in html.unescape(text).split("\n")]
    return "\n".join([line for line in lines if line])


def http_message(block: bytes | str | None) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, headers and decoded body of an HTTP message."""
    block = block.encode() if isinstance(block, str) else bytes(block or b"")
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
    declared = CHARSET.search(next((v for k, v in headers if k.lower() == "content-type"), ""))
    try:
        return status, headers, body.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return status, headers, body.decode("utf-8", "replace")


def derived(source: dict[str, str], kind: str, content_type: str, text: str) -> dict[str, str]:
    """WARC headers of a record that ``source`` gives rise to."""
    refers_to = source.get("WARC-Record-ID")
    kept = {k: source[k] for k in ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest") if source.get(k)}
    block = text.encode("utf-8", "replace")
    return {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to} {kept}')}>",
        **({"WARC-Refers-To": refers_to} if refers_to else {}),
        **kept,
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }


def derivatives(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per response: ``warc_type``, ``warc_headers`` and ``block``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for headers, block in zip(batch["_headers"], batch["_block"], strict=True):
                source = dict(headers or {})
                status, http, body = http_message(block)
                title = TITLE.search(body)
                about = {
                    "warc_headers": source,
                    "http_status": status,
                    "http_headers": http,
                    "title": html.unescape(" ".join(title[1].split())) if title else None,
                    "links": [html.unescape(a or b or c) for a, b, c in LINK.findall(body)],
                }
                text, about = plain_text(body), json.dumps(about, ensure_ascii=False)
                rows.append(("metadata", derived(source, "metadata", "application/json", about), about))
                rows.append(("conversion", derived(source, "conversion", "text/plain", text), text))
            out = pd.DataFrame(rows, columns=["warc_type", "warc_headers", "block"])
            kept = batch[list(keep)].loc[batch.index.repeat(2)].reset_index(drop=True)
            yield pd.concat([kept, out], axis=1)

    kinds = [f"`{c}` {responses.schema[c].dataType.simpleString()}" for c in keep]
    schema = ", ".join([*kinds, "warc_type string", "warc_headers map<string,string>", "block string"])
    kind = F.coalesce(F.col("warc_headers")["WARC-Type"], F.lit("response"))
    return (
        responses.filter(kind == "response")
        .select(*keep, F.col("warc_headers").alias("_headers"), F.col("block").alias("_block"))
        .mapInPandas(run, schema)
    )


def record_bytes(warc_headers: Column, block: Column) -> Column:
    """A record as it stands in a WARC file."""
    lines = F.transform(F.map_entries(warc_headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    return F.encode(
        F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, ""), F.lit("\r\n"), block, F.lit("\r\n\r\n")), "utf-8"
    )
