"""Derived records of a web archive: metadata and plain text for each response.

Every response gets a ``metadata`` and a ``conversion`` record (WARC 1.1). Both name the response in
WARC-Refers-To and keep its target, date and payload digest; the metadata record also keeps the
response's own headers and names the conversion.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.llm.markup import visible_text
from hiremap.llm.scratch import small_batches

SCHEMA = (
    "record_id string, type string, refers_to string, target_uri string, date string, content_type string, "
    "source_digest string, block_digest string, content_length bigint, block string"
)


def digest(data: bytes) -> str:
    """A SHA-1 digest as archives label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(refers_to: str, kind: str) -> str:
    """The same id whenever a response is converted again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{kind}')}>"


def derived(response: dict) -> list[dict]:
    """The two records of one response."""
    source, payload = response["record_id"] or "", response["payload"] or ""
    text = visible_text(payload)
    own = {kind: record_id(source, kind) for kind in ("metadata", "conversion")}
    source_digest = response["payload_digest"] or digest(payload.encode())
    fields = [("conversion", own["conversion"]), ("source-payload-digest", source_digest)]
    fields += [("characters", str(len(text)))]
    fields += [("source-header", line) for line in (response["headers"] or "").splitlines() if line.strip()]
    contents = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields)),
        "conversion": ("text/plain; charset=UTF-8", text),
    }
    return [
        {
            "record_id": own[kind], "type": kind, "refers_to": response["record_id"],
            "target_uri": response["target_uri"], "date": response["date"], "content_type": content_type,
            "source_digest": source_digest, "block_digest": digest(block.encode()),
            "content_length": len(block.encode()), "block": block,
        }
        for kind, (content_type, block) in contents.items()
    ]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows for each response: its metadata record and its plain-text conversion record.

    ``responses`` has the string columns record_id, target_uri, date, headers (one a line), payload and
    payload_digest; others are ignored. A missing digest is computed. A null payload counts as empty, a
    null record id or target stays null in the records; repeated responses give the same records again.
    """
    names = ["record_id", "target_uri", "date", "headers", "payload", "payload_digest"]
    rows = small_batches(responses.select(*(F.col(name).cast("string") for name in names)))

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in found:
            records = [record for row in batch.to_pylist() for record in derived(row)]
            made = pa.RecordBatch.from_pylist(records, schema=schema or _arrow_schema())
            schema = made.schema
            yield made

    return rows.mapInArrow(run, SCHEMA)


def _arrow_schema() -> pa.Schema:
    columns = [column.split() for column in SCHEMA.split(", ")]
    return pa.schema([(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in columns])


def as_warc(records: DataFrame) -> DataFrame:
    """The text of each record in WARC 1.1 format, in the column ``value``.

    ``write.option("lineSep", "\\r\\n\\r\\n").text(path)`` writes them as archive files.
    """
    headers = {
        "WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Date": "date", "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type",
        "Content-Length": "content_length",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in headers.items()]
    return records.select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), "block").alias("value"))
