"""WARC archives in Zstandard: one frame per record, with a shared dictionary in front.

The first frame of an archive is a skippable one that holds the dictionary.
Archives are written by Spark's text writer, so they land wherever Spark can
write, and through its commit protocol: each frame is a row, and the line
separator is an empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.words import by_size

#: Payloads of this many bytes or more are stored once.
REVISIT_BYTES = 1000

#: Magic numbers (little-endian) of a skippable frame, the dictionary's frame and a data frame.
SKIPPABLE, DICTIONARY, FRAME = b"P*M\x18", b"]*M\x18", b"(\xb5/\xfd"
EMPTY_FRAME = "P*M\x18\0\0\0\0"

#: Bytes of the first records that a dictionary is trained on, and its size.
TRAINING, DICTIONARY_BYTES = 2 << 20, 64 << 10

#: Bytes that the reader hands to the decompressor at a time.
STEP = 16 << 10

_RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: WARC headers, HTTP headers, and the payload unless an equal one is stored."""
    sha = base64.b32encode(bytes.fromhex(digest)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    uri = "".join((url or "about:blank").split())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Target-URI: {uri}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{sha}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.insert(4, f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _with_references(pages: DataFrame, id_col: str, payload: Column) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the largest id with an equal payload, where that is another page."""
    pages = pages.withColumn("digest", F.sha1(payload))
    large = pages.where(F.octet_length(payload) >= REVISIT_BYTES)
    repeated = (
        large.groupBy("digest").agg(F.max(id_col).alias("newest"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "newest")
    )
    joined = pages.join(repeated, "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("newest") != F.col(id_col), F.col("newest"))).drop("newest")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> None:
    """Write a record for every row with an id, in one archive per partition.

    The payload is the page's UTF-8 text, empty where it is null.  Of equal
    payloads of at least ``REVISIT_BYTES`` the one with the largest id is
    stored; the others become revisit records.  Ids must be unique; ``path`` must not exist.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    )

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        coder = None
        for batch in by_size(batches, "payload"):
            columns = [batch.column(c).to_pylist() for c in ("page", "url", "payload", "digest", "refers_to")]
            records = [_record(*r) for r in zip(*columns)]
            out = []
            if coder is None:
                held = _dictionary(records)
                if held:
                    raw = held.as_bytes()
                    out.append(DICTIONARY + struct.pack("<I", len(raw)) + raw)
                coder = zstandard.ZstdCompressor(level=3, dict_data=held, write_checksum=True)
            out += [coder.compress(r) for r in records]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])

    coded = _with_references(rows, "page", F.col("payload")).mapInArrow(frames, "frame binary")
    coded.selectExpr("cast(frame as string) as value").write.option("lineSep", EMPTY_FRAME).text(path)


def _dictionary(records: list[bytes]):
    """A dictionary for these records, or None if they are too few to learn from."""
    import zstandard

    sample, size = [], 0
    for record in records:
        sample.append(record[: 64 << 10])
        size += len(sample[-1])
        if size > TRAINING:
            break
    if len(sample) < 16:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, level=3)
    except zstandard.ZstdError:
        return None


def records_of(archive: bytes) -> Iterator[dict]:
    """The records of an archive, one frame at a time.

    Fails on a frame that is cut short or not Zstandard, on a record without
    its headers, and where a length or the digest of a stored payload is wrong.
    """
    import zstandard

    held, at, view = None, 0, memoryview(archive)
    reader = zstandard.ZstdDecompressor()
    while at < len(archive):
        magic = archive[at : at + 4]
        if magic[1:] == SKIPPABLE[1:] and 0x50 <= magic[0] <= 0x5F:
            (size,) = struct.unpack_from("<I", archive, at + 4)
            if at + 8 + size > len(archive):
                raise ValueError("a skippable frame is cut short")
            if magic == DICTIONARY and at == 0:
                raw = archive[8 : 8 + size]
                if raw[:4] == FRAME:  # the dictionary may be compressed itself
                    raw = reader.decompress(raw)
                held = zstandard.ZstdCompressionDict(raw)
                reader = zstandard.ZstdDecompressor(dict_data=held)
            at += 8 + size
            continue
        if magic != FRAME:
            raise ValueError(f"no Zstandard frame at byte {at}")
        one = reader.decompressobj()
        record = []
        while not one.eof:  # in steps: what lies behind the frame is copied
            if at >= len(archive):
                raise ValueError("a frame is cut short")
            record.append(one.decompress(view[at : at + STEP]))
            at = min(at + STEP, len(archive))
        at -= len(one.unused_data)
        yield _parsed(b"".join(record))


def _headers(raw: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        raise ValueError("a record doesn't begin with its version")
    fields = _headers(head)
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} has another length than it states")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    size = int(_headers(http)["content-length"])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['warc-record-id']} has another payload than it states")
    page = {"page_id": fields["warc-record-id"], "refers_to": fields.get("warc-refers-to")}
    own = {k: v and int(v.strip("<>").rpartition(":")[2]) for k, v in page.items()}
    stored = payload if kind == "response" else None
    return own | {"record_type": kind, "payload_bytes": size, "payload_digest": digest, "payload": stored}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-1) and ``payload``, which is null for
    revisits.  One task holds an archive at a time.
    """
    archives = spark.read.format("binaryFile").load(path).where("length > 0").select("content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "content", 1):
            rows: list[dict] = []
            size = 0
            for record in records_of(batch.column("content")[0].as_py()):
                rows.append(record)
                size += record["payload_bytes"]
                if size > 4 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    return archives.mapInArrow(read, _RECORD)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [c.split() for c in _RECORD.split(", ")]
    return pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in rows], kinds[k]) for n, k in fields})
