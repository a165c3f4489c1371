"""WARC archives as seekable Zstandard bundles.

Records are packed into frames that decompress on their own. A bundle ends with
the seek table of the Zstandard seekable format (a skippable frame with the
sizes of all frames). The index maps every record to its bundle, frame and
offset within the frame, so one record costs one seek and one small frame.

Tasks write bundles to shared storage under names of their own and report them
through the index. A task that runs again writes another bundle; the one that
no index row names is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import stored
from cohortkit.session import checkpoint_root

FRAME_BYTES = 1 << 20  # a frame is closed when its records reach this size
TASK_BYTES = 32 << 20  # of records that a reading task unpacks
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "key long, bundle string, frame int, offset long, length long"
RECORD = "key long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def archive(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html",
            least_bytes: int = 1000) -> DataFrame:
    """Write one record per row; return the index (key, bundle, frame, offset, length).

    Payloads are UTF-8; a null one is empty. Of equal payloads of at least
    `least_bytes`, the record with the largest key is a response and the others
    are revisits that refer to it. Keys are whole numbers; a record without
    key has a null one in the index too. All records bear the time of this call.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    large = F.octet_length("payload") >= least_bytes
    copies = stored(rows.where(large).groupBy(F.sha1("payload").alias("digest"))
                    .agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                    "equal-payloads")
    spread = F.concat(F.lit("small "), F.xxhash64("key", "url"))  # equals no digest and keeps small pages apart
    marked = (rows.withColumn("digest", F.when(large, F.sha1("payload")).otherwise(spread)).join(copies, "digest", "left")
              .select("key", "url", "payload", F.when(F.col("key") != F.col("original"), F.col("original")).alias("refers_to")))
    return stored(marked.mapInArrow(_writer(f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"), INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that index rows name, read back from their bundles; a revisit has no payload of its own."""
    size = index.agg(F.sum("length")).first()[0] or 0
    return (index.repartition(1 + size // TASK_BYTES, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(_read, RECORD))


def _record(key: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = hashlib.sha1(payload).digest()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(key),
            "WARC-Date": date, "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
            "Payload-Length": len(payload)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _record_id(key: int | None) -> str:
    return f"<urn:record:{'' if key is None else key}>"


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:record:").removesuffix(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of record {fields['WARC-Record-ID']} is damaged")
    return (number("WARC-Record-ID"), int(fields["Payload-Length"]), digest.hex(), fields["WARC-Type"],
            number("WARC-Refers-To"), None if revisit else payload)


def _location(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Spark writes local ones as file:/path."""
    if path.startswith("file:") or "://" not in path:
        path = "file:///" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _writer(folder: str):
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        storage, path = _location(bundle)
        pack, sizes, out, waiting, filled = zstandard.ZstdCompressor(level=3), [], None, [], 0

        def close_frame() -> pa.RecordBatch:
            data = b"".join(record for _, record in waiting)
            frame = pack.compress(data)
            out.write(frame)
            rows, offset = [], 0
            for key, record in waiting:
                rows.append((key, bundle, len(sizes), offset, len(record)))
                offset += len(record)
            sizes.append((len(frame), len(data)))
            waiting.clear()
            return _batch(rows, INDEX)

        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    storage.create_dir(path.rpartition("/")[0], recursive=True)
                    out = storage.open_output_stream(path, compression=None)
                key, url, payload, refers_to = (x.as_py() for x in row)
                waiting.append((key, _record(key, url, payload, refers_to, date)))
                filled += len(waiting[-1][1])
                if filled >= FRAME_BYTES:
                    yield close_frame()
                    filled = 0
        if waiting:
            yield close_frame()
        if out is not None:
            table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            out.close()

    return write


def frame_table(source) -> list[tuple[int, int]]:
    """(position, compressed size) of each frame, from the seek table at the end of an open bundle."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    source.seek(size - 9 - 8 * count)
    frames, position = [], 0
    for packed, _ in struct.iter_unpack("<II", source.read(8 * count)):
        frames.append((position, packed))
        position += packed
    return frames


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bundle = frame = source = None
    frames, data = [], b""
    for batch in batches:
        rows, held = [], 0
        for _, path, number, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if path != bundle:
                bundle, frame = path, None
                storage, name = _location(path)
                source = storage.open_input_file(name)
                frames = frame_table(source)
            if number != frame:
                frame = number
                source.seek(frames[number][0])
                data = zstandard.ZstdDecompressor().decompress(source.read(frames[number][1]))
            rows.append(_parse(data[offset:offset + length]))
            held += length
            if held >= 16 * FRAME_BYTES:
                yield _batch(rows, RECORD)
                rows, held = [], 0
        yield _batch(rows, RECORD)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=list(names))
