"""Web archives (WARC 1.1) whose records are compressed one by one with a shared dictionary.

Every archive trains a Zstandard dictionary on its first records and
carries it in a leading skippable frame, so small pages compress well while
each record remains a frame of its own. A page whose content an earlier
page already has is stored as a revisit record that names it.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.frames import by_key, kept_copy

# Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 64 << 20
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {}\r\n\r\n"


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file on storage that every executor reaches."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _header_value(text: str) -> str:
    """Text fit for one header line: control characters are percent-encoded."""
    return "".join(c if c >= " " else f"%{ord(c):02X}" for c in text)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One response record, or a revisit of page ``first`` without the payload."""
    http = _HTTP.format(len(payload)).encode()
    block = http if first is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header_value(url or 'about:blank')}",
        f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if first is not None:
        lines += [
            f"WARC-Refers-To: <urn:page:{first}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on records; None where they are too few or too alike to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3)
    except zstandard.ZstdError:
        return None


def write_archive(file, first: list[bytes], rest: Iterator[bytes]) -> int:
    """Write one archive of the records ``first``, which also train the dictionary, and ``rest``."""
    trained = dictionary(first)
    if trained is not None:
        raw = trained.as_bytes()
        file.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
    count = 0
    for part in (first, rest):
        for one in part:
            file.write(compressor.compress(one))
            count += 1
    return count


def _writer(folder: str, date: str):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, digest, first = (c[row].as_py() for c in batch.columns)
                yield record(page_id, url, (html or "").encode(), digest, first, date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _file_system(folder)
        storage.create_dir(path, recursive=True)
        source = records(batches)

        def some(limit: int) -> Iterator[bytes]:
            while limit > 0 and (one := next(source, None)) is not None:
                limit -= len(one)
                yield one

        while first := list(some(SAMPLE_BYTES)):
            # A retried task writes under a new name; only names it returns are ever read.
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with storage.open_output_stream(f"{path}/{name}", compression=None) as file:
                count = write_archive(file, first, some(ARCHIVE_BYTES - SAMPLE_BYTES))
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "n_records": pa.array([count], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) in ``folder``; one row per archive written.

    ``folder`` must lie on storage that all executors reach. Of rows with
    equal html of at least ``least_bytes`` UTF-8 bytes, those with the
    smallest page_id are stored in full and the others as revisits of it. A
    null html is empty, a null url ``about:blank``; a row without page_id
    gets a record without a number. ``date`` is the capture time to state.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html",
        F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"),
    )
    large = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
    firsts = kept_copy(large.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "firsts")
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    planned = by_key(rows, firsts.drop("n"), "digest").select("page_id", "url", "html", "digest", refers.alias("first"))
    return kept_copy(planned.mapInArrow(_writer(folder, date), "archive string, n_records long"), "archives")


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive opened as a binary file."""
    head = file.read(8)
    trained = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        trained = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", head)[1]))
    else:
        file.seek(0)
    opened = zstandard.ZstdDecompressor(dict_data=trained).stream_reader(file, read_across_frames=True)
    stream = io.BufferedReader(opened, 1 << 20)
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def _page_number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind.type) for column, kind in zip(zip(*rows), _RECORD, strict=True)], schema=_RECORD
        )

    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            storage, path = _file_system(archive)
            rows, held = [], 0
            with storage.open_input_file(path) as file:
                for headers, block in read_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    full = headers["WARC-Type"] == "response"
                    if full and hashlib.sha256(payload).hexdigest() != stated:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {archive}")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    refers = _page_number(headers.get("WARC-Refers-To"))
                    page = _page_number(headers["WARC-Record-ID"])
                    uri = headers["WARC-Target-URI"]
                    rows.append((page, uri, headers["WARC-Type"], refers, length, stated, payload if full else None))
                    held += len(block)
                    if held > 1 << 22:
                        yield emit(rows)
                        rows, held = [], 0
            if rows:
                yield emit(rows)


_RECORD = pa.schema(
    {
        "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
    }
)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives (column archive), one task per archive.

    Responses are checked against their digest and carry their payload;
    revisits have none, but state the digest and length of the full one.
    """
    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        _reader,
        "page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, payload binary",
    )
