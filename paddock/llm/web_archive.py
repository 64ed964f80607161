"""Web archives: one Zstandard frame per record, with a dictionary in front."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import new_path

VERSION = b"WARC/1.1"
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY = 0x184D2A5D
#: An empty skippable frame. Readers pass over it, so it can stand between any two records.
_GAP = "P*M\x18\0\0\0\0"
_PIECE = 1 << 16


def base32_digest(payload: bytes) -> str:
    """The SHA-1 of a payload as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, most: int = 500, size: int = 32 << 10) -> bytes:
    """A compression dictionary from at most ``most`` pages, picked by hash; empty if too few.

    Each of ``most`` ranges of hashes gives its least one, so the driver gets one start of a page
    for each, however many partitions there are.
    """
    starts = pages.where(F.length("html") > 0).select(
        F.substring("html", 1, 20_000).alias("html"), F.xxhash64("html").alias("hash")
    )
    least = starts.groupBy(F.pmod("hash", F.lit(most))).agg(F.min("hash").alias("hash"))
    picked = starts.where(F.col("hash").isin([r["hash"] for r in least.collect()]))
    rows = picked.groupBy("hash").agg(F.min("html").alias("html")).collect()
    try:
        return zstandard.train_dictionary(size, [r["html"].encode() for r in sorted(rows)]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One archive record: the page as an HTTP response, or a revisit that has its header alone."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", "".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{base32_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if revisit:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<urn:page:{refers_to}>"),
        ]
    else:
        block += payload
    fields.append(("Content-Length", str(len(block))))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return VERSION + b"\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, dictionary: bytes, least_bytes: int = 0) -> None:
    """Write a record per row of ``page_id, url, html`` to archives in ``folder``, one per task.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of at least
    ``least_bytes``, that with the smallest id is stored and the others revisit it. Equal rows
    with that id are each stored. A page without an id is always stored and never referred to.

    Spark's own writer stores the frames, so any file system will do and only whole archives
    appear. Pages with a payload that occurs once are not looked up against others.
    """
    page = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    first = (
        page.where(F.length("payload") >= least_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id").select("digest", "first_id")
    )
    rows = page.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to")
    )

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True).compress
        found = [_DICTIONARY.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary]
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns):
                found.append(compress(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py())))
                if len(found) == 500:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["frame"])
                    found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["frame"])

    rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", _GAP
    ).text(folder)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of every frame of an archive, using the dictionary in its leading frame."""
    view, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic = int.from_bytes(view[at : at + 4], "little")
        if magic in _SKIPPABLE:
            size = int.from_bytes(view[at + 4 : at + 8], "little")
            if at + 8 + size > len(view):
                raise ValueError("archive ends inside a skippable frame")
            if magic == _DICTIONARY and at == 0 and size:
                content = bytes(view[8 : 8 + size])
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            piece = view[at : at + _PIECE]
            if not piece:
                raise ValueError("archive ends inside a record")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and block of a record; bad ones raise ``ValueError``."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/"):
        raise ValueError("not an archive record")
    fields = {}
    for line in lines:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError(f"bad header line {line!r}")
        fields[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"record without {name}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("record length differs from its header")
    return fields, rest[:size]


def _page(identifier: str) -> int | None:
    number = identifier.strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of archives given as rows with their ``content``, as ``binaryFile`` reads them.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (both of the full payload, which a revisit doesn't repeat) and ``html``
    (null for revisits). A record whose header, length or digest is wrong fails the job.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "html"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        rows: list[tuple] = []
        for got in batches:
            for archive in got.column(0):
                for fields, block in map(parse_record, read_frames(archive.as_py())):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    full = fields["warc-type"] == "response"
                    if full and (len(payload) != size or base32_digest(payload) != digest):
                        raise ValueError(f"payload of {fields['warc-record-id']} differs from its header")
                    refers_to = fields.get("warc-refers-to")
                    rows.append((
                        _page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                        refers_to and _page(refers_to), digest, size, payload if full else None,
                    ))
                    if len(rows) == 500:
                        yield batch(rows)
                        rows = []
        if rows:
            yield batch(rows)

    return archives.select("content").mapInArrow(
        parse,
        "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
        "payload_bytes bigint, html binary",
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages into a new folder on the shared storage and read the archives back."""
    folder = new_path(pages.sparkSession, "archives")
    write_archives(pages, folder, train_dictionary(pages))
    return read_archives(pages.sparkSession.read.format("binaryFile").load(folder))
