"""Read classic PCAP captures into a table of frames.

Files are distributed across tasks. Records are length-prefixed, so each file is read
sequentially; protocol layers are then decoded in batches of frames with vectorized operations.
"""

import ipaddress
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.sources.text import relative_path
from millrace.storage.folder import Folder

MAX_WHOLE_FILE_BYTES = 64 << 20
CHUNK_BYTES = 8 << 20

# The magic number (first four bytes) determines the byte order and timestamp ticks per microsecond.
_MAGIC = {
    b"\xa1\xb2\xc3\xd4": (">", 1),
    b"\xd4\xc3\xb2\xa1": ("<", 1),
    b"\xa1\xb2\x3c\x4d": (">", 1000),
    b"\x4d\x3c\xb2\xa1": ("<", 1000),
}
_ETHERNET_LINK = 1
_IPV4 = 0x0800
_IPV6 = 0x86DD
_TCP = 6
_UDP = 17
_FILE_HEADER, _ETHERNET_HEADER = 24, 14
_MAX_HEADER_BYTES = _ETHERNET_HEADER + 60 + 60
_FRAMES_PER_BATCH = 4096

_FRAME_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("capture_id", "frame_no", "ts_micros", "wire_length"), pa.int64()
        ),
        **dict.fromkeys(("src_mac", "dst_mac"), pa.string()),
        "ether_type": pa.int32(),
        **dict.fromkeys(("src_ip", "dst_ip"), pa.string()),
        **dict.fromkeys(("ip_proto", "ip_bytes", "src_port", "dst_port"), pa.int32()),
        "payload_bytes": pa.int32(),
    }
)
_PROBLEM_SCHEMA = pa.schema(
    {"capture_id": pa.int64(), "file_path": pa.string(), "problem": pa.string()}
)


def read_capture_folder(
    spark: SparkSession, folder: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return ``capture_id``, ``file_path`` and either ``content`` or ``uri`` for each file under ``folder``.

    Spark loads files of up to ``whole_bytes``. Larger ones, of any size, are later read in chunks through
    PyArrow's file systems (local, HDFS, S3, GCS, Azure). The ID is a 64-bit hash of the relative path,
    so it is stable across runs.
    """
    files = spark.read.load(str(folder), "binaryFile", recursiveFileLookup=True)
    path = relative_path(Folder(spark, folder))
    is_small = F.col("length") <= whole_bytes
    id_columns = F.xxhash64(path).alias("capture_id"), path.alias("file_path")
    large_files = files.where(~is_small).select(
        *id_columns, F.col("_metadata.file_path").alias("uri")
    )
    return (
        files.where(is_small)
        .select(*id_columns, "content")
        .unionByName(large_files, allowMissingColumns=True)
    )


def decode_captures(
    captures: DataFrame, payload: bool = False, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Decode captures in one pass into the rows of :func:`read_frames` plus an error row per invalid file.

    Error rows populate only ``capture_id``, ``file_path`` and ``problem``: ``not_a_capture``,
    ``other_link_type`` or ``cut_short``.
    """
    frame_schema = (
        _FRAME_SCHEMA.append(pa.field("payload", pa.binary()))
        if payload
        else _FRAME_SCHEMA
    )
    schema = pa.unify_schemas([frame_schema, _PROBLEM_SCHEMA])

    def build_batch(columns: dict[str, Sequence]) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(columns["capture_id"]), field.type)
            for field in schema
        }
        return pa.record_batch(null_columns | columns, schema=schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors: list[tuple] = []
            records = _iter_capture_records(batch, chunk_bytes, errors)
            while batch_records := list(islice(records, _FRAMES_PER_BATCH)):
                *metadata, frames = zip(*batch_records)
                yield build_batch(
                    dict(zip(schema.names, metadata)) | _decode_layers(frames, payload)
                )
            if errors:
                yield build_batch(dict(zip(_PROBLEM_SCHEMA.names, zip(*errors))))

    uri = F.col("uri") if "uri" in captures.columns else F.lit(None).cast("string")
    files = captures.select("capture_id", "file_path", "content", uri.alias("uri"))
    return files.mapInArrow(decode_batches, from_arrow_schema(schema))


def read_frames(captures: DataFrame, payload: bool = False) -> DataFrame:
    """Return one row per complete record in the Ethernet captures, with its decoded protocol layers.

    Decodes TCP and UDP over IPv4 and IPv6, but not VLAN tags. A header that is truncated
    or declares an invalid length produces nulls for its layer and all encapsulated layers.
    ``payload`` adds the captured bytes after the transport header.
    """
    return (
        decode_captures(captures, payload)
        .where(F.isnull("problem"))
        .drop("file_path", "problem")
    )


class _CorruptCaptureError(Exception):
    """Raised when a capture cannot be read any further. The message is its ``problem`` code."""


def _iter_capture_records(
    files: pa.RecordBatch, chunk_bytes: int, errors: list[tuple]
) -> Iterator[tuple]:
    """Yield (capture ID, frame number, timestamp, wire length, bytes). Append invalid files to ``errors``."""
    for capture_id, file_path, content, uri in zip(*files.columns):
        capture_id = capture_id.as_py()
        try:
            with _open_capture(content, uri.as_py()) as file:
                for frame_no, record in enumerate(
                    _iter_file_records(file, chunk_bytes), start=1
                ):
                    yield capture_id, frame_no, *record
        except _CorruptCaptureError as error:
            errors.append((capture_id, file_path.as_py(), str(error)))


def _open_capture(content: pa.BinaryScalar, uri: str | None) -> pa.NativeFile:
    if uri is None:
        return pa.BufferReader(content.as_buffer() or b"")
    filesystem, path = fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe="%/:@")
    )
    return filesystem.open_input_file(path)


def _iter_file_records(
    file: pa.NativeFile, chunk_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the complete records of one file, buffering about one chunk at a time."""
    file_header = file.read(_FILE_HEADER)
    if file_header[:4] not in _MAGIC:
        raise _CorruptCaptureError("not_a_capture")
    if len(file_header) < _FILE_HEADER:
        raise _CorruptCaptureError("cut_short")
    byte_order, ticks_per_micro = _MAGIC[file_header[:4]]
    if (
        struct.unpack_from(byte_order + "I", file_header, 20)[0] & 0xFFFF
        != _ETHERNET_LINK
    ):
        raise _CorruptCaptureError("other_link_type")
    record_header = struct.Struct(byte_order + "IIII")
    bytes_left = file.size() - _FILE_HEADER
    chunk = b""
    bytes_needed = record_header.size
    while bytes_needed <= bytes_left and (
        data := file.read(min(max(chunk_bytes, bytes_needed), bytes_left))
    ):
        chunk = chunk + data
        offset = 0
        bytes_left = bytes_left - len(data)
        bytes_needed = 1
        while (start := offset + record_header.size) <= len(chunk):
            seconds, fraction, captured_length, wire_length = record_header.unpack_from(
                chunk, offset
            )
            if start + captured_length > len(chunk):
                bytes_needed = start + captured_length - len(chunk)
                break
            offset = start + captured_length
            yield seconds * 10**6 + fraction // ticks_per_micro, wire_length, chunk[
                start:offset
            ]
        chunk = chunk[offset:]
    if chunk or bytes_left:
        raise _CorruptCaptureError("cut_short")


class _FrameHeaders:
    """Vectorized reader for zero-padded frame headers, using a shared offset or per-frame offsets."""

    def __init__(self, frames: tuple[bytes, ...]):
        padded = np.array(
            [frame[:_MAX_HEADER_BYTES] for frame in frames], f"S{_MAX_HEADER_BYTES}"
        )
        self._bytes = padded.view(np.uint8).reshape(len(frames), -1)
        self._rows = np.arange(len(frames))

    def number(self, offset: int | np.ndarray, size: int = 1) -> np.ndarray:
        high_byte = self._bytes[self._rows, offset].astype(np.int32)
        return high_byte if size == 1 else high_byte << 8 | self.number(offset + 1)

    def text(
        self, offset: int, size: int, is_valid: np.ndarray, formatter: Callable
    ) -> pa.Array:
        """Format an address field as strings. Addresses repeat, so each distinct one is formatted once."""
        field = np.ascontiguousarray(self._bytes[:, offset : offset + size]).view(
            f"S{size}"
        )
        encoded = pa.array(
            field.ravel(), pa.binary(size), mask=~is_valid
        ).dictionary_encode()
        formatted = [
            str(formatter(address)) for address in encoded.dictionary.to_pylist()
        ]
        return pa.array(formatted, pa.string()).take(encoded.indices)


def _decode_layers(frames: tuple[bytes, ...], payload: bool) -> dict[str, pa.Array]:
    headers = _FrameHeaders(frames)
    captured_length = np.fromiter(map(len, frames), np.int32)
    ip_offset = _ETHERNET_HEADER

    has_ethernet = captured_length >= ip_offset
    ether_type = headers.number(12, 2)
    is_ipv4 = ether_type == _IPV4
    is_ipv6 = ether_type == _IPV6
    ip_bytes = np.where(
        is_ipv4, headers.number(ip_offset + 2, 2), headers.number(ip_offset + 4, 2) + 40
    )
    protocol = np.where(
        is_ipv4, headers.number(ip_offset + 9), headers.number(ip_offset + 6)
    )
    transport_offset = ip_offset + np.where(
        is_ipv4, (headers.number(ip_offset) & 0x0F) * 4, 40
    )
    packet_end = np.minimum(captured_length, ip_offset + ip_bytes)
    has_ip = (
        (is_ipv4 | is_ipv6)
        & (transport_offset >= ip_offset + 20)
        & (transport_offset <= packet_end)
    )

    tcp_header_bytes = (headers.number(transport_offset + 12) >> 4) * 4
    is_tcp = (protocol == _TCP) & (tcp_header_bytes >= 20)
    is_udp = (protocol == _UDP) & (headers.number(transport_offset + 4, 2) >= 8)
    payload_offset = transport_offset + np.where(is_tcp, tcp_header_bytes, 8)
    is_first_fragment = is_ipv6 | (headers.number(ip_offset + 6, 2) & 0x1FFF == 0)
    has_ports = (
        has_ip & is_first_fragment & (is_tcp | is_udp) & (payload_offset <= packet_end)
    )

    def read_ip_address(v4_offset: int, v6_offset: int) -> pa.Array:
        ipv4 = headers.text(
            ip_offset + v4_offset, 4, has_ip & is_ipv4, ipaddress.IPv4Address
        )
        return ipv4.fill_null(
            headers.text(
                ip_offset + v6_offset, 16, has_ip & is_ipv6, ipaddress.IPv6Address
            )
        )

    columns = {
        "src_mac": headers.text(6, 6, has_ethernet, lambda mac: mac.hex(":")),
        "dst_mac": headers.text(0, 6, has_ethernet, lambda mac: mac.hex(":")),
        "ether_type": pa.array(ether_type, mask=~has_ethernet),
        "src_ip": read_ip_address(12, 8),
        "dst_ip": read_ip_address(16, 24),
        "ip_proto": pa.array(protocol, mask=~has_ip),
        "ip_bytes": pa.array(ip_bytes, mask=~has_ip),
        "src_port": pa.array(headers.number(transport_offset, 2), mask=~has_ports),
        "dst_port": pa.array(headers.number(transport_offset + 2, 2), mask=~has_ports),
        "payload_bytes": pa.array(packet_end - payload_offset, mask=~has_ports),
    }
    if payload:
        payloads = [
            frame[start:end]
            for frame, start, end in zip(
                frames, payload_offset.tolist(), packet_end.tolist()
            )
        ]
        columns["payload"] = pa.array(payloads, pa.binary(), mask=~has_ports)
    return columns
