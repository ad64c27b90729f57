"""Test packet decoding against a frame-by-frame reference decoder, using synthetic frames."""

import ipaddress
import random
import struct
from collections import defaultdict

import pytest

from millrace.plans.network import captures, queries
from millrace.sources.pcap import decode_captures, read_capture_folder, read_frames
from millrace.sources.tables import read_table
from tests.support import assert_same_rows

SCHEMA = "capture_id bigint, file_path string, content binary"


def make_pcap(frames, byte_order="<", nanos=False, link=1):
    header = struct.pack(
        byte_order + "IHHIIII", 0xA1B23C4D if nanos else 0xA1B2C3D4, 2, 4, 0, 0, 0, link
    )
    records = (
        struct.pack(byte_order + "IIII", 7, 1999, len(frame), 99) + frame
        for frame in frames
    )
    return header + b"".join(records)


def make_ethernet_frame(ether_type, payload):
    return (
        bytes.fromhex("0a0000000000" "0200000000ff")
        + struct.pack(">H", ether_type)
        + payload
    )


def make_ipv4_frame(protocol, payload, options=b"", fragment=0):
    header_len = 20 + len(options)
    fields = (
        0x40 | header_len // 4,
        0,
        header_len + len(payload),
        0,
        fragment,
        64,
        protocol,
        0,
    )
    addresses = bytes([10, 0, 0, 0, 192, 0, 2, 1])
    return make_ethernet_frame(
        0x0800, struct.pack(">BBHHHBBH", *fields) + addresses + options + payload
    )


def make_ipv6_frame(protocol, payload):
    addresses = (
        ipaddress.IPv6Address(address).packed
        for address in ("2001:db8:0:0:1:0:0:1", "fe80::")
    )
    return make_ethernet_frame(
        0x86DD,
        struct.pack(">IHBB", 6 << 28, len(payload), protocol, 1)
        + b"".join(addresses)
        + payload,
    )


def make_tcp_segment(payload, options=b""):
    return (
        struct.pack(">HHIIB7x", 50000, 443, 0, 0, (20 + len(options)) << 2)
        + options
        + payload
    )


def make_udp_datagram(payload):
    return struct.pack(">HHHH", 53, 5353, 8 + len(payload), 0) + payload


def decode_frame(frame):
    if len(frame) < 14:
        return ()
    packet = frame[14:]
    ether_type = int.from_bytes(frame[12:14])
    fields = frame[6:12].hex(":"), frame[:6].hex(":"), ether_type
    if ether_type == 0x0800 and len(packet) >= 20:
        version_ihl, total_len, fragment, protocol, *addresses = struct.unpack_from(
            ">BxHxxHxBxx4s4s", packet
        )
        header_len = version_ihl % 16 * 4
        fragment_offset = fragment % 8192
    elif ether_type == 0x86DD and len(packet) >= 40:
        total_len, protocol, *addresses = struct.unpack_from(">4xHBx16s16s", packet)
        header_len = 40
        fragment_offset = 0
        total_len = total_len + 40
    else:
        return fields
    if not 20 <= header_len <= min(total_len, len(packet)):
        return fields
    fields += (
        *(str(ipaddress.ip_address(address)) for address in addresses),
        protocol,
        total_len,
    )
    segment = b"" if fragment_offset else packet[header_len:total_len]
    if (
        protocol == 6
        and len(segment) >= 20
        and 20 <= segment[12] // 16 * 4 <= len(segment)
    ):
        return (
            *fields,
            *struct.unpack_from(">HH", segment),
            len(segment) - segment[12] // 16 * 4,
        )
    if protocol == 17 and len(segment) >= 8 and int.from_bytes(segment[4:6]) >= 8:
        return *fields, *struct.unpack_from(">HH", segment), len(segment) - 8
    return fields


def decode_file(capture_id, content):
    byte_order = ">" if content[:1] == b"\xa1" else "<"
    magic, link_type = struct.unpack(
        byte_order + "I16xI", content[:24].ljust(24, b"\xff")
    )
    remaining, rows = content[24:], []
    while magic in (0xA1B2C3D4, 0xA1B23C4D) and link_type == 1 and len(remaining) >= 16:
        seconds, fraction, captured_len, wire_len = struct.unpack_from(
            byte_order + "IIII", remaining
        )
        frame = remaining[16 : 16 + captured_len]
        remaining = remaining[16 + captured_len :]
        if len(frame) == captured_len:
            micros = seconds * 10**6 + (
                fraction if magic == 0xA1B2C3D4 else fraction // 1000
            )
            row = capture_id, len(rows) + 1, micros, wire_len, *decode_frame(frame)
            rows.append(row + (None,) * (14 - len(row)))
    return rows


@pytest.fixture(scope="module")
def stored_frames(spark, odd_dir):
    files = read_table(spark, odd_dir, "packet_captures").collect()
    return [
        row
        for file in files
        for row in decode_file(file.capture_id, bytes(file.content))
    ]


def test_pcap_scan_matches_reference_decoder(spark, odd_dir, stored_frames):
    assert_same_rows(queries.pcap_scan(spark, odd_dir), stored_frames)


def test_truncated_and_corrupt_frames_match_reference_decoder(spark):
    intact_frames = [
        make_ipv4_frame(6, make_tcp_segment(b"abc", b"\1" * 40), b"\1" * 40)
        + b"padding",
        make_ipv4_frame(17, make_udp_datagram(b"abc"), fragment=0x2000),
        make_ipv4_frame(17, make_udp_datagram(b"abc"), fragment=5),
        make_ipv6_frame(6, make_tcp_segment(b"")),
        make_ethernet_frame(0x8100, make_ipv4_frame(1, b"ping")[12:]),
    ]
    frames = [frame[:size] for frame in intact_frames for size in range(len(frame) + 1)]
    rng = random.Random(1)
    for frame in intact_frames * 400:
        offset = rng.randrange(len(frame))
        frames.append(frame[:offset] + rng.randbytes(1) + frame[offset + 1 :])
    files = [(1, "a", make_pcap(frames)), (2, "b", make_pcap(frames, ">", nanos=True))]
    expected = [
        row
        for capture_id, _, content in files
        for row in decode_file(capture_id, content)
    ]
    assert_same_rows(
        read_frames(spark.createDataFrame(files, SCHEMA).coalesce(1)), expected
    )


def test_export_packets_extracts_payloads_and_reports_invalid_files(spark, tmp_path):
    valid_pcap = make_pcap(
        [
            make_ipv4_frame(17, make_udp_datagram(b"hi\0")) + b"\0\0",
            make_ipv6_frame(58, b""),
        ]
    )
    files = {
        "good": valid_pcap,
        "cut": valid_pcap[:-1],
        "text": b"hello",
        "radio": make_pcap([b"x"], link=127),
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    result = captures.export_packets(spark, str(tmp_path / "in"), tmp_path / "out")
    expected = [("10.0.0.0", b"hi\0")] * 2 + [("2001:db8::1:0:0:1", None)]
    assert_same_rows(result.packets.select("src_ip", "payload"), expected)
    expected_problems = [
        ("cut", "cut_short"),
        ("text", "not_a_capture"),
        ("radio", "other_link_type"),
    ]
    assert_same_rows(result.problems.drop("capture_id"), expected_problems)


@pytest.mark.parametrize("chunk_bytes", [1, 17, 100])
def test_large_files_are_read_in_chunks(spark, tmp_path, chunk_bytes):
    valid_pcap = make_pcap(
        [make_ipv4_frame(17, make_udp_datagram(b"x" * size)) for size in range(40)]
        + [b""]
    )
    bad_length_pcap = valid_pcap + struct.pack("<IIII", 0, 0, 2**32 - 1, 0) + valid_pcap
    files = {
        "a b%+é": valid_pcap,
        "cut": valid_pcap[:-1],
        "endless": bad_length_pcap,
        "small": make_pcap([b"x"]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    files_df = read_capture_folder(spark, str(tmp_path), whole_bytes=100)
    assert [file.file_path for file in files_df.dropna(subset="content").collect()] == [
        "small"
    ]
    decoded_df = decode_captures(files_df, chunk_bytes=chunk_bytes)
    expected = [
        row
        for file in files_df.collect()
        for row in decode_file(file.capture_id, files[file.file_path])
    ]
    assert_same_rows(
        decoded_df.where("problem IS NULL").drop("file_path", "problem"), expected
    )
    problems_df = decoded_df.select("file_path", "problem").dropna()
    assert_same_rows(problems_df, [("cut", "cut_short"), ("endless", "cut_short")])


def test_hourly_traffic_aggregates_by_source_mac(spark, odd_dir, stored_frames):
    labels = dict(
        read_table(spark, odd_dir, "device_labels")
        .select("mac", "category_id")
        .collect()
    )
    packet_sizes = defaultdict(list)
    for _, _, micros, _, mac, *_, ip_bytes, _, _, _ in stored_frames:
        if ip_bytes is not None and labels.get(mac) is not None:
            packet_sizes[mac, micros // 3_600_000_000, labels[mac]].append(ip_bytes)
    expected = [
        (*key, len(values), sum(values)) for key, values in packet_sizes.items()
    ]
    assert_same_rows(queries.capture_hourly_traffic(spark, odd_dir), expected)


def test_groups_packets_into_bidirectional_flows(spark, odd_dir, stored_frames):
    flows = defaultdict(list)
    for (
        capture_id,
        frame_no,
        micros,
        _,
        src_mac,
        dst_mac,
        _,
        src_ip,
        dst_ip,
        proto,
        size,
        src_port,
        dst_port,
        _,
    ) in stored_frames:
        if src_port is not None:
            frame = (
                micros,
                frame_no,
                (src_ip, src_port, src_mac),
                (dst_ip, dst_port, dst_mac),
                size,
            )
            flows[
                capture_id, proto, frozenset([(src_ip, src_port), (dst_ip, dst_port)])
            ].append(frame)
    expected = []
    for (capture_id, proto, _), frames in flows.items():
        start, frame_no, orig, resp, _ = min(frames)
        sent = [frame[-1] for frame in frames if frame[2][:2] == orig[:2]]
        received = [frame[-1] for frame in frames if frame[2][:2] != orig[:2]]
        counters = len(sent), sum(sent), len(received), sum(received)
        expected.append(
            (
                capture_id,
                frame_no,
                start,
                max(frames)[0] - start,
                proto,
                *orig,
                *resp,
                *counters,
            )
        )
    assert_same_rows(queries.capture_flows(spark, odd_dir), expected)
