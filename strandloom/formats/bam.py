"""Encode and decode BAM headers and record batches."""

import re
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandloom.formats.bai import compute_bins
from strandloom.formats.bgzf import BlockReader
from strandloom.functions.arrays import text_bytes
from strandloom.functions.flat import (
    sizes_to_offsets,
    byte_lengths,
    to_arrow_strings,
    ranges,
)
from strandloom.functions.quality import SANGER_OFFSET

# BAM code tables: bases by nibble, CIGAR operations by opcode, and struct format characters by numeric tag type.
BASES = "=ACMGRSVTWYHKDBN"
_CIGAR_OPS = "MIDNSHP=X"
_NUMBER_TYPES = {"c": "b", "C": "B", "s": "h", "S": "H", "i": "i", "I": "I", "f": "f"}
_MAGIC = b"BAM\1"
_MAX_CIGAR_OPS = 0xFFFF

_FIXED_FIELDS_DTYPE = np.dtype(
    {
        "names": "size contig start name_size mapq bin operations flag bases mate_contig mate_start tlen".split(),
        "formats": "<i4 <i4 <i4 u1 u1 <u2 <u2 <u2 <i4 <i4 <i4 <i4".split(),
    }
)
_FIXED_FIELDS_BYTES = _FIXED_FIELDS_DTYPE.itemsize
_NUMERIC_FIELDS = (
    "flag",
    "contig",
    "start",
    "mapq",
    "mate_contig",
    "mate_start",
    "tlen",
)
_MISSING_QUALITY = 0xFF

_NIBBLE_TO_BASE = np.frombuffer(BASES.encode(), np.uint8)
_BASE_TO_NIBBLE = np.zeros(256, np.uint8)
_BASE_TO_NIBBLE[_NIBBLE_TO_BASE] = range(len(BASES))
_CIGAR_OP_PATTERN = re.compile(r"([0-9]+)(.)")
_TAG_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9]):([AifZHB]):([^\0]*)")
_READ_NAME_PATTERN = re.compile(rb"[!-~]+\0")


def encode_header(text: str, contigs: Sequence[tuple[str, int]]) -> bytes:
    """Encode a BAM header: the SAM header text followed by the contig names and lengths."""

    def add_length_prefix(data: bytes) -> bytes:
        return struct.pack("<i", len(data)) + data

    entries = [
        add_length_prefix(name.encode() + b"\0") + struct.pack("<i", length)
        for name, length in contigs
    ]
    return b"".join(
        [
            _MAGIC,
            add_length_prefix(text.encode()),
            struct.pack("<i", len(entries)),
            *entries,
        ]
    )


def decode_header(reader: BlockReader) -> tuple[str, list[str], int]:
    """Return the header text, the contig names and the position of the first record in ``reader.data``."""
    pos = 0

    def read_bytes(size: int) -> bytearray:
        nonlocal pos
        pos += size
        if not reader.holds(pos):
            raise ValueError("the BAM header is cut short")
        return reader.data[pos - size : pos]

    def read_uint32() -> int:
        return int.from_bytes(read_bytes(4), "little")

    if read_bytes(4) != _MAGIC:
        raise ValueError("not a BAM file")
    text = read_bytes(read_uint32()).rstrip(b"\0").decode()
    contig_names = [
        read_bytes(read_uint32() + 4)[:-5].decode() for _ in range(read_uint32())
    ]
    return text, contig_names, pos


def encode_cigar(cigar: str | None) -> bytes:
    """Encode a CIGAR string as four bytes per operation."""
    codes = [
        int(length) << 4 | _CIGAR_OPS.index(op)
        for length, op in _CIGAR_OP_PATTERN.findall(cigar or "")
    ]
    return struct.pack(f"<{len(codes)}I", *codes)


def decode_cigar(data: bytes) -> str | None:
    """Decode a binary CIGAR to a string, or return None if it is empty."""
    return (
        "".join(
            f"{code >> 4}{_CIGAR_OPS[code & 15]}"
            for (code,) in struct.iter_unpack("<I", data)
        )
        or None
    )


def _encode_tag(tag: str) -> bytes:
    match = _TAG_PATTERN.fullmatch(tag)
    if match is None:
        raise ValueError(tag)
    name, tag_type, text = match.groups()
    if tag_type == "A":
        value = struct.pack("c", text.encode())
    elif tag_type in "ZH":
        value = text.encode() + b"\0"
    elif tag_type == "B":
        subtype, *items = text.split(",")
        numbers = map(float if subtype == "f" else int, items)
        value = subtype.encode() + struct.pack(
            f"<i{len(items)}{_NUMBER_TYPES[subtype]}", len(items), *numbers
        )
    elif tag_type == "f":
        value = struct.pack("<f", float(text))
    else:
        tag_type = "i" if int(text) < 0 else "C" if int(text) < 256 else "I"
        value = struct.pack(f"<{_NUMBER_TYPES[tag_type]}", int(text))
    return f"{name}{tag_type}".encode() + value


def encode_tags(tags: Sequence[str]) -> bytes:
    """Encode optional fields as binary. Tags that cannot be encoded are preserved as text in a single ``zz`` tag."""
    encoded_tags, invalid_tags = [], []
    for tag in tags:
        try:
            encoded_tags.append(_encode_tag(tag))
        except (ValueError, KeyError, OverflowError, struct.error):
            invalid_tags.append(tag.replace("\0", ""))
    if invalid_tags:
        encoded_tags.append(_encode_tag("zz:Z:" + " ".join(invalid_tags)))
    return b"".join(encoded_tags)


def decode_tags(data: bytes) -> list[str]:
    """Decode binary optional fields to ``TAG:TYPE:VALUE`` strings."""
    tags, pos = [], 0
    while pos < len(data):
        name = data[pos : pos + 2].decode()
        tag_type = chr(data[pos + 2])
        pos = pos + 3
        if tag_type == "A":
            text, pos = chr(data[pos]), pos + 1
        elif tag_type in "ZH":
            end = data.index(0, pos)
            text, pos = data[pos:end].decode(), end + 1
        elif tag_type == "B":
            subtype = chr(data[pos])
            count = int.from_bytes(data[pos + 1 : pos + 5], "little")
            numbers = np.frombuffer(data, f"<{_NUMBER_TYPES[subtype]}", count, pos + 5)
            text = ",".join([subtype, *map(str, numbers)])
            pos = pos + 5 + numbers.nbytes
        else:
            number = np.frombuffer(data, f"<{_NUMBER_TYPES[tag_type]}", 1, pos)[0]
            tag_type = "f" if tag_type == "f" else "i"
            text = str(number)
            pos = pos + number.nbytes
        tags.append(f"{name}:{tag_type}:{text}")
    return tags


def map_distinct(
    func: Callable, values: pa.Array, return_type: pa.DataType
) -> pa.Array:
    """Map ``func`` over a low-cardinality array, such as CIGARs or tag lists, calling it once per distinct value."""
    encoded = values.dictionary_encode()
    return pa.array(map(func, encoded.dictionary.to_pylist()), return_type).take(
        encoded.indices
    )


def _replace_at_indices(values: pa.Array, updates: dict[int, bytes]) -> pa.Array:
    mask = np.isin(np.arange(len(values)), list(updates))
    return (
        pc.replace_with_mask(values, mask, pa.array(updates.values(), values.type))
        if updates
        else values
    )


def encode_records(batch: pa.RecordBatch) -> pa.Array:
    """Encode each row of a batch as a binary BAM record.

    The batch must contain ``_NUMERIC_FIELDS`` (with contig IDs and 0-based positions), ``end``, and the string
    columns ``read_name``, ``cigar``, ``seq``, ``qual`` and ``tags`` (newline-separated). Only ``qual`` may be null.
    """
    starts = batch["start"].to_numpy()
    ends = batch["end"].to_numpy()
    seq_lengths = byte_lengths(batch["seq"])
    cigars = map_distinct(encode_cigar, batch["cigar"], pa.binary())
    tags = map_distinct(
        lambda text: encode_tags([*filter(None, text.split("\n"))]),
        batch["tags"],
        pa.binary(),
    )
    # BAM stores a CIGAR with too many operations in the CG tag, leaving a placeholder with the same span.
    long_cigars = {
        row: cigars[row].as_py()
        for row in np.flatnonzero(byte_lengths(cigars) > 4 * _MAX_CIGAR_OPS)
    }
    tags_with_cg = {
        row: tags[row].as_py() + struct.pack("<4si", b"CGBI", len(cigar) // 4) + cigar
        for row, cigar in long_cigars.items()
    }
    cigars = _replace_at_indices(
        cigars,
        {
            row: encode_cigar(f"{seq_lengths[row]}S{ends[row] - starts[row]}N")
            for row in long_cigars
        },
    )

    nibbles = np.insert(
        _BASE_TO_NIBBLE[text_bytes(batch["seq"])],
        np.cumsum(seq_lengths)[seq_lengths % 2 == 1],
        0,
    )
    packed_seqs = to_arrow_strings(
        nibbles[::2] << 4 | nibbles[1::2],
        sizes_to_offsets((seq_lengths + 1) // 2),
        pa.binary(),
    )
    scores = np.full(seq_lengths.sum(), _MISSING_QUALITY, np.uint8)
    scores[np.repeat(byte_lengths(batch["qual"]) > 0, seq_lengths)] = (
        text_bytes(batch["qual"]) - SANGER_OFFSET
    )
    parts = [
        cigars,
        packed_seqs,
        to_arrow_strings(scores, sizes_to_offsets(seq_lengths), pa.binary()),
        _replace_at_indices(tags, tags_with_cg),
    ]
    payloads = pc.binary_join_element_wise(
        batch["read_name"].cast(pa.binary()), b"\0", *parts, b""
    )

    fixed = np.zeros(len(batch), _FIXED_FIELDS_DTYPE)
    for name in _NUMERIC_FIELDS:
        fixed[name] = batch[name].to_numpy()
    fixed["size"], fixed["name_size"] = (
        _FIXED_FIELDS_BYTES - 4 + byte_lengths(payloads),
        byte_lengths(batch["read_name"]) + 1,
    )
    fixed["bin"], fixed["operations"], fixed["bases"] = (
        compute_bins(starts, ends),
        byte_lengths(cigars) // 4,
        seq_lengths,
    )
    headers = to_arrow_strings(
        fixed.view(np.uint8),
        np.arange(len(batch) + 1) * _FIXED_FIELDS_BYTES,
        pa.binary(),
    )
    return pc.binary_join_element_wise(headers, payloads, b"")


def _decode_bases(
    seq_lengths: np.ndarray, seq_buffers: tuple, qual_buffers: tuple
) -> dict[str, pa.Array]:
    (packed, packed_offsets), (scores, offsets) = seq_buffers, qual_buffers
    nibbles = np.delete(
        np.column_stack([packed >> 4, packed & 15]),
        2 * packed_offsets[1:][seq_lengths % 2 == 1] - 1,
    )
    has_scores = (seq_lengths > 0) & (
        np.append(scores, _MISSING_QUALITY)[offsets[:-1]] != _MISSING_QUALITY
    )
    quals = to_arrow_strings(
        np.minimum(scores, ord("~") - SANGER_OFFSET) + SANGER_OFFSET, offsets
    )
    seqs = to_arrow_strings(_NIBBLE_TO_BASE[nibbles], offsets)
    return {
        "seq": pc.if_else(seq_lengths > 0, seqs, None),
        "qual": pc.if_else(has_scores, quals, None),
    }


def decode_records(
    records: Sequence[bytes], with_bases: bool = True
) -> dict[str, pa.Array | np.ndarray]:
    """Decode BAM records into the columns that ``encode_records`` accepts, except ``end``.

    ``tags`` remains binary and missing values become null. Set ``with_bases=False`` to skip ``seq`` and ``qual``,
    which dominate the decoding cost.
    """
    data = np.frombuffer(b"".join(records), np.uint8)
    record_offsets = sizes_to_offsets(np.fromiter(map(len, records), np.int64))
    cursors = record_offsets[:-1].copy()

    def read_field(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read the next ``sizes`` bytes of each record and return the concatenated bytes with their offsets."""
        field_bytes = data[ranges(cursors, sizes)]
        cursors[:] += sizes
        return field_bytes, sizes_to_offsets(sizes)

    fixed = read_field(np.full(len(records), _FIXED_FIELDS_BYTES))[0].view(
        _FIXED_FIELDS_DTYPE
    )
    seq_lengths = fixed["bases"].astype(np.int64)
    op_counts = fixed["operations"].astype(np.int64)
    read_names = pc.ascii_rtrim(
        to_arrow_strings(*read_field(fixed["name_size"].astype(np.int64))), "\0"
    )
    cigars = to_arrow_strings(*read_field(4 * op_counts), pa.binary())
    if with_bases:
        seq_and_qual = _decode_bases(
            seq_lengths, read_field((seq_lengths + 1) // 2), read_field(seq_lengths)
        )
    else:
        seq_and_qual, cursors[:] = (
            dict.fromkeys(("seq", "qual"), pa.nulls(len(records))),
            cursors + (seq_lengths + 1) // 2 + seq_lengths,
        )
    tags = to_arrow_strings(*read_field(record_offsets[1:] - cursors), pa.binary())

    long_cigars, tags_without_cg = {}, {}
    for row in np.flatnonzero(
        (op_counts == 2) & np.asarray(pc.match_substring(tags, "CGBI"))
    ):
        if cigars[row].as_py().startswith(encode_cigar(f"{seq_lengths[row]}S")):
            prefix, _, suffix = tags[row].as_py().partition(b"CGBI")
            cigar_end = 4 + 4 * int.from_bytes(suffix[:4], "little")
            long_cigars[row], tags_without_cg[row] = (
                suffix[4:cigar_end],
                prefix + suffix[cigar_end:],
            )
    return {name: fixed[name].astype(np.int64) for name in _NUMERIC_FIELDS} | {
        "read_name": read_names,
        "cigar": map_distinct(
            decode_cigar, _replace_at_indices(cigars, long_cigars), pa.string()
        ),
        **seq_and_qual,
        "tags": _replace_at_indices(tags, tags_without_cg),
    }


def get_record_bin(record: bytes) -> int:
    """Return the BAI bin stored in a record."""
    return struct.unpack_from("<H", record, _FIXED_FIELDS_DTYPE.fields["bin"][1])[0]


def iter_records(reader: BlockReader, pos: int, end: int) -> Iterator[bytes]:
    """Yield the records that start in the range ``[pos, end)`` of ``reader.data``."""
    while pos < end:
        reader.holds(pos + 4)
        record_end = pos + 4 + int.from_bytes(reader.data[pos : pos + 4], "little")
        if not reader.holds(record_end):
            raise ValueError("the BAM file ends inside a record")
        yield reader.data[pos:record_end]
        pos = record_end


def plausible_record_end(
    reader: BlockReader, pos: int, contig_count: int
) -> int | None:
    """Return the record's end position if the bytes at ``pos`` look like the start of a record, otherwise None."""
    if not reader.holds(pos + _FIXED_FIELDS_BYTES):
        return None
    fields = np.frombuffer(
        reader.data[pos : pos + _FIXED_FIELDS_BYTES], _FIXED_FIELDS_DTYPE
    ).item()
    (
        size,
        contig,
        start,
        name_size,
        _,
        _,
        op_count,
        _,
        seq_length,
        mate_contig,
        mate_start,
        _,
    ) = fields
    name_start = pos + _FIXED_FIELDS_BYTES
    is_plausible = (
        -1 <= contig < contig_count
        and -1 <= mate_contig < contig_count
        and min(start, mate_start, seq_length - 1) >= -1
        and size + 4
        >= _FIXED_FIELDS_BYTES
        + name_size
        + 4 * op_count
        + (seq_length + 1) // 2
        + seq_length
        and reader.holds(name_start + name_size)
        and _READ_NAME_PATTERN.fullmatch(
            reader.data[name_start : name_start + name_size]
        )
    )
    return pos + 4 + size if is_plausible else None
