"""Tests that BAM files follow the specification and can be read with any split size. All records are synthetic."""

import gzip
import struct
import zlib
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException

from strandloom import storage
from strandloom.formats import bai, bam
from strandloom.plans.export.jobs import bam_round_trip
from strandloom.plans.region_files.delivery import bam_index_fetch, region_bam_files
from strandloom.sources.bam import read_bam
from strandloom.sources.inputs import Inputs, Paths
from strandloom.sources.schemas import SAM_FIELDS
from tests.comparing import collect_sorted_rows
from tests.outputs import report, list_data_files
from tests.tables import dictionary, random_bases, record, write_tables

BGZF_EOF_MARKER = bytes.fromhex(
    "1f8b08040000000000ff0600424302001b0003000000000000000000"
)
FIELDS = (*SAM_FIELDS, "read_group", "lib", "tags")


def write(spark, folder, records, **contigs):
    tables = write_tables(
        folder / "in",
        alignments=records,
        dict_lines=dictionary(chrM=16, chr1=10**9, **contigs),
    )
    bam_round_trip(spark, tables, str(folder / "out"))
    return storage.list_files(spark, str(folder / "out/bam"))


def decoded(spark, files, **options):
    return [
        row[1:]
        for row in collect_sorted_rows(
            read_bam(spark, files, **options), "rec_id", *FIELDS
        )
    ]


def as_tuples(records):
    return [tuple(row.get(field) for field in FIELDS) for row in records]


def test_output_bytes_match_bam_specification(spark, tmp_path):
    fields = {
        "flag": 99,
        "pos": 20000,
        "mapq": 30,
        "cigar": "1S2M",
        "mate_contig": "chrM",
        "mate_pos": 3,
        "tlen": -7,
    }
    write(
        spark,
        tmp_path,
        [
            record(read_name="r1", seq="ACN", qual="!+I", tags=["NM:i:1"], **fields),
            record(seq="acgt"),
        ],
    )
    (path,) = list_data_files(tmp_path / "out/bam")
    header = b"@HD\tVN:1.6\tSO:coordinate\n@SQ\tSN:chrM\tLN:16\n@SQ\tSN:chr1\tLN:1000000000\n@RG\tID:lane1\tLB:libA\n"
    contigs = struct.pack("<ii5sii5si", 2, 5, b"chrM", 16, 5, b"chr1", 10**9)
    body = struct.pack(
        "<iiBBHHHiiii3sII", 1, 19999, 3, 30, 4682, 2, 99, 3, 0, 2, -7, b"r1", 0x14, 0x20
    )
    body += b"\x12\xf0" + bytes([0, 10, 40]) + b"NMC\x01RGZlane1\0"
    expected = (
        b"BAM\1"
        + struct.pack("<i", len(header))
        + header
        + contigs
        + struct.pack("<i", len(body))
        + body
    )
    assert gzip.decompress(path.read_bytes()) == expected
    first_block_size = struct.unpack_from("<H", path.read_bytes(), 16)[0] + 1
    assert path.read_bytes()[first_block_size:] == BGZF_EOF_MARKER
    assert report(tmp_path / "out") == {"left_out": 1}


@pytest.mark.parametrize(
    "tag",
    [
        "XA:A:c",
        "Xi:i:-2147483648",
        "Xu:i:4294967295",
        "Xf:f:0.1",
        "XZ:Z:a: é",
        "XZ:Z:",
        "XH:H:1AE3",
        "XB:B:s,-1,2",
        "XB:B:f",
    ],
)
def test_all_tag_types_round_trip(tag):
    assert bam.decode_tags(bam.encode_tags([tag, "NM:i:0"])) == [tag, "NM:i:0"]


def test_malformed_tags_are_preserved_as_text():
    assert bam.decode_tags(bam.encode_tags(["oops", "NM:i:0", "XA:A:ab"])) == [
        "NM:i:0",
        "zz:Z:oops XA:A:ab",
    ]


@pytest.mark.parametrize(
    ("start", "end", "number"),
    [(-1, 0, 4680), (0, 16384, 4681), (16383, 16385, 585), (0, 2**27, 0)],
)
def test_index_bins(start, end, number):
    assert bai.compute_bins(np.array([start]), np.array([end])) == [number]


def test_reads_each_record_once_in_order_for_any_split_size(spark, tmp_path):
    rng = Random(3)
    records = [
        record(
            read_name=f"read{i}",
            pos=i,
            seq=(
                seq := random_bases(rng, 300_000 if i == 700 else rng.randint(1, 300))
            ),
            qual="".join(rng.choices("!+5?I~", k=len(seq))) if i % 9 else None,
            tags=[f"AS:i:{i}"],
        )
        for i in range(1, 1500)
    ]
    records.append(
        record(pos=2000, seq="A" * 70_000, cigar="1M1I" * 35_000, tags=["NM:i:1"])
    )
    records.append(
        record(
            flag=4,
            contig=None,
            pos=None,
            mapq=0,
            cigar=None,
            seq=None,
            read_group=None,
            lib=None,
        )
    )
    long_header_contigs = {random_bases(rng, 40): 9 for _ in range(1500)}
    files = write(spark, tmp_path, records, **long_header_contigs)
    for split_bytes in (9_000, 50_000, 10**8):
        assert decoded(spark, files, split_bytes=split_bytes) == as_tuples(records)


def test_truncated_file_fails_the_job(spark, tmp_path):
    write(
        spark,
        tmp_path,
        [record(seq=random_bases(Random(seed), 500)) for seed in range(400)],
    )
    (path,) = list_data_files(tmp_path / "out/bam")
    (tmp_path / "cut.bam").write_bytes(path.read_bytes()[:-3000])
    with pytest.raises(PythonException):
        read_bam(spark, storage.list_files(spark, str(tmp_path / "cut.bam"))).collect()


def test_read_groups_come_from_bam_headers(spark, tmp_path):
    write(spark, tmp_path, [record(), record(read_group="lane2", lib=None)])
    inputs = Inputs(spark, Paths(alignments=str(tmp_path / "out/bam")))
    assert inputs.read_group_lines == ["@RG\tID:lane1\tLB:libA", "@RG\tID:lane2"]


def test_writes_one_indexed_bam_per_region_and_fetches_only_needed_blocks(
    spark, tmp_path
):
    rng = Random(4)
    records = [
        record(read_name=f"r{pos}", pos=pos, seq=random_bases(rng, 400))
        for pos in range(1, 300_000, 100)
    ]
    records += [
        record(read_name="skip", pos=50, cigar="5M200000N5M"),
        record(
            read_name="placeless", contig=None, pos=None, mate_contig="chr1", mate_pos=9
        ),
        record(read_name="lower", seq="acgt"),
    ]
    tables = write_tables(
        tmp_path / "in", alignments=records, dict_lines=dictionary(chr1=10**9)
    )
    assert collect_sorted_rows(
        region_bam_files(spark, tables, str(tmp_path / "out"))
    ) == [(0, 3002, 1)]
    bam_path, index_path = list_data_files(tmp_path / "out/regions")
    data = bam_path.read_bytes()
    assert gzip.decompress(data).count(b"BAM\1") == data.count(
        BGZF_EOF_MARKER
    ) == 1 and data.endswith(BGZF_EOF_MARKER)
    names = [row[0] for row in decoded(spark, storage.list_files(spark, str(bam_path)))]
    assert names == [
        "r1",
        "skip",
        *(f"r{pos}" for pos in range(101, 300_000, 100)),
        "placeless",
    ]

    # The BAI file ends with the linear index. Window 0 points to the first record, the next 12 to the spliced record.
    linear_index = np.frombuffer(index_path.read_bytes()[-19 * 8 :], "<u8").tolist()
    name_prefixes = [
        zlib.decompressobj(31).decompress(data[voffset >> 16 :])[voffset & 0xFFFF :][
            36:41
        ]
        for voffset in linear_index
    ]
    assert name_prefixes[0].startswith(b"r1\0") and name_prefixes[1:14] == [
        b"skip\0"
    ] * 12 + [b"r2126"]

    # Corrupt the file far from the target so that a full scan would fail.
    bam_path.write_bytes(data[:-20_000] + bytes(20_000))
    (tmp_path / "targets.bed").write_text("chr1\t100000\t100001\n")
    fetched_df = bam_index_fetch(
        spark,
        Paths(targets=str(tmp_path / "targets.bed")),
        region_bams=str(tmp_path / "out"),
    )
    assert collect_sorted_rows(fetched_df, "pos") == [
        (50,),
        (99_701,),
        (99_801,),
        (99_901,),
        (100_001,),
    ]
