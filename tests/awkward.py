"""Generate small edge-case tables. All data is synthetic, and much of it is deliberately malformed.

Positions cluster around the library's partition boundaries: region, tile and bin edges, and contig ends.
"""

import re
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from tests.tables import (
    genome_blocks,
    lines,
    mutate_bases,
    random_bases,
    record,
    reverse_complement,
    write_tables,
)

_DICTIONARY = [
    "@SQ\tSN:skipped\tLN:5",
    "@SQ\tSN:chr2\tLN:2100000\tUR:file:/genome.fa",
    "@SQ  SN:tiny   LN:90",
    "@SQ\tSN:chr1\tLN:1048700",
    "@SQ\tSN:chr1\tLN:7",
    "@SQ\tSN:short",
    "",
    " @SQ\tSN:HLA:1\tLN:0000000000600 ",
    "@SQ\tchrÜ\t400",
    "@SQ\tSN:unsized\tLN:12x",
    "@SQ\tSN:huge\tLN:2147483648",
    "@SQ\tSN:last\tLN:30",
]
_STRETCHES = [
    ("chr1", 1, 2900),
    ("chr1", 1048100, 601),
    ("chr2", 1048000, 1200),
    ("tiny", 1, 90),
    ("chrÜ", 1, 400),
]
_LOCI = [
    *[
        ("chr1", 1),
        ("chr1", 1000),
        ("chr1", 2480),
        ("chr1", 1048560),
        ("chr1", 1048690),
        ("chr2", 1048570),
    ]
    * 3,
    *[
        ("chr2", 16380),
        ("tiny", 80),
        ("chrÜ", 300),
        ("HLA:1", 590),
        ("unsized", 1),
        ("Chr1", 50),
        ("", 9),
        (None, 7),
    ],
]
_EDGE_CASE_NUMBERS = [
    "",
    "x",
    "-1",
    "+1",
    "0",
    "007",
    " 5",
    "5 ",
    "1.0",
    "٣",
    "2147483647",
    "2147483648",
    "9" * 25,
    "*",
    ".",
]


class _EdgeCaseGenerator(Random):
    def sometimes(
        self, probability: float, default: object, *alternatives: object
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def locus(self) -> tuple[str | None, int]:
        contig, centre = self.choice(_LOCI)
        return contig, centre + self.choice(
            [0, 0, self.randint(-30, 30), self.randint(-700, 700)]
        )

    def cigar(self) -> str:
        if self.random() < 0.5:
            return self.choice(
                ["20M", "20M", "2S18M", "18M2S", "3H2S16M2S4H", "8M30N12M"]
            )
        lengths = [0, 1, 2, 5, 9, 30]
        operations = [
            f"{self.choice(lengths)}{self.choice('MMMIDNSHP=X')}"
            for _ in range(self.randint(1, 6))
        ]
        return self.sometimes(0.02, "".join(operations), "5M1100000N5M", "010M")

    def damaged(self, fields: list, numeric_indices: list[int]) -> str:
        """Return a tab-separated line, occasionally corrupted by an invalid number, truncation or space delimiters."""
        values = [str(field) for field in fields]
        index = self.choice(numeric_indices)
        values[index] = self.sometimes(0.2, values[index], *_EDGE_CASE_NUMBERS)
        line = "\t".join(values)
        return self.sometimes(
            0.12,
            line,
            "",
            line[: self.randrange(len(line))],
            line.replace("\t", " "),
            line + "\t",
        )

    def alignment(self) -> dict:
        (contig, pos), (mate_contig, mate_pos), cigar = (
            self.locus(),
            self.locus(),
            self.cigar(),
        )
        read_length = self.sometimes(
            0.05, sum(map(int, re.findall(r"(\d+)[MIS=X]", cigar))), 7
        )
        seq = "".join(
            self.choices(
                self.sometimes(0.1, "ACGT", "acgtN", "ACRY=", "ACé"), k=read_length
            )
        )
        qual = "".join(
            self.choices(
                self.sometimes(0.5, "#/0@I]", "@^h", "@^h", "?h", "h\x7f", "hé€", " I"),
                k=read_length,
            )
        )
        coordinates = f"{self.randrange(0, 900, 50)}:{self.randrange(0, 500, 50) + self.randint(0, 1)}"
        flag = self.choice([0, 16, 99, 147, 83, 163, 65, 129]) | self.sometimes(
            0.2, 0, 4, 8, 192, 256, 512, 1024, 2048
        )
        return record(
            file_name=self.choice(["a.bam", "B.bam", "é.bam"]),
            written_at=datetime(2024, 3, 4, tzinfo=UTC)
            + timedelta(minutes=30 * self.randint(-3, 3)),
            read_name=self.sometimes(
                0.05,
                f"m:1:fc:2:{self.randint(1, 2)}:{coordinates}",
                "",
                "a b",
                "née",
                "x" * 255,
                "1:2:3",
            ),
            flag=flag,
            contig=contig,
            pos=self.sometimes(0.03, pos, None, 0, -5, 2147483647),
            mapq=self.choice([0, 9, 10, 60, 60, 255]),
            cigar=self.sometimes(
                0.06,
                cigar,
                None,
                "",
                "*",
                "10",
                "5M3",
                "5m",
                "1234567890M",
                "9" * 30 + "M",
            ),
            mate_contig=self.sometimes(0.3, contig, mate_contig, None),
            mate_pos=self.sometimes(0.3, 1000, mate_pos, None, 0),
            tlen=self.randint(-500, 500),
            seq=self.sometimes(0.05, seq, None),
            qual=self.sometimes(0.05, qual, None),
            read_group=self.choice(["lane1", "lane1", "lane:2", "", None]),
            lib=self.choice(["libA", "libA", "libA", "", None]),
            tags=self.choice(
                [
                    None,
                    [],
                    ["NM:i:1"],
                    ["RG:Z:old", None, "XA:Z:é"],
                    ["broken", "AS:i:x"],
                ]
            ),
        )

    def duplicate_pairs(self) -> list[dict]:
        names = {
            f"m:1:fc:3:1:{self.randrange(1500)}:{self.randrange(900)}"
            for _ in range(90)
        }
        mates = (
            {"flag": 99, "pos": 500, "mate_pos": 640},
            {"flag": 147, "pos": 640, "mate_pos": 500},
        )
        return [
            record(read_name=name, mate_contig="chr1", **mate)
            for name in sorted(names)
            for mate in mates
        ]

    def sam_line(self) -> str:
        row = self.alignment()
        row["mate_contig"] = self.sometimes(0.5, row["mate_contig"], "=")
        field_names = (
            "read_name",
            "flag",
            "contig",
            "pos",
            "mapq",
            "cigar",
            "mate_contig",
            "mate_pos",
            "tlen",
            "seq",
            "qual",
        )
        fields = [
            (0 if "pos" in name else "*") if row[name] is None else row[name]
            for name in field_names
        ]
        tags = self.choice([[], ["NM:i:1"], ["RG:Z:a", "", "XS:i:2", "RG:Z:b"], [""]])
        return self.damaged(fields + tags, [1, 3, 4, 7, 8])

    def read(self, ref_seqs: list[str]) -> str:
        ref_seq = self.choice(ref_seqs)
        length = self.choice([59, 60, 61, 100, 100, 1100])
        start = self.randrange(max(len(ref_seq) - length, 1))
        seq = ref_seq[start : start + length].upper()
        seq = mutate_bases(
            seq, *self.sample(range(len(seq)), self.choice([0, 0, 1, 2, 3]))
        )
        return self.sometimes(
            0.1,
            self.choice([seq, reverse_complement(seq)]),
            seq.lower(),
            "N" + seq[1:],
            seq + "ACGT",
        )

    def fastq_pair(self, ref_seqs: list[str]) -> list[str]:
        name, pair_lines = f"pair{self.randrange(99)}", []
        for mate in (1, 2):
            seq = self.read(ref_seqs)
            qual = "".join(self.choices(self.choice(["@I#", "@Ih"]), k=len(seq)))
            headers = (
                f"@{name}",
                f"@{name} x/1",
                f"@{name}/{mate}\tnote",
                f"@{name}/1/{mate}",
                name,
                "@",
                "@/1",
                "@ a",
            )
            pair_lines += [
                self.sometimes(0.15, f"@{name}/{mate}", *headers),
                self.sometimes(0.04, seq, "", seq + "1", "é" + seq[1:]),
                self.sometimes(0.04, "+", "+" + name, "", "-"),
                self.sometimes(0.04, qual, qual[1:], " " + qual[1:], "é" + qual[1:]),
            ]
        return pair_lines

    def interval(self) -> tuple[str | None, int, int]:
        contig, pos = self.locus()
        start = pos - pos % 10
        return contig, start, start + self.choice([-10, 0, 1, 10, 10, 40, 40, 1500])

    def site(self) -> dict:
        contig, pos = self.locus()
        return {
            "file_name": self.choice(["a.vcf", "dir/a.vcf"]),
            "contig": contig or "1",
            "pos": self.sometimes(0.05, pos, None),
            "site_name": self.choice(["rs1", "Rs2", None]),
            "ref_allele": self.choice(["A", "A", "a", "AC", "", None]),
            "alt_alleles": self.choice(
                [["C"], ["c", "G"], [None, "T"], [None], [""], [], None]
            ),
            "allele_freq": self.choice([0.1, 0.5, None, float("nan")]),
        }

    def vcf_line(self) -> str:
        contig, pos = self.locus()
        qual = self.choice(
            [
                "30",
                "30.0",
                "3e1",
                "100",
                "9.5",
                "0",
                ".",
                "NaN",
                "1e999",
                "-3",
                "5.",
                ".5",
                "1E+2",
            ]
        )
        info = self.choice(
            ["DP=10;FS=0.5;MQ=60;QD=3", ".", "XDP=5;MQ0=1", "DP=x;FS=-1;MQ=1e400", ""]
        )
        alleles = [self.choice("AAaC"), self.choice(["C", "g", "T,c", "."])]
        return self.damaged(
            [contig or "", pos, ".", *alleles, qual, "PASS", info, "GT", "0/1"], [1]
        )

    def gtf_line(self) -> str:
        (contig, start, end), gene, transcript = (
            self.interval(),
            self.choice("abcAé"),
            self.choice(["t1", "t2"]),
        )
        attributes = self.sometimes(
            0.3,
            f'gene_id "{gene}{start // 20}"; transcript_id "{transcript}";',
            f'old_gene_id "x"; gene_name "Ü b";  gene_id  "{gene}" ; gene_id "later"',
            f'gene_id ""; gene_id"x"; gene_id y; transcript_id "{transcript}"',
            f'gene_id "{gene}" extra; note "gene_id"',
            "",
        )
        feature_type = self.choice(["exon", "exon", "exon", "Exon", "gene"])
        return self.damaged(
            [
                contig or "",
                "exon",
                feature_type,
                start + 1,
                min(end, start + 40),
                ".",
                "+",
                ".",
                attributes,
            ],
            [3],
        )

    def junction_line(self) -> str:
        contig, start, _ = self.interval()
        return self.damaged(
            [
                contig or "",
                start + 1,
                start + 10 * self.randint(0, 6),
                1,
                1,
                0,
                4,
                2,
                30,
            ],
            [1, 2, 6, 7, 8],
        )

    def count_line(self) -> str:
        count = self.choice(
            [*_EDGE_CASE_NUMBERS, "-2147483648", "-2147483649", "12", "40"]
        )
        return self.choice(
            [
                f"{self.choice(['g', 'G', 'g ', '', 'é', count])}\t{count}",
                f"h\tx\t{count}\t\t",
                count,
            ]
        )


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables and return their directory."""
    generator = _EdgeCaseGenerator(seed)
    repeat = random_bases(generator, 130)
    ref_seqs = [random_bases(generator, length) for _, _, length in _STRETCHES]
    edge_case_bases = repeat + "N" * 30 + "AC" * 50 + ref_seqs[0][560:700].lower()
    ref_seqs[0] = ref_seqs[0][:300] + edge_case_bases + ref_seqs[0][700:]
    ref_seqs[2] = (
        ref_seqs[2][:500]
        + reverse_complement(mutate_bases(repeat, 65))
        + ref_seqs[2][630:]
    )
    blocks = [
        block
        for (contig, start, _), bases in zip(_STRETCHES, ref_seqs)
        for block in genome_blocks(
            contig, bases, start, generator.choice([7, 500, 3000])
        )
    ]
    alignments = [
        generator.alignment() for _ in range(1500)
    ] + generator.duplicate_pairs()
    alignments += generator.sample(alignments, 100)
    generator.shuffle(alignments)
    bed = [
        "# note",
        "track",
        "CHR1\t0\t900",
        "chr1\t5\t2500\tname",
        "chr1\t9\t1000",
        "x\t1",
        "chr1\t0\t1048600",
    ]
    bed += [
        "chr1\t0\t0",
        "other\t0\t5",
        "chr2\t0\t1148565",
        "chr2\t1\t2147483648",
        "chr2\t7\t3",
        "tiny\t0\t5",
        "chr1\t1\t2",
    ]
    sam_header = [
        "@HD\tVN:1.6",
        "@SQ\tSN:a:b\tLN:1\t",
        "@CO\tnote: é\tmore",
        "@CO",
        "@",
        "@\tx",
        "@COX\ta:b\t:c",
    ]

    def make_file_rows(
        names: list[str], make_line, count: int, header: list[str]
    ) -> list[dict]:
        return lines(
            {
                name: [*header, *(make_line() for _ in range(count * i))]
                for i, name in enumerate(names)
            }
        )

    def make_fastq_lines(num_pairs: int, num_dropped: int) -> list[str]:
        return [
            line for _ in range(num_pairs) for line in generator.fastq_pair(ref_seqs)
        ][: 8 * num_pairs - num_dropped]

    return write_tables(
        folder,
        rows_per_group=400,
        alignments=alignments,
        targets=[
            {
                "target_id": i,
                "contig": contig,
                "start_pos": generator.sometimes(0.05, start, None),
                "end_pos": end,
            }
            for i, (contig, start, end) in enumerate(
                generator.interval() for _ in range(80)
            )
        ],
        known_sites=[generator.site() for _ in range(300)],
        ref_blocks=blocks,
        dict_lines=lines({"": _DICTIONARY}),
        region_bed=lines({"": bed}),
        fastq_lines=lines(
            {
                "a.fq": make_fastq_lines(120, 0),
                "b.fq": make_fastq_lines(40, 1),
                "c.fq": make_fastq_lines(9, 4),
            }
        ),
        sam_lines=make_file_rows(
            ["Z.sam", "a.sam", "é.sam"], generator.sam_line, 200, sam_header
        ),
        vcf_lines=make_file_rows(
            ["A.vcf", "a.vcf", "b.vcf", "c.VCF"],
            generator.vcf_line,
            200,
            ["##fileformat=VCFv4.2", "#CHROM"],
        ),
        gtf_lines=make_file_rows(
            ["none.gtf", "a.gtf", "b.gtf"], generator.gtf_line, 100, ["#!comment"]
        ),
        count_lines=make_file_rows(
            ["none", "a", "b"], generator.count_line, 60, ["Geneid\tcount"]
        ),
        junction_lines=make_file_rows(
            ["none", "a", "B"], generator.junction_line, 200, []
        ),
    )
