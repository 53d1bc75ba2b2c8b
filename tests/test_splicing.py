"""Tests multi-intron alignments against true read positions and full DP matrices. All sequences are synthetic."""

import re
from itertools import pairwise
from random import Random

from strandloom.functions.extension import SpliceScores
from strandloom.operators.splicing import SplicedSearch
from strandloom.plans.align.jobs import align_transcript_reads, rna_two_pass_alignment
from strandloom.plans.region_files.analysis import rna_fastq_to_regions_and_counts
from strandloom.plans.regions.options import Routing
from strandloom.sources.fastq import parse_valid_reads
from strandloom.sources.inputs import Inputs
from tests.aligning import (
    ADAPTER,
    best_spliced_score,
    rescore_alignment,
    merge_genome_blocks,
)
from tests.comparing import collect_sorted_rows
from tests.outputs import report, text_lines
from tests.tables import (
    dictionary,
    fastq,
    genome_blocks,
    lines,
    mutate_bases,
    random_bases,
    reverse_complement,
    write_tables,
)


class Gene:
    """A synthetic gene with exons of the given sizes, separated by canonical GT-AG introns."""

    def __init__(self, seed: int, *exon_sizes: int):
        rng = Random(seed)
        self.genome = random_bases(rng, 100)
        self.positions = []
        for size in exon_sizes:
            self.positions += range(len(self.genome) + 1, len(self.genome) + size + 1)
            self.genome += f"C{random_bases(rng, size - 2)}CGT{random_bases(rng, rng.randint(60, 900))}AG"
        self.transcript = "".join(self.genome[pos - 1] for pos in self.positions)
        self.introns = [
            (last + 1, first - 1)
            for last, first in pairwise(self.positions)
            if first > last + 1
        ]

    def tables(self, folder, reads, given=(), **extra_tables) -> str:
        junctions = [f"chr1\t{start}\t{end}\t1\t1\t0\t5\t0\t30" for start, end in given]
        line_tables = {
            "fastq_lines": lines({"a.fq": fastq(*reads)}),
            "junction_lines": lines({"a.tab": junctions}),
        }
        return write_tables(
            folder / "in",
            ref_blocks=genome_blocks("chr1", self.genome),
            **line_tables,
            **extra_tables,
        )


def get_aligned_positions(read) -> list[int]:
    pos, positions = read.pos, []
    for size, op in re.findall(r"(\d+)([MDN])", read.cigar or ""):
        positions += range(pos, pos + int(size)) if op == "M" else []
        pos += int(size)
    return positions


def test_aligns_reads_across_multiple_known_and_novel_junctions(spark, tmp_path):
    gene = Gene(1, 200, 45, 30, 12, 9, 15, 60, 25, 25, 180)
    starts = range(0, len(gene.transcript) - 150, 3)
    seqs = {
        pos: mutate_bases(
            gene.transcript[pos : pos + 150], *[pos * 7 % 150] * (pos % 2)
        )
        for pos in starts
    }
    reads = [
        (str(pos), reverse_complement(seq) if pos % 4 < 2 else seq)
        for pos, seq in seqs.items()
    ]
    # Supply known junctions only for the three exons that are too short to contain a seed match.
    tables = gene.tables(tmp_path, reads, given=gene.introns[2:6])
    aligned = rna_two_pass_alignment(
        spark, tables, f"{tmp_path}/out", single_end=True
    ).collect()
    junctions = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/junctions"),
        "start_pos",
        "end_pos",
        "is_new",
    )
    assert junctions == [
        (*intron, not 2 <= index < 6) for index, intron in enumerate(gene.introns)
    ]
    for read in aligned:
        true_positions = gene.positions[int(read.read_name) :][:150]
        if (
            true_positions[7] - true_positions[0]
            == true_positions[-1] - true_positions[-8]
            == 7
        ):
            assert (
                get_aligned_positions(read) == true_positions
                and read.mismatches == int(read.read_name) % 2
            )
        else:
            assert set(get_aligned_positions(read)) >= set(true_positions[7:-7])
    assert max(read.cigar.count("N") for read in aligned) >= 6


def test_scores_match_full_dp_matrix_over_all_possible_introns(spark, tmp_path):
    rng = Random(7)
    scores = SpliceScores(min_aligned=0)
    exons, genome, introns = (
        [random_bases(rng, size) for size in (70, 55, 30, 64, 48, 80)],
        "",
        [],
    )
    for exon, (left_motif, right_motif) in zip(
        exons, [("GT", "AG"), ("CT", "AC"), ("AA", "TT")] * 2
    ):
        intron, genome = (
            left_motif + random_bases(rng, rng.randint(30, 80)) + right_motif,
            genome + exon,
        )
        introns.append((len(genome) + 1, len(genome) + len(intron)))
        genome += intron

    def mutate_exon(exon: str) -> str:
        """Randomly mutate the middle of an exon, preserving an anchor at each end."""
        variants = [
            exon,
            mutate_bases(exon, 23),
            exon[:22] + exon[25:],
            exon[:23] + "NN" + exon[23:],
        ]
        return rng.choice(variants) if len(exon) > 45 else exon

    seqs = []
    for read_index in range(30):
        exon_indices = sorted(rng.sample(range(len(exons)), read_index % 3 + 2))
        seq = (
            "".join(mutate_exon(exons[i]) for i in exon_indices)
            + ADAPTER[: read_index % 4 * 7]
        )
        seqs.append(reverse_complement(seq) if read_index % 2 else seq)
    seqs += [exons[2][-size:] + exons[3] + exons[4][:size] for size in (8, 12, 19)]
    reads = lines({"a.fq": fastq(*(("r", seq) for seq in seqs))})
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, ref_blocks=genome_blocks("chr1", genome), fastq_lines=reads
        ),
    )
    known_junctions = spark.createDataFrame(
        [("chr1", *intron, False) for intron in introns[2:4]]
    )
    search = SplicedSearch(parse_valid_reads(inputs.fastq), inputs.genome, scores)
    aligned = search.place(
        known_junctions.toDF("contig", "start_pos", "end_pos", "is_new")
    ).collect()
    for read in aligned:
        strands = (read.seq, reverse_complement(read.seq))
        assert read.score == max(
            best_spliced_score(strand, genome, introns[2:4], scores)
            for strand in strands
        ), read
    assert len(aligned) == len(seqs) and {
        read.cigar.count("N") for read in aligned
    } == {1, 2, 3}


def test_handles_poly_a_tails_gaps_and_multimapping_reads(spark, tmp_path):
    gene = Gene(2, 120, 70, 90)
    seq, (intron1_len, intron2_len) = gene.transcript, (
        end - start + 1 for start, end in gene.introns
    )
    gene.genome += 2 * (repeat := random_bases(Random(3), 150))
    reads = {
        "tail": (seq[150:] + "A" * 60, f"40M{intron2_len}N90M60S"),
        "head": ("T" * 60 + reverse_complement(seq[150:]), f"40M{intron2_len}N90M60S"),
        "skipped_exon": (
            seq[60:120] + seq[190:250],
            f"60M{intron1_len + 70 + intron2_len}N60M",
        ),
        "gaps": (
            seq[:50] + seq[52:230] + "NNN" + seq[230:],
            rf"\d+M2D\d+M{intron1_len}N70M{intron2_len}N40M3I50M",
        ),
        "foreign_half": (seq[:60] + random_bases(Random(4), 60), ""),
        "two_places": (repeat, ""),
    }
    tables = gene.tables(tmp_path, [(name, seq) for name, (seq, _) in reads.items()])
    for read in rna_two_pass_alignment(spark, tables, single_end=True).collect():
        assert re.fullmatch(reads[read.read_name][1], read.cigar or ""), read


def test_aligns_full_transcript_without_growing_junction_flanks(spark, tmp_path):
    gene = Gene(5, *[150] * 40)
    inputs = Inputs(
        spark,
        gene.tables(
            tmp_path,
            [("whole", gene.transcript), ("short", gene.transcript[4000:4300])],
        ),
    )
    known_junctions = spark.createDataFrame(
        [("chr1", *intron, False) for intron in gene.introns]
    )
    known_junctions = known_junctions.toDF("contig", "start_pos", "end_pos", "is_new")
    search = SplicedSearch(parse_valid_reads(inputs.fastq), inputs.genome)
    assert collect_sorted_rows(
        search.gates(known_junctions).selectExpr("length(before || behind)").distinct()
    ) == [(16,)]
    whole, short = search.place(known_junctions).orderBy("read_no").collect()
    assert (
        get_aligned_positions(whole) == gene.positions
        and get_aligned_positions(short) == gene.positions[4000:4300]
    )
    limited_search = SplicedSearch(
        parse_valid_reads(inputs.fastq), inputs.genome, SpliceScores(max_introns=2000)
    )
    assert collect_sorted_rows(
        limited_search.place(known_junctions), "read_no", "cigar"
    ) == [(0, None), (1, short.cigar)]


def test_read_spanning_three_exons_is_counted_for_its_gene(spark, tmp_path):
    gene = Gene(6, 100, 40, 100)
    exon_starts = {"middle": gene.positions[110], "in_intron": gene.introns[0][0] + 20}
    exons = [
        f'chr1\t.\texon\t{pos}\t{pos + 9}\t.\t+\t.\tgene_id "{name}";'
        for name, pos in exon_starts.items()
    ]
    annotation = {
        "gtf_lines": lines({"g": exons}),
        "dict_lines": dictionary(chr1=10**9),
    }
    tables = gene.tables(tmp_path, [("r", gene.transcript[70:170])], **annotation)
    result = rna_fastq_to_regions_and_counts(
        spark, tables, f"{tmp_path}/out", routing=Routing("single_end")
    )
    intron1_len, intron2_len = (end - start + 1 for start, end in gene.introns)
    assert collect_sorted_rows(result, "pos", "cigar", "gene_id") == [
        (171, f"30M{intron1_len}N40M{intron2_len}N30M", "middle")
    ]
    assert text_lines(tmp_path / "out/genes/counts") == ["in_intron\t0", "middle\t1"]


def test_aligns_sample_transcript_reads(spark, data_dir, tmp_path):
    tables = str(data_dir / "sf0.01")
    scores = SpliceScores()
    align_transcript_reads(spark, tables, f"{tmp_path}/out")
    records = spark.read.parquet(f"{tmp_path}/out/records").collect()
    ref_segments = merge_genome_blocks(tables)
    for record in (record for record in records if record.contig):
        intron_costs = (
            rescore_alignment(record, ref_segments, scores).score - record.score
        )
        introns = record.cigar.count("N")
        assert (
            introns * scores.known_intron
            <= intron_costs
            <= introns * scores.other_intron
            or "D" in record.cigar
        )
    counters = report(tmp_path / "out")
    assert counters["mapped"] > 0.9 * len(records) and counters["multi_intron"] > 20
