"""Options shared by all per-region jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from strandloom.operators.filters import PairMode
from strandloom.operators.regions import (
    DEFAULT_COVERAGE,
    EvenRegions,
    ListedRegions,
    Regions,
    estimate_coverage,
)
from strandloom.operators.routing import route
from strandloom.options import option
from strandloom.plans.regions.planning import (
    bed_region_table,
    has_regions,
    load_regions,
    input_size_bytes,
)
from strandloom.sinks.output import Output
from strandloom.sources.inputs import Inputs


@dataclass(frozen=True)
class Routing:
    """Options that control how records are assigned to regions."""

    mode: PairMode = option(
        "what to do with mates and with pairs over two contigs", PairMode.KEEP_SPLIT
    )
    coverage: float = option(
        "read depth, which sets the number of regions of even length", DEFAULT_COVERAGE
    )
    split_by_bed: bool = option(
        "take the regions from the region BED file instead", False
    )
    coverage_from_size: bool = option(
        "estimate the coverage from the size of the input files instead", False
    )

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", PairMode(self.mode))

    def regions(self, inputs: Inputs, out: Output | None = None) -> Regions:
        """Return the job's regions, reusing those saved in ``out`` by an earlier run if present."""
        if out and has_regions(out):
            return ListedRegions(load_regions(inputs.spark, out.path))
        if self.split_by_bed:
            return ListedRegions(bed_region_table(inputs))
        coverage = (
            estimate_coverage(input_size_bytes(inputs))
            if self.coverage_from_size
            else self.coverage
        )
        return EvenRegions(inputs.contigs, coverage)

    def alignments(self, inputs: Inputs, once: bool = False) -> DataFrame:
        """Route the input alignments to regions. Set ``once`` for single-pass reads to avoid staging BAM files."""
        return route(
            inputs.alignments_once() if once else inputs.alignments,
            self.regions(inputs),
            self.mode,
        )


DEFAULT_ROUTING = Routing()
