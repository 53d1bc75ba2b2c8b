"""Options for indexing a genome and selecting a built-in aligner."""

from dataclasses import dataclass
from enum import StrEnum

from strandloom.functions.extension import Scores
from strandloom.functions.fitting import Scoring
from strandloom.operators.aligners import (
    Aligner,
    BuiltInAligner,
    LocalAligner,
    PairAligner,
)
from strandloom.operators.genome_index import SEED_LENGTH, GenomeIndex
from strandloom.options import option
from strandloom.sinks.output import Output
from strandloom.sources.inputs import Inputs


@dataclass(frozen=True)
class IndexingOptions:
    """Layout options for a new genome index."""

    seed_length: int = option(
        "an odd number; no shorter match can be found", SEED_LENGTH
    )
    buckets: int | None = option(
        "the tasks that can search the index at once; the shuffle width if not given"
    )

    def save(self, inputs: Inputs, folder: str) -> GenomeIndex:
        """Index the input genome and save the index to a new directory."""
        return GenomeIndex.save(inputs.genome, folder, self.seed_length, self.buckets)


class AlignmentMethod(StrEnum):
    """Built-in DNA alignment methods: end-to-end, local, or pair-aware local."""

    WHOLE = "whole"
    LOCAL = "local"
    PAIRS = "pairs"

    def aligner(
        self, inputs: Inputs, out: Output, scoring: Scoring, scores: Scores
    ) -> Aligner:
        """Create an aligner for the input genome. ``WHOLE`` uses ``scoring``; the other methods use ``scores``."""
        match self:
            case AlignmentMethod.WHOLE:
                return BuiltInAligner(inputs.aligner_genome, scoring)
            case AlignmentMethod.LOCAL:
                return LocalAligner(inputs.aligner_genome, scores)
            case AlignmentMethod.PAIRS:
                return PairAligner(inputs.aligner_genome, scores, out=out)
