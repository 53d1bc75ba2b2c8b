"""Options for stopping and resuming the region pipeline."""

from dataclasses import dataclass

from strandloom.options import option
from strandloom.sinks.output import Output
from strandloom.sources.inputs import Inputs


@dataclass(frozen=True)
class RunLimits:
    """Limits on a single run. Each wave (batch of regions) rescans the input but is durable once it completes."""

    resume: bool = option("carry on in the output folder of a stopped run", False)
    waves: int = option("publish the regions in this many steps", 1)
    stop_after_waves: int | None = option(
        "stop after this many steps, leaving the rest to a resumed run"
    )
    bam: bool = option(
        "finish by delivering each region as one indexed BAM file as well", False
    )

    def __post_init__(self) -> None:
        if self.waves < 1 or (self.stop_after_waves or 0) < 0:
            raise ValueError(
                "waves must be at least 1, and stop_after_waves at least 0"
            )

    def open(self, inputs: Inputs, output: str | None, **settings: object) -> Output:
        """Create or reopen the output directory. The inputs and ``settings`` must match those of the first run."""
        out = (Output.open if self.resume else Output.create)(inputs.spark, output)
        out.insist_on(inputs=inputs.paths, **settings)
        return out
