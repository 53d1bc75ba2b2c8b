"""Train the PII candidate classifier and calibrate its thresholds."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame

from strandloom.functions.lists import let
from strandloom.llm.pii.boosting import Leaf, Split, Tree, fit_trees, fit_platt_scaling
from strandloom.llm.pii.features import FEATURE_ARRAY
from strandloom.llm.pii.patterns import CANDIDATES, KINDS, bind_text
from strandloom.llm.tables import bounded_sample

_HOLDOUT_SHARE = 3


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble with Platt scaling parameters and a log-odds acceptance threshold for each PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: list[float]

    def accepts(self) -> str:
        """Build a SQL predicate that is true when the candidate ``hit`` is classified as PII."""
        margin = " + ".join(tree.sql("features") for tree in self.trees)
        threshold = f"array({', '.join(f'double({str(value)!r})' for value in self.thresholds)})[hit.kind]"
        return let(
            f"{self.slope!r}D * ({margin}) + {self.intercept!r}D >= {threshold}",
            features=FEATURE_ARRAY,
        )

    def to_json(self) -> str:
        """Serialise the model to JSON so it can be reused without retraining."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "SpanModel":
        """Deserialise a model written by ``to_json``."""

        def decode_object(fields: dict) -> Tree | SpanModel:
            return (
                cls if "trees" in fields else Split if "feature" in fields else Leaf
            )(**fields)

        return json.loads(text, object_hook=decode_object)


def _select_threshold(
    log_odds: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest non-negative log-odds threshold meeting ``min_precision`` on held-out data, or infinity."""
    for threshold in [0.0, *np.unique(log_odds[log_odds > 0]).tolist()]:
        accepted_labels = labels[log_odds >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return threshold
    return np.inf


def fit_span_model(
    examples: DataFrame,
    min_precision: float = 0.95,
    max_candidates: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 4,
) -> SpanModel:
    """Train a model on rows with ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if its offsets and kind match a true span. Candidates covering only part of a span are
    harmless and are excluded. At most ``max_candidates`` are collected to the driver. Candidates from a third of the
    texts are held out to calibrate the scores and select each kind's threshold for ``min_precision``. If a kind
    never reaches that precision on the holdout set, none of its candidates are accepted.
    """
    hits_df = examples.selectExpr(
        "xxhash64(text) AS example",
        "spans",
        f"explode({bind_text(CANDIDATES, 'text')}) AS hit",
    )
    kind = f"array{KINDS!r}[hit.kind]"
    is_exact_match = f"exists(spans, span -> span.kind = {kind} AND span.start = hit.start AND span.end = hit.end)"
    is_subspan = "span.start <= hit.start AND hit.end <= span.end AND length(hit.value) < span.end - span.start"
    eligible_df = hits_df.filter(f"exists(spans, span -> {is_subspan}) IS NOT TRUE")
    sample_df = bounded_sample(eligible_df, "example, hit", max_candidates).selectExpr(
        FEATURE_ARRAY,
        f"coalesce({is_exact_match}, false)",
        f"pmod(example, {_HOLDOUT_SHARE}) = 0",
    )
    rows = sample_df.collect()
    if len({is_held_out for _, _, is_held_out in rows}) < 2:
        raise ValueError("the examples hold too few candidates to learn from")
    features, labels, holdout_mask = map(np.array, zip(*rows))
    trees = fit_trees(
        features[~holdout_mask], labels[~holdout_mask], num_trees, max_depth
    )

    features, labels = features[holdout_mask], labels[holdout_mask]
    margins = sum(tree.margins(features) for tree in trees)
    slope, intercept = fit_platt_scaling(margins, labels)
    log_odds = slope * margins + intercept
    kind_masks = (features[:, kind_id] == 1 for kind_id in range(len(KINDS)))
    return SpanModel(
        trees,
        slope,
        intercept,
        [
            _select_threshold(log_odds[mask], labels[mask], min_precision)
            for mask in kind_masks
        ],
    )
