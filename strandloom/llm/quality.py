"""Document quality rules with a statistical bound on the false rejection rate, implemented in Spark SQL.

Labelled documents are split into a small tuning set and a holdout set. The tuning set determines a cutoff for each
rule. A sequence of increasingly strict steps interpolates from "reject nothing" to these cutoffs, and each step is
evaluated per stratum on the holdout set with an exact binomial test. Each stratum uses the strictest step that
passes. The steps are nested, so fixed-sequence testing needs no multiple-testing correction; a Bonferroni correction
is applied across strata. This is the "Learn then Test" framework (Angelopoulos et al., 2021).
"""

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import broadcast_if_small
from strandloom.functions import derive_columns, derive_columns_once, named_columns
from strandloom.functions.lists import let
from strandloom.llm.tables import CONTENT_HASH, nest_rows, filter_by_keys, unnest_rows
from strandloom.storage import stage, staged_result

# Thresholds for the fixed rules, which apply regardless of the labels.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Signals for the calibrated rules. Each is a ratio between 0 and 1, where higher values suggest lower quality.
SIGNALS = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "non_letters": "n_non_letters / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_passages": "n_repeat_words / n_words",
    "stutter": "n_stutters / n_words",
}

_GRID_SIZE = 200
_STEPS = 20
_TUNING_SHARE = 4


@dataclass(frozen=True)
class Guarantee:
    """A per-stratum bound on the false rejection rate. With probability ``confidence``, the calibrated rules reject,
    in every stratum, at most a fraction ``false_rejections`` of the good documents that pass the fixed rules.

    Each stratum is tested only on its own holdout data. If that has no good documents, or too few for any test to
    pass, only the fixed rules apply to the stratum.
    """

    false_rejections: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the words covered by repeated windows, sorting the windows to find duplicates."""
    window = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW))
    is_duplicate = "one.text IN (get(ordered, i - 1).text, get(ordered, i + 1).text)"
    span_length = f"least({REPEAT_WINDOW}, get(starts, i + 1) - start)"
    covered_words = let(
        f"aggregate(transform(starts, (start, i) -> {span_length}), 0, (total, more) -> total + more)",
        ordered="sort_array(transform(windows, (text, start) -> struct(text, start)))",
        starts=f"sort_array(filter(ordered, (one, i) -> {is_duplicate}).start)",
    )
    count_expr = let(
        f"IF(size(array_distinct(windows)) = size(windows), 0, {covered_words})",
        windows=f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), i -> concat_ws(' ', {window}))",
    )
    return f"IF(size(words) > {REPEAT_WINDOW}, {count_expr}, 0)"


def compute_text_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    """Compute per-document text metrics and flag fixed-rule failures as ``base_failed``, without a shuffle."""
    texts = docs.selectExpr(
        "doc_id", f"string({stratum}) AS stratum", "coalesce(text, '') AS text"
    )
    tokenized = derive_columns_once(
        texts,
        words=r"regexp_extract_all(text, r'\S+', 0)",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^\p{L}\s\p{M}]')",
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i + 1)))",
    }
    metric_columns = (
        f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items()
    )
    metrics = tokenized.selectExpr(
        "doc_id", "stratum", f"{CONTENT_HASH} AS content", *metric_columns
    )
    return derive_columns(
        metrics,
        base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    )


def _tuned_cutoffs(tuning_set: DataFrame) -> dict[str, float]:
    """Return, per rule, the midpoint of the cutoff range that maximises bad minus good documents rejected.

    The gain is reduced by two standard deviations of sampling noise, so an uninformative rule gets no cutoff.
    """
    signals = ", ".join(
        f"'{rule}', ceil({_GRID_SIZE} * {signal})" for rule, signal in SIGNALS.items()
    )
    histogram = (
        tuning_set.selectExpr(
            "is_good", f"stack({len(SIGNALS)}, {signals}) AS (rule, cell)"
        )
        .groupBy("rule", "cell")
        .agg(*named_columns(net="sum(IF(is_good, -1, 1))", members="count(*)"))
    )
    window = "OVER (PARTITION BY rule ORDER BY cell DESC)"
    candidates = histogram.selectExpr(
        "rule",
        f"sum(net) {window} - 2 * sqrt(sum(members) {window}) AS gain",
        f"(cell - 1 + lead(cell, 1, 0) {window}) / {2 * _GRID_SIZE} AS cutoff",
    )
    best = (
        candidates.filter("gain > 0 AND cutoff >= 0")
        .groupBy("rule")
        .agg(F.expr("max(struct(gain, cutoff)).cutoff"))
    )
    return dict(best.collect())


def _first_rejecting_step(cutoffs: dict[str, float]) -> str:
    """Build SQL for the first step that rejects a document.

    Step ``s`` sets each rule's cutoff ``(1 - s / steps) ** 2`` of the way from its tuned value to 1.
    """
    excesses = (
        f"({SIGNALS[rule]} - {cutoff}D) / {1 - cutoff}D"
        for rule, cutoff in cutoffs.items()
    )
    steps = (
        f"IF({excess} > 0, floor({_STEPS} * (1 - sqrt({excess}))), NULL)"
        for excess in excesses
    )
    return f"1 + least({', '.join(['NULL', str(_STEPS), *steps])})"


def log_binomial_tail(failures: str, trials: str, rate: float) -> str:
    """Build SQL for the exact binomial log-CDF (at most ``failures`` in ``trials``), summed term by term."""
    log_term = f"so_far.term + ln(({trials} - i + 1) / i * {rate / (1 - rate)}D)"
    log_sum = f"greatest(so_far.total, {log_term}) + log1p(exp(-abs(so_far.total - ({log_term}))))"
    log_p0 = f"{trials} * {log(1 - rate)}D"
    return f"""aggregate(slice(sequence(0, {failures}), 2, {failures}), struct({log_p0} AS term, {log_p0} AS total),
        (so_far, i) -> struct({log_term} AS term, {log_sum} AS total)).total"""


def _find_certified_steps(good_holdout: DataFrame, guarantee: Guarantee) -> DataFrame:
    """Return each tested stratum's ``name`` and its strictest passing step as ``certified``, or 0 if none passes.

    Strata too small to pass even with zero rejections are skipped and excluded from the Bonferroni correction.
    """
    rate = guarantee.false_rejections
    alpha = 1 - guarantee.confidence
    rejection_counts = ", ".join(
        f"int(count_if(step <= {step}))" for step in range(1, _STEPS + 1)
    )
    strata = good_holdout.groupBy(*named_columns(name="stratum")).agg(
        *named_columns(trials="count(*)", rejected=f"array({rejection_counts})")
    )
    eligible_strata = stage(
        strata.filter(f"trials >= {ceil(log(alpha) / log(1 - rate))}"), "rejections"
    )
    log_p_value = log_binomial_tail("failures", "trials", rate)
    passes_test = f"failures <= {rate}D * trials AND {log_p_value} <= {log(alpha / max(eligible_strata.count(), 1))}D"
    return eligible_strata.selectExpr(
        "name", f"size(filter(rejected, failures -> {passes_test})) AS certified"
    )


@staged_result
def judge_quality(
    docs: DataFrame, labels: DataFrame, guarantee: Guarantee = Guarantee()
) -> DataFrame:
    """Return each row's ``doc_id``, ``content`` hash, metrics, ``base_failed`` and ``kept``, calibrated on ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (1 means good); null labels are ignored. Duplicate texts count as one
    labelled document, which is good if any copy is. Null text is treated as empty and fails the fixed rules. Null
    is a valid stratum, and rows with null or duplicate ids are each evaluated on their own text.

    A ratio exactly at the cutoff passes, for both fixed and calibrated rules. Each text is processed by one task,
    using memory proportional to its length. Other columns are not read, and empty input produces empty output.
    """
    metrics = stage(compute_text_metrics(docs, guarantee.stratum), "measures")
    valid_labels = labels.filter("quality IS NOT NULL").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    labelled = metrics.filter("NOT base_failed").join(valid_labels, "doc_id")
    labelled = labelled.groupBy(*metrics.drop("doc_id").columns).agg(
        *named_columns(is_good="max(is_good)")
    )
    labelled = stage(
        derive_columns(labelled, tunes=f"pmod(content, {_TUNING_SHARE}) = 0"),
        "labelled",
    )

    step_expr = _first_rejecting_step(_tuned_cutoffs(labelled.filter("tunes")))
    holdout = derive_columns(labelled.filter("is_good AND NOT tunes"), step=step_expr)
    certified_steps = broadcast_if_small(
        stage(_find_certified_steps(holdout, guarantee), "steps")
    )
    joined = metrics.join(certified_steps, F.expr("stratum <=> name"), "left")
    keep_condition = f"IF(base_failed, false, {step_expr} > coalesce(certified, 0))"
    return derive_columns(joined, kept=keep_condition).drop("name", "certified")


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, guarantee: Guarantee = Guarantee()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all their columns.

    The join key is id, stratum and content hash, so rows with null or duplicate ids still match their own result.
    """
    join_keys = {
        "doc_id": "doc_id",
        "stratum": f"string({guarantee.stratum})",
        "content": CONTENT_HASH,
    }
    rejected = judge_quality(docs, labels, guarantee).filter("NOT kept")
    return unnest_rows(
        filter_by_keys(
            nest_rows(docs, **join_keys), rejected, list(join_keys), "left_anti"
        )
    )
