"""Range partitioning with boundaries that stay fixed across passes over the data.

Spark's built-in range partitioning resamples its boundaries for every shuffle and doesn't expose them. With known
boundaries, a lightweight pass can precompute per-range state, and the full rows then need only one shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from strandloom.functions import derive_columns, named_columns
from strandloom.functions.lists import let
from strandloom.session import get_shuffle_partitions

MAX_SAMPLED_KEYS = 1_000_000

_SAMPLES_PER_RANGE = 100


class KeyRanges:
    """Approximately balanced ranges of the struct expression ``key``, at most one per shuffle partition.

    Boundaries come from a bounded sample. Equal keys can't be split across ranges, so end the key with a unique row id.
    """

    def __init__(self, rows: DataFrame, key: str):
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        keys = rows.select(*named_columns(border=key))
        sample_size = min(_SAMPLES_PER_RANGE * num_partitions, MAX_SAMPLED_KEYS)
        sample = keys.sample(sample_size / max(keys.count(), sample_size), seed=0)
        bucketed = derive_columns(
            sample, range_no=f"ntile({num_partitions}) OVER (ORDER BY border)"
        ).filter("range_no > 1")
        lower_bounds = bucketed.groupBy("range_no").agg(
            *named_columns(border="min(border)")
        )
        bounds_json, num_bounds = lower_bounds.selectExpr(
            "to_json(collect_list(border))", "count(*)"
        ).first()
        self.count: int = num_bounds + 1
        self._borders = F.sort_array(
            F.from_json(F.lit(bounds_json), ArrayType(keys.schema["border"].dataType))
        )

    def number(self, rows: DataFrame, /, **keys: str) -> DataFrame:
        """Add one column per keyword argument with the 0-based range index of its key, found by binary search."""
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(self.count.bit_length()))
        )
        search = f"aggregate(array({steps}), 0, (at, step) -> IF(get(_borders, at + step - 1) <= _key, at + step, at))"
        for name, key in keys.items():
            rows = derive_columns(
                rows.withColumn("_borders", self._borders),
                **{name: let(search, _key=key)},
            ).drop("_borders")
        return rows

    def partition(self, rows: DataFrame, range_col: str) -> DataFrame:
        """Repartition into one partition per range, in range order, using a column added by ``number()``."""
        return rows.repartitionById(self.count, range_col)
