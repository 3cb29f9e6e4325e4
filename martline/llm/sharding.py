"""Equal-sized sharding along a Hilbert curve over several metadata columns, using only Spark SQL.

Rows that are adjacent on the curve are close in every column. Each shard, and each file within it, therefore covers a
narrow range of values, so a reader that filters on any of the columns can skip most files using their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.concurrency import run_concurrently
from martline.llm.steps import Step, write_persistent_step, temporary_steps
from martline.operators.ordered import sum_before, with_running_aggregates
from martline.operators.slices import Ordering, sample_slice_boundaries


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    size: Column | str,
    shards: int,
    ties: Sequence[str],
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and ``slot``, the row's consecutive position within its shard.

    Each of the ``dimensions`` is quantised into ``2 ** bits`` equal-frequency buckets. Rows are sorted by curve index,
    then by the tie-breaker columns ``ties``, and split into ranges of equal total ``size``. A row is assigned to the
    range containing its midpoint, so no shard deviates from the target size by more than the largest row. With a size
    of 1, shard row counts differ by at most 1.

    Nulls sort first in every column, and a null or negative size counts as 0. Rows that tie on all sort keys get
    consecutive positions in undefined order, and a frequent value can span shards. Other columns are preserved
    regardless of name or length, except that existing columns with the three output names are replaced. Empty input
    produces empty output.
    """
    if shards < 1 or bits < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            "There must be at least one shard, and from 1 to 63 bits in all dimensions together"
        )
    size = F.greatest(
        F.lit(0), (F.col(size) if isinstance(size, str) else size).cast("bigint")
    )
    row_count, total_size = rows.select(F.count("*"), F.zeroifnull(F.sum(size))).first()
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    tie_columns = [f"tie_{i}" for i in range(len(ties))]
    sum_exprs = {"rows_before": F.lit(1).cast("bigint"), "size_before": F.col("size")}
    twice_midpoint = "CAST(size_before AS decimal(20)) * 2 + size"
    shard = F.expr(
        f"CAST(least(({twice_midpoint}) * {shards} div {2 * max(1, total_size)}, {shards - 1}) AS int)"
    )

    with temporary_steps(rows.sparkSession) as step:
        quantisers = (
            partial(_cell, rows, column, row_count, bits, step) for column in dimensions
        )
        # Pack the input columns into a struct to avoid name collisions with the working columns.
        packed_df = rows.select(
            F.struct("*"),
            size,
            *run_concurrently(rows.sparkSession, *quantisers),
            *ties,
        )
        indexed = step(
            with_hilbert_index(
                packed_df.toDF("row", "size", *axes, *tie_columns),
                axes,
                bits,
                "curve_index",
            )
        )
        cumulative_df = _with_prefix_sums(
            indexed.rows, ["curve_index", *tie_columns], row_count, sum_exprs
        )
        sharded_df = write_persistent_step(
            cumulative_df.select(
                "row", "curve_index", shard.alias("shard"), "rows_before"
            )
        ).rows
    offsets_df = sharded_df.groupBy("shard").agg(F.min("rows_before").alias("first"))
    new_fields = {
        "curve_index": F.col("curve_index"),
        "shard": F.col("shard"),
        "slot": F.expr("rows_before - first"),
    }
    output_row = reduce(
        lambda acc, field: acc.withField(*field), new_fields.items(), F.col("row")
    )
    return (
        sharded_df.join(F.broadcast(offsets_df), "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str, files: int) -> None:
    """Write ``assign_shards`` output partitioned by shard, in about ``files`` files of contiguous curve ranges."""
    sorted_df = sharded_df.repartitionByRange(
        files, "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def with_hilbert_index(
    rows: DataFrame, axes: Sequence[str], bits: int, output_column: str
) -> DataFrame:
    """Replace the coordinate columns ``axes`` with their Hilbert curve index.

    Follows Skilling, "Programming the Hilbert curve" (2004). Each step is a separate projection, because a single
    nested expression would double in size at every step. Spark builds that expression when tracing a join key, so
    write the result before joining on it.
    """
    first_axis, *other_axes = axes
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        rows = rows.withColumn(
            first_axis,
            F.expr(f"{first_axis} ^ getbit({first_axis}, {bit}) * {low_mask}L"),
        )
        for axis in other_axes:
            is_set = f"getbit({axis}, {bit}) = 1"
            diff_bits = f"({first_axis} ^ {axis}) & {low_mask}L"
            reflected = F.expr(f"{first_axis} ^ if({is_set}, {low_mask}L, {diff_bits})")
            rows = rows.withColumns(
                {
                    first_axis: reflected,
                    axis: F.expr(f"{axis} ^ if({is_set}, 0L, {diff_bits})"),
                }
            )

    # Interleaving the bits of the axes gives the Gray code of the index.
    axis_bits = [(axis, bit) for bit in range(bits) for axis in reversed(axes)]
    gray_code = " | ".join(
        f"getbit({axis}, {bit}) * {1 << position}L"
        for position, (axis, bit) in enumerate(axis_bits)
    )
    rows = rows.withColumn(output_column, F.expr(gray_code))
    for power in range((len(axis_bits) - 1).bit_length()):
        rows = rows.withColumn(
            output_column,
            F.col(output_column).bitwiseXOR(F.shiftright(output_column, 1 << power)),
        )
    return rows.drop(*axes)


def _with_prefix_sums(
    rows: DataFrame,
    order_by: Sequence[str],
    row_count: int,
    sum_exprs: dict[str, Column],
) -> DataFrame:
    """Add global exclusive prefix sums. The source partition id breaks ties so that tied rows can span slices."""
    rows = rows.withColumn("_origin", F.spark_partition_id())
    order_by = [*order_by, "_origin"]
    ordering = Ordering(
        [],
        order_by,
        F.lit(True),
        sample_slice_boundaries(rows, row_count, F.struct(*order_by)),
    )
    return with_running_aggregates(
        rows, ordering, **{name: sum_before(expr) for name, expr in sum_exprs.items()}
    )


def _cell(
    rows: DataFrame, column: str, row_count: int, bits: int, step: Step
) -> Column:
    """Map each value to a quantile bucket by its midrank. Only each bucket's minimum is collected to the driver."""
    counts = step(
        rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    )
    ranked_df = _with_prefix_sums(
        counts.rows, ["value"], counts.count, {"before": F.col("n")}
    )
    bucket = F.expr(
        f"(CAST(before AS decimal(20)) * 2 + n) * {1 << bits} div {2 * max(1, row_count)}"
    )
    lower_bounds = (
        ranked_df.filter("value IS NOT NULL")
        .groupBy(bucket)
        .agg(F.min("value").cast("string"))
        .collect()
    )
    value = F.col(column)
    value_type = counts.schema["value"].dataType

    def build_binary_search(bounds: Sequence[tuple[int, str]]) -> Column:
        if len(bounds) <= 1:
            return F.lit(bounds[0][0] if bounds else 0)
        lower = bounds[: len(bounds) // 2]
        upper = bounds[len(bounds) // 2 :]
        return F.when(
            value >= F.lit(upper[0][1]).cast(value_type), build_binary_search(upper)
        ).otherwise(build_binary_search(lower))

    return (
        F.when(value.isNull(), 0)
        .otherwise(build_binary_search(sorted(lower_bounds)))
        .cast("bigint")
    )
