"""Window functions that never put a whole group in one task.

``Window.partitionBy(customer)`` sends all of a walk-in account's sales to a single task, and a
window without a partition does that to the whole table. Here a group that is larger than a task's
fair share is cut into consecutive slices at sampled quantiles of its order. The window runs inside
each slice, and a one-row summary per slice carries the result across the cuts. The sample only
balances the work: results are exact wherever the cuts fall.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillwatch.functions.numbers import as_column
from tillwatch.scratch import materialize
from tillwatch.session import get_shuffle_partitions

_SLICES_PER_TASK = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function in the four parts that evaluating it slice by slice takes."""

    within: Callable[[WindowSpec], Column]
    """The function over the rows of one slice."""
    summary: Callable[[Column], Column]
    """An aggregate that sums up a slice, given its rows' position in the order."""
    across: Callable[[Column, WindowSpec], Column]
    """What a slice needs to know of the summaries of its group's other slices."""
    combine: Callable[[Column, Column], Column]
    """The result, from ``within`` and from ``across``, which is null in a group that is whole."""


def _frame_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """The sum of a non-null value through the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_frame_through_current(window)),
        summary=lambda position: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _frame_before_current(window)
        ),
        combine=lambda within, across: within + coalesce(across, lit(0)),
    )


def row_number() -> SlicedWindowFunction:
    return running_sum(lit(1))


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """The sum over the row's whole group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda position: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda within, across: coalesce(across, within),
    )


def running_max(
    value: Column | str, including_own: bool = True
) -> SlicedWindowFunction:
    """The greatest non-null value through the current row, or before it."""
    frame = _frame_through_current if including_own else _frame_before_current
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(frame(window)),
        summary=lambda position: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            _frame_before_current(window)
        ),
        combine=greatest,
    )


def lag_value(value: Column | str) -> SlicedWindowFunction:
    """The value in the row before; null in a group's first row."""
    return _offset_window_function(value, lag, max_by)


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """The value in the row after; null in a group's last row."""
    return _offset_window_function(value, lead, min_by)


def _offset_window_function(
    value: Column | str, shift: Callable[..., Column], at_edge: Callable[..., Column]
) -> SlicedWindowFunction:
    # The struct tells a neighbour whose value is null from no neighbour at all.
    boxed = F.struct(as_column(value).alias("value"))
    return SlicedWindowFunction(
        within=lambda window: shift(boxed).over(window),
        summary=lambda position: at_edge(boxed, position),
        across=lambda summary, window: shift(summary).over(window),
        combine=lambda within, across: coalesce(within, across)["value"],
    )


def _struct_array_literal(rows: list[list[str | None]], struct: StructType) -> Column:
    """An array of structs, from their fields as text, that the optimizer folds into one literal.

    It goes to the JVM as a single piece of SQL, in hexadecimal so that nothing needs escaping.
    """

    def field(text: str | None) -> str:
        return "NULL" if text is None else f"CAST(X'{text.encode().hex()}' AS STRING)"

    items = ",".join(f"STRUCT({','.join(map(field, row))})" for row in rows)
    return expr(f"ARRAY({items})").cast(ArrayType(struct))


class OrderedGroups:
    """Rows grouped ``by`` some columns (or none) and sorted ascending by ``order``.

    Rows that tie on ``order`` stay in one slice, so end it with a column that tells them apart.
    Columns too large to sample can be given as ``ties``, which only sort within a slice.
    The input is read several times and is therefore computed once into scratch, unless ``stored``
    says that it is a plain scan already. A rough ``size``, if known, spares counting it.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        stored: bool = False,
        ties: Sequence[str] = (),
        size: int | None = None,
    ):
        self._rows = rows if stored else materialize(rows)
        self._size = size
        self._by = list(by)
        self._order = list(order)
        self._sorting = [*order, *ties]
        self._group = xxhash64(lit(0), *by)
        self._position = F.struct(self._group.alias("_group"), *order)

    def scan(self, **scans: SlicedWindowFunction) -> DataFrame:
        """The rows with a column added or replaced for each keyword."""
        cuts = self._sample_cuts()
        if not cuts:
            window = Window.partitionBy(*self._by).orderBy(*self._sorting)
            return self._rows.withColumns(
                {
                    name: s.combine(s.within(window), lit(None))
                    for name, s in scans.items()
                }
            )

        is_cut = self._group.isin(sorted({cut.group for cut in cuts}))
        sliced = self._slice(cuts, is_cut)
        # At most two rows per cut, so _MAX_SLICES bounds the broadcast.
        carried = broadcast(self._carry(sliced.filter(is_cut), scans))
        own_slice = when(is_cut, F.struct(*self._by, "_slice"))
        window = Window.partitionBy(*self._by, "_slice").orderBy(*self._sorting)
        return (
            sliced.withColumns({name: s.within(window) for name, s in scans.items()})
            .join(carried, own_slice == col("_carried_to"), "left")
            .withColumns(
                {n: s.combine(col(n), col(f"_across.{n}")) for n, s in scans.items()}
            )
            .drop("_position", "_slice", "_carried_to", "_across")
        )

    def _sample_cuts(self) -> list[Row]:
        """Evenly spaced positions inside the groups that fill more than one slice, in order."""
        tasks = get_shuffle_partitions(self._rows.sparkSession)
        wanted = min(tasks * _SLICES_PER_TASK, _MAX_SLICES) * _SAMPLES_PER_SLICE
        as_text = (col("at")[name].cast("string") for name in ("_group", *self._order))
        size = self._rows.count() if self._size is None else self._size
        sample = (
            self._rows.sample(wanted / max(size, wanted), seed=0)
            .select(self._position.alias("at"))
            .orderBy("at")
            .limit(2 * wanted)
            .select(col("at._group").alias("group"), array(*as_text).alias("position"))
            .collect()
        )
        sampled = Counter(row.group for row in sample)
        spaced = sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        return [row for row in spaced if sampled[row.group] > _SAMPLES_PER_SLICE]

    def _slice(self, cuts: list[Row], is_cut: Column) -> DataFrame:
        """Add ``_slice``: in a cut group, the number of cuts up to the row, found by bisection."""
        position_type = (
            self._rows.select(self._position).schema[0].dataType.toNullable()
        )
        rows = self._rows.withColumns(
            {
                "_position": when(is_cut, self._position.cast(position_type)),
                "_slice": lit(0),
            }
        )
        for bit in reversed(range(len(cuts).bit_length())):
            midpoints = [cut.position for cut in cuts[2**bit - 1 :: 2 ** (bit + 1)]]
            midpoint = get(
                _struct_array_literal(midpoints, position_type), col("_slice")
            )
            upper_half = when(col("_position") >= midpoint, 1).otherwise(0)
            rows = rows.withColumn("_slice", col("_slice") * 2 + upper_half)
        return rows

    def _carry(
        self, cut_groups: DataFrame, scans: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        summaries = cut_groups.groupBy("_position._group", *self._by, "_slice").agg(
            *(s.summary(col("_position")).alias(name) for name, s in scans.items())
        )
        slices = Window.partitionBy("_group", *self._by).orderBy("_slice")
        across = (s.across(col(name), slices).alias(name) for name, s in scans.items())
        return summaries.select(
            F.struct(*self._by, "_slice").alias("_carried_to"),
            F.struct(*across).alias("_across"),
        )
