"""General-purpose expressions that the others are assembled from."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Reuse, within one application, an expression that takes many calls into the JVM to build."""
    remembered = lru_cache(lambda _application, *arguments: build(*arguments))
    return wraps(build)(
        lambda *arguments: remembered(SparkContext.getOrCreate(), *arguments)
    )


def as_column(value: ColumnOrName) -> Column:
    """A column, given either itself or its name."""
    return F.col(value) if isinstance(value, str) else value


def singleton_array(value: ColumnOrName) -> Column:
    """An array of one value. Outside generated code, ``array`` works out its type for every row."""
    return F.array_repeat(value, 1)


def bind(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value evaluated once however often the body refers to it."""
    return F.get(F.transform(singleton_array(value), lambda bound: body(bound)), 0)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Limit a number, which must not be null, to a closed range."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def div(dividend: ColumnOrName, divisor: int) -> Column:
    """The whole part of a quotient, exact even for numbers that a double cannot hold."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def nan_to_null(value: ColumnOrName) -> Column:
    """A number as a double, with NaN as null so that means and orderings skip it."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def null_to_zero(value: ColumnOrName) -> Column:
    """A number, or 0 in place of null."""
    return F.coalesce(value, F.lit(0))


def array_value_counts(values: ColumnOrName) -> Column:
    """An array's different values, each with its count. Sorting keeps long arrays cheap."""

    def count_runs(ordered: Column) -> Column:
        def ends_run(end: Column) -> Column:
            return ~F.equal_null(F.get(ordered, end - 1), F.get(ordered, end))

        def describe(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda end, run: F.struct(
                    F.get(ordered, end - 1).alias("value"),
                    (end - null_to_zero(F.get(ends, run - 1)))
                    .cast("long")
                    .alias("count"),
                ),
            )

        return bind(F.filter(F.sequence(F.lit(1), F.size(ordered)), ends_run), describe)

    return bind(F.sort_array(values), count_runs)
