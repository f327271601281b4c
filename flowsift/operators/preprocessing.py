"""Min-max scaling and one-hot encoding, fitted on training flows and applied to any others."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    posexplode,
    zip_with,
)

from flowsift.functions.values import columns_to_array, typed_literal
from flowsift.functions.vectors import entry, array_index_of, sparse_vector
from flowsift.operators.long_form import feature_slots
from flowsift.operators.ordering import with_row_numbers
from flowsift.schemas import DATASET_VERSION, NSL, SEED, Layout, require_columns
from flowsift.storage import materialize, read_json_document, write_json_document

# At this width one flow's dense vector takes 800 kB.
MAX_DENSE_SLOTS = 100_000
# Up to this width a sparse vector saves too little to justify the cost of building it.
NARROW_SLOTS = 512

Bounds = dict[str, tuple[float | None, float | None]]


def _min_max_agg(numeric_cols: Sequence[str]) -> Column:
    """Build an aggregate that returns a [min, max] pair over the finite values of each column."""
    finite_exprs = (
        f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)"
        for name in numeric_cols
    )
    return expr(
        f"array({', '.join(f'array(min({value}), max({value}))' for value in finite_exprs)})"
    )


def fit_bounds(flows: DataFrame, numeric_cols: Sequence[str]) -> Bounds:
    """Return the minimum and maximum finite value of each numeric column, or nulls if it has none."""
    return dict(
        zip(numeric_cols, map(tuple, flows.agg(_min_max_agg(numeric_cols)).first()[0]))
    )


def scaled(bounds: Bounds) -> Column:
    """Scale the columns into an array of (x - min) / (max - min), unclipped. Constant columns use a divisor of 1.

    One expression per column would generate a method too large for the JVM to JIT-compile.
    """
    scale_params = [
        None if low is None else (low, high - low or 1.0)
        for low, high in bounds.values()
    ]
    values = columns_to_array(bounds).cast("array<double>")
    return zip_with(
        values,
        typed_literal(scale_params, "array<array<double>>"),
        lambda x, params: (x - params[0]) / params[1],
    )


def _distinct_categories(
    flows: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Return every non-null ``category`` value with its source column's index as ``column_no``."""
    return flows.select(
        posexplode(columns_to_array(categorical_cols)).alias("column_no", "category")
    ).dropna()


def index_categories(
    flows: DataFrame, categorical_cols: Sequence[str], start: int = 0
) -> DataFrame:
    """Index the categories by column and then in code-point order, at any cardinality.

    Returns ``slot``, ``source_column``, ``category``, and the indicator's name as ``feature``.
    """
    categories = materialize(_distinct_categories(flows, categorical_cols).distinct())
    source_column = get(typed_literal(categorical_cols, "array<string>"), "column_no")
    return with_row_numbers(
        categories, [], ["column_no", "category"], "slot", start
    ).select(
        col("slot").cast("int"),
        concat_ws("_", source_column, "category").alias("feature"),
        source_column.alias("source_column"),
        "category",
    )


def feature_schema(flows: DataFrame, layout: Layout = NSL) -> DataFrame:
    """Fit the preprocessing parameters and return them with one row per slot of the feature vector."""
    bounds = fit_bounds(flows, layout.numeric_features)
    min_max = get(typed_literal(list(bounds.values()), "array<array<double>>"), "slot")
    numeric = feature_slots(flows.sparkSession, list(bounds)).withColumns(
        {
            "kind": lit("numeric"),
            "source_column": col("feature"),
            "category": lit(None).cast("string"),
            "min_value": min_max[0],
            "max_value": min_max[1],
        }
    )
    indicators = index_categories(flows, layout.categorical, len(bounds)).withColumn(
        "kind", lit("category")
    )
    return numeric.unionByName(indicators, allowMissingColumns=True).withColumns(
        {"dataset_id": lit(layout.dataset_id), "dataset_version": lit(DATASET_VERSION)}
    )


def _require_dense_width(n_slots: int) -> None:
    if n_slots > MAX_DENSE_SLOTS:
        raise ValueError(
            f"A dense vector cannot have over {MAX_DENSE_SLOTS} slots; use the sparse one-hot encoding"
        )


def _collect_slots(slots: DataFrame) -> list[Row]:
    rows = slots.limit(MAX_DENSE_SLOTS + 1).collect()
    _require_dense_width(len(rows))
    return sorted(rows)


@dataclass(frozen=True)
class Preprocessor:
    """An ordered feature schema: scaled numeric columns, then one 0/1 indicator per category."""

    bounds: Bounds
    categories: dict[str, list[str]]
    dataset_id: str
    dataset_version: str = DATASET_VERSION
    seed: int = SEED

    @classmethod
    def fit(cls, flows: DataFrame, layout: Layout = NSL) -> Preprocessor:
        """Fit the bounds and categories in one pass. Every category gets an indicator, however rare."""
        require_columns(
            flows.columns,
            (*layout.numeric_features, *layout.categorical),
            "The training data",
        )
        # collect_set slows down the whole aggregation, so run it on category combinations rather than on flows.
        combinations = flows.groupBy(*layout.categorical).agg(
            _min_max_agg(layout.numeric_features).alias("ranges")
        )
        min_max_exprs = (
            f"array(min(ranges[{i}][0]), max(ranges[{i}][1]))"
            for i in range(len(layout.numeric_features))
        )
        ranges, *category_sets = combinations.agg(
            expr(f"array({', '.join(min_max_exprs)})"),
            *map(collect_set, layout.categorical),
        ).first()
        bounds = dict(zip(layout.numeric_features, map(tuple, ranges)))
        return cls(
            bounds,
            dict(zip(layout.categorical, map(sorted, category_sets))),
            layout.dataset_id,
        )

    @classmethod
    def from_schema(cls, schema_df: DataFrame, layout: Layout = NSL) -> Preprocessor:
        """Build a preprocessor from a ``feature_schema`` table."""
        slots = _collect_slots(schema_df)
        bounds = {
            slot.feature: (slot.min_value, slot.max_value)
            for slot in slots
            if slot.kind == "numeric"
        }
        categories = {
            column: [slot.category for slot in slots if slot.source_column == column]
            for column in layout.categorical
        }
        return cls(bounds, categories, slots[0].dataset_id, slots[0].dataset_version)

    @property
    def names(self) -> list[str]:
        """The output feature names in slot order. Indicators are named ``column_value``."""
        indicators = (
            f"{column}_{value}"
            for column, values in self.categories.items()
            for value in values
        )
        return [*self.bounds, *indicators]

    @property
    def width(self) -> int:
        return len(self.bounds) + sum(map(len, self.categories.values()))

    @property
    def has_seen_rows(self) -> bool:
        return all(low is not None for low, _ in self.bounds.values())

    def narrowed_to(self, names: Collection[str]) -> Preprocessor:
        """Return a copy with only the named output features, preserving their current order."""
        return replace(
            self,
            bounds={
                name: min_max for name, min_max in self.bounds.items() if name in names
            },
            categories={
                column: [value for value in values if f"{column}_{value}" in names]
                for column, values in self.categories.items()
            },
        )

    def transform(self, flows: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols`` and each flow's ``features`` vector. Unseen categories are encoded as all zeros."""
        require_columns(flows.columns, (*self.bounds, *self.categories), "The input")
        _require_dense_width(self.width)
        vector = concat(
            scaled(self.bounds),
            *(self._indicators(column) for column in self.categories),
        )
        return flows.select(*keep_cols, vector.alias("features"))

    def transform_compact(
        self, flows: DataFrame, *keep_cols: Column | str
    ) -> DataFrame:
        """Like ``transform``, for forest models: same values, but wide vectors are sparse and have no size limit."""
        if self.width <= NARROW_SLOTS:
            return self.transform(flows, *keep_cols)
        require_columns(flows.columns, (*self.bounds, *self.categories), "The input")
        entries = [
            F.transform(scaled(self.bounds), lambda value, slot: entry(slot, value))
        ]
        offset = len(self.bounds)
        for column, values in self.categories.items():
            entries.append(
                array(
                    entry(
                        offset + array_index_of(self._known(column), col(column)),
                        lit(1.0),
                    )
                )
            )
            offset += len(values)
        return flows.select(
            *keep_cols, sparse_vector(self.width, concat(*entries)).alias("features")
        )

    def n_unseen(self) -> Column:
        """Count a flow's categorical values that have no indicator."""
        return sum(
            (~array_contains(self._known(column), col(column))).cast("int")
            for column in self.categories
        )

    def _known(self, column: str) -> Column:
        return typed_literal(self.categories[column], "array<string>")

    def _indicators(self, column: str) -> Column:
        """One-hot encode a column by slicing a zero-padded array with a single 1. Unseen values give all zeros."""
        size = len(self.categories[column])
        template = typed_literal([0.0] * size + [1.0] + [0.0] * size, "array<double>")
        position = coalesce(
            array_position(self._known(column), col(column)), lit(0)
        ).cast("int")
        return F.slice(template, size + 2 - position, size)

    def save(self, spark: SparkSession, directory: str) -> None:
        write_json_document(
            spark,
            f"{directory}/preprocessor.json",
            {"feature_names": self.names, **asdict(self)},
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Preprocessor:
        params = read_json_document(spark, f"{directory}/preprocessor.json")
        del params["feature_names"]
        return cls(
            **{
                **params,
                "bounds": {
                    name: tuple(min_max) for name, min_max in params["bounds"].items()
                },
            }
        )
