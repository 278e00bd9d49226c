"""Generalized linear models (GLMs) for claim frequency, severity and propensity.

Training rows are first aggregated into rating cells, whose number does not grow with the data, so
the input is scanned once and iteratively reweighted least squares (IRLS) runs only on the cells. A
fitted model is a small, human-readable rating table, and scoring is a single column expression.

Every category level gets a coefficient. MLlib's solver is dense and limited to 4,096 features, so
here Spark aggregates the normal equations only for levels that co-occur.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    right,
    rint,
    struct,
    zeroifnull,
)

from lossbook.functions.literals import collection_literal, create_literal_df
from lossbook.sources.scratch import materialize
from lossbook.sources.table import Table

INTERCEPT = "intercept"

_RATING_TABLE_SCHEMA = "predictor string, level string, coefficient double"
# Numeric predictors are log-transformed, so values in one band are within about 10% of each other.
_BAND_WIDTH = 0.1
# Ridge (L2) penalty that regularizes rare levels. Its effect shrinks with more training data.
_PENALTY = {"binomial": 2.0, "gaussian": 10.0, "poisson": 10.0}
# Clips the linear predictor so predictions stay finite and, with a log link, positive.
_MAX_EFFECT = 30.0
# Larger Newton steps can overshoot when the link function is nonlinear.
_MAX_STEP_SIZE = 2.0
_MAX_ITERATIONS = 25


@dataclass(frozen=True)
class Predictors:
    """Named numeric and categorical feature expressions. Any of them may be null."""

    numbers: dict[str, Column]
    categories: dict[str, Column]

    def __add__(self, other: "Predictors") -> "Predictors":
        return Predictors(
            self.numbers | other.numbers, self.categories | other.categories
        )

    def banded(self) -> "Predictors":
        """Bucket numeric predictors and cast categorical ones to strings, for fitting and scoring.

        Null numeric values are imputed with 0 and flagged by a missing-value indicator.
        """
        missing_indicators = {
            f"{name}_missing": value.isNull() for name, value in self.numbers.items()
        }
        return Predictors(
            {
                name: zeroifnull(rint(value.cast("double") / _BAND_WIDTH) * _BAND_WIDTH)
                for name, value in self.numbers.items()
            },
            {
                name: coalesce(value.cast("string"), lit("missing"))
                for name, value in (self.categories | missing_indicators).items()
            },
        )


@dataclass(frozen=True)
class Regression:
    """A ``binomial``, ``poisson`` or ``gaussian`` GLM with coefficients stored in ``table``."""

    family: str
    predictors: Predictors
    table: Table

    def fit(self, train_df: DataFrame, label: Column) -> None:
        """Fit the model to ``label`` on all of ``train_df`` and overwrite the rating table.

        If the label is constant or no predictor varies, the table contains only the intercept.
        """
        features = self.predictors.banded()
        columns = features.numbers | features.categories
        cells = materialize(
            train_df.withColumns(columns | {"label": label.cast("double")})
            .groupBy(*columns)
            .agg(avg("label").alias("label"), count("*").alias("weight"))
        )
        n_rows, initial_intercept, label_varies, *value_sets = cells.agg(
            F.sum("weight"),
            self._link(F.sum(col("label") * col("weight")) / F.sum("weight")),
            F.min("label") < F.max("label"),
            *map(collect_set, columns),
        ).first()

        terms = [(INTERCEPT, None)]
        for name, distinct_values in zip(columns, value_sets, strict=True):
            if label_varies and len(distinct_values) > 1:
                levels = [None] if name in features.numbers else sorted(distinct_values)
                terms += [(name, level) for level in levels]
        coefficients = np.append(
            initial_intercept if n_rows else 0.0, np.zeros(len(terms) - 1)
        )
        if len(terms) > 1:
            coefficients = self._solve(_with_design_terms(cells, terms), coefficients)
        rows = [
            (*term, value)
            for term, value in zip(terms, coefficients.tolist(), strict=True)
        ]
        self.table.replace(
            create_literal_df(self.table.spark, rows, _RATING_TABLE_SCHEMA)
        )

    def prediction(self) -> Column:
        """Return the stored model's predicted mean, never null. Requires the predictor columns."""
        features = self.predictors.banded()
        numeric_features = {INTERCEPT: lit(1.0), **features.numbers}
        coefficients = defaultdict(dict)
        for predictor, level, coefficient in self.table.read().collect():
            coefficients[predictor][level] = coefficient
        return self._mean(
            sum(
                (
                    numeric_features[name] * levels[None]
                    if name in numeric_features
                    else zeroifnull(
                        collection_literal(levels, "map<string,double>")[
                            features.categories[name]
                        ]
                    )
                )
                for name, levels in sorted(coefficients.items())
            )
        )

    def _solve(self, cells: DataFrame, coefficients: np.ndarray) -> np.ndarray:
        """Optimize the coefficients with Newton's method, running one Spark job per iteration."""
        penalties = np.append(
            1e-9, np.full(len(coefficients) - 1, _PENALTY[self.family])
        )
        for _ in range(_MAX_ITERATIONS):
            equations = self._normal_equations(cells, coefficients).toArrow()
            rows, columns, hessian_values, gradient_values = (
                array.to_numpy() for array in equations.columns
            )
            # Every term co-occurs with the intercept (term 0, value 1), so column 0 is the gradient.
            gradient = (
                np.bincount(rows, gradient_values * (columns == 0))
                - penalties * coefficients
            )
            step = _solve_conjugate_gradient(
                rows, columns, hessian_values, penalties, gradient
            )
            step_size = abs(step).max()
            if self.family == "gaussian" or step_size < 0.01:
                return coefficients + step
            coefficients = coefficients + step * min(1, _MAX_STEP_SIZE / step_size)
        return coefficients

    def _normal_equations(
        self, cells: DataFrame, coefficients: np.ndarray
    ) -> DataFrame:
        """Sum the log-likelihood's negative Hessian and gradient per pair of co-occurring terms."""
        beta = collection_literal(coefficients.tolist(), "array<double>")
        linear_predictor = aggregate(
            "terms", lit(0.0), lambda acc, term: acc + beta[term["at"]] * term["x"]
        )
        mean = col("mean")
        variance = {"binomial": mean * (1 - mean), "poisson": mean}.get(
            self.family, lit(1.0)
        )
        product = col("weight") * col("row.x") * col("column.x")
        return (
            cells.withColumn("mean", self._mean(linear_predictor))
            .withColumn("row", explode("terms"))
            .withColumn("column", explode("terms"))
            .groupBy(col("row.at").alias("row"), col("column.at").alias("column"))
            .agg(F.sum(product * variance), F.sum(product * (col("label") - mean)))
        )

    def _mean(self, linear_predictor: Column) -> Column:
        """Clip ``linear_predictor`` and apply the inverse link function."""
        linear_predictor = least(
            greatest(linear_predictor, lit(-_MAX_EFFECT)), lit(_MAX_EFFECT)
        )
        if self.family == "binomial":
            return 1 / (1 + exp(-linear_predictor))
        return exp(linear_predictor) if self.family == "poisson" else linear_predictor

    def _link(self, mean: Column) -> Column:
        """Apply the link function, mapping ``mean`` to the linear predictor."""

        def safe_log(value: Column) -> Column:
            return coalesce(log(value), lit(-_MAX_EFFECT))

        if self.family == "binomial":
            return safe_log(mean) - safe_log(1 - mean)
        return safe_log(mean) if self.family == "poisson" else mean


def is_held_out(id_col: str) -> Column:
    """Check whether a row is in the 20% holdout set, scored for evaluation but never trained on.

    A row is held out if its ID, numeric or string, ends in 0 or 5.
    """
    return right(col(id_col).cast("string"), lit(1)).isin("0", "5")


def _with_design_terms(
    cells: DataFrame, terms: list[tuple[str, str | None]]
) -> DataFrame:
    """Add each cell's sparse design matrix row: the index ``at`` and value ``x`` of each term."""
    term_indices = defaultdict(dict)
    for index, (name, level) in enumerate(terms):
        term_indices[name][level] = index

    def encode_term(name: str, level_indices: dict) -> Column:
        if None in level_indices:
            index = lit(level_indices[None])
            value = lit(1.0) if name == INTERCEPT else col(name)
        else:
            index = collection_literal(level_indices, "map<string,int>")[col(name)]
            value = lit(1.0)
        return struct(index.alias("at"), value.alias("x"))

    return cells.withColumn(
        "terms", F.array(*(encode_term(*entry) for entry in term_indices.items()))
    )


def _solve_conjugate_gradient(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ridge: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a sparse symmetric system, with ``ridge`` added to its diagonal."""
    diagonal = np.bincount(rows, values * (rows == columns)) + ridge
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(100 + 10 * len(rhs)):
        if norm_sq <= 1e-28 * initial_norm_sq:
            break
        matvec = np.bincount(rows, values * direction[columns]) + ridge * direction
        step_size = norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
