"""Fitting regressions on features written as SQL, including on data too thin to learn from."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from spendlens.concurrency import run_concurrently
from spendlens.functions.literals import literal, literal_list
from spendlens.operators.frames import union_by_name, summarise

_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def smoothed_log_odds(
    successes: str, trials: str, prior_rate: float, prior_weight: float
) -> str:
    """SQL for the log odds of a rate, drawn towards ``prior_rate`` as if by ``prior_weight`` further trials."""
    wins = f"coalesce({successes}, 0)"
    losses = f"greatest(coalesce({trials}, 0) - {wins}, 0)"
    prior_wins = prior_rate * prior_weight
    return f"ln(({wins} + {literal(prior_wins)}) / ({losses} + {literal(prior_weight - prior_wins)}))"


def _numeric_feature_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"


def _with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "features",
        array_to_vector(
            expr(f"array({', '.join(map(_numeric_feature_sql, features))})")
        ),
    )


def _linear_predictor_sql(
    intercept: float, weights: Iterable[float], features: Sequence[str]
) -> str:
    """A fitted model as SQL, which scores rows inside generated code rather than through a function call."""
    terms = (
        f"{literal(weight)} * {_numeric_feature_sql(feature)}"
        for weight, feature in zip(weights, features, strict=True)
    )
    return " + ".join([literal(intercept), *terms])


def _predict_class_probabilities(
    training: DataFrame, examples: int, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add to ``scoring`` the array ``probabilities`` of each class index in the ``label`` of ``training``."""
    # A penalty of one over the examples is a standard normal prior on each standardised weight.
    regression = LogisticRegression(
        maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, regParam=1 / examples
    )
    model = regression.fit(_with_feature_vector(training, features))
    fitted = zip(
        model.interceptVector.toArray(), model.coefficientMatrix.toArray(), strict=True
    )
    margins = [
        _linear_predictor_sql(intercept, weights, features)
        for intercept, weights in fitted
    ]
    # A model of two classes holds only the margin of the second over the first.
    margins = ["0D", *margins] if len(margins) == 1 else margins
    return (
        scoring.selectExpr(
            "*",
            f"array({', '.join(margins)}) AS margins",
            "array_max(margins) AS top_margin",
        )
        .selectExpr(
            "*", "transform(margins, margin -> exp(margin - top_margin)) AS odds"
        )
        .selectExpr(
            "*", "aggregate(odds, 0D, (total, each) -> total + each) AS all_odds"
        )
        .selectExpr(
            *scoring.columns,
            "transform(odds, each -> each / all_odds) AS probabilities",
        )
    )


def predict_probability(
    training: DataFrame,
    scoring: DataFrame,
    features: Sequence[str],
    outcome: str,
    name: str,
) -> DataFrame:
    """Add to ``scoring`` the probability that the 0/1 ``outcome`` is 1, as learnt from ``training``.

    Unless both outcomes occur in ``training``, every row gets the smoothed overall rate.
    """
    examples, positives = summarise(
        training, examples="count(*)", positives=f"count_if({outcome} = 1)"
    ).first()
    if positives in (0, examples):
        return scoring.withColumn(name, lit((positives + 1) / (examples + 2)))
    scored = _predict_class_probabilities(
        training.selectExpr("*", f"{outcome} AS label"), examples, scoring, features
    )
    return scored.selectExpr(*scoring.columns, f"probabilities[1] AS {name}")


def predict_expected_value(
    training: DataFrame,
    scoring: DataFrame,
    features: Sequence[str],
    outcome: str,
    weight: str,
    name: str,
) -> DataFrame:
    """Add to ``scoring`` the numeric ``outcome`` that a weighted ridge regression expects; 0 without examples."""
    least, greatest = summarise(
        training, least=f"min({outcome})", greatest=f"max({outcome})"
    ).first()
    if least == greatest:
        return scoring.withColumn(name, lit(float(least or 0)))
    regression = LinearRegression(
        labelCol=outcome, weightCol=weight, solver="normal", regParam=1.0
    )
    model = regression.fit(_with_feature_vector(training, features))
    return scoring.selectExpr(
        "*",
        f"{_linear_predictor_sql(model.intercept, model.coefficients.toArray(), features)} AS {name}",
    )


def cross_fit_classifier(
    rows: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    seed: int,
    folds: int = 4,
) -> DataFrame:
    """Add the likeliest value of ``label`` as ``predicted``, and its probability as ``confidence``.

    Labelled rows are split into folds by their ``key``, and each fold is scored by a model of the others,
    so that agreement with the labels is an honest measure of accuracy. Unlabelled rows form one more fold, and
    are thus scored by a model of all labels. ``rows`` is read often; store it first.
    """
    labelled = rows.filter(f"{label} IS NOT NULL")
    first, last = summarise(labelled, first=f"min({key})", last=f"max({key})").first()
    if first is None:
        return _classify(labelled, {}, rows, label, features)
    # Parting two labelled rows by force leaves something to learn from outside every fold.
    fold = f"""CASE
        WHEN {label} IS NULL THEN {folds}
        WHEN {key} = {literal(first)} THEN 0
        WHEN {key} = {literal(last)} THEN 1
        ELSE pmod(xxhash64({seed}L, {key}), {folds})
    END"""
    counts = summarise(
        labelled, f"{fold} AS fold", label, examples="count(*)"
    ).collect()

    def classify_fold(held_out: int) -> DataFrame:
        classes = Counter()
        for fold_no, value, examples in counts:
            if fold_no != held_out:
                classes[value] += examples
        training = labelled.filter(f"{fold} != {held_out}")
        scoring = rows.filter(f"{fold} = {held_out}")
        return _classify(training, classes, scoring, label, features)

    return union_by_name(
        run_concurrently(
            rows.sparkSession,
            (partial(classify_fold, fold_no) for fold_no in range(folds + 1)),
        )
    )


def _classify(
    training: DataFrame,
    classes: Counter[str],
    scoring: DataFrame,
    label: str,
    features: Sequence[str],
) -> DataFrame:
    """Add ``predicted`` and ``confidence``, given the number of examples of each class in ``training``."""
    if not classes:
        return scoring.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    values = f"array({literal_list(sorted(classes))})"
    if len(classes) == 1:
        return scoring.selectExpr("*", f"{values}[0] AS predicted", "1D AS confidence")
    indexed = training.selectExpr(
        "*", f"array_position({values}, {label}) - 1 AS label"
    )
    return _predict_class_probabilities(
        indexed, classes.total(), scoring, features
    ).selectExpr(
        *scoring.columns,
        f"element_at({values}, int(array_position(probabilities, array_max(probabilities)))) AS predicted",
        "array_max(probabilities) AS confidence",
    )
