"""Identify each text's language by the character model with the lowest cross-entropy, rejecting poor matches.

Calibration scores held-out texts with trial models trained without them. This estimates each language's
typical cross-entropy and how reliable a margin over the other languages is. Both are scaled by text length.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    avg,
    coalesce,
    col,
    exp,
    get,
    inline_outer,
    lit,
    log,
    make_valid_utf8,
    percentile_approx,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from crewledger.llm.batches import to_list_array
from crewledger.llm.character_grams import compute_cross_entropies
from crewledger.llm.corpus import carried, null_to_empty, unpack_with_results
from crewledger.llm.kneser_ney import ModelsByLanguage, estimate_models
from crewledger.session import materialize

UNDETERMINED = "und"

# Topic and style effects do not average out with length, so cap a text's effective number of independent characters.
_MAX_EFFECTIVE_CHARS = 400
_TEMPERATURES = [2 ** (step / 2) for step in range(17)]
# Probability floor that bounds the log loss of a mislabeled text when selecting the temperature.
_LABEL_NOISE = 1e-3


class LanguageSettings(NamedTuple):
    """Training settings. Models use n-grams of up to `order` characters, `max_grams` in total, at up to 32 bytes each.

    One in `calibration_every` distinct training texts is held out for calibration, and the rejection threshold
    targets a `false_rejections` rate on those. If there are too few to estimate it, nothing is rejected.
    """

    order: int = 5
    max_grams: int = 2_000_000
    calibration_every: int = 10
    false_rejections: float = 0.02


class LanguageIdentifier(NamedTuple):
    """Per-language `models` and their calibration parameters.

    `typical` is each language's median cross-entropy on its own texts, `limit` is the maximum accepted
    length-scaled excess over that median, and `temperature` is the softmax temperature across languages.
    """

    models: ModelsByLanguage
    order: int
    typical: dict[str, float]
    limit: float = math.inf
    temperature: float = 1.0


def _with_cross_entropies(
    df: DataFrame, models: ModelsByLanguage, order: int
) -> DataFrame:
    """Replace `text` with `n_chars` and `entropies`, which holds one cross-entropy per model."""
    model_list = list(models.values())

    @arrow_udf("n_chars bigint, entropies array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        n_chars, entropies = compute_cross_entropies(texts, model_list, order)
        entropy_lists = to_list_array(entropies, np.full(len(texts), len(model_list)))
        return pa.StructArray.from_arrays(
            [pa.array(n_chars), entropy_lists], ["n_chars", "entropies"]
        )

    # Wrap the UDF in a generator so that Spark does not re-evaluate it for a downstream filter.
    return df.select("*", inline_outer(array(score_texts("text")))).drop("text")


def _valid_utf8_text() -> Column:
    return make_valid_utf8(null_to_empty("text")).alias("text")


def _lookup_by_model(values: list, element_type: str) -> Column:
    """Return the element of `values` at the row's `model` index."""
    return get(lit(values).cast(f"array<{element_type}>"), "model")


def _effective_length() -> Column:
    return (
        col("n_chars") * _MAX_EFFECTIVE_CHARS / (col("n_chars") + _MAX_EFFECTIVE_CHARS)
    )


def _posterior(temperature: float) -> Column:
    model_entropy = get("entropies", "model")
    scale = _effective_length() / temperature
    return try_divide(
        lit(1),
        aggregate(
            "entropies", lit(0.0), lambda acc, x: acc + exp((model_entropy - x) * scale)
        ),
    )


def _scaled_excess_entropy(
    models: ModelsByLanguage, median_entropies: dict[str, float]
) -> Column:
    baseline = _lookup_by_model(
        [median_entropies.get(lang) for lang in models], "double"
    )
    return (get("entropies", "model") - baseline) * sqrt(_effective_length())


def _calibrate(
    holdout_df: DataFrame, trial_models: ModelsByLanguage, settings: LanguageSettings
) -> dict:
    label_index = (
        array_position(lit(list(trial_models)).cast("array<string>"), col("lang")).cast(
            "int"
        )
        - 1
    )
    scored_df = _with_cross_entropies(
        holdout_df.withColumn("model", label_index).filter("model >= 0"),
        trial_models,
        settings.order,
    )
    losses = array(
        *(
            avg(-log(_posterior(temperature) + _LABEL_NOISE))
            for temperature in _TEMPERATURES
        )
    )
    scored_df, metrics = materialize(scored_df.filter("n_chars > 0"), losses=losses)
    if not metrics["rows"]:
        return {"typical": {}}
    median_entropies = dict(
        scored_df.groupBy("lang")
        .agg(percentile_approx(get("entropies", "model"), 0.5))
        .collect()
    )
    calibration = {
        "typical": median_entropies,
        "temperature": _TEMPERATURES[np.argmin(np.round(metrics["losses"], 9))],
    }
    if (
        quantile := (1 - settings.false_rejections)
        * (metrics["rows"] + 1)
        / metrics["rows"]
    ) <= 1:
        calibration["limit"] = scored_df.agg(
            percentile_approx(
                _scaled_excess_entropy(trial_models, median_entropies), quantile
            )
        ).first()[0]
    return calibration


def fit_language_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Train and calibrate a model for each `lang` on all of its texts, without sampling or truncation.

    Rows with a null `lang` or no letters are ignored, and duplicate rows count each time. Identical texts
    always fall on the same side of the calibration split. Other columns are ignored.
    """
    texts = docs.filter("lang is not null").select(
        col("lang").cast("string"), _valid_utf8_text()
    )
    texts = texts.withColumn(
        "is_held", pmod(xxhash64("text"), settings.calibration_every) == 0
    )
    models, trial_models = estimate_models(texts, settings.order, settings.max_grams)
    return LanguageIdentifier(
        models,
        settings.order,
        **_calibrate(texts.filter("is_held"), trial_models, settings),
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Score each `text` in full and add `nearest_language`, `cross_entropy`, `confidence` and `language`.

    `nearest_language` has the lowest cross-entropy, in nats per character, with ties broken by name.
    `confidence` is its posterior probability among the trained languages. `language` is the nearest language,
    or `und` if its scaled excess cross-entropy is above the limit. Case, digits and punctuation are ignored.

    Both language columns are `und` with confidence 0 if the text is null, it has no letters, or no language
    was trained. All rows are kept, and result columns overwrite input columns of the same name.
    """
    models = identifier.models
    min_entropy = array_min("entropies")
    scored_df = _with_cross_entropies(
        docs.select(carried(), _valid_utf8_text()), models, identifier.order
    )
    best_model_index = when(
        col("n_chars") > 0, array_position("entropies", min_entropy).cast("int") - 1
    )
    nearest = coalesce(_lookup_by_model(list(models), "string"), lit(UNDETERMINED))
    results = {
        "nearest_language": nearest,
        "cross_entropy": get("entropies", "model"),
        "confidence": coalesce(_posterior(identifier.temperature), lit(0.0)),
        "language": when(
            _scaled_excess_entropy(models, identifier.typical) > identifier.limit,
            UNDETERMINED,
        ).otherwise(nearest),
    }
    return unpack_with_results(scored_df.withColumn("model", best_model_index), results)
