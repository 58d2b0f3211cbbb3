"""Language identification with a reject option. Scoring takes a single pass over the texts, with no shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from fundtally.llm.arrays import struct_array
from fundtally.llm.corpus import doc_id, clean_text
from fundtally.llm.subword_classifier import SubwordClassifier
from fundtally.llm.tasks import broadcast_lazy, make_text_udf

UNDETERMINED = "und"


def _build_prediction_column(spark: SparkSession, model: SubwordClassifier) -> Column:
    broadcast_model = broadcast_lazy(spark, lambda: model)
    labels = pa.array([UNDETERMINED, *map(str, model.labels)])

    def predict_language(texts: pa.Array) -> pa.Array:
        posteriors, rejected = broadcast_model().predict(texts.to_pylist())
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        probabilities = np.column_stack(
            [np.zeros(len(texts)), posteriors * has_letter[:, None]]
        )
        top_labels = labels.take(probabilities.argmax(axis=1))
        return struct_array(
            lang_pred=top_labels,
            score=probabilities.max(axis=1),
            rejected=rejected | ~has_letter,
        )

    return make_text_udf(
        predict_language, "lang_pred string, score double, rejected boolean", 1 << 16
    )(clean_text())


def identify_languages(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return each row's `doc_id`, most likely language `lang_pred`, that language's `score` and a `rejected` flag.

    A text is rejected if the model's confidence is too low or too few of its subwords were seen in training, as
    with an unknown script. Ties go to the label that sorts first. A text that is null or has no letters is labelled
    `und` with score 0 and rejected, as is every text if the model was trained on no languages.
    Null ids and duplicate rows get no special handling, and long texts are scored on all their subwords. Other
    columns are ignored, and empty input produces an empty result.
    """
    predictions = documents.select(
        doc_id(),
        _build_prediction_column(documents.sparkSession, model).alias("prediction"),
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, keeping all input columns."""
    return documents.filter(
        ~_build_prediction_column(documents.sparkSession, model)["rejected"]
    )
