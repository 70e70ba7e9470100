"""Identify document languages with a classifier trained on the labelled documents.

Spark draws a bounded sample, balanced across languages, and reduces each sampled document to a few
bags of words. The model is fitted on those bags and broadcast. Inference maps over the full texts
and needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortcast.errors import InputError
from cohortcast.llm.frames import (
    broadcast_model,
    same_name_join_keys,
    lookup_join,
    with_struct_fields,
)
from cohortcast.llm.language_model import LanguageModel, train
from cohortcast.llm.text import map_texts
from cohortcast.sources.scratch import Scratch

UNDETERMINED = "und"
SAMPLE_ROWS = 6000
BAG_SIZES = (2, 8, 48)
CALIBRATION_INTERVAL = 5
PRECISION = 0.99

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]{0,31}")


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    precision: float = PRECISION,
    seed: int = 0,
    *,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``sample_rows`` documents, holding out every fifth for calibration.

    Rows with a null label or no letters are ignored, and duplicate rows count once. Sampling uses
    a hash of the text, so the model does not depend on row order or partitioning. Bags of
    ``BAG_SIZES`` words are sampled from each document's full text; the small bags calibrate the
    model's confidence on short texts. If there are no valid rows, the model has no languages.
    """
    rows = labelled.select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("label")
    )
    rows = rows.where(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    with Scratch(labelled.sparkSession) as scratch:
        hashed = rows.withColumn(
            "draw", F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5
        )
        label_counts = scratch.store(
            hashed.groupBy("label").agg(F.count_distinct("draw").alias("n_texts"))
        )
        if label_counts.n_rows > sample_rows:
            raise InputError(f"{label} has more values than the sample has rows")
        ranked = lookup_join(hashed, label_counts, same_name_join_keys("label"))
        ranked = ranked.withColumn("rank", F.col("draw") * F.col("found.n_texts"))
        bags = map_texts(_sample_word_bags, "array<string>", "text").alias("bags")
        sample = ranked.where(F.col("rank") * label_counts.n_rows <= sample_rows)
        sample = (
            sample.select("rank", "label", bags).distinct().where(F.size("bags") > 0)
        )
        sample = sample.orderBy("rank", "label").limit(sample_rows).collect()

    training = []
    calibration = []
    n_seen = dict.fromkeys((row.label for row in sample), 0)
    for row in sample:
        n_seen[row.label] += 1
        split = training if n_seen[row.label] % CALIBRATION_INTERVAL else calibration
        split += [(bag, row.label) for bag in row.bags]
    model = train(
        [bag for bag, _ in training], [language for _, language in training], seed
    )
    return model.calibrated(*zip(*calibration), precision) if calibration else model


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and a ``rejected`` flag.

    Prediction uses only the text column, without truncation. A text that is null or has no letters
    gets ``und`` with score 0 and is rejected. Any other text gets the most likely trained language
    (the first on a tie) and is rejected if its score is below the model's threshold. A model with
    no languages predicts ``und`` but does not reject texts that contain letters. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the output names are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        classifier = model_broadcast.value
        class_ids, scores, has_letter = classifier.predict(texts)
        labels = pa.array([*classifier.languages, UNDETERMINED])
        is_low_confidence = (scores < classifier.threshold) & bool(classifier.languages)
        languages = labels.take(
            np.where(has_letter, class_ids, len(classifier.languages))
        )
        fields = [
            languages,
            pa.array(scores),
            pa.array(is_low_confidence | ~has_letter),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])

    prediction = map_texts(
        predict_batch, "lang_pred string, score double, rejected boolean", text
    )
    return with_struct_fields(docs, prediction)


def _sample_word_bags(texts: pa.Array) -> pa.Array:
    """Sample one bag of words per bag size from each text. Words over 32 characters are split."""
    bags = []
    for text in texts.to_pylist():
        words = _LETTERS.findall(text)
        rng = np.random.default_rng(xxh64_intdigest(text.encode()))
        sizes = [min(size, len(words)) for size in BAG_SIZES if words]
        samples = (rng.choice(len(words), size, replace=False) for size in sizes)
        bags.append([" ".join(words[index] for index in sample) for sample in samples])
    return pa.array(bags, pa.list_(pa.string()))
