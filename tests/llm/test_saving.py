"""Tests that a reloaded model reproduces the fitted model's predictions without needing labels."""

from __future__ import annotations

import pytest

from larder.llm.corpus import read_table
from larder.llm.credentials import SecretScanner
from larder.llm.quality import QualityModel, compute_rule_statistics
from larder.llm.saving import load_model, save_model
from larder.llm.toxicity import ToxicityModel
from tests.comparing import assert_rows_equal

# Maps each model class to a pair of functions: fit(docs, labels) and predict(model, docs).
MODEL_CASES = {
    ToxicityModel: (
        ToxicityModel.fit,
        lambda model, docs: docs.select("doc_id", model.score()),
    ),
    QualityModel: (
        lambda docs, labels: QualityModel.fit(compute_rule_statistics(docs), labels),
        lambda model, docs: model.judge(compute_rule_statistics(docs)),
    ),
    SecretScanner: (
        lambda docs, labels: SecretScanner.fit(docs),
        lambda model, docs: model.scan(docs).selectExpr("doc_id", "to_json(secrets)"),
    ),
}


@pytest.mark.parametrize("fitted_on", ["sample_dir", "empty_corpus"])
@pytest.mark.parametrize("kind", MODEL_CASES)
def test_save_and_load_preserves_predictions(
    spark, request, sample_dir, output, kind, fitted_on
):
    (fit, predict), training_dir = MODEL_CASES[kind], request.getfixturevalue(fitted_on)
    model = fit(
        read_table(spark, training_dir, "documents"),
        read_table(spark, training_dir, "labels"),
    )
    save_model(spark, model, output)
    docs = read_table(spark, sample_dir, "documents")
    assert_rows_equal(
        predict(load_model(spark, kind, output), docs), predict(model, docs)
    )


def test_load_rejects_missing_model_and_wrong_class(spark, empty_corpus, output):
    with pytest.raises(FileNotFoundError):
        load_model(spark, ToxicityModel, output)
    save_model(
        spark, SecretScanner.fit(read_table(spark, empty_corpus, "documents")), output
    )
    with pytest.raises(TypeError, match="holds a SecretScanner"):
        load_model(spark, ToxicityModel, output)
