"""Save/load round-trip tests for classifiers. All models are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tickloom.llm.language import LanguageModel
from tickloom.llm.model_files import load_model, save_model
from tickloom.llm.toxicity import ToxicityModel

RNG = np.random.default_rng(0)
MODELS = {
    "toxicity": ToxicityModel(
        (3, 4), np.array([-(2**63), 2**63 - 1]), RNG.random(2), -1 / 3
    ),
    "language": LanguageModel(
        ("de", "zh-漢"),
        RNG.random((64, 4), np.float32),
        RNG.random((4, 2), np.float32),
        0.7,
    ),
    "untrained": LanguageModel(
        (), np.zeros((64, 4), np.float32), np.zeros((4, 0), np.float32)
    ),
}


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_saved_model_round_trips_exactly(spark, tmp_path, model):
    save_model(spark, model, f"{tmp_path}/model")
    loaded = load_model(spark, type(model), f"{tmp_path}/model")
    for name, value in vars(model).items():
        assert type(getattr(loaded, name)) is type(value)
        np.testing.assert_array_equal(getattr(loaded, name), value, strict=True)


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    save_model(spark, MODELS["toxicity"], f"{tmp_path}/model")
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, MODELS["language"], f"{tmp_path}/model")
    with pytest.raises(ValueError, match="holds a ToxicityModel"):
        load_model(spark, LanguageModel, f"{tmp_path}/model")
