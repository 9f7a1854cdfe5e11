"""Training and scoring as MLlib stages, for teams that build, save and deploy their models as a ``Pipeline``.

    pipeline = Pipeline(stages=[CreatorTrainer(roundLimit=200)])
    pipeline.fit(catalog).save(path)
    PipelineModel.load(path).transform(creators)

A saved ``CreatorScorer`` stores a standard bundle in its ``models`` subdirectory, usable as any job's ``models_dir``.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from scoutline.functions.concurrency import run_concurrently
from scoutline.operators.scoring import (
    SCORES,
    Model,
    ModelError,
    load_models,
    read_catalog,
    save_model,
    with_predictions,
)
from scoutline.plans.training import FULL_SEARCH, search_and_fit
from scoutline.schemas import MODEL_NAMES
from scoutline.storage import new_results_path


class HasModelNames(Params):
    modelNames = Param(
        Params._dummy(),
        "modelNames",
        "which of 'match' and 'roi' to use",
        TypeConverters.toListString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(modelNames=list(MODEL_NAMES))

    def getModelNames(self) -> list[str]:
        return self.getOrDefault(self.modelNames)


class CreatorScorer(
    ml.Model, HasModelNames, DefaultParamsReadable, DefaultParamsWritable
):
    """Add model predictions to creators, keeping all input columns. Features are resolved by name, as in all jobs."""

    def __init__(self, models: Sequence[Model] = ()) -> None:
        super().__init__()
        self.models = {model.name: model for model in models}
        self._set(modelNames=list(self.models))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, models_dir: str, names: Sequence[str] = MODEL_NAMES
    ) -> "CreatorScorer":
        """Create a scorer from the models in a data directory, a bundle or a registry's latest release."""
        return cls(load_models(spark, models_dir, names))

    def chosen_models(self) -> list[Model]:
        missing = set(self.getModelNames()) - self.models.keys()
        if missing or not self.models:
            raise ModelError(
                f"This stage holds no {' or '.join(sorted(missing) or MODEL_NAMES)} model"
            )
        return [self.models[name] for name in self.getModelNames()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_predictions(dataset, self.chosen_models())

    def write(self) -> "ScorerWriter":
        return ScorerWriter(self)

    @classmethod
    def read(cls) -> "ScorerReader":
        return ScorerReader(cls)


class ScorerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        for model in self.instance.chosen_models():
            save_model(self.sparkSession, model, f"{path}/models")
        super().saveImpl(path)


class ScorerReader(DefaultParamsReader):
    def load(self, path: str) -> CreatorScorer:
        scorer = super().load(path)
        models = load_models(
            self.sparkSession, f"{path}/models", scorer.getModelNames()
        )
        scorer.models = {model.name: model for model in models}
        return scorer


class CreatorTrainer(
    ml.Estimator, HasModelNames, DefaultParamsReadable, DefaultParamsWritable
):
    """Fit the models on a labelled catalog, using the training jobs' holdout split and boosting-round search."""

    folds = Param(
        Params._dummy(),
        "folds",
        "the folds of the search for rounds",
        TypeConverters.toInt,
    )
    roundLimit = Param(
        Params._dummy(), "roundLimit", "the most boosting rounds", TypeConverters.toInt
    )
    learningRate = Param(
        Params._dummy(),
        "learningRate",
        "the weight of each further tree",
        TypeConverters.toFloat,
    )
    maxDepth = Param(
        Params._dummy(),
        "maxDepth",
        "the most splits on the way to a leaf",
        TypeConverters.toInt,
    )
    seed = Param(
        Params._dummy(),
        "seed",
        "the seed of the split, the folds and the trees",
        TypeConverters.toInt,
    )

    # Maps each MLlib param to its boosting setting.
    SETTINGS = {
        "folds": "folds",
        "roundLimit": "round_limit",
        "learningRate": "learning_rate",
        "maxDepth": "max_depth",
        "seed": "seed",
    }

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(
            **{
                param: getattr(FULL_SEARCH, setting)
                for param, setting in self.SETTINGS.items()
            }
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> CreatorScorer:
        settings = replace(
            FULL_SEARCH,
            **{name: self.getOrDefault(param) for param, name in self.SETTINGS.items()},
        )
        fit_tasks = [
            partial(search_and_fit, dataset, name, settings)
            for name in self.getModelNames()
        ]
        return CreatorScorer(
            [model for _, model, _ in run_concurrently(dataset.sparkSession, fit_tasks)]
        )


def pipeline_model_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Save the models as an MLlib ``PipelineModel`` under ``pipeline_model``, reload it, and score the catalog.

    An existing ``pipeline_model`` in ``output_dir`` is never overwritten.
    """
    path = f"{output_dir or new_results_path(spark, 'pipeline')}/pipeline_model"
    ml.PipelineModel([CreatorScorer.from_folder(spark, models_dir or data_dir)]).save(
        path
    )
    return (
        ml.PipelineModel.load(path)
        .transform(read_catalog(spark, data_dir))
        .selectExpr(SCORES)
    )
