"""A learned limit per key as pipeline stages: an estimator, and its fitted model with its own storage."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import running_totals
from quarry.session import stage_table


class _LimitParams(Params):
    keyCol = Param(Params._dummy(), "keyCol", "column whose values each get a limit", TypeConverters.toString)
    valueCol = Param(Params._dummy(), "valueCol", "column that is limited", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "whether a row's value is above the limit of its key", TypeConverters.toString)
    percent = Param(Params._dummy(), "percent", "share of a key's values, in percent, that its limit must cover", TypeConverters.toInt)

    def _names(self) -> tuple[str, str, str]:
        return self.getOrDefault("keyCol"), self.getOrDefault("valueCol"), self.getOrDefault("outputCol")


class KeyLimit(Estimator, _LimitParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns for each key the least of its values that at least ``percent`` in 100 of them do not exceed.

    The limit is exact.  Distinct values are counted and ranked in one global order, dealt over all tasks by range, so a key
    with most of the rows is ranked by many tasks.  Null values don't count; keys without others get no limit.
    """

    @keyword_only
    def __init__(self, *, keyCol: str | None = None, valueCol: str | None = None, outputCol: str | None = None, percent: int = 95):
        super().__init__()
        self._setDefault(percent=95)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> KeyLimitModel:
        key, value, _ = self._names()
        counts = dataset.select(F.col(key).alias("key"), F.col(value).alias("value")).where("value IS NOT NULL").groupBy("key", "value").agg(
            F.count(F.lit(1)).alias("n"))
        ranked = running_totals(counts, ["key", "value"], ["n"])
        totals = ranked.groupBy("key").agg(F.sum("n").alias("total"), F.max("cum_n").alias("last")).withColumnRenamed("key", "_key")
        rank = F.col("cum_n") - F.col("last") + F.col("total")
        covered = ranked.join(totals, F.col("key").eqNullSafe(F.col("_key"))).where(rank * 100 >= F.col("total") * self.getOrDefault("percent"))
        limits = covered.groupBy("key").agg(F.min("value").alias("limit"))
        return self._copyValues(KeyLimitModel(stage_table(limits, "limits")))


class _LimitWriter(MLWriter):
    def __init__(self, model: KeyLimitModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.limits.write.parquet(f"{path}/limits")


class _LimitReader(MLReader):
    def load(self, path: str) -> KeyLimitModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = KeyLimitModel(self.sparkSession.read.parquet(f"{path}/limits"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class KeyLimitModel(Model, _LimitParams, MLReadable, MLWritable):
    """Marks values above the ``limits(key, limit)`` of their key; those of unknown keys are not marked."""

    def __init__(self, limits: DataFrame | None = None):
        super().__init__()
        self.limits = limits

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key, value, output = self._names()
        limits = self.limits.select(F.col("key").alias("_limit_key"), F.col("limit").alias("_limit"))
        joined = dataset.join(limits, F.col(key).eqNullSafe(F.col("_limit_key")), "left")
        return joined.withColumn(output, F.coalesce(F.col(value) > F.col("_limit"), F.lit(False))).drop("_limit_key", "_limit")

    def write(self) -> MLWriter:
        return _LimitWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _LimitReader()


def load_limits(spark: SparkSession, path: str) -> KeyLimitModel:
    """A saved limit model."""
    return KeyLimitModel.read().session(spark).load(path)
