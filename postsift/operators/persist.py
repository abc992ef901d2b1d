"""Save/load support for stages that carry tables and other stages as state.

Settings go into the standard ML metadata (``DefaultParamsWriter``); the
table goes next to it as Parquet, so state of any size saves without passing
through the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class TableStateWriter(MLWriter):
    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        for name, frame in self.instance.state_tables().items():
            frame.write.parquet(os.path.join(path, name))
        for name, stage in self.instance.state_stages().items():
            stage.write().session(self.sparkSession).save(os.path.join(path, name))


class TableStateReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        instance = self.cls()
        DefaultParamsReader.getAndSetParams(instance, metadata)
        tables = {name: self.sparkSession.read.parquet(os.path.join(path, name)) for name in instance.state_names()}
        instance.set_state_tables(tables)
        names = instance.state_stages()
        if names:
            instance.set_state_stages({n: DefaultParamsReader.loadParamsInstance(os.path.join(path, n), self.sparkSession) for n in names})
        return instance


class TableStateReadWrite(MLReadable, MLWritable):
    """Mixin: a stage whose state is Params plus named DataFrames."""

    def state_names(self) -> list[str]:
        raise NotImplementedError

    def state_tables(self) -> dict:
        raise NotImplementedError

    def set_state_tables(self, tables: dict) -> None:
        raise NotImplementedError

    def state_stages(self) -> dict:
        """Fitted stages inside this one, by name; before loading, the names alone count."""
        return {}

    def set_state_stages(self, stages: dict) -> None:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return TableStateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return TableStateReader(cls)


def save_version(model: MLWritable, folder: str, spark: SparkSession) -> str:
    """Save ``model`` as the current one of ``folder`` and return its path.

    Earlier versions stay beside it until their owner deletes them, so jobs that
    still read one aren't disturbed and a failed save changes nothing.
    """
    name = f"version-{uuid.uuid4().hex}"
    model.write().session(spark).save(os.path.join(folder, name))
    entry = spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("saved_at"))
    entry.coalesce(1).write.mode("append").parquet(os.path.join(folder, "versions"))
    return os.path.join(folder, name)


def load_version(kind: type, folder: str, spark: SparkSession):
    """The model that was saved last in ``folder`` by ``save_version``."""
    last = spark.read.parquet(os.path.join(folder, "versions")).orderBy(F.desc("saved_at"), "name").first()
    return kind.read().session(spark).load(os.path.join(folder, last.name))
