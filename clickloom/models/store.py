"""File-based store for fitted purchase amount models, keyed by name and version."""

import re
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.ridge import RidgeModel
from clickloom.plans.running import run_concurrently
from clickloom.schemas import schema_of
from clickloom.sources import files

DEFAULT_MODEL_NAME = "PURCHASE_AMOUNT_PREDICTOR"
DEFAULT_VERSION = "v1"

_SAMPLE_ROWS = 5
_COMPLETE = "_COMPLETE"
_TERMS_SCHEMA = schema_of(term="string", category="string", weight="double")


class VersionExistsError(FileExistsError):
    """Raised when a model version already exists. Saved versions are immutable."""


class UnknownModelError(LookupError):
    """Raised when the store has no complete model with the given name and version."""


class ModelStore:
    """Stores models as Parquet under `<root>/<name>/<version>/<attempt>/`, readable without this library.

    A version exists once an attempt has a completion marker, which is written as the last step of saving. Partial
    output from an interrupted run cannot be loaded and does not block a retry of the same version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def has(self, name: str, version: str) -> bool:
        """Return whether the version has been fully saved."""
        return self._find(name, version) is not None

    def require_unused(self, name: str, version: str) -> None:
        """Raise if the version already exists. Call this before training to fail fast."""
        if self.has(name, version):
            raise VersionExistsError(
                f"Model {name} already has a version {version} in {self._root}"
            )

    def save(
        self,
        model: RidgeModel,
        name: str,
        version: str,
        input_df: DataFrame,
        report: DataFrame | None = None,
    ) -> None:
        """Save a new model version with a five-row sample of `input_df` and an optional `report`."""
        self.require_unused(name, version)
        attempt_dir = f"{self._folder(name, version)}/{uuid4().hex}"
        artifacts = {
            "terms": model.stored_terms(),
            "sample": input_df.select("product_id", "category").limit(_SAMPLE_ROWS),
        }
        if report is not None:
            artifacts["report"] = report
        run_concurrently(
            self._spark,
            *(
                partial(df.write.parquet, f"{attempt_dir}/{artifact}")
                for artifact, df in artifacts.items()
            ),
        )
        self.require_unused(name, version)
        files.touch(self._spark, f"{attempt_dir}/{_COMPLETE}")

    def load(self, name: str, version: str) -> RidgeModel:
        """Load a saved model."""
        return RidgeModel.from_terms(
            self._spark.read.schema(_TERMS_SCHEMA).parquet(
                self._part(name, version, "terms")
            )
        )

    def sample(self, name: str, version: str) -> DataFrame:
        """Read the input sample saved with the model."""
        return self._spark.read.parquet(self._part(name, version, "sample"))

    def report(self, name: str, version: str) -> DataFrame:
        """Read the report saved with the model."""
        return self._spark.read.parquet(self._part(name, version, "report"))

    def _folder(self, name: str, version: str) -> str:
        for identifier in (name, version):
            if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", identifier):
                raise ValueError(
                    f"Model names and versions take letters, digits, '_', '.' and '-'; got {identifier!r}"
                )
        return f"{self._root}/{name}/{version}"

    def _find(self, name: str, version: str) -> str | None:
        version_dir = self._folder(name, version)
        return next(
            (
                f"{version_dir}/{attempt}"
                for attempt in files.list_marked_folders(
                    self._spark, version_dir, _COMPLETE
                )
            ),
            None,
        )

    def _part(self, name: str, version: str, artifact: str) -> str:
        attempt_dir = self._find(name, version)
        if attempt_dir is None:
            raise UnknownModelError(
                f"There is no model {name} with version {version} in {self._root}"
            )
        return f"{attempt_dir}/{artifact}"
