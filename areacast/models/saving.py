"""Save and load models. Each is one workspace table with attributes, so saves are atomic.

A model is saved with a fingerprint of its training data and is *stale* once that data changes.
"""

import logging
from collections.abc import Callable
from typing import Protocol, Self, TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from areacast.preparation.scenarios import Scenario
from areacast.sources.workspace import MissingOutputError, Workspace

logger = logging.getLogger(__name__)

_TRAINED_ON = "trained_on"


class Model(Protocol):
    """Serializable model. State that grows with the data goes in a table, the rest in attributes."""

    def to_saved(self) -> tuple[DataFrame, dict]: ...

    @classmethod
    def from_saved(cls, table: DataFrame, attributes: dict) -> Self: ...


Kind = TypeVar("Kind", bound=Model)


def model_table_name(name: str, scenario: Scenario) -> str:
    """Return the table name, including the cutoff so a changed holdout can't load a stale model."""
    return f"models/{name}/{scenario.name}_{scenario.cutoff}"


def row_digest(df: DataFrame) -> Column:
    """Hash all columns along with their null flags, since Spark's hash skips nulls."""
    return expr(
        f"xxhash64({', '.join(f'isnull(`{c}`), `{c}`' for c in sorted(df.columns))})"
    )


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of all values that is independent of row, column and partition order."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_digest(df).cast("decimal(38)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def is_stale(
    workspace: Workspace, name: str, scenario: Scenario, trained_on: str | None
) -> bool:
    """Return whether ``trained_on`` is given and differs from the saved model's fingerprint."""
    saved_fingerprint = workspace.attributes(model_table_name(name, scenario)).get(
        _TRAINED_ON
    )
    return trained_on is not None and trained_on != saved_fingerprint


def needs_fit(
    workspace: Workspace,
    name: str,
    scenario: Scenario,
    trained_on: str | None,
    refit_stale: bool,
) -> bool:
    """Return whether ``fit_or_load`` would fit a new model."""
    if not workspace.has(model_table_name(name, scenario)):
        return True
    return refit_stale and is_stale(workspace, name, scenario, trained_on)


def save_model(
    workspace: Workspace,
    name: str,
    scenario: Scenario,
    model: Kind | None,
    trained_on: str | None = None,
) -> Kind | None:
    """Save the model and return it reloaded. For None, write a marker for insufficient data."""
    if model is None:
        workspace.mark(model_table_name(name, scenario), {_TRAINED_ON: trained_on})
        return None
    table, attributes = model.to_saved()
    attributes[_TRAINED_ON] = trained_on
    workspace.write(model_table_name(name, scenario), table, attributes=attributes)
    return load_model(workspace, name, scenario, type(model))


def load_model(
    workspace: Workspace, name: str, scenario: Scenario, kind: type[Kind]
) -> Kind | None:
    """Load the saved model, or return None if it was marked as unfittable."""
    table_name = model_table_name(name, scenario)
    if not workspace.has(table_name):
        raise MissingOutputError(
            f"There is no saved '{name}' model trained through {scenario.cutoff} in "
            f"{workspace.root}. Run the 'models' target first."
        )
    attributes = workspace.attributes(table_name)
    attributes.pop(_TRAINED_ON, None)
    return (
        kind.from_saved(workspace.read(table_name), attributes) if attributes else None
    )


def fit_or_load(
    workspace: Workspace,
    name: str,
    scenario: Scenario,
    kind: type[Kind],
    fit: Callable[[], Kind | None],
    trained_on: str | None = None,
    refit_stale: bool = False,
) -> tuple[Kind | None, str]:
    """Load the saved model, or fit and save one. Return it with status "loaded" or "fitted".

    ``trained_on`` is the fingerprint of the data ``fit`` would train on. A model saved with another
    fingerprint is still loaded, with a warning and status "stale", unless ``refit_stale`` is set.
    """
    if needs_fit(workspace, name, scenario, trained_on, refit_stale):
        return save_model(workspace, name, scenario, fit(), trained_on), "fitted"
    status = _saved_model_status(workspace, name, scenario, trained_on)
    return load_model(workspace, name, scenario, kind), status


def fit_or_load_pipeline(
    workspace: Workspace,
    name: str,
    scenario: Scenario,
    fit: Callable[[], PipelineModel],
    trained_on: str | None = None,
    refit_stale: bool = False,
) -> tuple[PipelineModel, str]:
    """Fit or load a Spark ML pipeline, stored in Spark's native format. See ``fit_or_load``."""
    table_name = model_table_name(name, scenario)
    status = "fitted"
    if needs_fit(workspace, name, scenario, trained_on, refit_stale):
        workspace.write_files(table_name, fit().save, {_TRAINED_ON: trained_on})
    else:
        status = _saved_model_status(workspace, name, scenario, trained_on)
    return PipelineModel.load(workspace.files(table_name)), status


def _saved_model_status(
    workspace: Workspace, name: str, scenario: Scenario, trained_on: str | None
) -> str:
    if not is_stale(workspace, name, scenario, trained_on):
        return "loaded"
    logger.warning(
        "'%s' is stale: its train rows have changed.", model_table_name(name, scenario)
    )
    return "stale"
