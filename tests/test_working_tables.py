from pathlib import Path
from urllib.parse import urlparse

from areacast.models import forest as forests
from areacast.models.forest import ForestSettings, fit_forest
from areacast.operators.working_tables import lasting_table, working_tables


def test_cleanup_removes_intermediate_files_and_keeps_persisted_table(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    initial_shuffle_files = list_shuffle_files()
    with working_tables(spark) as materialize:
        intermediate_df = materialize(spark.range(100).repartition(3, "id"))
        intermediate_files = [
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        ]
        persisted_df = lasting_table(intermediate_df.where("id < 10"))
    assert intermediate_files and not any(path.exists() for path in intermediate_files)
    assert len(persisted_df.collect()) == 10
    assert list_shuffle_files() <= initial_shuffle_files


def test_fitting_forest_in_batches_produces_same_splits(odd_rows, monkeypatch):
    settings = ForestSettings(trees=3)
    single_batch_splits = sorted(fit_forest(odd_rows, settings).splits.collect())
    monkeypatch.setattr(forests, "WAVE_SAMPLES", 1)
    monkeypatch.setattr(forests, "WAVE_TREES", 2)
    assert (
        sorted(fit_forest(odd_rows, settings).splits.collect()) == single_batch_splits
    )
