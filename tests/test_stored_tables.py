"""What jobs on districts read and store, so that neither grows faster than the table."""

import os
from urllib.parse import urlparse

import pytest

from tabspark.plans import models, preparation
from tabspark.session import checkpoint_root
from tabspark.sources.tables import read_table


def test_cleaning_finds_the_current_districts_once(spark, sf001, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    rows = preparation.current(spark, sf001)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    monkeypatch.setattr(preparation, "current", lambda *_: rows.mapInPandas(counted, rows.schema))
    cleaned = preparation.cleaned_table(spark, sf001)
    assert cleaned.count() == rows.count() == read.value


def _stored_bytes(spark):
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(urlparse(checkpoint_root(spark)).path)
               for name in names)


@pytest.mark.parametrize("job", [models.kernel_pca_scores, models.cv_kernel_least_squares])
def test_kernel_components_are_not_stored(spark, sf001, job):
    before = _stored_bytes(spark)
    job(spark, sf001).collect()
    components = 100 * 8 * read_table(spark, sf001, "districts").select("block_id").distinct().count()
    assert _stored_bytes(spark) - before < components / 2
