"""The corpus operators run Python functions in workers, which need the package."""

import pytest

from homematch.session import ship_package


@pytest.fixture(scope="session", autouse=True)
def package_on_workers(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table, with extra columns, from (doc_id, text) rows."""

    def build(rows):
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
        full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, schema)

    return build
