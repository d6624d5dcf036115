import pytest


@pytest.fixture(autouse=True)
def workers_find_package(spark):
    from adtally.llm.storage import find_package
    find_package(spark)
