import pytest

from tests.builders import configured
from tests.llm.corpus import write_edge_case_tables, write_tables


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
