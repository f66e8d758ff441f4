"""Compare each query with a brute-force reference on sample, edge-case and empty tables."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from emberline.llm import equivalents, queries
from emberline.llm.__main__ import main
from tests.comparing import as_tuples, assert_same_rows, column_types
from tests.llm import plain
from tests.llm.corpus import SCHEMAS

# Columns returned by each query's plain Python reference implementation.
EXPECTED_COLUMNS = {
    "license_findings": "doc_id n_words n_base first_word last_word base_labels",
    "url_verdicts": "page_id host path rule",
    "stored_tokens": "doc_id n_tokens ids_crc32",
    "personal_data": "doc_id n_email n_ip n_card n_phone base_sha256",
    "secret_findings": "doc_id n_assign n_access n_hex base_sha256",
    "near_duplicate_groups": "doc_id n_shingles component_id n_links",
    "benchmark_overlap": "doc_id n_words n_hit n_items items_sha256 contaminated",
    "token_digests": "doc_id n_tokens ids_sha256 decoded_sha256",
    "nearest_vectors": "query_id rank vec_id score",
}


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_query_matches_python_reference(spark, folders, name, kind):
    tables = {
        table: as_tuples(pq.read_table(f"{folders[kind]}/{table}.parquet"))
        for table in SCHEMAS
    }
    actual = getattr(queries, name)(spark, folders[kind]).toArrow()
    assert_same_rows(
        as_tuples(actual.select(EXPECTED_COLUMNS[name].split())),
        getattr(plain, name)(tables),
    )


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "benchmark_overlap", "nearest_vectors"]
)
def test_query_matches_sql_reference(spark, folders, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folders['sample']}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(equivalents, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, folders["sample"]).toArrow()
    assert column_types(actual) == column_types(expected)
    assert_same_rows(as_tuples(actual), as_tuples(expected))


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [("license_findings", 0), ("secret_findings", 1), ("benchmark_overlap", 1)],
)
def test_plan_has_single_file_scan_and_no_shuffle(
    spark, folders, capsys, name, python_steps
):
    getattr(queries, name)(spark, folders["sample"]).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)
    assert len(re.findall("EvalPython|InArrow", plan)) == python_steps


def test_cli_writes_query_result(folders, tmp_path):
    main(
        [
            "secret_findings",
            "--data",
            folders["sample"],
            "--output",
            str(tmp_path / "found"),
        ]
    )
    documents = pq.read_table(f"{folders['sample']}/documents.parquet")
    assert len(pq.read_table(tmp_path / "found")) == len(documents)
